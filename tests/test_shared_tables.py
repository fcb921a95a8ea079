"""The steps of a job share its daily facts and features."""

import os
import shutil

from shelfcast.plans import build, modeling


def test_lookups_store_the_daily_facts_once(spark, data_root, scratch, monkeypatch):
    for name in ("product_catalog", "order_lines"):
        source, target = (os.path.join(folder, f"{name}.parquet") for folder in (os.path.join(data_root, "sf0.001"), scratch))
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, target)
    written = []
    store = build.materialise
    monkeypatch.setattr(build, "materialise", lambda spark, df, data_dir, name: written.append(name) or store(spark, df, data_dir, name))
    found = modeling.request_lookups(spark, scratch, routes=["segment", "elasticity"])
    assert found.segments.count() > 0 and found.elasticities.count() > 0
    assert sorted(written) == ["ml_features", "sales_daily"]

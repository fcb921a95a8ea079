"""Stored tables, layer builds and the request stream survive interruptions.

Requests and answers are made up for the tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import layers as builds
from shelfcast.plans.build import Tables
from shelfcast.sources import layers
from shelfcast.sources.schemas import API_REQUESTS
from shelfcast.streaming import request_answers


def test_an_interrupted_write_leaves_the_old_table(spark, scratch):
    layers.write_table(spark.range(10), scratch, "numbers")
    reader = layers.read_table(spark, scratch, "numbers")
    fails_late = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") == 999, F.raise_error(F.lit("executor lost")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="executor lost"):
        layers.write_table(fails_late, scratch, "numbers")
    # Killed after writing, before the switch.
    spark.range(5).write.parquet(layers.new_version(layers.table_location(scratch, "numbers")))
    assert layers.read_table(spark, scratch, "numbers").count() == 10
    layers.write_table(layers.read_table(spark, scratch, "numbers").where("id < 3"), scratch, "numbers")
    assert layers.read_table(spark, scratch, "numbers").count() == 3 and reader.count() == 10
    assert not layers.has_table(spark, scratch, "letters")
    with pytest.raises(FileNotFoundError, match="letters"):
        layers.read_table(spark, scratch, "letters")


def test_layers_build_on_each_other(spark, data_root, scratch, monkeypatch):
    path = os.path.join(data_root, "sf0.001")
    written = {r.table_name: r.row_count for r in builds.full_refresh(spark, path, root=scratch).collect()}
    assert set(written) == {t for names in builds.LAYER_TABLES.values() for t in names}
    assert written["ml_features"] == Tables(spark, path).ml_features.count() == Tables(spark, path).plain_features.count()

    def fails(*_):
        raise RuntimeError("no space left")

    monkeypatch.setitem(builds.BUILDERS, "core", fails)
    with pytest.raises(builds.LayerBuildError, match="core"):
        builds.full_refresh(spark, path, root=scratch)
    assert layers.read_table(spark, scratch, "sales_daily").count() == written["sales_daily"]


def test_features_scan_the_order_lines_once(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    plan = tables.ml_features._jdf.queryExecution().optimizedPlan().toString()
    assert "procured_quantity" not in plan
    plain = tables.plain_features._jdf.queryExecution().optimizedPlan().toString()
    assert "cumulative" not in plain and "_bucket" not in plain


def test_repeated_requests_are_answered_once_after_a_restart(spark, scratch):
    source, sink, checkpoint = (os.path.join(scratch, n) for n in ("log", "answers", "checkpoint"))
    when = datetime.datetime(2024, 7, 1)
    requests = lambda *ids: spark.createDataFrame([(i, when, "elasticity", None, 7 + i % 2, None) for i in ids], API_REQUESTS)
    empty = {n: spark.createDataFrame([], s) for n, s in {
        "forecasts": "product_id int, interval_width double, demand_q10 double, demand_q50 double, demand_q90 double",
        "segments": "product_id int, abc_class string, xyz_class string, abc_xyz_class string, demand_cov double",
        "advice": "product_id int, prediction_date date, q10 double, q50 double, q90 double, elasticity double, abc_xyz string",
    }.items()}
    lookups = request_answers.Lookups(elasticities=spark.createDataFrame([(7, -1.5)], "category_id int, elasticity double"), **empty)
    for ids in ((1, 2, 2), (2, 3, 1), (4, 4)):
        requests(*ids).coalesce(1).write.mode("append").parquet(source)
        request_answers.start_request_answers(spark, source, lookups, sink, checkpoint).awaitTermination()
    found = spark.read.parquet(sink).select("request_id", "status", "elasticity").collect()
    assert sorted(map(tuple, found)) == [(1, "not_found", None), (2, "ok", -1.5), (3, "not_found", None), (4, "ok", -1.5)]
    stores = [f for _, _, files in os.walk(os.path.join(checkpoint, "state")) for f in files]
    assert any(f.endswith((".zip", ".sst", ".changelog")) for f in stores)

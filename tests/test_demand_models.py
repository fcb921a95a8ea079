"""The stored demand models, with full settings, and the advice built on them."""

import math
import os

import pytest

from shelfcast.operators import boosting, forecasting
from shelfcast.plans import jobs, modeling
from shelfcast.plans.build import Tables


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def report(spark, data):
    return modeling.demand_model_training(spark, data).first()


def test_median_beats_repeating_old_demand(spark, data, report):
    naive = jobs.naive_baseline(spark, data).first()
    assert report.model == "quantile_q50" and report.mae < naive.mae and 0.5 <= report.coverage <= 0.95
    rows = modeling.quantile_forecast_holdout(spark, data).collect()
    assert len(rows) == naive.n_rows
    assert all(math.isfinite(q) for r in rows for q in (r.demand_q10, r.demand_q50, r.demand_q90))
    assert sum(abs(r.actual - r.demand_q50) for r in rows) / len(rows) == pytest.approx(report.mae)


def test_training_rows_are_split_at_each_quantile(spark, data, report):
    models = modeling.stored_demand_models(spark, data)
    train = modeling._train_rows(forecasting.with_split(Tables(spark, data).plain_features))
    found = boosting.predict(train, {f"p{round(100 * a)}": m for a, m in models.items()}).toPandas()
    for a in models:
        forecast = found[f"p{round(100 * a)}"]
        loss = lambda f: ((found.label - f) * (a - (found.label < f))).mean()
        assert abs((found.label < forecast).mean() - a) <= 0.1
        assert loss(forecast) < loss(found.label.quantile(a))

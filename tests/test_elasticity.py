"""Category regressions agree with a direct least-squares solve."""

import os

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators import elasticity
from shelfcast.operators.sql import statement
from shelfcast.plans import jobs

from row_checks import assert_same_rows, duck


def _lstsq_fit(group: pd.DataFrame, terms: list[str]):
    x = group[terms].to_numpy(dtype=float)
    y = group["target"].to_numpy(dtype=float)
    xm, ym = x.mean(axis=0), y.mean()
    coef, *_ = np.linalg.lstsq(x - xm, y - ym, rcond=None)
    pred = (x - xm) @ coef + ym
    sst = ((y - ym) ** 2).sum()
    sse = ((y - pred) ** 2).sum()
    r2 = 1 - sse / sst if sst > 0 else (1.0 if sse == 0 else 0.0)
    return dict(zip(terms, coef)), ym - coef @ xm, r2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coefficients_match_direct_solve(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    features = jobs.ml_features(spark, data_dir)
    design = elasticity.elasticity_design(features)
    fits = elasticity.fit_categories(design).toPandas()
    rows = design.toPandas()
    checked = 0
    for cat, group in rows.groupby("l1_category_id"):
        got = fits[fits.l1_category_id == cat]
        if len(group) < elasticity.MIN_OBS:
            assert got.empty
            continue
        terms = [t for t in elasticity.ALL_TERMS if group[t].notna().all()]
        coef, intercept, r2 = _lstsq_fit(group, terms)
        by_term = dict(zip(got.term, got.coefficient))
        assert set(by_term) == set(terms) | {"intercept"}
        for t in terms:
            assert np.isclose(by_term[t], coef[t], rtol=1e-6, atol=1e-8), (cat, t, by_term[t], coef[t])
        assert np.isclose(by_term["intercept"], intercept, rtol=1e-6, atol=1e-8)
        assert np.isclose(got.r2.iloc[0], r2, atol=1e-8)
        assert got.n_obs.iloc[0] == len(group)
        checked += 1
    assert checked > 0


def test_exact_log_log_line_and_minimum_rows(spark):
    # Made-up rows: 50 rows on an exact line and a 49-row category.
    rng = np.random.default_rng(7)
    recs = []
    for i in range(50):
        price = float(rng.uniform(1, 50))
        recs.append((1, float(8 - 1.5 * np.log1p(price)), float(np.log1p(price)), i % 7, 1 + i % 3))
    for i in range(49):
        recs.append((2, float(rng.normal()), float(rng.uniform(0, 3)), i % 7, 1))
    pdf = pd.DataFrame(recs, columns=["l1_category_id", "target", "log_price", "day_of_week", "month"])
    df = spark.createDataFrame(pdf)
    from pyspark.sql import functions as F

    design = df.select(
        F.current_date().alias("sale_date"),
        F.lit(1).alias("product_id"),
        F.col("l1_category_id").cast("int"),
        "target",
        "log_price",
        F.lit(0.0).alias("discount_rate"),
        F.lit(0).alias("has_discount"),
        F.lit(0.0).alias("qty_lag1"),
        F.lit(0.0).alias("rolling_mean_7"),
        *[F.lit(None).cast("int").alias(t) for t in elasticity.DOW_TERMS + elasticity.MONTH_TERMS],
    )
    fits = elasticity.fit_categories(design).toPandas()
    assert set(fits.l1_category_id) == {1}
    lp = fits[fits.term == "log_price"].iloc[0]
    assert abs(lp.coefficient + 1.5) < 1e-9
    assert abs(lp.r2 - 1.0) < 1e-9
    summary = elasticity.elasticity_summary(elasticity.fit_categories(design)).toPandas()
    assert summary.elasticity_label.tolist() == ["elastic"]


def test_labels_follow_boundaries(spark):
    from shelfcast.functions.columns import elasticity_label

    df = spark.createDataFrame([(0.1001,), (0.1,), (-0.2,), (-1.0,)], "e double")
    got = [r[0] for r in df.select(elasticity_label("e")).collect()]
    assert got == ["positive_or_invalid", "inelastic", "moderate", "elastic"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_design_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    actual = elasticity.elasticity_design(jobs.ml_features(spark, data_dir)).toPandas()
    expected = duck(data_dir).execute(statement("elasticity_design")).df()
    assert_same_rows(actual, expected, key=["sale_date", "product_id"])


@pytest.mark.parametrize("spread", [100, 20_000, 200_000])
def test_large_quantities_keep_the_elasticity(spark, spread):
    """Invented days of one category whose demand has elasticity -1.5."""
    rng = np.random.default_rng(5)
    n = 400
    rows = {t: np.zeros(n) for t in elasticity.ALL_TERMS}
    rows["log_price"] = rng.normal(3, 0.3, n)
    rows["qty_lag1"] = rng.normal(10 * spread, spread, n)
    frame = pd.DataFrame(rows).assign(l1_category_id=1)
    frame["target"] = 9 - 1.5 * frame.log_price + 1e-7 * frame.qty_lag1
    fits = elasticity.fit_categories(spark.createDataFrame(frame)).toPandas().set_index("term")
    assert np.isclose(fits.coefficient["log_price"], -1.5, atol=1e-4)
    constant = elasticity.fit_categories(spark.createDataFrame(frame.assign(target=2.5))).toPandas()
    assert (constant.r2 == 1.0).all()

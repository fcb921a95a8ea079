"""Price elasticity: one pooled log-log demand regression per l1 category.

The fit never ships a category's rows to one worker. Every task reads its rows
once and sends, per category, their number, means and centred cross-products: a
fixed-size set of numbers, whatever the row count. ``applyInPandas`` merges a
category's sets and solves the small normal-equation system with a
pseudo-inverse, which gives the minimum-norm least-squares solution when the
design is collinear.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import elasticity_label

# Ship this module's grouped-map function to the Python workers by value, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE_TERMS = ["log_price", "discount_rate", "has_discount", "qty_lag1", "rolling_mean_7"]
DOW_TERMS = [f"dow_{k}" for k in range(7)]
MONTH_TERMS = [f"month_{m}" for m in range(1, 13)]
ALL_TERMS = BASE_TERMS + DOW_TERMS + MONTH_TERMS

MIN_OBS = 50


def elasticity_design(features: DataFrame) -> DataFrame:
    """Regression rows: log demand target, log price, discount, lag and
    rolling terms, and weekday and month dummies.

    A dummy is a regressor only for levels present in the row's category,
    minus that category's lowest present level; other dummies are NULL.
    """
    base = features.where(F.col("l1_category_id").isNotNull()).select(
        "sale_date",
        "product_id",
        "l1_category_id",
        F.log1p("total_quantity").alias("target"),
        F.log1p("avg_selling_price").alias("log_price"),
        F.coalesce(F.col("discount_rate"), F.lit(0.0)).alias("discount_rate"),
        "has_discount",
        F.coalesce(F.col("qty_lag1"), F.lit(0)).cast("double").alias("qty_lag1"),
        F.coalesce(F.col("rolling_mean_7"), F.lit(0.0)).alias("rolling_mean_7"),
        "day_of_week",
        "month",
    )
    # One row per category: which weekday and month levels occur, and the lowest.
    levels = base.groupBy("l1_category_id").agg(
        F.min("day_of_week").alias("_min_dow"),
        F.min("month").alias("_min_month"),
        *[F.max((F.col("day_of_week") == k).cast("int")).alias(f"_has_dow_{k}") for k in range(7)],
        *[F.max((F.col("month") == m).cast("int")).alias(f"_has_month_{m}") for m in range(1, 13)],
    )
    joined = base.join(levels, "l1_category_id")
    dows = [
        F.when(
            (F.col(f"_has_dow_{k}") == 1) & (F.col("_min_dow") != k),
            (F.col("day_of_week") == k).cast("int"),
        ).alias(f"dow_{k}")
        for k in range(7)
    ]
    months = [
        F.when(
            (F.col(f"_has_month_{m}") == 1) & (F.col("_min_month") != m),
            (F.col("month") == m).cast("int"),
        ).alias(f"month_{m}")
        for m in range(1, 13)
    ]
    return joined.select(
        "sale_date",
        "product_id",
        "l1_category_id",
        "target",
        "log_price",
        "discount_rate",
        "has_discount",
        "qty_lag1",
        "rolling_mean_7",
        *dows,
        *months,
    )


MOMENT_SCHEMA = (
    "l1_category_id int, n_obs bigint, means array<double>, products array<double>, "
    "lowest double, highest double, active array<boolean>"
)


def _merged(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and centred cross-products of several sets of rows
    together (Chan, Golub and LeVeque, 1979)."""
    n = sum(p[0] for p in parts)
    mean = sum(p[0] * p[1] for p in parts) / n
    return n, mean, sum(m + c * np.outer(own - mean, own - mean) for c, own, m in parts)


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The moments of a task's rows, one row per category."""
    found: dict[int, tuple] = {}
    for pdf in batches:
        for category, rows in pdf.groupby("l1_category_id"):
            values = rows[[*ALL_TERMS, "target"]].to_numpy(dtype=float)
            # A dummy is NULL in all rows of a category or in none.
            active = ~np.isnan(values[0])
            values = np.nan_to_num(values)
            mean = values.mean(axis=0)
            moments = len(values), mean, (values - mean).T @ (values - mean)
            low, high = values[:, -1].min(), values[:, -1].max()
            if category in found:
                old, old_low, old_high, _ = found[category]
                moments, low, high = _merged([old, moments]), min(low, old_low), max(high, old_high)
            found[category] = moments, low, high, active
    rows = [(k, n, mean, m.ravel(), low, high, active) for k, ((n, mean, m), low, high, active) in found.items()]
    yield pd.DataFrame(rows, columns=["l1_category_id", "n_obs", "means", "products", "lowest", "highest", "active"])


COEF_SCHEMA = "l1_category_id int, term string, coefficient double, r2 double, n_obs bigint"


def _minimum_norm(xx: np.ndarray, xy: np.ndarray) -> np.ndarray:
    """Solve ``xx @ c = xy`` for the shortest ``c``.

    Which directions are collinear is decided on columns of equal length, so
    a regressor with large values does not push the others below the limit.
    """
    length = np.sqrt(np.diag(xx))
    used = length > 0
    scale = length[used]
    vals, vecs = np.linalg.eigh(xx[np.ix_(used, used)] / np.outer(scale, scale))
    keep = vals > 1e-11 * vals.max(initial=0.0)
    coef = np.zeros(len(xx))
    some = vecs[:, keep] @ ((vecs[:, keep].T @ (xy[used] / scale)) / vals[keep]) / scale
    free = vecs[:, ~keep] / scale[:, None]
    if free.size:
        some = some - free @ np.linalg.lstsq(free, some, rcond=None)[0]
    coef[used] = some
    return coef


def _solve(parts: pd.DataFrame, min_obs: int) -> pd.DataFrame:
    """Minimum-norm least squares from one category's moments, one input row
    per task that had rows of it."""
    k = len(ALL_TERMS)
    columns = ["l1_category_id", "term", "coefficient", "r2", "n_obs"]
    sets = [(n, np.array(mean), np.array(m).reshape(k + 1, k + 1)) for n, mean, m in zip(parts.n_obs, parts.means, parts.products)]
    n, means, m = _merged(sets)
    if n < min_obs:
        return pd.DataFrame([], columns=columns)
    flags = parts.active.iloc[0]
    active = [i for i, t in enumerate(ALL_TERMS) if t in BASE_TERMS or flags[i]]
    a_xx, a_xy, yy = m[np.ix_(active, active)], m[active, k], float(m[k, k])
    if parts.lowest.min() == parts.highest.max():
        # The intercept alone fits a constant target exactly.
        coef, r2 = np.zeros(len(active)), 1.0
    else:
        coef = _minimum_norm(a_xx, a_xy)
        r2 = 1.0 - max(yy - 2.0 * coef @ a_xy + coef @ a_xx @ coef, 0.0) / yy
    category = int(parts.l1_category_id.iloc[0])
    out = [(category, "intercept", float(means[k] - coef @ means[active]), r2, n)]
    out += [(category, ALL_TERMS[i], float(c), r2, n) for i, c in zip(active, coef)]
    return pd.DataFrame(out, columns=columns)


def fit_categories(design: DataFrame, min_obs: int = MIN_OBS) -> DataFrame:
    """All coefficients of every category fit, with its R² and row count."""
    rows = design.select("l1_category_id", *[F.col(t).cast("double").alias(t) for t in [*ALL_TERMS, "target"]])
    moments = rows.mapInPandas(_moments, MOMENT_SCHEMA)
    return moments.groupBy("l1_category_id").applyInPandas(lambda parts: _solve(parts, min_obs), COEF_SCHEMA)


def elasticity_coefficients(fits: DataFrame) -> DataFrame:
    return fits.select("l1_category_id", "term", "coefficient")


def elasticity_summary(fits: DataFrame) -> DataFrame:
    """One row per fitted category: rounded elasticity, its label, rounded
    in-sample R² and the row count."""
    e = F.round(F.col("coefficient"), 4)
    return fits.where(F.col("term") == "log_price").select(
        "l1_category_id",
        e.alias("price_elasticity"),
        elasticity_label(e).alias("elasticity_label"),
        F.round(F.col("r2"), 4).alias("r2"),
        F.col("n_obs").cast("bigint").alias("n_obs"),
    )


def elasticity_overview(summary: DataFrame) -> DataFrame:
    """Number of models, R² range and mean, and mean elasticity per label
    and over all models (a rollup over the label)."""
    agg = summary.rollup("elasticity_label").agg(
        F.count(F.lit(1)).alias("n_models"),
        F.avg("r2").alias("mean_r2"),
        F.min("r2").alias("min_r2"),
        F.max("r2").alias("max_r2"),
        F.avg("price_elasticity").alias("mean_elasticity"),
        F.grouping("elasticity_label").alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("elasticity_label")).alias(
            "elasticity_label"
        ),
        "n_models",
        "mean_r2",
        "min_r2",
        "max_r2",
        "mean_elasticity",
    )


def elasticity_lookup(summary: DataFrame, ids: DataFrame, id_col: str = "category_id") -> DataFrame:
    """Elasticity of each requested category id (NULL when not fitted).

    The summary has one row per category; adaptive execution broadcasts it
    when it is small."""
    s = summary.select(F.col("l1_category_id").alias(id_col), F.col("price_elasticity").alias("elasticity"))
    return ids.join(s, id_col, "left")


PRICE_CHANGES = range(-20, 21, 5)


def price_scenarios(products: DataFrame) -> DataFrame:
    """Units, revenue and profit a day of each product after price changes of
    -20% to +20%.

    ``products`` has product_id, price, unit_cost, demand_q50 and
    price_elasticity. The regressions relate ln(1 + units) to ln(1 + price), so
    the elasticity is applied to these.
    """
    changed = products.withColumn("change_pct", F.explode(F.array(*[F.lit(c) for c in PRICE_CHANGES])))
    new_price = F.col("price") * (1 + F.col("change_pct") / 100)
    ratio = (1 + F.col("new_price")) / (1 + F.col("price"))
    units = F.greatest((1 + F.col("demand_q50")) * F.pow(ratio, "price_elasticity") - 1, F.lit(0.0))
    return (
        changed.withColumn("new_price", new_price)
        .withColumn("expected_units", F.when(F.col("change_pct") == 0, F.col("demand_q50")).otherwise(units))
        .select(
            "product_id",
            "change_pct",
            "new_price",
            "unit_cost",
            "price_elasticity",
            "demand_q50",
            "expected_units",
            (F.col("new_price") * F.col("expected_units")).alias("revenue"),
            ((F.col("new_price") - F.col("unit_cost")) * F.col("expected_units")).alias("profit"),
        )
    )

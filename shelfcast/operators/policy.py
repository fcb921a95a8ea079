"""Replenishment policy: discount-adjusted demand, safety stock, reorder
point and urgency, applied to every product at once as column arithmetic.

All steps use binary floating point in the same order as the policy's
definition and stay unrounded until the output columns.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Safety-stock multiplier of each ABC-XYZ class; other classes use 1.2.
CLASS_MULTIPLIERS = {
    "AX": 1.5,
    "AY": 1.3,
    "AZ": 1.2,
    "BX": 1.3,
    "BY": 1.2,
    "BZ": 1.1,
    "CX": 1.2,
    "CY": 1.1,
    "CZ": 1.0,
}
DEFAULT_MULTIPLIER = 1.2
LEAD_TIME_DAYS = 5
DISCOUNT_UPLIFT = 0.2
ELASTIC_BELOW = -0.5
MIN_SPREAD_SHARE = 0.1


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def adjusted_demand(q50, elasticity, upcoming_discount) -> Column:
    """q50 x (1 + |e| x 0.2) ahead of a discount in an elastic category
    (e < -0.5); otherwise q50."""
    q, e = _c(q50), _c(elasticity)
    flag = F.coalesce(_c(upcoming_discount), F.lit(False))
    return F.when(flag & (e < ELASTIC_BELOW), q * (F.lit(1.0) + F.abs(e) * DISCOUNT_UPLIFT)).otherwise(q)


def class_multiplier(abc_xyz) -> Column:
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in CLASS_MULTIPLIERS.items()))
    return F.coalesce(F.try_element_at(table, _c(abc_xyz)), F.lit(DEFAULT_MULTIPLIER))


def safety_stock(q50, q90, abc_xyz) -> Column:
    """max(q90 - q50, 0.1 x q50) x class multiplier (unadjusted q50, no
    lead-time scaling)."""
    q, h = _c(q50), _c(q90)
    return F.greatest(h - q, q * MIN_SPREAD_SHARE) * class_multiplier(abc_xyz)


def reorder_point(adjusted, safety) -> Column:
    return _c(adjusted) * float(LEAD_TIME_DAYS) + _c(safety)


def urgency(q10, q50, point) -> Column:
    lo, mid, p = _c(q10), _c(q50), _c(point)
    return (
        F.when(lo * float(LEAD_TIME_DAYS) > p, "CRITICAL")
        .when(mid * float(LEAD_TIME_DAYS) > p, "HIGH")
        .when(mid > 0, "MEDIUM")
        .otherwise("LOW")
    )


def apply_policy(
    df: DataFrame,
    q10: str = "q10",
    q50: str = "q50",
    q90: str = "q90",
    elasticity: str = "elasticity",
    abc_xyz: str = "abc_xyz",
    upcoming_discount: str = "upcoming_discount",
) -> DataFrame:
    """Add adjusted_demand, safety_stock, reorder_point, reorder_qty and
    urgency to rows carrying forecasts, elasticity, class and the flag."""
    out = df.withColumn("adjusted_demand", adjusted_demand(q50, elasticity, upcoming_discount))
    out = out.withColumn("safety_stock", safety_stock(q50, q90, abc_xyz))
    out = out.withColumn("reorder_point", reorder_point("adjusted_demand", "safety_stock"))
    out = out.withColumn("reorder_qty", F.ceil("reorder_point").cast("bigint"))
    return out.withColumn("urgency", urgency(q10, q50, "reorder_point"))


def advice_rows(policy_rows: DataFrame) -> DataFrame:
    """The advice row as reported: stock figures rounded up, demands rounded to
    2 places, elasticity as fitted (already rounded to 4 places)."""
    return policy_rows.select(
        "product_id",
        "prediction_date",
        F.col("reorder_qty").cast("bigint").alias("reorder_qty"),
        F.ceil("safety_stock").cast("bigint").alias("safety_stock"),
        F.round("q10", 2).alias("demand_q10"),
        F.round("q50", 2).alias("demand_q50"),
        F.round("q90", 2).alias("demand_q90"),
        F.round("adjusted_demand", 2).alias("adjusted_demand"),
        F.col("elasticity").alias("price_elasticity"),
        "abc_xyz",
        "urgency",
    )

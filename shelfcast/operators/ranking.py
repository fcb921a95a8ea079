"""Exact quantiles and value ranges without gathering a column in one task.

Rows are dealt to ranges of the value. The number of a row's range is a fixed
function of its value and a short list of cut points, so every branch of a
plan, and every retry, deals a row alike. A small table of range totals (one
row per range and group) turns positions within a range into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cut_points(df: DataFrame, value: Column, ranges: int) -> list:
    """At most ``ranges - 1`` values of ``value`` that cut it into ranges of
    about equally many rows."""
    shares = [k / ranges for k in range(1, ranges)]
    found = df.agg(F.percentile_approx(value, shares, 100 * ranges)).first()[0] if shares else None
    return sorted(set(found or []))


def range_number(value: Column, cuts: list) -> Column:
    """How many of the sorted ``cuts`` are not above ``value``, by bisection;
    -1 for NULL."""
    if not cuts:
        return F.when(value.isNull(), -1).otherwise(0)
    table = F.array(*[F.lit(c) for c in cuts])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
    found = F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(F.try_element_at(table, low + step) <= value, low + step).otherwise(low),
    )
    return F.when(value.isNull(), -1).otherwise(found)


def exact_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, probs: list[float]
) -> DataFrame:
    """Linearly interpolated quantiles at position p x (n-1) of the sorted
    non-NULL values of each group (0-based), as ``(groups..., probability,
    value)`` rows.

    Equal values are counted before anything is sorted, so a value that most
    rows have stays one row."""
    spark = df.sparkSession
    counted = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    cuts = cut_points(counted, F.col("_v"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = counted.withColumn("_range", range_number(F.col("_v"), cuts))
    totals = ranged.groupBy(*group_cols, "_range").agg(F.sum("_c").alias("_total"))
    whole = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(1))
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *group_cols,
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_total").over(whole).alias("_n"),
    )
    upto = Window.partitionBy("_range", *group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("_upto", F.sum("_c").over(upto)).join(offsets, ["_range", *group_cols])
    last = F.col("_offset") + F.col("_upto") - 1
    first = last - F.col("_c") + 1
    pos = F.col("probability") * (F.col("_n") - 1)
    # A value is needed only by the probabilities between whose neighbours it lies.
    picked = (
        placed.withColumn("probability", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .select(
            *group_cols,
            "probability",
            (pos - F.floor(pos)).alias("_frac"),
            F.when(F.floor(pos).between(first, last), F.col("_v")).alias("_lo"),
            F.when(F.ceil(pos).between(first, last), F.col("_v")).alias("_hi"),
        )
        .where("_lo is not null or _hi is not null")
        .groupBy(*group_cols, "probability")
        .agg(F.max("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.max("_frac").alias("_frac"))
    )
    return picked.select(
        *group_cols,
        "probability",
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("value"),
    )


def interpolated_percentiles(values: Column, probs: list[float]) -> list[Column]:
    """Exact interpolated percentiles for groups of bounded size (such as a
    product's daily history), as aggregate expressions."""
    return [F.percentile(values, float(p)) for p in probs]

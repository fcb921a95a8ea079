"""Features of days that haven't happened yet, for forecasts that feed the next
day's features.

A product's state is its newest feature row, its last seven quantities and the
number and sum of all of them; a forecast day is added like a day with sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.features import calendar_columns

REMEMBERED = 7
CALENDAR = ["day_of_week", "month", "year", "day_of_year", "week_of_year", "is_weekend"]


def sales_state(features: DataFrame, kept: list[str]) -> DataFrame:
    """Each product's newest feature row (columns ``kept``) with ``_last``, its
    newest quantities first, and ``_n`` and ``_sum`` over all its rows."""
    newest = Window.partitionBy("product_id").orderBy(F.col("sale_date").desc())
    rows = features.withColumn("_place", F.row_number().over(newest))
    quantity = F.col("total_quantity").cast("double")
    recent = F.collect_list(F.when(F.col("_place") <= REMEMBERED, F.struct("_place", quantity.alias("q"))))
    return rows.groupBy("product_id").agg(
        F.transform(F.sort_array(recent), lambda r: r["q"]).alias("_last"),
        F.count("*").alias("_n"),
        F.sum(quantity).alias("_sum"),
        F.max("sale_date").alias("_newest"),
        *[F.max_by(c, "sale_date").alias(c) for c in kept if c != "product_id"],
    )


def features_of(state: DataFrame, last_date, days_ahead: int) -> DataFrame:
    """``state`` with the features of the day ``days_ahead`` days after
    ``last_date`` in place of the newest row's."""
    date = F.date_add(F.lit(last_date), days_ahead)
    week = F.slice("_last", 1, 6)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    mean = total(week) / F.size(week)
    spread = F.aggregate(week, F.lit(0.0), lambda a, b: a + (b - F.col("rolling_mean_7")) * (b - F.col("rolling_mean_7")))
    dated = state.withColumn("forecast_date", date)
    return (
        dated.drop(*CALENDAR)
        .select("*", *calendar_columns("forecast_date"))
        .withColumn("product_age_days", F.col("product_age_days") + F.datediff("forecast_date", "_newest"))
        .withColumn("qty_lag1", F.col("_last")[0])
        .withColumn("qty_lag7", F.coalesce(F.get("_last", F.lit(6)), F.lit(0.0)))
        .withColumn("rolling_mean_7", mean)
        .withColumn("rolling_std_7", F.when(F.size(week) > 1, F.sqrt(spread / (F.size(week) - 1))).otherwise(0.0))
        .withColumn("product_avg_qty", F.col("_sum") / F.col("_n"))
        .withColumn("price_change_pct", F.lit(0.0))
    )


def with_forecast_day(state: DataFrame, scored: DataFrame) -> DataFrame:
    """``state`` after a day that sold ``demand_q50`` units."""
    day = scored.select("product_id", F.col("demand_q50").alias("_q"))
    return (
        state.join(day, "product_id")
        .withColumn("_last", F.slice(F.concat(F.array("_q"), "_last"), 1, REMEMBERED))
        .withColumn("_n", F.col("_n") + 1)
        .withColumn("_sum", F.col("_sum") + F.col("_q"))
        .drop("_q")
    )

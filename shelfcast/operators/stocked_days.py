"""Training rows for the demand models that tell zero demand from empty shelves.

A day without sales has no feature row, so models learn nothing from days when
nobody bought, and learn low demand from days when the shelf ran empty. The
stock counted at the end of each day tells the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.features import by_product, calendar_columns
from shelfcast.operators.forecasting import FORECAST_FEATURES, TARGET, training_matrix
from shelfcast.operators.horizon import CALENDAR


def _features_after_sale() -> dict:
    """What the lag features are on the days after each row's sale."""
    quantity = F.col(TARGET)
    week = by_product().rowsBetween(-5, 0)
    return {
        "qty_lag1": quantity,
        "qty_lag7": F.lag(quantity, 6).over(by_product()),
        "rolling_mean_7": F.avg(quantity).over(week),
        "rolling_std_7": F.stddev_samp(quantity).over(week),
        "product_avg_qty": F.avg(quantity).over(by_product().rowsBetween(Window.unboundedPreceding, 0)),
        "price_change_pct": F.lit(0.0),
    }


def stocked_training_rows(features: DataFrame, closing_stock: DataFrame, cutoff) -> DataFrame:
    """The rows of ``training_matrix`` up to ``cutoff``, without days that closed
    without stock, and a row with label 0 for each day between two sales that
    closed with stock.

    A day of zero demand has the features it would be scored with: lags over the
    sales before it, the last sale's price and its own calendar. An uncounted day
    stays if it has sales and is never a day of zero demand.

    Each feature row is repeated for the days up to the next sale, so a single
    window gives the lags of all days and a single join their stock.
    """
    after = _features_after_sale()
    next_sale = F.lead("sale_date").over(by_product())
    rows = features.select("sale_date", TARGET, *FORECAST_FEATURES, next_sale.alias("_next"), *[c.alias(f"_{n}") for n, c in after.items()])
    # The day before the next sale; the last sale stands alone.
    until = F.least(F.greatest("sale_date", F.coalesce(F.date_sub("_next", 1), "sale_date")), F.lit(cutoff))
    days = (
        rows.where(F.col("sale_date") <= F.lit(cutoff))
        .withColumn("_day", F.explode(F.sequence("sale_date", until)))
        .join(closing_stock.withColumnRenamed("count_date", "_day"), ["product_id", "_day"], "left")
    )
    sold, stock = F.col("_day") == F.col("sale_date"), F.col("closing_stock")
    kept = days.where(F.coalesce(stock > 0, sold)).withColumns(
        {n: F.when(sold, F.col(n)).otherwise(F.col(f"_{n}")) for n in after}
        | {
            TARGET: F.when(sold, F.col(TARGET)).otherwise(0),
            "product_age_days": F.col("product_age_days") + F.datediff("_day", "sale_date"),
        }
    )
    dated = kept.drop("sale_date", *CALENDAR).withColumnRenamed("_day", "sale_date")
    return training_matrix(dated.select("*", *calendar_columns()))

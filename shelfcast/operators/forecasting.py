"""Forecast inputs and evaluation: the model matrix, the time split, the
expanding cross-validation folds and accuracy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import accuracy_aggs

# The 17 inputs of the demand models, in model order.
FORECAST_FEATURES = [
    "day_of_week",
    "month",
    "is_weekend",
    "week_of_year",
    "qty_lag1",
    "qty_lag7",
    "rolling_mean_7",
    "rolling_std_7",
    "avg_selling_price",
    "discount_rate",
    "has_discount",
    "price_change_pct",
    "product_avg_qty",
    "product_id",
    "l1_category_id",
    "l2_category_id",
    "product_age_days",
]

# The same inputs without week_of_year and has_discount (comparison models).
COMPARISON_FEATURES = [f for f in FORECAST_FEATURES if f not in ("week_of_year", "has_discount")]

TARGET = "total_quantity"


def feature_values(names: list[str]):
    """Feature columns as doubles with NULL as 0."""
    return [F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in names]


def training_matrix(features: DataFrame) -> DataFrame:
    """The 17 model inputs as an array of doubles and the log label."""
    return features.select(
        "sale_date",
        "product_id",
        F.array(*[F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in FORECAST_FEATURES]).alias(
            "features"
        ),
        F.log1p(F.col(TARGET)).alias("label"),
    )


def with_split(features: DataFrame, holdout_days: int = 30) -> DataFrame:
    """Add ``split``: 'test' for the last ``holdout_days`` days of the data,
    'train' for everything on or before the cut-off.

    The cut-off is one aggregate row, joined to every row through a
    constant key (a one-row broadcast)."""
    cutoff = features.agg(F.date_sub(F.max("sale_date"), holdout_days).alias("_cutoff")).withColumn(
        "_one", F.lit(1)
    )
    out = features.withColumn("_one", F.lit(1)).join(F.broadcast(cutoff), "_one")
    return out.withColumn(
        "split", F.when(F.col("sale_date") <= F.col("_cutoff"), "train").otherwise("test")
    ).drop("_one", "_cutoff")


def time_split(features: DataFrame, holdout_days: int = 30) -> DataFrame:
    return with_split(features, holdout_days).select("sale_date", "product_id", "split")


def time_series_folds(split_features: DataFrame, n_splits: int = 3) -> DataFrame:
    """Expanding-window folds over the distinct training dates.

    With n dates ranked 0..n-1 and t = n div (n_splits + 1), fold k tests
    ranks n - (n_splits + 1 - k) * t .. n - (n_splits - k) * t - 1 and trains
    on every earlier rank. The input is reduced to distinct dates first, a
    table bounded by the calendar, before the ranking window.
    """
    dates = split_features.where(F.col("split") == "train").select("sale_date").distinct()
    ranked = dates.select(
        "sale_date",
        (F.row_number().over(Window.orderBy("sale_date")) - 1).alias("_r"),
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("_n"),
    )
    t = F.floor(F.col("_n") / (n_splits + 1))
    folds = ranked.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    start = F.col("_n") - (n_splits + 1 - F.col("fold")) * t
    end = F.col("_n") - (n_splits - F.col("fold")) * t - 1
    role = F.when(F.col("_r") < start, "train").when(F.col("_r") <= end, "test")
    return (
        folds.withColumn("role", role)
        .where(F.col("role").isNotNull() & (t > 0))
        .select(F.col("fold").cast("int").alias("fold"), "sale_date", "role")
    )


def accuracy(df: DataFrame, actual: str, forecast: str) -> DataFrame:
    """One row of n_rows, MAE, RMSE and MAPE."""
    return df.agg(*accuracy_aggs(actual, forecast))


def naive_baseline(split_features: DataFrame) -> DataFrame:
    """Accuracy on the test rows of repeating demand from 7 sales rows back."""
    test = split_features.where(F.col("split") == "test")
    return test.agg(*accuracy_aggs(TARGET, "qty_lag7")).select(
        F.lit("naive_lag7").alias("model"), F.lit("test").alias("split"), "n_rows", "mae", "rmse", "mape"
    )


def interval_coverage(df: DataFrame, actual: str, low: str, high: str) -> DataFrame:
    """Share of rows with low <= actual <= high (NULL for no rows)."""
    inside = (F.col(actual) >= F.col(low)) & (F.col(actual) <= F.col(high))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(inside.cast("double")).alias("coverage"),
    )

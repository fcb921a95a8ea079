"""Feature layer, part 2: calendar, lag, rolling and catalogue features.

All per-product window features share one window specification (partition
by product, order by date), so Spark sorts the daily table once and computes
every frame in a single Window operator. Lags and frames count rows, not
calendar days: days without sales have no row and are not filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import day_of_week_sunday0


def by_product():
    """Rows of one product in date order; the window every feature shares."""
    return Window.partitionBy("product_id").orderBy("sale_date")


def _frame(start: int, end: int = -1):
    return by_product().rowsBetween(start, end)


def calendar_columns(d: str = "sale_date") -> list[Column]:
    dow = day_of_week_sunday0(d)
    return [
        dow.alias("day_of_week"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.when(dow.isin(0, 6), 1).otherwise(0).alias("is_weekend"),
    ]


def lag_columns() -> list[Column]:
    def lag0(c: str, n: int, zero) -> Column:
        return F.coalesce(F.lag(c, n).over(by_product()), F.lit(zero))

    return [
        lag0("total_quantity", 1, 0).cast("bigint").alias("qty_lag1"),
        lag0("total_quantity", 7, 0).cast("bigint").alias("qty_lag7"),
        lag0("total_quantity", 14, 0).cast("bigint").alias("qty_lag14"),
        lag0("total_quantity", 28, 0).cast("bigint").alias("qty_lag28"),
        lag0("avg_selling_price", 1, 0.0).alias("price_lag1"),
        lag0("avg_selling_price", 7, 0.0).alias("price_lag7"),
        lag0("has_discount", 1, 0).cast("int").alias("discount_lag1"),
        lag0("discount_rate", 1, 0.0).alias("discount_rate_lag1"),
    ]


def expanding_mean_column() -> Column:
    earlier = _frame(Window.unboundedPreceding, -1)
    return F.coalesce(F.avg("total_quantity").over(earlier), F.lit(0.0)).alias("product_avg_qty")


def rolling_columns() -> list[Column]:
    q = F.col("total_quantity")

    def z(e: Column, zero) -> Column:
        return F.coalesce(e, F.lit(zero))

    return [
        z(F.avg(q).over(_frame(-6)), 0.0).alias("rolling_mean_7"),
        z(F.avg(q).over(_frame(-13)), 0.0).alias("rolling_mean_14"),
        z(F.avg(q).over(_frame(-29)), 0.0).alias("rolling_mean_30"),
        z(F.stddev_samp(q).over(_frame(-6)), 0.0).alias("rolling_std_7"),
        z(F.stddev_samp(q).over(_frame(-29)), 0.0).alias("rolling_std_30"),
        z(F.max(q).over(_frame(-29)), 0).cast("bigint").alias("rolling_max_30"),
    ]


def price_change_column() -> Column:
    prev = F.lag("avg_selling_price", 1).over(by_product())
    return F.try_divide(
        F.col("avg_selling_price") - prev, F.when(prev != 0, prev)
    ).alias("price_change_pct")


def calendar_features(daily: DataFrame) -> DataFrame:
    return daily.select("sale_date", "product_id", *calendar_columns())


def lag_features(daily: DataFrame) -> DataFrame:
    return daily.select("sale_date", "product_id", *lag_columns())


def expanding_mean(daily: DataFrame) -> DataFrame:
    return daily.select("sale_date", "product_id", expanding_mean_column())


def rolling_features(daily: DataFrame) -> DataFrame:
    return daily.select("sale_date", "product_id", *rolling_columns())


def price_change_pct(daily: DataFrame) -> DataFrame:
    return daily.select("sale_date", "product_id", price_change_column())


ML_FEATURE_COLUMNS = [
    "sale_date",
    "product_id",
    "total_quantity",
    "product_avg_qty",
    "avg_selling_price",
    "total_discount",
    "avg_landing_cost",
    "avg_margin_pct",
    "has_discount",
    "discount_rate",
    "num_orders",
    "num_cities",
    "day_of_week",
    "month",
    "year",
    "day_of_year",
    "week_of_year",
    "is_weekend",
    "qty_lag1",
    "qty_lag7",
    "qty_lag14",
    "qty_lag28",
    "price_lag1",
    "price_lag7",
    "discount_lag1",
    "discount_rate_lag1",
    "rolling_mean_7",
    "rolling_mean_14",
    "rolling_mean_30",
    "rolling_std_7",
    "rolling_std_30",
    "rolling_max_30",
    "price_change_pct",
    "l0_category_id",
    "l1_category_id",
    "l2_category_id",
    "brand_name",
    "product_age_days",
    "abc_class",
    "xyz_class",
    "abc_xyz_class",
    "demand_cov",
]


SEGMENT_COLUMNS = ["abc_class", "xyz_class", "abc_xyz_class", "demand_cov"]


def ml_features(daily: DataFrame, products: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """The 42-column model feature table, one row per product-day of a
    product in the product dimension. Without ``segments`` it lacks the four
    class columns; every sold product has a class, so the rows are the same.

    ``products`` is the core product dimension (with ``first_sale_date``) and
    ``segments`` the ABC-XYZ table. Both are product-grained, so the joins
    meet product-sized tables that adaptive execution broadcasts when they
    are small and shuffles otherwise.
    """
    windowed = daily.select(
        "sale_date",
        "product_id",
        "total_quantity",
        expanding_mean_column(),
        "avg_selling_price",
        "total_discount",
        "avg_landing_cost",
        "avg_margin_pct",
        "has_discount",
        "discount_rate",
        "num_orders",
        "num_cities",
        *calendar_columns(),
        *lag_columns(),
        *rolling_columns(),
        price_change_column(),
    )
    dim = products.select(
        "product_id",
        "l0_category_id",
        "l1_category_id",
        "l2_category_id",
        "brand_name",
        "first_sale_date",
    )
    joined = windowed.join(dim, "product_id").withColumn("product_age_days", F.datediff("sale_date", "first_sale_date"))
    if segments is None:
        return joined.select(*[c for c in ML_FEATURE_COLUMNS if c not in SEGMENT_COLUMNS])
    classes = segments.withColumnRenamed("cov", "demand_cov").select("product_id", *SEGMENT_COLUMNS)
    return joined.join(classes, "product_id").select(*ML_FEATURE_COLUMNS)


def latest_features(features: DataFrame) -> DataFrame:
    """Each product's newest feature row (the input of next-day forecasts).

    A top-1-per-product window; Spark limits each group before the shuffle,
    so only one candidate row per product and task moves.
    """
    newest = Window.partitionBy("product_id").orderBy(F.col("sale_date").desc())
    return (
        features.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )

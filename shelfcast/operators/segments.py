"""Feature layer, part 1: ABC-XYZ segmentation and the geographic index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import abc_label, xyz_label
from shelfcast.operators.daily import revenue_term
from shelfcast.operators.ranking import cut_points, range_number


def exact_sample_std(n: str, s1: str, s2: str):
    """Sample standard deviation from a count and exact sums of the values
    and of their squares: (n * s2 - s1^2) is computed exactly, so the result
    does not depend on the order rows were added in. NULL below 2 rows."""
    num = F.col(n).cast("decimal(38,0)") * F.col(s2) - F.col(s1) * F.col(s1)
    den = F.col(n).cast("double") * (F.col(n).cast("double") - 1.0)
    return F.when(F.col(n) > 1, F.sqrt(F.greatest(num.cast("double"), F.lit(0.0)) / den))


def product_demand_stats(daily: DataFrame) -> DataFrame:
    """Revenue, mean and sample deviation of daily units, and their ratio,
    per product over its days with sales.

    Units are integers, so their sums are exact; mean and deviation are
    derived from those sums and are the same however rows are partitioned
    (a last-bit difference could otherwise move a product across a class
    boundary)."""
    q = F.col("total_quantity").cast("decimal(38,0)")
    stats = daily.groupBy("product_id").agg(
        F.sum(revenue_term()).cast("double").alias("total_revenue"),
        F.count("total_quantity").alias("_n"),
        F.sum(q).alias("_s1"),
        F.sum(q * q).alias("_s2"),
    )
    return stats.select(
        "product_id",
        "total_revenue",
        F.try_divide(F.col("_s1").cast("double"), F.col("_n").cast("double")).alias("mean_daily_qty"),
        exact_sample_std("_n", "_s1", "_s2").alias("std_daily_qty"),
    ).withColumn("cov", F.try_divide(F.col("std_daily_qty"), F.col("mean_daily_qty")))


def cumulative_share(
    stats: DataFrame,
    value: str = "total_revenue",
    key: str = "product_id",
    buckets: int | None = None,
) -> DataFrame:
    """Running share of ``value`` in descending order (ties by ``key``),
    this row included, over the grand total.

    A global running sum would pull every row into one task. Instead rows are
    dealt to ranges of the value, each range gets a running sum in its own
    task, and the small table of range totals (one row per range) supplies
    the offset of each range. Sums are exact decimals, so the result does not
    depend on where the ranges fall.
    """
    spark = stats.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = F.col(value).cast("double")
    ranged = stats.withColumn("_v", F.col(value).cast("decimal(38,12)")).withColumn(
        "_bucket", range_number(size, cut_points(stats, size, n))
    )
    in_bucket = Window.partitionBy("_bucket").orderBy(
        F.col("_v").desc_nulls_last(), F.col(key).asc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy("_bucket").agg(F.sum("_v").alias("_bucket_total"))
    ranged = ranged.withColumn("_run", F.sum("_v").over(in_bucket))
    # One row per range: a tiny table whose prefix sums give each range's offset.
    prefix = Window.partitionBy(F.lit(1)).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    grand = Window.partitionBy(F.lit(1))
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_total").over(prefix), F.lit(0)).alias("_offset"),
        F.sum("_bucket_total").over(grand).alias("_grand"),
    )
    out = ranged.join(F.broadcast(offsets), "_bucket")
    share = F.try_divide(
        (F.col("_offset") + F.coalesce(F.col("_run"), F.lit(0))).cast("double"),
        F.when(F.col("_grand") != 0, F.col("_grand").cast("double")),
    )
    return out.withColumn("cumulative_share", share).drop(
        "_v", "_bucket", "_run", "_offset", "_grand"
    )


def abc_class(stats: DataFrame) -> DataFrame:
    """A, B or C by cumulative revenue share at 80% and 95%; the product that
    crosses a threshold takes the lower class, a zero total makes all C."""
    ranked = cumulative_share(stats)
    return ranked.select(
        "product_id",
        "total_revenue",
        "cumulative_share",
        abc_label("cumulative_share").alias("abc_class"),
    )


def xyz_class(stats: DataFrame) -> DataFrame:
    """X, Y or Z by the coefficient of variation of daily units (NULL as 0)."""
    return stats.select(
        "product_id",
        F.coalesce(F.col("cov"), F.lit(0.0)).alias("cov"),
        xyz_label("cov").alias("xyz_class"),
    )


def abc_xyz(daily: DataFrame) -> DataFrame:
    """The product segment table, one row per product with sales (products
    missing from the catalogue included, since shares cover all sales)."""
    stats = product_demand_stats(daily)
    ranked = cumulative_share(stats)
    abc = abc_label("cumulative_share")
    xyz = xyz_label("cov")
    return ranked.select(
        "product_id",
        "total_revenue",
        "mean_daily_qty",
        "std_daily_qty",
        F.coalesce(F.col("cov"), F.lit(0.0)).alias("cov"),
        abc.alias("abc_class"),
        xyz.alias("xyz_class"),
        F.concat(abc, xyz).alias("abc_xyz_class"),
    )


def geo_demand_index(daily: DataFrame, daily_city: DataFrame) -> DataFrame:
    """Mean daily units of a product in a city over its all-city mean daily
    units. Both sides are reduced to product or product-city grain before
    they are joined."""
    national = daily.groupBy("product_id").agg(F.avg("total_quantity").alias("national_avg"))
    city = daily_city.groupBy("product_id", "city_name").agg(
        F.avg("total_quantity").alias("city_avg")
    )
    return city.join(national, "product_id").select(
        "product_id",
        "city_name",
        "city_avg",
        "national_avg",
        F.try_divide(
            F.col("city_avg"), F.when(F.col("national_avg") != 0, F.col("national_avg"))
        ).alias("geo_demand_index"),
    )


def segment_matrix(segments: DataFrame) -> DataFrame:
    """Products, revenue, revenue share and mean variability per class cell."""
    cells = segments.groupBy("abc_xyz_class").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum(F.col("total_revenue").cast("decimal(38,12)")).alias("_revenue"),
        F.avg("cov").alias("mean_cov"),
    )
    grand = Window.partitionBy(F.lit(1))
    total = F.sum("_revenue").over(grand)
    return cells.select(
        "abc_xyz_class",
        "n_products",
        F.col("_revenue").cast("double").alias("revenue"),
        F.try_divide(
            F.col("_revenue").cast("double"), F.when(total != 0, total.cast("double"))
        ).alias("revenue_share"),
        "mean_cov",
    )

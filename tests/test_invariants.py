"""Results do not depend on partitioning, and window features only look back."""

import os

from pyspark.sql import functions as F

from shelfcast.operators import features
from shelfcast.plans import jobs

from row_checks import assert_same_rows


def _with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return fn().toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_segments_do_not_depend_on_partition_count(spark, data_root):
    d = os.path.join(data_root, "odd")
    one = _with_partitions(spark, 1, lambda: jobs.abc_xyz(spark, d))
    many = _with_partitions(spark, 13, lambda: jobs.abc_xyz(spark, d))
    assert_same_rows(one, many, rel=0, abs_=0, key=["product_id"])


def test_daily_facts_do_not_depend_on_partition_count(spark, data_root):
    d = os.path.join(data_root, "odd")
    one = _with_partitions(spark, 1, lambda: jobs.sales_daily(spark, d))
    many = _with_partitions(spark, 11, lambda: jobs.sales_daily(spark, d))
    assert_same_rows(one, many, rel=0, abs_=0, key=["sale_date", "product_id"])


def test_changing_a_later_row_keeps_earlier_features(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    daily = jobs.sales_daily(spark, d)
    cut = daily.agg(F.percentile_approx(F.unix_date("sale_date"), 0.5)).first()[0]
    changed = daily.withColumn(
        "total_quantity",
        F.when(F.unix_date("sale_date") > cut, F.col("total_quantity") * 7 + 3).otherwise(F.col("total_quantity")),
    )

    def earlier(df):
        cols = [*features.lag_columns(), features.expanding_mean_column(), *features.rolling_columns()]
        return df.select("sale_date", "product_id", *cols).where(F.unix_date("sale_date") <= cut).toPandas()

    assert_same_rows(earlier(daily), earlier(changed), rel=0, abs_=0, key=["sale_date", "product_id"])

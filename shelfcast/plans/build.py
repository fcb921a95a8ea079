"""The table graph of one refresh, built lazily from a raw-data folder.

``Tables(spark, data_dir)`` exposes every derived table as a property; a
property is built on first use. Plans start at the raw Parquet scans. The
classed feature table needs the daily facts in several branches, so they are
written once to the session's shared folder and the order lines are scanned
once. Training jobs read the feature table many times; for them it is written
too, which also cuts its lineage. The layer jobs in ``shelfcast.plans.layers``
write every table instead.
"""

from __future__ import annotations

import posixpath
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, daily, features, segments
from shelfcast.sources import tables
from shelfcast.sources.layers import run_root


def materialise(spark: SparkSession, df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared run folder (a fresh
    folder per call) and return the stored table."""
    path = posixpath.join(run_root(spark, data_dir), "materialised", uuid.uuid4().hex, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Tables:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    # raw inputs
    @cached_property
    def raw_products(self) -> DataFrame:
        return tables.read_products(self.spark, self.data_dir)

    @cached_property
    def raw_sales(self) -> DataFrame:
        return tables.read_order_lines(self.spark, self.data_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.read_requests(self.spark, self.data_dir)

    # staging
    @cached_property
    def products_cleaned(self) -> DataFrame:
        return cleaning.clean_products(self.raw_products)

    @cached_property
    def sales_cleaned(self) -> DataFrame:
        return cleaning.clean_sales(self.raw_sales)

    # core
    @cached_property
    def sales_daily(self) -> DataFrame:
        return daily.sales_daily(self.sales_cleaned)

    @cached_property
    def sales_daily_city(self) -> DataFrame:
        return daily.sales_daily_city(self.sales_cleaned)

    @cached_property
    def price_history(self) -> DataFrame:
        return daily.price_history_from_daily(self.sales_daily)

    @cached_property
    def products(self) -> DataFrame:
        return daily.product_dimension(self.products_cleaned, self.sales_daily)

    # features
    @cached_property
    def demand_stats(self) -> DataFrame:
        return segments.product_demand_stats(self.sales_daily)

    @cached_property
    def abc_xyz(self) -> DataFrame:
        return segments.abc_xyz(self.sales_daily)

    @cached_property
    def geo_demand_index(self) -> DataFrame:
        return segments.geo_demand_index(self.sales_daily, self.sales_daily_city)

    @cached_property
    def stored_daily(self) -> DataFrame:
        """The daily facts, written once for tables that use them repeatedly."""
        return materialise(self.spark, self.sales_daily, self.data_dir, "sales_daily")

    @cached_property
    def ml_features(self) -> DataFrame:
        products = daily.product_dimension(self.products_cleaned, self.stored_daily)
        by_product = self.stored_daily.repartition(daily.tasks_for(self.stored_daily), "product_id")
        return features.ml_features(by_product, products, segments.abc_xyz(self.stored_daily))

    @cached_property
    def plain_features(self) -> DataFrame:
        """The feature table without class columns, which need no ranking of
        all products."""
        return features.ml_features(self.sales_daily, self.products)

    @cached_property
    def stored_features(self) -> DataFrame:
        """The feature table, written once for jobs that read it many times."""
        return materialise(self.spark, self.ml_features, self.data_dir, "ml_features")

    @cached_property
    def latest_features(self) -> DataFrame:
        return features.latest_features(self.ml_features)

    @cached_property
    def newest_rows(self) -> DataFrame:
        """The same rows from the stored feature table, for jobs that also train."""
        return features.latest_features(self.stored_features)

"""Query jobs: each reads the raw tables from ``data_dir`` and returns one
result DataFrame. The signature is ``job(spark, data_dir) -> DataFrame``.

These are the library's queries; a scheduler or notebook
calls them by name, and ``.write`` or an action runs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import baskets, cleaning, daily, features, forecasting, profiling, segments
from shelfcast.plans.build import Tables, materialise
from shelfcast.sources.tables import read_raw


# staging and data quality

def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised product master (trimmed, lower-cased, ids as int)."""
    return Tables(spark, data_dir).products_cleaned


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated and standardised order lines with margins."""
    return Tables(spark, data_dir).sales_cleaned


def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin and margin share per kept order line."""
    return cleaning.line_margins(Tables(spark, data_dir).raw_sales)


def rejected_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order lines that staging drops, each with the first failing
    rule, to the table of that name and return what was written."""
    rejected = cleaning.rejected_sales_lines(Tables(spark, data_dir).raw_sales)
    return materialise(spark, rejected, data_dir, "rejected_sales_lines")


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose product id is missing from the product master."""
    t = Tables(spark, data_dir)
    return cleaning.orphan_sales(t.raw_sales, t.raw_products)


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines breaking each value rule."""
    return cleaning.consistency_checks(Tables(spark, data_dir).raw_sales)


def impute_landing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-mean cost for lines dropped only for a missing cost."""
    return cleaning.impute_landing_cost(Tables(spark, data_dir).raw_sales)


def landing_cost_from_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing line costs as the product's share of cost in price."""
    return cleaning.landing_cost_from_price(Tables(spark, data_dir).raw_sales)


def impute_brand_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-frequent brand and per-brand manufacturer in place of 'unknown'."""
    return cleaning.impute_brand_manufacturer(Tables(spark, data_dir).products_cleaned)


# core
def stockout_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without sales between a product's first and last sale, told apart
    by the stock counted at the end of the day."""
    counts = read_raw(spark, data_dir, "stock_counts")
    return daily.stockout_gaps(Tables(spark, data_dir).sales_daily, counts)


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue lost in every stock-out, to find the costliest ones."""
    counts = read_raw(spark, data_dir, "stock_counts")
    return daily.lost_sales(Tables(spark, data_dir).sales_daily, counts)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that are bought in the same order more often than by chance."""
    products = baskets.order_products(Tables(spark, data_dir).sales_cleaned)
    return baskets.bought_together(materialise(spark, products, data_dir, "order_products"))


def sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per product."""
    return Tables(spark, data_dir).sales_daily


def sales_daily_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per product and delivery city."""
    return Tables(spark, data_dir).sales_daily_city


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price record per product."""
    return Tables(spark, data_dir).price_history


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned product with its sales statistics."""
    return Tables(spark, data_dir).products


# segments

def product_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and daily-unit statistics per product."""
    return Tables(spark, data_dir).demand_stats


def abc_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC revenue class with its cumulative share."""
    return segments.abc_class(Tables(spark, data_dir).demand_stats)


def xyz_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """XYZ variability class."""
    return segments.xyz_class(Tables(spark, data_dir).demand_stats)


def abc_xyz(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product segment table."""
    return Tables(spark, data_dir).abc_xyz


def geo_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """City demand relative to all-city demand per product."""
    return Tables(spark, data_dir).geo_demand_index


def segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, revenue and variability per ABC-XYZ cell."""
    return segments.segment_matrix(Tables(spark, data_dir).abc_xyz)


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes and variability of every product with features, as the
    segment lookup reports them."""
    return Tables(spark, data_dir).latest_features.select(
        "product_id", "abc_class", "xyz_class", "abc_xyz_class", "demand_cov"
    )


# features

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each product-day."""
    return features.calendar_features(Tables(spark, data_dir).sales_daily)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-counted demand, price and discount lags per product-day."""
    return features.lag_features(Tables(spark, data_dir).sales_daily)


def expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units of all earlier sales rows per product-day."""
    return features.expanding_mean(Tables(spark, data_dir).sales_daily)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling means, deviations and maximum over preceding sales rows."""
    return features.rolling_features(Tables(spark, data_dir).sales_daily)


def price_change_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative mean-price change from the previous sales row."""
    return features.price_change_pct(Tables(spark, data_dir).sales_daily)


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42-column model feature table."""
    return Tables(spark, data_dir).ml_features


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's newest feature row."""
    return Tables(spark, data_dir).latest_features


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units per day across all products with features."""
    return profiling.daily_demand(Tables(spark, data_dir).plain_features)


# profiling and exploration

ORDER_LINE_NUMERIC = [
    "id",
    "unnamed_0_1",
    "unnamed_0",
    "order_id",
    "cart_id",
    "dim_customer_key",
    "procured_quantity",
    "unit_selling_price",
    "total_discount_amount",
    "product_id",
    "total_weighted_landing_price",
]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types and non-missing counts of the raw order-line columns."""
    return profiling.table_overview(Tables(spark, data_dir).raw_sales)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw order-line column."""
    return profiling.null_counts(Tables(spark, data_dir).raw_sales)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range, mean and deviation of the numeric order-line columns."""
    return profiling.numeric_profile(Tables(spark, data_dir).raw_sales, ORDER_LINE_NUMERIC)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every raw product-master column."""
    return profiling.describe_columns(Tables(spark, data_dir).raw_products)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histograms of daily demand and demand variability."""
    return profiling.histogram(
        Tables(spark, data_dir).ml_features, ["total_quantity", "demand_cov"], bins=100
    )


def mean_demand_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily units by weekday, month, discount flag and classes."""
    return profiling.mean_demand_by(Tables(spark, data_dir).ml_features)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekly pattern and residual of total daily demand."""
    totals = profiling.daily_demand(Tables(spark, data_dir).plain_features)
    return profiling.seasonal_decomposition(totals, period=7)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of demand with lags, rolling means and price."""
    return profiling.correlation_matrix(Tables(spark, data_dir).ml_features)


def price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of distinct daily prices per product."""
    return profiling.price_variation(Tables(spark, data_dir).plain_features)


def price_varying_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of products with more than three distinct prices."""
    return profiling.price_varying_rows(Tables(spark, data_dir).plain_features)


def price_demand_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of price-varying rows for a scatter view."""
    rows = profiling.price_varying_rows(Tables(spark, data_dir).plain_features)
    return profiling.uniform_sample(
        rows.select("sale_date", "product_id", "avg_selling_price", "total_quantity"),
        n,
        seed,
        ["sale_date", "product_id"],
    )


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders and customers per product-day."""
    return profiling.approx_daily_reach(Tables(spark, data_dir).sales_cleaned)


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of daily demand and mean price."""
    return profiling.approx_quantiles(
        Tables(spark, data_dir).sales_daily,
        ["total_quantity", "avg_selling_price"],
        [0.1, 0.25, 0.5, 0.75, 0.9],
    )


# forecasting inputs and baselines

def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 model inputs (NULL as 0) and the log label per feature row."""
    return forecasting.training_matrix(Tables(spark, data_dir).plain_features)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test mark per feature row; test is the last 30 days."""
    return forecasting.time_split(Tables(spark, data_dir).plain_features, holdout_days=30)


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three expanding-window folds over the training dates."""
    split = forecasting.with_split(Tables(spark, data_dir).plain_features, holdout_days=30)
    return forecasting.time_series_folds(split, n_splits=3)


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of repeating demand from seven sales rows back."""
    split = forecasting.with_split(Tables(spark, data_dir).plain_features, holdout_days=30)
    return forecasting.naive_baseline(split)

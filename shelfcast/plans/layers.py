"""Layer builds: staging, core and feature tables written as a full refresh.

Each build reads its inputs (the raw folder for staging, the previous
layer's tables otherwise), writes its tables below a layer root folder,
replacing earlier versions, and returns one row per written table with its
row count. ``full_refresh`` runs any subset of the layers in order and stops
at the first failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, daily, features, segments
from shelfcast.sources import layers as io
from shelfcast.sources import tables

LAYER_ORDER = ["staging", "core", "features"]

LAYER_TABLES = {
    "staging": ["products_cleaned", "sales_cleaned"],
    "core": ["sales_daily", "sales_daily_city", "price_history", "products"],
    "features": ["abc_xyz", "geo_demand_index", "ml_features"],
}

# Row order inside written files, so readers can skip row groups by key.
SORT_KEYS = {
    "sales_cleaned": ["product_id", "sale_date"],
    "sales_daily": ["product_id", "sale_date"],
    "sales_daily_city": ["product_id", "sale_date"],
    "price_history": ["product_id", "sale_date"],
    "ml_features": ["product_id", "sale_date"],
}


class LayerBuildError(RuntimeError):
    def __init__(self, layer: str, cause: Exception):
        super().__init__(f"layer '{layer}' failed: {cause}")
        self.layer = layer
        self.cause = cause


def default_layer_root(spark: SparkSession, data_dir: str) -> str:
    return f"{io.run_root(spark, data_dir)}/layers"


def _write_all(spark: SparkSession, root: str, outputs: dict[str, DataFrame]) -> DataFrame:
    counts = []
    for name, df in outputs.items():
        io.write_table(df, root, name, SORT_KEYS.get(name))
        counts.append((name, io.read_table(spark, root, name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def staging_layer_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read the raw product master and order lines with declared schemas,
    clean them and write products_cleaned and sales_cleaned."""
    root = root or default_layer_root(spark, data_dir)
    products = tables.read_products(spark, data_dir)
    lines = tables.read_order_lines(spark, data_dir)
    return _write_all(
        spark,
        root,
        {
            "products_cleaned": cleaning.clean_products(products),
            "sales_cleaned": cleaning.clean_sales(lines),
        },
    )


def core_layer_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """From the staging tables write sales_daily, sales_daily_city,
    price_history and the product dimension."""
    root = root or default_layer_root(spark, data_dir)
    sales = io.read_table(spark, root, "sales_cleaned")
    products = io.read_table(spark, root, "products_cleaned")
    io.write_table(daily.sales_daily(sales), root, "sales_daily", SORT_KEYS["sales_daily"])
    stored_daily = io.read_table(spark, root, "sales_daily")
    rows = [("sales_daily", stored_daily.count())]
    rest = _write_all(
        spark,
        root,
        {
            "sales_daily_city": daily.sales_daily_city(sales),
            "price_history": daily.price_history_from_daily(stored_daily),
            "products": daily.product_dimension(products, stored_daily),
        },
    )
    return spark.createDataFrame(rows, "table_name string, row_count bigint").unionByName(rest)


def feature_layer_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """From the core tables write abc_xyz, geo_demand_index and ml_features."""
    root = root or default_layer_root(spark, data_dir)
    sd = io.read_table(spark, root, "sales_daily")
    sdc = io.read_table(spark, root, "sales_daily_city")
    products = io.read_table(spark, root, "products")
    io.write_table(segments.abc_xyz(sd), root, "abc_xyz")
    seg = io.read_table(spark, root, "abc_xyz")
    rows = [("abc_xyz", seg.count())]
    rest = _write_all(
        spark,
        root,
        {
            "geo_demand_index": segments.geo_demand_index(sd, sdc),
            "ml_features": features.ml_features(sd, products, seg),
        },
    )
    return spark.createDataFrame(rows, "table_name string, row_count bigint").unionByName(rest)


BUILDERS = {
    "staging": staging_layer_build,
    "core": core_layer_build,
    "features": feature_layer_build,
}


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    layers: list[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Rebuild the chosen layers (default all) in the order staging, core,
    features. A failing step stops the run with ``LayerBuildError``; tables
    written before it stay. A later layer run alone reads the tables of the
    earlier layers' last run."""
    chosen = set(layers or LAYER_ORDER)
    unknown = chosen - set(LAYER_ORDER)
    if unknown:
        raise ValueError(f"unknown layers: {sorted(unknown)}")
    root = root or default_layer_root(spark, data_dir)
    out = None
    for layer in LAYER_ORDER:
        if layer not in chosen:
            continue
        try:
            written = BUILDERS[layer](spark, data_dir, root)
        except Exception as exc:
            raise LayerBuildError(layer, exc) from exc
        written = written.select(F.lit(layer).alias("layer"), "table_name", "row_count")
        out = written if out is None else out.unionByName(written)
    return out


def _ensure(spark: SparkSession, data_dir: str, root: str, layer: str) -> None:
    """Build ``layer`` if any of its tables is missing below ``root``."""
    missing = [t for t in LAYER_TABLES[layer] if not io.has_table(spark, root, t)]
    if missing:
        idx = LAYER_ORDER.index(layer)
        if idx > 0:
            _ensure(spark, data_dir, root, LAYER_ORDER[idx - 1])
        BUILDERS[layer](spark, data_dir, root)


def core_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core build over the staging tables, building staging first if this
    data folder has none yet."""
    root = default_layer_root(spark, data_dir)
    _ensure(spark, data_dir, root, "staging")
    return core_layer_build(spark, data_dir, root)


def feature_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature build over the core tables, building earlier layers first if
    this data folder has none yet."""
    root = default_layer_root(spark, data_dir)
    _ensure(spark, data_dir, root, "core")
    return feature_layer_build(spark, data_dir, root)

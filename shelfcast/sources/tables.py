"""Readers for the raw inputs and helpers for the shared work folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, columns selected by name."""
    schema = schemas.RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "product_catalog")


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "order_lines")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "api_requests")


def _read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files with a header row and a declared schema.

    Empty quoted fields stay empty strings and unquoted empty fields are NULL,
    and values keep their blanks, quotes, commas, line breaks and non-ASCII
    letters. As values may hold line breaks, a file is read by one task; export
    a large table as many files.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_product_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the product master from a CSV export. Its first column, a leftover
    spreadsheet index (``Unnamed: 0``), is dropped."""
    return _read_csv(spark, path, schemas.PRODUCT_CSV).drop("Unnamed: 0")


def read_order_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the order-line export from a folder of CSV files, without its two
    leftover index columns."""
    return _read_csv(spark, path, schemas.ORDER_LINES).drop("unnamed_0_1", "unnamed_0")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema_name: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a raw table from a relational database over JDBC.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries, so a large export does not
    funnel through one connection. The declared schema of ``schema_name``
    selects and casts the columns.
    """
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    schema = schemas.RAW_SCHEMAS[schema_name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Written layer tables, models and stream checkpoints go below it, so every
    executor and a restarted job see the same files. The setting is read from
    the session and must be set by whoever runs the job.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write tables"
        )
    return path.rstrip("/")

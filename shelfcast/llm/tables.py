"""Corpus tables and the shared folder for intermediate results."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import shared_work_dir, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


BATCH_ROWS = "1000"


def in_small_batches(documents: DataFrame) -> DataFrame:
    """Hand texts to Python a thousand at a time. Whole documents are long, and
    Spark's usual batches would fill much of a small executor."""
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return documents


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Only the key and the text, whatever else the table carries."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the session's shared folder and read it
    back, so later steps neither repeat its work nor depend on the executors
    that did it."""
    spark = df.sparkSession
    path = posixpath.join(shared_work_dir(spark), "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""From raw documents to packed training sequences, stage by stage.

Every stage is written as Parquet and read again by the next one, so a stage
that fails can be repeated alone. All but the last return documents.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import language_id, mixing, ngram_join, packing, secrets
from shelfcast.llm.tables import read_documents
from shelfcast.sources.tables import shared_work_dir

LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the model knows; texts without letters and
    texts that fit no language better than by chance go. Without any labelled
    text there is no model to reject a document, and all stay."""
    model = language_id.train(docs)
    if model is None:
        return docs
    found = docs.withColumn("_found", language_id.predicted(model, F.col("text")))
    known = found.where((F.col("_found.lang") != language_id.UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE))
    return known.select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return ngram_join.one_of_each_class(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.without_secrets(docs, ledger=secrets.ledger_folder(spark, sf_dir))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = posixpath.join(shared_work_dir(spark), "corpus", uuid.uuid4().hex)
    docs = read_documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Exact nearest neighbours among binary codes by their Hamming distance.

A vector's code is the sign of each dimension, cut into equal segments about as
long as the logarithm of the number of vectors and indexed by segment. Round r looks
up every segment of a query with all values that differ in exactly r bits. After
it, every code that differs in fewer than segments * (r + 1) bits has been met,
so a query leaves as soon as its k nearest codes lie below that bound.

A code is compared only in the round and segment of its smallest difference,
that is once per query. Between rounds a query keeps its nearest ids alone; the
furthest of them tells how many segments its next round has to look up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored
from shelfcast.sources.tables import table_path

NEIGHBOURS = 10
SHORTEST_SEGMENT, LONGEST_SEGMENT = 8, 30


def segment_bits(vectors: int) -> int:
    """With as many bits, a segment value is held by about one vector."""
    return min(max(SHORTEST_SEGMENT, vectors.bit_length() - 1), LONGEST_SEGMENT)


def sign_code(vector: Column, bits: int) -> Column:
    """The signs of a vector's numbers in segments of about that many bits,
    whose lengths differ by one at most; NULL and NaN count as not positive."""

    @F.arrow_udf("array<int>")
    def code(vectors: pa.Array) -> pa.Array:
        codes = []
        for vector in vectors:
            if not vector.is_valid:
                codes.append(None)
                continue
            signs = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) > 0
            segments = max(1, round(len(signs) / bits), -(-len(signs) // LONGEST_SEGMENT))
            cuts = np.arange(segments + 1) * len(signs) // segments
            codes.append([int(signs[a:b] @ (1 << np.arange(b - a))) for a, b in zip(cuts, cuts[1:])])
        return pa.array(codes, pa.list_(pa.int32()))

    return code(vector)


def probes(queries: DataFrame, radius: int) -> DataFrame:
    """``asked``, ``size``, ``segment`` and ``value``: the first ``needed``
    segments of the queries with every choice of ``radius`` bits flipped. ``size``
    is the number of bits of the whole code."""
    cut = lambda k: F.floor(k * F.col("size") / F.size("asked")).cast("int")
    found = queries.select("asked", "size", "needed", F.posexplode("asked").alias("segment", "value")).where("segment < needed")
    found = found.withColumn("top", cut(F.col("segment") + 1) - cut(F.col("segment")) - 1).withColumn("last", F.lit(-1))
    for _ in range(radius):
        later = F.when(F.col("last") < F.col("top"), F.sequence(F.col("last") + 1, "top"))
        found = found.select("asked", "size", "segment", "value", "top", F.explode(later).alias("last")).withColumn(
            "value", F.col("value").bitwiseXOR(F.call_function("shiftleft", F.lit(1), F.col("last")))
        )
    return found.drop("last", "top")


def _nearest_ids(found: DataFrame, count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("asked", "size").orderBy("distance", "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= count).drop("place")


def nearest(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``vec_id`` and ``neighbours`` of the rows of ``vectors`` (``vec_id``,
    ``embedding``) that ``queries`` selects: the ``k`` other vectors with the
    smallest Hamming distance, ties by ``vec_id``, as structs of ``distance``
    and ``vec_id``.

    Rows without an id or a vector neither ask nor answer, and vectors are
    compared only with those of the same length. With fewer other rows there are
    fewer neighbours; of rows that repeat a ``vec_id`` one counts. An empty table
    has an empty result.
    """
    vectors = vectors.where("vec_id is not null and embedding is not null")
    bits = segment_bits(vectors.count())
    coded = stored(
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.coalesce(queries, F.lit(False)).alias("asks"),
            F.size("embedding").alias("size"),
            sign_code(F.col("embedding"), bits).alias("code"),
        ).dropDuplicates(["vec_id"])
    )
    # Of equal codes only the first k + 1 ids can ever be among the nearest.
    place = F.row_number().over(Window.partitionBy("size", "code").orderBy("vec_id"))
    first = coded.select("size", "code", "vec_id", place.alias("place")).where(F.col("place") <= k + 1)
    codes = stored(first.groupBy("size", "code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    index = codes.select("size", "code", "ids", F.posexplode("code").alias("segment", "value"))
    # How many ids a query can find at most: one row per vector length.
    totals = codes.groupBy("size").agg(F.least(F.sum(F.size("ids")), F.lit(k + 1)).alias("most"))

    active = stored(coded.where("asks").select(F.col("code").alias("asked"), "size").distinct().join(totals, "size").withColumn("needed", F.size("asked")))
    best, done = None, []
    for radius in range(LONGEST_SEGMENT + 1):
        differing = F.zip_with("asked", "code", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
        # Spark underestimates the exploded probes and would send them to all tasks.
        met = probes(active, radius).hint("merge").join(index, ["size", "segment", "value"]).withColumn("differing", differing)
        nearest_here = (F.array_min("differing") == radius) & (F.array_position("differing", radius) == F.col("segment") + 1)
        distance = F.aggregate("differing", F.lit(0), lambda total, n: total + n)
        new = met.where(nearest_here).select("asked", "size", distance.alias("distance"), F.explode("ids").alias("vec_id"))
        if best is not None:
            new = new.union(best.join(active, ["asked", "size"], "left_semi").select(new.columns))
        best = stored(_nearest_ids(new, k + 1))
        state = best.groupBy("asked", "size").agg(F.count("*").alias("found"), F.max("distance").alias("furthest"))
        # A code that no lookup has met differs in more bits than this.
        proven = F.size("asked") * radius + F.col("needed") - 1
        full = F.coalesce(F.col("found") == F.col("most"), F.lit(False))
        checked = stored(
            active.join(state, ["asked", "size"], "left")
            .withColumn("over", full & ((F.col("furthest") <= proven) | (F.col("most") <= k)))
            .withColumn("needed", F.when(full, F.least(F.size("asked"), F.col("furthest") + 1 - F.size("asked") * (radius + 1))).otherwise(F.size("asked")))
        )
        done.append(best.join(checked.where("over"), ["asked", "size"], "left_semi"))
        active = checked.where("not over").select("asked", "size", "most", "needed")
        if active.isEmpty():
            break

    whole = done[0]
    for part in done[1:]:
        whole = whole.union(part)
    lists = whole.groupBy("asked", "size").agg(F.sort_array(F.collect_list(F.struct("distance", "vec_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("vec_id")), 1, k)
    asking = coded.where("asks").withColumnRenamed("code", "asked")
    return asking.join(lists, ["asked", "size"]).select("vec_id", others.alias("neighbours"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % 100 == 0)

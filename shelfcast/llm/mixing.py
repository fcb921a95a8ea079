"""Mixing text sources to target shares of the training words.

The words of each source, document after document, are cut into blocks of
fixed length. Every output shard draws how many of its slots go to which
source (a multinomial draw over the target shares); the slots of a source are
numbered over all shards, mapped through a pseudorandom permutation of the
source's blocks and joined with them by block number. When a source runs out
of blocks it starts over under another permutation. Everything random is a
hash of fixed numbers, so a rerun makes the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import read_documents, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 512
SHARD_SLOTS = 4096
GROUP_DOCUMENTS = 1 << 12
WORD = r"[^\x20\x09-\x0D]+"

_CELLS = 1024
_STEPS = (2147483629, 2147483587, 2147483579, 2147483563)


def uniform(*values) -> Column:
    """A number from 0 up to 1 that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*[F.lit(v) if isinstance(v, str) else v for v in values]), 11) / float(1 << 53)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """``place``, ``source``, ``source_size`` and ``target`` words of each source.

    Sources in code point order, NULL last, have the weights in turn and split
    ``share`` times all words by them; none gets more than ``most`` times its
    own words, and what exceeds that is split among the others again. The
    result has one row per source, so its windows stay small.
    """
    everything = Window.partitionBy(F.lit(1))
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[F.col("place") % len(weights)])
        .withColumn("most", most * F.col("source_size"))
    )
    # The sources that reach their limit are those with the lowest limits per weight.
    before = everything.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    wanted = share * F.sum("source_size").over(everything)
    left = wanted - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = left / weight_left
    levels = sources.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    return levels.select(
        "place",
        "source",
        "source_size",
        F.least(F.col("weight") * F.max("level").over(everything), F.col("most")).alias("target"),
    )


def placed_documents(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The documents with their source's columns and ``first``, the number of
    words before them in the source.

    Documents are numbered in groups of bounded size, by a hash of their id,
    so a source that holds most of them is no single group."""
    groups = sized.count() // GROUP_DOCUMENTS + 1
    targets = targets.withColumnRenamed("source", "_source")
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["_source"])).drop("_source")
    placed = placed.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    earlier = Window.partitionBy("place").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("place", "group")
        .agg(F.sum("size").alias("words"))
        .select("place", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    )
    order = Window.partitionBy("place", "group").orderBy("doc_id", "size")
    within = order.rowsBetween(Window.unboundedPreceding, -1)
    # The number tells repeated rows without words apart, which start at the same word.
    placed = placed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).withColumn("number", F.row_number().over(order))
    return placed.join(starts, ["place", "group"]).withColumn("first", F.col("start") + F.col("within")).drop("group", "start", "within")


def shard_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(shard, place, block, words)``: the blocks of each output shard and how
    many of a block's words it takes."""
    spark = targets.sparkSession
    size = F.greatest(F.col("source_size"), F.lit(1))
    wanted = F.round("target").cast("long")
    blocks = F.ceil(size / block_words)
    sources = targets.where(wanted > 0).select(
        "place",
        size.alias("size"),
        wanted.alias("wanted"),
        blocks.alias("blocks"),
        (F.floor(wanted / size) * blocks + F.ceil((wanted % size) / block_words)).alias("slots"),
    )
    running = Window.partitionBy(F.lit(1)).orderBy("place")
    everything = Window.partitionBy(F.lit(1))
    high = F.sum("wanted").over(running) / F.sum("wanted").over(everything)
    sources = stored(sources.withColumn("high", high).withColumn("low", F.coalesce(F.lag("high").over(running), F.lit(0.0))))
    total = sources.agg(F.sum("slots")).first()[0] or 0
    shards = total // SHARD_SLOTS + 1

    # A slot finds its source among those whose share touches the same cell.
    cells = sources.select("place", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))).alias("cell"))
    draws = spark.range(total).select(F.floor(F.col("id") / SHARD_SLOTS).alias("shard"), uniform("slot", F.col("id")).alias("draw"))
    drawn = (
        draws.withColumn("cell", F.floor(F.col("draw") * _CELLS))
        .join(cells, "cell")
        .where("draw >= low and draw < high")
        .select("shard", "place")
        .union(sources.select(F.pmod(F.xxhash64("place"), F.lit(shards)), "place"))
        .groupBy("shard", "place")
        .count()
    )
    # The draws decide how a source's slots spread over the shards; their
    # number is what its target needs.
    upto = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    counts = drawn.withColumn("upto", F.sum("count").over(upto)).withColumn("all", F.sum("count").over(Window.partitionBy("place")))
    counts = counts.join(sources, "place")
    edge = lambda n: F.floor(n * F.col("slots") / F.col("all"))
    first, after = edge(F.col("upto") - F.col("count")), edge(F.col("upto"))
    slots = counts.where(after > first).withColumn("slot", F.explode(F.sequence(first, after - 1)))

    lap, turn = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    full = F.floor(F.col("size") / block_words)
    step = F.array(*[F.lit(s) for s in _STEPS])[F.pmod(F.hash("place", lap), F.lit(len(_STEPS))).cast("int")]
    wide = lambda c: c.cast("decimal(19,0)")
    permuted = ((wide(turn) * wide(step % full) + F.pmod(F.xxhash64("place", lap), full)) % wide(full)).cast("long")
    block = F.when(turn < full, permuted).otherwise(full)
    length = F.least(F.lit(block_words), F.col("size") - block * block_words)
    left = F.col("wanted") - lap * F.col("size") - turn * block_words
    return slots.select("shard", "place", block.alias("block"), F.least(length, left).alias("words"))


def mix(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``taken``: how many words of each document the mix takes, repeats counted.

    A NULL text has no words; NULL is a source of its own; repeated rows count
    as often as they occur; other columns are ignored. No document is taken
    more than twice.
    """
    sized = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")))
    targets = stored(source_targets(sized))
    placed = placed_documents(sized, targets)
    last = F.floor((F.col("first") + F.col("size") - 1) / block_words)
    touched = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("first") / block_words), last))
    pieces = placed.withColumn("block", F.explode_outer(touched))
    slots = shard_slots(targets, block_words).select("place", "block", "words")
    start = F.col("block") * block_words
    end = start + F.coalesce("words", F.lit(0))
    low, high = F.greatest("first", start), F.least(F.col("first") + F.col("size"), end)
    keys = ["doc_id", "source", "size", "source_size", "target", "first", "number"]
    taken = F.sum(F.greatest(F.coalesce(high - low, F.lit(0)), F.lit(0))).alias("taken")
    return pieces.join(slots, ["place", "block"], "left").groupBy("place", *keys).agg(taken).drop("place", "first", "number")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents as the mix takes them: whole, with all their columns, and
    none, one or two times.

    A document of which the mix takes a part is kept or left by a draw with
    that chance, so each source still comes near its target. Documents
    without words are left out.
    """
    taken = mix(documents).where("taken > 0")
    copies = F.floor(F.col("taken") / F.col("size") + uniform("copies", F.col("doc_id"))).cast("int")
    copies = taken.groupBy("doc_id").agg(F.max(copies).alias("_copies")).where("_copies > 0")
    repeats = documents.join(copies, "doc_id").withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeats.select(*documents.columns)


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix(read_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")

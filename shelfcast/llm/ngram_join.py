"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

MinHash signatures propose the pairs: every distinct text has several, and texts
that agree in the start of one of them may be similar. All signatures are
compared up to one length, the longest at which a pair right at the threshold
is found with the wanted recall. Texts connected by such matches are then
compared exactly. Equal texts are compared once.

Texts are compared within their connected group in tiles of bounded size, so
a large group is spread over many tasks; what leaves a task is one row per
text, not one per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.tables import in_small_batches, keyed_texts, read_documents, stored
from shelfcast.llm.text_arrays import Texts, flat_texts, mix, shingle_sets

WORDS = 5
SIMILARITY = 0.8
TREES = 40
LONGEST_PREFIX = 16
RECALL = 0.999
TILE_TEXTS = 1024
TILE_CHARS = 8 << 20
BLOCK_CHARS = 1 << 20


def prefix_length(similarity: float, trees: int, recall: float, longest: int = LONGEST_PREFIX) -> int:
    """The longest signature prefix under which a pair of the given similarity
    shares one in at least one tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def plain_words(texts: pa.Array) -> pa.Array:
    """Lower-case texts without ASCII punctuation: what counts as the same word."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), r"[!-/:-@\[-`{-~]+", "")


def forest_keys(texts: Texts, words: int, trees: int, length: int) -> list[list[int] | None]:
    """For each text, a hash of its signature prefix in each tree; None for
    texts without words."""
    shingles, bounds = shingle_sets(texts, words)
    full = np.flatnonzero(np.diff(bounds))
    keys: list[list[int] | None] = [None] * len(texts)
    if not len(full):
        return keys
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 31, trees * length, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, trees * length, dtype=np.uint32)
    found = np.empty((len(full), trees), np.uint64)
    for tree in range(trees):
        key = np.full(len(full), tree, np.uint64)
        for k in range(tree * length, (tree + 1) * length):
            least = np.minimum.reduceat(values * factors[k] + shifts[k], bounds[full])
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least)
        found[:, tree] = key
    for place, row in zip(full.tolist(), found.view(np.int64).tolist()):
        keys[place] = row
    return keys


def text_key(text: Column) -> Column:
    """What equal texts share; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def shared_counts(sets: list[np.ndarray], rows: list[int], columns: list[int]) -> np.ndarray:
    """How many values the sets in ``rows`` share with those in ``columns``."""
    members = sorted({*rows, *columns})
    place = {m: i for i, m in enumerate(members)}
    values, codes, uses = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(members)), [len(sets[m]) for m in members])
    kept = uses[codes] > 1
    code = (np.cumsum(uses > 1) - 1)[codes[kept]]
    owner = owner[kept]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    left, right = [place[m] for m in rows], [place[m] for m in columns]
    total = np.zeros((len(rows), len(columns)), np.float32)
    width = max(1, (8 << 20) // len(members))
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, (first, first + width))
        block = np.zeros((len(members), min(width, int(code[-1]) + 1 - first)), np.float32)
        block[owner[a:b], code[a:b] - first] = 1
        total += block[left] @ block[right].T
    return total


def linked_texts(candidates: DataFrame, words: int, similarity: float) -> DataFrame:
    """Compare the texts of each ``block`` exactly.

    ``candidates`` has ``rep``, ``copies``, ``text``, ``component`` and
    ``side``: 0 compares a tile with itself, 1 and 2 with each other. Returns
    for each text how many documents with other texts are similar to it
    (``links``) and the smallest text it is connected to here (``root``).
    """

    def compare(table: pa.Table) -> pa.Table:
        sets: list[np.ndarray] = []
        for texts in flat_texts(plain_words(table.column("text").combine_chunks())):
            values, bounds = shingle_sets(texts, words)
            sets += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        rep, copies, component, side = (np.asarray(table.column(c)) for c in ("rep", "copies", "component", "side"))
        sizes = np.array([len(s) for s in sets])
        links, root = np.zeros(len(rep), np.int64), rep.copy()
        order = np.lexsort((rep, component))
        cuts = np.flatnonzero(np.diff(component[order])) + 1
        for members in np.split(order, cuts):
            split = side[members] > 0
            rows = members[side[members] == 1] if split.any() else members
            columns = members[side[members] == 2] if split.any() else members
            if not len(rows) or not len(columns):
                continue
            shared = shared_counts(sets, rows.tolist(), columns.tolist())
            joint = sizes[rows][:, None] + sizes[columns][None, :] - shared
            alike = shared >= similarity * joint - 1e-6
            if not split.any():
                np.fill_diagonal(alike, False)
            links[rows] += alike @ copies[columns]
            if split.any():
                links[columns] += copies[rows] @ alike
            # Spread the smallest text along the links until nothing changes.
            while alike.any():
                by_row = np.minimum(root[rows], np.where(alike, root[columns][None, :], np.iinfo(np.int64).max).min(axis=1))
                changed = (by_row < root[rows]).any()
                root[rows] = by_row
                by_column = np.minimum(root[columns], np.where(alike, root[rows][:, None], np.iinfo(np.int64).max).min(axis=0))
                changed |= (by_column < root[columns]).any()
                root[columns] = by_column
                if not changed:
                    break
        return pa.table({"rep": rep, "links": links, "root": root})

    return candidates.groupBy("block").applyInArrow(compare, "rep long, links long, root long")


def similar_classes(
    documents: DataFrame,
    words: int = WORDS,
    similarity: float = SIMILARITY,
    trees: int = TREES,
    recall: float = RECALL,
) -> DataFrame:
    """One row per distinct text of ``documents``: ``text_key``, ``rep`` (its
    smallest doc_id), ``class_id`` (the smallest doc_id among all texts it is
    linked to, directly or through others) and ``n_links`` (how many other
    documents are similar to one with this text, equal ones included).

    Texts are similar if their sets of ``words`` consecutive words, without
    regard to case and punctuation, have at least the given Jaccard
    similarity. A text with fewer words is one n-gram of all of them. Texts
    without words are similar only to equal ones; NULL counts as empty. Other
    columns are ignored.
    """
    length = prefix_length(similarity, trees, recall)
    documents = keyed_texts(in_small_batches(documents))

    @F.arrow_udf("array<long>")
    def keys(texts: pa.Array) -> pa.Array:
        found: list[list[int] | None] = []
        for part in flat_texts(plain_words(texts)):
            found += forest_keys(part, words, trees, length)
        return pa.array(found, pa.list_(pa.int64()))

    signed = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), keys("text").alias("keys"))
    texts = stored(
        signed.groupBy("text_key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("keys").alias("keys"))
    )

    matches = texts.select("rep", F.explode("keys").alias("key"))
    shared = matches.groupBy("key").agg(F.min("rep").alias("least"), F.count("*").alias("texts")).where("texts > 1")
    groups = stored(components(matches.join(shared, "key").where("rep > least"), "rep", "least"))

    members = groups.join(texts.select("rep", "copies"), groups.node == texts.rep).select("rep", "copies", "component")
    candidates = (
        documents.withColumn("text_key", text_key(F.col("text")))
        .join(members.join(texts.select("rep", "text_key"), "rep"), "text_key")
        .where("doc_id = rep")
        .select("rep", "copies", "component", "text", F.length("text").alias("chars"))
        .dropDuplicates(["rep"])
    )
    candidates = stored(candidates)
    sizes = candidates.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("chars") / TILE_CHARS)).cast("int").alias("tiles")
    )
    chars = candidates.agg(F.sum("chars")).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    tile = F.pmod(F.xxhash64("rep"), F.col("tiles")).cast("int")
    tiled = candidates.join(sizes, "component").withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    low, high = F.least("tile", "other"), F.greatest("tile", "other")
    placed = tiled.select(
        "rep",
        "copies",
        "component",
        "text",
        F.when(F.col("tile") == F.col("other"), 0).when(F.col("tile") < F.col("other"), 1).otherwise(2).alias("side"),
        F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(blocks)))
        .otherwise(F.xxhash64("component", low, high))
        .alias("block"),
    )
    compared = stored(linked_texts(placed, words, similarity))
    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = components(compared, "rep", "root").select(F.col("node").alias("rep"), "component")
    return (
        texts.select("text_key", "rep", "copies")
        .join(links, "rep", "left")
        .join(classes, "rep", "left")
        .select(
            "text_key",
            "rep",
            F.coalesce("component", "rep").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )


def one_of_each_class(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each class the one with the
    smallest doc_id stays, once, with all its columns."""
    classes = similar_classes(documents).where("rep = class_id").select(F.col("text_key").alias("_key"), F.col("rep").alias("_rep"))
    keyed = documents.withColumn("_key", text_key(F.col("text")))
    kept = keyed.join(classes, (keyed["_key"] == classes["_key"]) & (keyed["doc_id"] == classes["_rep"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_key"]).drop("_key")


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    classes = similar_classes(documents)
    keyed = documents.select("doc_id", text_key(F.col("text")).alias("text_key"))
    return keyed.join(classes, "text_key").select("doc_id", "class_id", "n_links")

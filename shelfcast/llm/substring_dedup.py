"""Removing passages that an earlier document already has.

A passage is a window of consecutive words. Comparing every window of the
corpus is avoided by difference-cover anchors: a shorter run of words is hashed
only where its position modulo a period lies in a small cover set. Any two
equal windows, wherever they start, contain an equal run at a position that
is in the cover on both sides. Full windows are hashed only around runs that
two documents share, and the earliest document keeps its words.

Hashes travel in packed rows, one per task and hash bucket. A task sends at
most two documents per hash; what it can decide about the others it decides
itself, so a passage that a large part of the corpus shares stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import in_small_batches, keyed_texts, read_documents
from shelfcast.llm.text_arrays import find_words, flat_texts, ranges, run_hashes, word_hashes

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
BUCKET_BYTES = 4 << 20
TASK_HASHES = 1 << 20

PACKED = "bucket long, hashes binary, documents binary, places binary"


def squeezed(values: np.ndarray) -> bytes:
    """Slowly rising integers as differences, byte by byte, so that the many
    equal bytes lie together for the shuffle's compression."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unsqueezed(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def grouped(hashes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the smallest and largest document with its hash."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    sizes = np.diff(np.append(starts, len(order)))
    least, most = np.empty_like(documents), np.empty_like(documents)
    least[order] = np.repeat(np.minimum.reduceat(documents[order], starts), sizes)
    most[order] = np.repeat(np.maximum.reduceat(documents[order], starts), sizes)
    return least, most


def packed_rows(hashes: np.ndarray, documents: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket with the entries other tasks must know of, and rows
    without hashes for the entries that lie between two documents of this
    task, which therefore are repeats whatever other tasks have."""
    least, most = grouped(hashes, documents)
    open_ = (documents == least) | (documents == most)
    bucket = np.where(open_, (hashes % np.uint64(buckets)).astype(np.int64), documents % buckets)
    group = bucket * 2 + ~open_
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    rows = [
        (
            int(bucket[part[0]]),
            hashes[part].tobytes() if open_[part[0]] else b"",
            squeezed(documents[part]),
            squeezed(places[part]),
        )
        for part in np.split(order, cuts)
    ]
    types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["bucket", "hashes", "documents", "places"]
    )


def repeated(packed: DataFrame, later_only: bool) -> DataFrame:
    """``(doc_id, places)``: where each document has a hash that another
    document, or with ``later_only`` a smaller one, has too."""

    def find(table: pa.Table) -> pa.Table:
        hashes, documents, places, out = [], [], [], []
        for h, d, p in zip(*(table.column(c).to_pylist() for c in ("hashes", "documents", "places"))):
            if h:
                hashes.append(np.frombuffer(h, np.uint64))
                documents.append(unsqueezed(d))
                places.append(unsqueezed(p))
            else:
                out.append((unsqueezed(d), unsqueezed(p)))
        if hashes:
            owners, at = np.concatenate(documents), np.concatenate(places)
            least, most = grouped(np.concatenate(hashes), owners)
            found = owners > least if later_only else least != most
            out.append((owners[found], at[found]))
        return pa.table({"doc_id": np.concatenate([d for d, _ in out]), "place": np.concatenate([p for _, p in out]).astype(np.int32)})

    rows = packed.groupBy("bucket").applyInArrow(find, "doc_id long, place int")
    return rows.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def hashed(documents: DataFrame, length: int, buckets: int, chosen) -> DataFrame:
    """Packed hashes of the runs of ``length`` words at the places that
    ``chosen(batch row, number of runs)`` names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in flat_texts(batch.column(1)):
                words = find_words(texts)
                runs = run_hashes(word_hashes(texts, words), length)
                counts = np.maximum(np.diff(words.bounds) - length + 1, 0)
                owner, places = chosen(batch, texts.first, counts)
                held.append((runs[words.bounds[owner] + places], ids[texts.first + owner], places))
                if sum(len(h[0]) for h in held) >= TASK_HASHES:
                    yield packed_rows(*(np.concatenate(x) for x in zip(*held)), buckets)
                    held = []
        if any(len(h[0]) for h in held):
            yield packed_rows(*(np.concatenate(x) for x in zip(*held)), buckets)

    return documents.mapInArrow(run, PACKED)


def repeated_windows(texts: DataFrame, window: int = WINDOW, period: int = PERIOD, cover: tuple[int, ...] = COVER) -> DataFrame:
    """``(doc_id, places)``: the first words of the windows that a document
    with a smaller doc_id has too.

    Every difference modulo ``period`` must be the difference of two members
    of ``cover``, and ``period`` at most ``window``.
    """
    length = window - period + 1
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    in_cover = np.isin(np.arange(period), cover)

    def anchors(batch: pa.RecordBatch, first: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = ranges(np.zeros(len(counts), np.int64), counts)
        wanted = in_cover[places % period]
        return np.repeat(np.arange(len(counts)), counts)[wanted], places[wanted]

    def around_anchors(batch: pa.RecordBatch, first: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shared = batch.column(2).slice(first, len(counts))
        found = shared.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = pc.fill_null(pc.list_value_length(shared), 0).to_numpy(zero_copy_only=False)
        limits = np.concatenate(([0], np.cumsum(counts)))
        # Mark, for all documents at once, the windows that hold a shared run.
        marks = np.zeros(limits[-1] + 1, np.int32)
        owner = np.repeat(np.arange(len(counts)), sizes)
        low = np.clip(found - period + 1, 0, counts[owner])
        high = np.clip(found + 1, 0, counts[owner])
        np.add.at(marks, limits[owner] + low, 1)
        np.add.at(marks, limits[owner] + high, -1)
        at = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
        owner = np.searchsorted(limits, at, "right") - 1
        return owner, at - limits[owner]

    shared = repeated(hashed(texts, length, buckets, anchors), later_only=False)
    near = texts.join(shared, "doc_id", "left").select("doc_id", "text", "places")
    return repeated(hashed(near, window, buckets, around_anchors), later_only=True)


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the text without
    the words of any window that starts in a document with a smaller doc_id
    too, the other words joined by single spaces.

    Windows are judged on the given texts, not on what is left of them. NULL
    and empty texts have no words; texts shorter than the window keep all.
    Repeats within one document stay. ``doc_id`` must identify a text; other
    columns are ignored.
    """
    texts = keyed_texts(in_small_batches(documents))

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(column: pa.Array, places: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for text, starts in zip(column.to_pylist(), places):
            words = (text or "").encode().split()
            n_words.append(len(words))
            if starts.is_valid and len(starts):
                edges = np.zeros(len(words) + window + 1, np.int32)
                at = np.minimum(starts.values.to_numpy(), len(words))
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                words = list(compress(words, (np.cumsum(edges)[: len(words)] == 0).tolist()))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept"])

    joined = texts.join(repeated_windows(texts, window), "doc_id", "left")
    return joined.select("doc_id", cut("text", "places").alias("cut")).select("doc_id", "cut.*")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as word counts and a checksum."""
    return without_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )

"""Finding stretches of text that repeat with a fixed period.

A run of period q makes words q apart equal for at least q places, so testing
every q-th place finds it: a harmonic grid of about n ln n places for n words.
Where a place matches, the run's ends follow from two longest common
extensions, one in each direction.

Extensions are answered from sorted suffixes that start at a difference cover
only. Two places reach a pair of sorted suffixes after comparing a few words;
a sparse table gives what those two share. Texts are handled as flat arrays, a
few megabytes at a time; a longer text is handled alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import in_small_batches, keyed_texts
from shelfcast.llm.text_arrays import Texts, find_words, flat_texts, ranges, run_hashes, word_hashes

LEAST_WORDS = 12
# Every difference modulo PERIOD is the difference of two members of COVER.
PERIOD = 13
COVER = (0, 1, 3, 9)
GRID_PLACES = 1 << 20

RESULT = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def equal_words(words: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many words from ``left`` and ``right`` on are equal, up to ``limit``."""
    found = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limit > 0)
    step = 0
    while len(active):
        active = active[words[left[active] + step] == words[right[active] + step]]
        step += 1
        found[active] = step
        active = active[limit[active] > step]
    return found


class Extensions:
    """Longest common extensions between places of the same document."""

    def __init__(self, words: np.ndarray, owner: np.ndarray):
        self.words = words
        cover = np.array(COVER)
        self.rank_in_cover = np.full(PERIOD, -1)
        self.rank_in_cover[cover] = np.arange(len(cover))
        inside = self.rank_in_cover >= 0
        place = np.arange(PERIOD)
        both = inside[(place[:, None, None] + place) % PERIOD] & inside[(place[None, :, None] + place) % PERIOD]
        self.steps = both.argmax(axis=2)

        blocks = -(-len(words) // PERIOD)
        samples = (np.arange(blocks)[:, None] * PERIOD + cover).ravel()
        samples = samples[samples < len(words)]
        padded = np.concatenate((words, np.zeros(PERIOD, np.uint64)))
        starts = np.stack((owner[samples].astype(np.uint64), run_hashes(padded, PERIOD)[samples]))
        ranks = np.unique(starts, axis=1, return_inverse=True)[1].ravel()
        levels = [ranks]
        while ranks.max() + 1 < len(samples):
            ahead = np.zeros(len(samples), np.int64)
            shift = len(cover) << (len(levels) - 1)
            ahead[: max(0, len(samples) - shift)] = ranks[shift:] + 1
            ranks = np.unique(ranks * (len(samples) + 1) + ahead, return_inverse=True)[1]
            levels.append(ranks)
        self.place_in_order = ranks
        self.table = self._sparse_table(self._shared_blocks(np.argsort(ranks), levels))

    @staticmethod
    def _shared_blocks(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """The number of whole blocks that each sorted suffix shares with the
        one before it."""
        left, right = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(order), np.int32)
        for level in range(len(levels) - 2, -1, -1):
            ranks = np.append(levels[level], -1)
            last = len(ranks) - 1
            a, b = np.minimum(left, last), np.minimum(right, last)
            equal = (ranks[a] == ranks[b]) & (a < last) & (b < last)
            shared[1:][equal] += 1 << level
            left[equal] += len(COVER) << level
            right[equal] += len(COVER) << level
        return shared

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        table, width = [values], 1
        while 2 * width <= len(values):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def shared(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many words from ``left`` and ``right`` on are equal, up to
        ``limit``, which must end within the document."""
        step = np.minimum(self.steps[left % PERIOD, right % PERIOD], limit)
        found = equal_words(self.words, left, right, step)
        on = np.flatnonzero((found == step) & (found < limit))
        a, b = (self._sample(side[on] + found[on]) for side in (left, right))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        least = np.empty(len(on), np.int64)
        for k in np.unique(level):
            some = np.flatnonzero(level == k)
            row = self.table[k]
            least[some] = np.minimum(row[low[some]], row[high[some] - (1 << int(k))])
        found[on] = np.minimum(found[on] + least * PERIOD, limit[on])
        rest = np.minimum(limit[on] - found[on], PERIOD)
        found[on] += equal_words(self.words, left[on] + found[on], right[on] + found[on], rest)
        return found

    def _sample(self, place: np.ndarray) -> np.ndarray:
        return self.place_in_order[place // PERIOD * len(COVER) + self.rank_in_cover[place % PERIOD]]


def grid(sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document, place and period of the places to test, some at a time. A run
    has at least max(q, least - q) places whose word recurs q later, so steps of
    that size miss none."""
    half = np.where(sizes >= least, sizes // 2, 0)
    owner = np.repeat(np.arange(len(sizes)), half)
    period = ranges(np.ones(len(sizes), np.int64), half)
    step = np.maximum(period, least - period)
    counts = (sizes[owner] - 1 - period) // step + 1
    upto = np.cumsum(counts)
    first = 0
    while first < len(counts):
        done = upto[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(upto, done + GRID_PLACES, "right")))
        some = slice(first, last)
        turn = ranges(np.zeros(last - first, np.int64), counts[some])
        yield tuple(np.repeat(x[some], counts[some]) for x in (owner, period)) + (turn * np.repeat(step[some], counts[some]),)
        first = last


def runs(words: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows of document, start, end and period of all runs, in that order.
    Document d has the word hashes bounds[d] to bounds[d + 1]."""
    sizes = np.diff(bounds)
    found = np.zeros((0, 4), np.int64)
    forward = backward = None
    for owner, period, place in grid(sizes, least):
        start, end = bounds[owner], bounds[owner + 1]
        left = start + place
        hit = np.flatnonzero(words[left] == words[left + period])
        owner, period, left, start, end = (x[hit] for x in (owner, period, left, start, end))
        # Most matches are chance; a run has half the least length around them.
        few = np.full(len(left), (least + 1) // 2)
        near = equal_words(words, left, left + period, np.minimum(few, end - left - period))
        back = equal_words(words[::-1], len(words) - left, len(words) - left - period, np.minimum(few, left - start))
        hit = np.flatnonzero(near + back >= few)
        if not len(hit):
            continue
        if forward is None:
            documents = np.repeat(np.arange(len(sizes)), sizes)
            forward = Extensions(words, documents)
            backward = Extensions(words[::-1].copy(), documents[::-1])
        owner, period, left, start, end = (x[hit] for x in (owner, period, left, start, end))
        after = forward.shared(left, left + period, end - left - period)
        before = np.zeros(len(left), np.int64)
        inner = np.flatnonzero(left > start)
        mirrored = len(words) - left[inner]
        before[inner] = backward.shared(mirrored, mirrored - period[inner], left[inner] - start[inner])
        whole = after + before >= np.maximum(period, least - period)
        new = np.stack((owner, left - before - start, left + after + period - start, period), axis=1)[whole]
        # A stretch also recurs at multiples of its period: the smallest counts.
        found = np.unique(np.concatenate((found, new)), axis=0)
        found = found[np.append(True, (found[1:, :3] != found[:-1, :3]).any(axis=1))] if len(found) else found
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapsed(texts: Texts, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by single spaces."""
    place = np.flatnonzero(kept)
    edges = np.searchsorted(place, bounds)
    sizes = ends[place] - starts[place] + 1
    data = np.append(texts.data, np.uint8(32))[ranges(starts[place], sizes)]
    upto = np.concatenate(([0], np.cumsum(sizes)))
    data[upto[1:] - 1] = 32
    filled = np.diff(edges) > 0
    unwanted = np.zeros(len(data), bool)
    unwanted[upto[edges[1:][filled]] - 1] = True
    offsets = upto[edges] - np.concatenate(([0], np.cumsum(filled)))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[~unwanted])]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(pa.string())


def periodic_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The runs of every text and what is left without their repetitions.

    A run is a stretch of consecutive words with smallest period ``period``,
    at least twice as long as that and ``least`` words long, that can't be
    extended. Returns ``doc_id``, ``runs`` (``start``, ``length``, ``period`` in
    words, by start and then period) and ``collapsed``: the text's words, joined
    by single spaces, without those that any run has after its first period.

    Every row is handled by itself, so repeated rows give repeated results. NULL
    and empty texts have no runs and collapse to an empty text. Other columns
    are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in flat_texts(batch.column(1)):
                words = find_words(texts)
                found = runs(word_hashes(texts, words), words.bounds, least)
                first = words.bounds[found[:, 0]]
                marks = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(marks, first + found[:, 1] + found[:, 3], 1)
                np.add.at(marks, first + found[:, 2], -1)
                kept = np.cumsum(marks[:-1]) == 0
                values = [pa.array(x) for x in (found[:, 1], found[:, 2] - found[:, 1], found[:, 3])]
                offsets = np.searchsorted(found[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
                structs = pa.StructArray.from_arrays(values, ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.ListArray.from_arrays(pa.array(offsets), structs),
                        _collapsed(texts, words.starts, words.ends, words.bounds, kept),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    return keyed_texts(in_small_batches(documents)).mapInArrow(find, RESULT)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one (``start``,
    ``length``, ``period``, ``exponent_milli``: a thousand times its length in
    periods, rounded down), and checksums of all runs and of the collapsed text.
    Equally long runs: the first, then the one with the smallest period."""
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        periodic_runs(documents)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.start")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.period")).alias("period"),
            F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )

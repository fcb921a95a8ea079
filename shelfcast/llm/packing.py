"""Packing documents into training sequences of several context lengths.

Every document is tokenised once. Stretches as long as the longest context
fill sequences of their own; what remains of a document goes to the shortest
context length that holds it. Each length is packed in turn, longest first:
a sequence opens with a document of its own length and its gap is filled from
the shorter ones, the last of which is cut to fit. Sequences are therefore
full except for at most one at the end of each task. Sequences of one length
are then dealt to training steps so that steps have even attention cost.

Each task packs its own input partition in blocks of bounded size; nothing is
shuffled, and a task that is repeated makes the same sequences again.
"""

from __future__ import annotations

import bisect
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import in_small_batches, keyed_texts, read_documents

LENGTHS = (256, 512, 1024, 2048)
END_ID = 1
BLOCK_TOKENS = 1 << 20
STEP_TOKENS = 1 << 16
KNOWN_WORDS = 300_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_length int, step_id long"
)


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary as bytes. Such a vocabulary writes
    visible Latin-1 characters as themselves and the other bytes, in order, as
    the characters from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    values = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    return {bytes(values[c] for c in token): number for token, number in vocabulary.items()}


class WordwiseEncoder:
    """Token ids of whole texts as little-endian 32-bit integers, for a
    byte-level BPE tokenizer whose ids rank its merges.

    Such a tokenizer never joins text across a single space that a visible
    character follows, so texts are cut there and the ids of each space-led
    word are looked up; only new words are encoded.
    """

    _BREAK = re.compile(r" (?=\S)")

    def __init__(self, path: str):
        import tiktoken

        self._path = path
        added = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        vocabulary = {t: n for t, n in self._tokenizer.get_vocab(with_added_tokens=False).items() if t not in added}
        del self._tokenizer
        self._added = sorted(added)
        self._words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=byte_ranks(vocabulary), special_tokens={})
        self._known: dict[str, bytes] = {}

    @cached_property
    def _tokenizer(self):
        """Loaded again only for texts that spell an added token."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    def _encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self._words.encode_ordinary(text)).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        known = self._known
        cut, new = [], set()
        for text in texts:
            parts = text.split(" ")
            unseen = set(parts[1:]).difference(known)
            if any(not w or w[0].isspace() for w in unseen):
                parts = self._BREAK.split(text)
                unseen = set(parts[1:]).difference(known)
            new |= unseen
            cut.append(parts)
        for word in new:
            known[word] = self._encode(" " + word)
        return [self._encode(parts[0]) + b"".join(map(known.__getitem__, parts[1:])) for parts in cut]


class Packer:
    """Packs pieces ``(length, document, start)`` of one task, block by block."""

    def __init__(self, lengths: Sequence[int], step_tokens: int, first_id: int):
        self.lengths = sorted(lengths)
        self.step_tokens = step_tokens
        self.next_sequence = self.next_step = first_id
        self.waiting: list[tuple[int, int, int]] = []
        self.sequences: dict[int, list[list[tuple[int, int, int]]]] = {n: [] for n in self.lengths}

    def add(self, document: int, tokens: int) -> None:
        longest = self.lengths[-1]
        whole = tokens - tokens % longest
        self.sequences[longest] += [[(longest, document, at)] for at in range(0, whole, longest)]
        if tokens > whole:
            self.waiting.append((tokens - whole, document, whole))

    def pack(self, last: bool) -> None:
        """Fill sequences from the waiting pieces. Pieces that can't fill one
        stay for the next block; at the end of the task they share one that
        isn't full."""
        pieces = sorted(self.waiting)
        left = sum(p[0] for p in pieces)
        for length, shorter in zip(self.lengths[::-1], [*self.lengths[-2::-1], 0]):
            while left >= length and pieces and pieces[-1][0] > shorter:
                sequence, gap = [], length
                while gap:
                    at = bisect.bisect_right(pieces, (gap, float("inf"), 0)) - 1
                    if at >= 0:
                        piece = pieces.pop(at)
                    else:
                        size, document, start = pieces.pop(0)
                        piece = (gap, document, start)
                        bisect.insort(pieces, (size - gap, document, start + gap))
                    sequence.append(piece)
                    gap -= piece[0]
                self.sequences[length].append(sequence)
                left -= length
        if last and pieces:
            self.sequences[next(n for n in self.lengths if n >= left)].append(pieces)
            pieces = []
        self.waiting = pieces

    def steps(self) -> Iterator[tuple[int, int, int, list[tuple[int, int, int]]]]:
        """``(step, sequence id, context length, pieces)`` of all finished
        sequences: costly ones first, dealt to and fro over the steps."""
        for length, sequences in self.sequences.items():
            steps = max(1, round(len(sequences) * length / self.step_tokens))
            sequences.sort(key=lambda s: -sum(p[0] ** 2 for p in s))
            for k, sequence in enumerate(sequences):
                lap, place = divmod(k, steps)
                step = place if lap % 2 == 0 else steps - 1 - place
                yield self.next_step + step, self.next_sequence, length, sequence
                self.next_sequence += 1
            self.next_step += steps if sequences else 0
            self.sequences[length] = []


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    lengths: Sequence[int] = LENGTHS,
    end_id: int = END_ID,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """One row per piece of a document, with its token ids (little-endian
    unsigned 32-bit), its place in the document and in its sequence.

    Every token lies in exactly one piece. NULL and empty texts consist of the
    end token alone; repeated rows are packed as often as they occur; other
    columns are ignored; an empty table gives no rows. ``lengths`` must each
    be at most twice the next shorter one.
    """
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordwiseEncoder(tokenizer_path)
        packer = Packer(lengths, step_tokens, TaskContext.get().partitionId() << 32)
        held: dict[int, tuple[int, bytes]] = {}
        count = tokens = 0

        def finished(last: bool) -> pa.RecordBatch:
            packer.pack(last)
            rows = []
            for step, sequence, length, pieces in packer.steps():
                offset = 0
                for size, document, start in pieces:
                    doc_id, ids = held[document]
                    rows.append((doc_id, start, size, ids[4 * start : 4 * (start + size)], len(ids) // 4, sequence, offset, length, step))
                    offset += size
            kept = {document for _, document, _ in packer.waiting}
            for document in held.keys() - kept:
                del held[document]
            columns = zip(*rows) if rows else [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
            first = 0
            while first < len(sizes):
                after, size = first, 0
                while after < len(sizes) and (after == first or size + sizes[after] <= BLOCK_TOKENS):
                    size += sizes[after]
                    after += 1
                part = batch.slice(first, after - first)
                first = after
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                    held[count] = (doc_id, ids + end)
                    packer.add(count, len(ids) // 4 + 1)
                    tokens += len(ids) // 4 + 1
                    count += 1
                if tokens >= BLOCK_TOKENS:
                    yield finished(False)
                    tokens = 0
        yield finished(True)

    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in PIECES.split(", "))])
    return in_small_batches(keyed_texts(documents)).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens, each piece
    with a checksum of its ids in place of the ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_documents(spark, data_dir), path).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_length",
        "step_id",
    )

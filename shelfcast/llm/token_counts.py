"""How many tokens each document has under a unigram tokenizer.

A word is cut into the pieces with the highest total score. The score of the
best cut up to a character depends only on the characters before it, so the
distinct words of a batch are walked like a trie, in sorted order: scores of a
prefix that the next word shares are kept, and each word's end stores its
count of pieces. Documents then add up the counts of their words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import in_small_batches, keyed_texts, read_documents

WORD_START = "▁"
KNOWN_WORDS = 400_000
BYTE_SCORE = -25.0


def piece_scores(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece vocabulary with log-probabilities. The
    file orders pieces by how common they are, without frequencies; these are
    taken to fall with the rank (Zipf's law)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    numbers = [n for n in range(len(model)) if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))]
    whole = math.log(sum(1.0 / (rank + 1) for rank in range(len(numbers))))
    return {model.id_to_piece(n): -math.log(rank + 1) - whole for rank, n in enumerate(numbers)}


def count_pieces(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """For each distinct word, the number of pieces of its best cut; of equally
    good cuts the one found first, with the shortest last piece. Characters
    that no piece has are spelled in bytes."""
    longest = max(map(len, scores), default=1)
    counts: dict[str, int] = {}
    best, pieces, previous = [0.0], [0], ""
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((word, previous)))
        del best[shared + 1 :], pieces[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            spelled = len(word[end - 1].encode())
            top, number = best[end - 1] + spelled * BYTE_SCORE, pieces[end - 1] + spelled
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, number = best[start] + score, pieces[start] + 1
            best.append(top)
            pieces.append(number)
        counts[word], previous = pieces[-1], word
    return counts


def count_tokens(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row.

    Words are separated by white space and begin with a word mark of their own.
    NULL and empty texts have none; other columns are ignored.
    """
    loaded: dict[str, dict] = {}

    @F.arrow_udf("n_words long, n_tokens long")
    def count(texts: pa.Array) -> pa.Array:
        scores = loaded.get("scores") or loaded.setdefault("scores", piece_scores(vocabulary_path))
        known = loaded.setdefault("known", {})
        n_words, n_tokens = [], []
        for first in range(0, len(texts), 500):
            if len(known) > KNOWN_WORDS:
                known.clear()
            cut = [(text or "").split() for text in texts.slice(first, 500).to_pylist()]
            new = set().union(*cut).difference(known)
            known.update((word[1:], n) for word, n in count_pieces((WORD_START + w for w in new), scores).items())
            n_words += map(len, cut)
            n_tokens += [sum(map(known.__getitem__, words)) for words in cut]
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["n_words", "n_tokens"])

    return keyed_texts(in_small_batches(documents)).select("doc_id", count("text").alias("n")).select("doc_id", "n.*")


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_documents(spark, data_dir), path)

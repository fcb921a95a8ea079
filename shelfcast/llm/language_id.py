"""Language identification by sparse multinomial logistic regression.

A text becomes the TF-IDF vector of its character 1- to 3-grams, hashed into
a fixed number of features. Document frequencies come from every training
text; the weights are fitted on a bounded sample of them by the
follow-the-regularised-leader rule with elastic-net penalties, which leaves
most weights at exactly zero. A temperature fitted on sample rows kept out of
training turns scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import in_small_batches, read_documents, stored
from shelfcast.llm.text_arrays import flat_texts

FEATURES = 1 << 15
SAMPLE_DOCUMENTS = 6_000
UNKNOWN = "und"

_ORDER_FACTORS = [np.uint32(x) for x in (2654435761, 2246822519, 3266489917)]
_PLAIN = np.full(128, 32, np.uint32)
_PLAIN[97:123] = np.arange(97, 123)


def term_counts(column: pa.Array, features: int = FEATURES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its features in ascending order and how often each
    occurs. Case is ignored and ASCII signs and digits count as blanks."""
    shift = np.uint32(32 - int(features).bit_length() + 1)
    for texts in flat_texts(pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))):
        codes = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        letters = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
        bounds = letters[texts.offsets]
        codes = np.where(codes < 128, _PLAIN[np.minimum(codes, 127)], codes)
        grams, total = [], np.full(len(codes), np.uint32(97))
        for order, factor in enumerate(_ORDER_FACTORS):
            total = (total[: len(codes) - order] + codes[order:]) * factor
            total ^= total >> np.uint32(15)
            grams.append((total * np.uint32(2246822507)) >> shift)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            counts = np.bincount(np.concatenate([g[a : max(a, b - k)] for k, g in enumerate(grams)]), minlength=features)
            found = np.flatnonzero(counts)
            yield found, counts[found]


@dataclass
class LanguageModel:
    """weights: features x languages; rarity: inverse document frequencies."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1.0 + np.log(counts)) * self.rarity[found]
        return values / max(float(np.sqrt(values @ values)), 1e-12)

    def probabilities(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        scores = (self.vector(found, counts) @ self.weights[found] + self.bias) / self.temperature
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()


def fit_weights(
    model: LanguageModel,
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    epochs: int = 3,
    rate: float = 0.5,
    lasso: float = 0.05,
    ridge: float = 0.01,
) -> None:
    """Follow the regularised leader, one example at a time."""
    shape = model.weights.shape
    pull, squares = np.zeros(shape), np.zeros(shape)
    bias_squares = np.zeros(shape[1])
    for _ in range(epochs):
        for found, counts, label in examples:
            x = model.vector(found, counts)
            z, n = pull[found], squares[found]
            step = (1.0 + np.sqrt(n)) / rate
            w = np.where(np.abs(z) > lasso, (np.sign(z) * lasso - z) / (step + ridge), 0.0)
            scores = x @ w + model.bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1.0
            slope = x[:, None] * error
            grown = n + slope * slope
            pull[found] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[found] = grown
            bias_squares += error * error
            model.bias -= 0.1 * rate * error / (1.0 + np.sqrt(bias_squares))
    step = (1.0 + np.sqrt(squares)) / rate
    model.weights = np.where(np.abs(pull) > lasso, (np.sign(pull) * lasso - pull) / (step + ridge), 0.0)


def fit_temperature(model: LanguageModel, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """The temperature under which the true languages are most likely."""
    if not examples:
        return
    scores = np.array([model.vector(f, c) @ model.weights[f] + model.bias for f, c, _ in examples])
    labels = np.array([label for _, _, label in examples])

    def loss(temperature: float) -> float:
        s = scores / temperature
        top = s.max(axis=1)
        return float(np.mean(top + np.log(np.exp(s - top[:, None]).sum(axis=1)) - s[np.arange(len(s)), labels]))

    model.temperature = min(np.geomspace(0.05, 5.0, 60).tolist(), key=loss)


def train(labelled: DataFrame, features: int = FEATURES, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Fit a model on the columns ``doc_id``, ``text`` and ``lang``.

    Rows without text or language are left out; without any rows there is no
    model. Document frequencies count every row. The weights are fitted on
    about ``sample_documents`` whole texts, spread evenly over the languages
    and chosen by a hash of ``doc_id``, which is what the driver holds.
    """
    labelled = in_small_batches(labelled).select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = {k: sample_documents / len(sizes) / n for k, n in sizes.items()}
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(features, np.int64)
        for batch in batches:
            rows = []
            for doc_id, lang, chosen, (found, counts) in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3)), term_counts(batch.column(1), features)):
                seen[found] += 1
                if chosen:
                    rows.append((doc_id, lang, found.astype("<i4").tobytes(), counts.astype("<i4").tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((None, None, None, seen.astype("<i8").tobytes()), schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("found", pa.binary()), ("counts", pa.binary())])
    chosen = labelled.select(F.col("doc_id").cast("long"), "text", "lang", (draw < shares[F.col("lang")]).alias("chosen"))
    counted = stored(chosen.mapInArrow(count, "doc_id long, lang string, found binary, counts binary"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features, np.int64)
        for batch in batches:
            for part in batch.column(0).to_pylist():
                total += np.frombuffer(part, "<i8")
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    # One vector of fixed length per input task, summed in few tasks first.
    parts = counted.where("found is null").select("counts").coalesce(16).mapInArrow(add, "counts binary").collect()
    frequency = sum(np.frombuffer(r["counts"], "<i8") for r in parts)
    total = sum(sizes.values())
    model = LanguageModel(
        languages,
        np.log((1.0 + total) / (1.0 + frequency)) + 1.0,
        np.zeros((features, len(languages))),
        np.zeros(len(languages)),
    )
    place = {k: i for i, k in enumerate(languages)}
    rows = counted.where("found is not null").withColumn("draw", F.xxhash64("doc_id", "found")).orderBy("draw").toArrow()
    examples = [
        (np.frombuffer(f, "<i4"), np.frombuffer(c, "<i4"), place[lang])
        for lang, f, c in zip(*(rows.column(k).to_pylist() for k in ("lang", "found", "counts")))
    ]
    kept_out = len(examples) // 5
    fit_weights(model, examples[kept_out:])
    fit_temperature(model, examples[:kept_out])
    model.weights = model.weights.astype(np.float32)
    return model


def predicted(model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score``, the probability of that language.

    NULL texts, texts without a letter and, without a model, all texts are
    ``und`` with score 0.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for found, counts in term_counts(texts, len(model.rarity)):
            chances = model.probabilities(found, counts)
            best = int(chances.argmax())
            names.append(model.languages[best])
            scores.append(float(chances[best]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def held_out() -> Column:
    """A fixed quarter of all documents, by checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is
    held out from all learning, so accuracy can be measured on it."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    model = train(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), predicted(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

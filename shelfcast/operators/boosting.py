"""Quantile gradient boosting with trees grown side by side.

The pinball (quantile) loss is boosted the classic way (Friedman, 2001):

1. start every row at the alpha-quantile of the training labels;
2. fit trees to the negative gradient of the pinball loss, which is ``alpha``
   for rows above their prediction and ``alpha - 1`` elsewhere. The constant part
   doesn't change a split, so the trees are fitted to 1 and 0; a row that equals
   its prediction isn't above it, or a low quantile could never leave the
   smallest value;
3. give each leaf the alpha-quantile of the residuals that fall into it, and
   add it times the learning rate.

A round grows ``trees_per_round`` trees on the same gradient, one level in each
pass over the rows, and two more passes find the values of all their leaves. The
features are cut into few bins once and kept as blocks of rows with a byte per
value. Each task counts its rows by node and bin, the counts of a tree meet in a
group that picks its splits, and only these reach the driver. Counts are whole
numbers, so the trees don't depend on how the rows are dealt.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.ranking import cut_points
from shelfcast.sources import layers

# Ranges of residuals in which the leaves' quantiles are looked for.
RESIDUAL_RANGES = 128
BLOCK_ROWS = 1 << 15
# The cut of a node that isn't split: no bin lies above it.
NO_CUT = 255


@dataclass
class BoostSettings:
    """Boosting settings. A tree of depth 7 has at most 128 leaves."""

    n_trees: int = 300
    trees_per_round: int = 30
    learning_rate: float = 0.03
    max_depth: int = 7
    min_rows_per_leaf: int = 20
    column_share: float = 0.7
    max_bins: int = 64
    seed: int = 42


@dataclass
class Tree:
    """The nodes level by level: those below node k are 2k + 1 and 2k + 2. A row
    goes to the second if its bin of the node's feature lies above the cut."""

    features: list[int]
    cuts: list[int]

    @property
    def numNodes(self) -> int:
        return 1 + 2 * sum(cut != NO_CUT for cut in self.cuts)


@dataclass
class Forest:
    """The trees of one round."""

    trees: list[Tree]

    @property
    def toDebugString(self) -> str:
        nodes = lambda tree: [f"{k}: {f} > {c}" for k, (f, c) in enumerate(zip(tree.features, tree.cuts)) if c != NO_CUT]
        return "\n".join([f"{len(self.trees)} trees", *[", ".join(nodes(tree)) for tree in self.trees]])


@dataclass
class QuantileModel:
    """``edges`` has the values between the bins of each feature, ``rounds`` each
    round's trees and the values of their leaves, by tree and place of the leaf
    in the lowest level."""

    alpha: float
    features: list[str]
    init: float
    learning_rate: float
    edges: list[list[float]]
    rounds: list[tuple[Forest, list[list[float]]]] = field(default_factory=list)


def _inputs(features: list[str]) -> list[Column]:
    """The features as doubles (NULL as 0)."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]


def _binned(columns: list[pa.Array], edges: list[list[float]]) -> np.ndarray:
    """The bin of each value, by feature and row: how many edges lie below it."""
    return np.stack([np.searchsorted(e, c.to_numpy(zero_copy_only=False)).astype(np.uint8) for c, e in zip(columns, edges)])


def _places(bins: np.ndarray, tree: Tree, levels: int) -> np.ndarray:
    """Where each row arrives in the tree after so many levels."""
    values, rows = bins.ravel(), np.arange(bins.shape[1])
    at = np.zeros(len(rows), np.int64)
    for level in range(levels):
        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        starts, cuts = np.array(tree.features[nodes]) * len(rows), np.array(tree.cuts[nodes], np.uint8)
        above = values.take(starts.take(at, mode="clip") + rows, mode="clip") > cuts.take(at, mode="clip")
        at = 2 * at + above
    return at


def _leaves(bins: np.ndarray, forest: Forest) -> np.ndarray:
    """The place of each row's leaf, by tree and row."""
    return np.stack([_places(bins, tree, len(tree.cuts).bit_length()) for tree in forest.trees])


def _step(bins: np.ndarray, forest: Forest, values: list[list[float]], learning_rate: float) -> np.ndarray:
    """What a round adds to the predictions."""
    return learning_rate * sum(np.take(v, at) for v, at in zip(values, _leaves(bins, forest)))


def _blocks(rows: DataFrame, edges: list[list[float]]) -> DataFrame:
    """The features' bins, labels and predictions (here 0) of many rows in each row."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in batches:
            kept.append((_binned(batch.columns[:-1], edges), batch.columns[-1].to_numpy()))
            size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield block(kept)
                kept, size = [], 0
        if size:
            yield block(kept)

    def block(kept: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        labels = np.concatenate([y for _, y in kept])
        return _as_batch(np.concatenate([b for b, _ in kept], axis=1), labels, np.zeros(len(labels)))

    return rows.mapInArrow(packed, BLOCK)


BLOCK = "_bins binary, _y binary, _f binary"


def _as_batch(*arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], ["_bins", "_y", "_f"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for bins, y, f in zip(*[column.to_pylist() for column in batch.columns]):
            labels = np.frombuffer(y)
            yield np.frombuffer(bins, np.uint8).reshape(-1, len(labels)), labels, np.frombuffer(f)


def _best_splits(counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The feature and cut of each node with the largest fall in variance.
    ``counts`` has rows by feature, node, bin and whether they are above their
    prediction."""
    below = counts.cumsum(axis=2)
    total = below[:, :, -1:]
    rows = lambda c: c.sum(axis=3)
    explained = lambda c: c[..., 1].astype(float) ** 2 / np.maximum(rows(c), 1)
    allowed = (rows(below) >= least) & (rows(total - below) >= least)
    gain = np.where(allowed, explained(below) + explained(total - below) - explained(total), 0).transpose(1, 0, 2)
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    feature, cut = np.divmod(best, counts.shape[2])
    return feature, np.where(gain.reshape(len(gain), -1).max(axis=1) > 1e-9, cut, NO_CUT)


def _grown(blocks: DataFrame, n_features: int, trees: int, s: BoostSettings, seed: int) -> Forest:
    """Trees that tell rows above their prediction from the others, each from its
    own share of the features."""
    random = np.random.default_rng(seed)
    share = max(1, round(s.column_share * n_features))
    columns = [np.sort(random.permutation(n_features)[:share]) for _ in range(trees)]
    forest = Forest([Tree([], []) for _ in range(trees)])
    for level in range(s.max_depth):
        # Trees that are split alike so far share their counts.
        alike: dict[str, list[int]] = {}
        for k, tree in enumerate(forest.trees):
            alike.setdefault(repr(tree), []).append(k)
        groups = [(members, np.unique(np.concatenate([columns[k] for k in members]))) for members in alike.values()]
        shape = (-1, 2**level, 2, s.max_bins)

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = []
            for bins, y, f in _unpacked(batches):
                above = y > f
                totals = totals or [np.zeros((len(used), 2**level * s.max_bins * 2), np.int64) for _, used in groups]
                for total, (members, used) in zip(totals, groups):
                    start = _places(bins, forest.trees[members[0]], level) * (2 * s.max_bins) + above * s.max_bins
                    for k, feature in enumerate(used):
                        total[k] += np.bincount(start + bins[feature], minlength=total.shape[1])
            for group, total in enumerate(totals):
                yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([total.tobytes()], pa.binary())], ["_group", "_counts"])

        def split(parts: pa.Table) -> pa.Table:
            members, used = groups[parts["_group"][0].as_py()]
            counts = sum(np.frombuffer(part.as_buffer(), np.int64) for part in parts["_counts"]).reshape(shape).swapaxes(2, 3)
            found = []
            for k in members:
                own = np.isin(used, columns[k])
                feature, cut = _best_splits(counts[own], s.min_rows_per_leaf)
                found.append({"_tree": k, "_features": used[own][feature].tolist(), "_cuts": cut.tolist()})
            return pa.Table.from_pylist(found, pa.schema([("_tree", pa.int64()), ("_features", pa.list_(pa.int64())), ("_cuts", pa.list_(pa.int64()))]))

        counts = blocks.mapInArrow(counted, "_group long, _counts binary")
        for row in _by_key(counts, "_group").applyInArrow(split, "_tree long, _features array<long>, _cuts array<long>").collect():
            forest.trees[row["_tree"]].features += row["_features"]
            forest.trees[row["_tree"]].cuts += row["_cuts"]
    return forest


def _by_key(counts: DataFrame, key: str) -> GroupedData:
    """Groups that are dealt to all cores, though their counts are few bytes."""
    return counts.repartition(counts.sparkSession.sparkContext.defaultParallelism, key).groupBy(key)


def _added(counts: list[np.ndarray]) -> np.ndarray:
    """The sum of counts of which some may lack their last, empty places."""
    total = np.zeros(max(map(len, counts)), np.int64)
    for part in counts:
        total[: len(part)] += part
    return total


def _leaf_quantiles(
    residuals: DataFrame, alpha: float, cuts: list[float] | None = None, read: Callable[[Iterator], Iterator] = iter
) -> DataFrame:
    """The exact ``alpha``-quantile of the residuals ``_r`` in each leaf, as
    ``_tree``, ``_at`` and ``value``: the smallest one that has at least this
    share of the leaf's rows up to it.

    Every row lies in one leaf of each tree. Counts by range of the residual (cut
    at ``cuts``) show in which range a leaf's quantile lies, and only rows of that
    range are told apart by value. ``read`` turns stored batches into those with
    ``_r`` and ``_leaf``, so that the leaves of all trees stay within a task."""
    cuts = np.array(cut_points(residuals, F.col("_r"), RESIDUAL_RANGES) if cuts is None else cuts, dtype=float)
    ranges = len(cuts) + 1

    def placed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = batch.column("_r").to_numpy()
        leaves = batch.column("_leaf").flatten().to_numpy().reshape(len(values), -1)
        return values, leaves, np.searchsorted(cuts, values, side="right")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in read(batches):
            _, leaves, at_range = placed(batch)
            for tree, at in enumerate(leaves.T):
                totals[tree] = _added([totals.get(tree, at_range[:0]), np.bincount(at * np.int64(ranges) + at_range)])
        for tree, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([tree]), pa.array([total.tobytes()], pa.binary())], ["_tree", "_counts"])

    def found(parts: pa.Table) -> pa.Table:
        total = _added([np.frombuffer(part.as_buffer(), np.int64) for part in parts["_counts"]])
        upto = np.pad(total, (0, -len(total) % ranges)).reshape(-1, ranges).cumsum(axis=1)
        place = np.maximum(np.ceil(upto[:, -1] * alpha), 1).astype(np.int64)
        leaf = upto[:, -1].nonzero()[0]
        at_range = (upto < place[:, None]).sum(axis=1)[leaf]
        before = np.where(at_range > 0, upto[leaf, at_range - 1], 0)
        columns = [np.full(len(leaf), parts["_tree"][0].as_py()), leaf, at_range, place[leaf] - before]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["_tree", "_at", "_range", "_place"])

    # One row per leaf.
    counts = _by_key(residuals.mapInArrow(counted, "_tree long, _counts binary"), "_tree")
    hits = counts.applyInArrow(found, "_tree long, _at long, _range long, _place long").collect()
    wanted = np.full((1 + max(h["_tree"] for h in hits), 1 + max(h["_at"] for h in hits)), -1)
    places = wanted.copy()
    for h in hits:
        wanted[h["_tree"], h["_at"]], places[h["_tree"], h["_at"]] = h["_range"], h["_place"]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read(batches):
            values, leaves, at_range = placed(batch)
            row, tree = (wanted[np.arange(leaves.shape[1]), leaves] == at_range[:, None]).nonzero()
            at = leaves[row, tree]
            columns = [pa.array(c) for c in (tree, at.astype(np.int64), places[tree, at], values[row])]
            yield pa.RecordBatch.from_arrays(columns, ["_tree", "_at", "_place", "_r"])

    values = residuals.mapInArrow(near, "_tree long, _at long, _place long, _r double").groupBy("_tree", "_at", "_place", "_r").agg(F.count("*").alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy("_tree", "_at").orderBy("_r"))
    return values.withColumn("_upto", upto).where("_upto >= _place").groupBy("_tree", "_at").agg(F.min("_r").alias("value"))


def _boost(rows: DataFrame, model: QuantileModel, s: BoostSettings) -> QuantileModel:
    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, y, f in _unpacked(batches):
            yield _as_batch(bins, y, np.full(len(f), model.init))

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, y, f in _unpacked(batches):
            yield pa.RecordBatch.from_arrays([pa.array(y - f)], ["_r"])

    blocks = rows.mapInArrow(started, BLOCK)
    for first in range(0, s.n_trees, s.trees_per_round):
        forest = _grown(blocks, len(model.features), min(s.trees_per_round, s.n_trees - first), s, s.seed + first)

        def placed(batches: Iterator[pa.RecordBatch], forest: Forest = forest) -> Iterator[pa.RecordBatch]:
            for bins, y, f in _unpacked(batches):
                leaves = _leaves(bins, forest).T.astype(np.int32)
                ends = np.arange(0, leaves.size + 1, leaves.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(y - f), pa.ListArray.from_arrays(ends, leaves.ravel())], ["_r", "_leaf"])

        cuts = cut_points(blocks.mapInArrow(left, "_r double"), F.col("_r"), RESIDUAL_RANGES)
        values = [[0.0] * 2**s.max_depth for _ in forest.trees]
        for row in _leaf_quantiles(blocks, model.alpha, cuts, placed).collect():
            values[row["_tree"]][row["_at"]] = row["value"]
        model.rounds.append((forest, values))

        def moved(batches: Iterator[pa.RecordBatch], forest: Forest = forest, values: list = values) -> Iterator[pa.RecordBatch]:
            for bins, y, f in _unpacked(batches):
                yield _as_batch(bins, y, f + _step(bins, forest, values, s.learning_rate))

        if first + s.trees_per_round < s.n_trees:
            # Written to the shared folder: later rounds don't repeat this one.
            blocks = blocks.mapInArrow(moved, BLOCK).checkpoint()
    return model


def fit_quantile_models(
    train: DataFrame,
    features: list[str],
    label: str,
    alphas: list[float],
    settings: BoostSettings | None = None,
) -> dict[float, QuantileModel]:
    """Boost one model per quantile level on ``train`` (numeric features and
    the label). The models are independent, so their jobs run side by side."""
    s = settings or BoostSettings()
    names = [f"_x_{i}" for i in range(len(features))]
    rows = train.select(*[c.alias(n) for c, n in zip(_inputs(features), names)], F.col(label).cast("double").alias("_y")).where("_y is not null")
    shares = [k / s.max_bins for k in range(1, s.max_bins)]
    found = rows.agg(
        F.percentile_approx("_y", [float(a) for a in alphas], 10_000), *[F.percentile_approx(n, shares, 10_000) for n in names]
    ).first()
    if found[0] is None:
        raise ValueError("no training rows")
    edges = [sorted(set(values)) for values in found[1:]]
    models = [QuantileModel(a, list(features), float(v), s.learning_rate, edges) for a, v in zip(alphas, found[0])]
    blocks = _blocks(rows, edges).repartition(train.sparkSession.sparkContext.defaultParallelism).checkpoint()
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        return dict(zip(alphas, pool.map(lambda m: _boost(blocks, m, s), models)))


def predict(df: DataFrame, models: dict[str, QuantileModel]) -> DataFrame:
    """Add each model's log-scale output as the column it is named by (NULL
    inputs count as 0)."""

    def scorer(model: QuantileModel):
        def scored(*columns: pa.Array) -> pa.Array:
            bins = _binned(columns, model.edges)
            start = np.full(bins.shape[1], model.init)
            return pa.array(sum((_step(bins, forest, values, model.learning_rate) for forest, values in model.rounds), start))

        return F.arrow_udf(scored, "double")

    return df.select("*", *[scorer(m)(*_inputs(m.features)).alias(name) for name, m in models.items()])


# storage

_MODEL = """alpha double, features array<string>, init double, learning_rate double, edges array<array<double>>,
    rounds array<struct<trees: array<struct<features: array<int>, cuts: array<int>>>, leaves: array<array<double>>>>, trained_from string"""


def save_models(spark: SparkSession, models: dict[float, QuantileModel], path: str, trained_from: str = "") -> None:
    """Store the models below ``path`` as a new version, with a note of what
    they were trained from. Readers see it once it is whole."""
    version = layers.new_version(path)
    rows = []
    for a, m in models.items():
        rounds = [([(t.features, t.cuts) for t in forest.trees], values) for forest, values in m.rounds]
        rows.append((float(a), m.features, m.init, m.learning_rate, m.edges, rounds, trained_from))
    spark.createDataFrame(rows, _MODEL).coalesce(1).write.parquet(posixpath.join(version, "models"))
    layers.publish(spark, version)


def _stored(spark: SparkSession, path: str) -> tuple[str, dict]:
    version = layers.current_version(spark, path)
    if version is None:
        return "", {}
    return version, {r["alpha"]: r for r in spark.read.parquet(posixpath.join(version, "models")).collect()}


def trained_from(spark: SparkSession, path: str) -> str | None:
    """What the stored models were trained from; None without any."""
    return next((r["trained_from"] for r in _stored(spark, path)[1].values()), None)


def load_models(spark: SparkSession, path: str, alphas: list[float]) -> dict[float, QuantileModel]:
    """Reload stored models; a missing model is an error naming it."""
    version, found = _stored(spark, path)
    if not found:
        raise FileNotFoundError(f"no stored demand models at {path}; train them first")
    missing = [a for a in alphas if a not in found]
    if missing:
        raise FileNotFoundError(f"stored demand models for quantiles {missing} are missing at {version}")

    return {
        a: QuantileModel(
            a,
            list(found[a]["features"]),
            found[a]["init"],
            found[a]["learning_rate"],
            found[a]["edges"],
            [(Forest([Tree(t["features"], t["cuts"]) for t in r["trees"]]), r["leaves"]) for r in found[a]["rounds"]],
        )
        for a in alphas
    }

"""Quantile boosting on made-up rows: calibration, stored models and
independence of how the rows are dealt."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import boosting
from shelfcast.operators.boosting import BoostSettings

FEATURES = ["size", "noise", "constant"]
ALPHAS = [0.1, 0.5, 0.9]
SMALL = BoostSettings(n_trees=30, learning_rate=0.2, max_depth=3, trees_per_round=4)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    data = []
    for _ in range(3000):
        size = rng.randrange(10)
        data.append((size, rng.random(), 1.0, math.log1p(max(1, round(size * rng.uniform(0.5, 3))))))
    return spark.createDataFrame(data, "size int, noise double, constant double, y double")


@pytest.fixture(scope="module")
def models(rows):
    return boosting.fit_quantile_models(rows, FEATURES, "y", ALPHAS, SMALL)


def _loss(actual, forecast, alpha):
    return (alpha * (actual - forecast).clip(lower=0) + (1 - alpha) * (forecast - actual).clip(lower=0)).mean()


def test_quantiles_fit_better_than_constants(rows, models):
    found = boosting.predict(rows, {f"q{a}": models[a] for a in ALPHAS}).toPandas()
    for a in ALPHAS:
        trees = [tree for forest, _ in models[a].rounds for tree in forest.trees]
        assert len(trees) == SMALL.n_trees
        assert all(tree.numNodes <= 2 * 2**SMALL.max_depth - 1 for tree in trees)
        assert _loss(found.y, found[f"q{a}"], a) < 0.8 * _loss(found.y, found.y.quantile(a), a)
        assert (found.y < found[f"q{a}"]).mean() <= a + 0.1
        assert (found.y <= found[f"q{a}"] + 1e-6).mean() >= a - 0.1
    # Small values are common, yet large products have a higher low quantile.
    assert found[found["size"] == 9]["q0.1"].min() > math.log1p(2)


def test_trees_do_not_depend_on_how_rows_are_dealt(rows):
    few = BoostSettings(**{**vars(SMALL), "n_trees": 8})
    once = boosting.fit_quantile_models(rows, FEATURES, "y", ALPHAS, few)
    again = boosting.fit_quantile_models(rows.repartition(5).orderBy("noise"), FEATURES, "y", ALPHAS, few)
    for a in ALPHAS:
        for (forest, leaves), (other, other_leaves) in zip(once[a].rounds, again[a].rounds, strict=True):
            assert forest.toDebugString.split("\n")[1:] == other.toDebugString.split("\n")[1:]
            assert leaves == other_leaves


def test_stored_models_predict_the_same(spark, rows, models, scratch):
    boosting.save_models(spark, models, scratch)
    loaded = boosting.load_models(spark, scratch, ALPHAS)
    both = boosting.predict(rows, {"kept": models[0.5], "loaded": loaded[0.5]})
    assert both.where("kept != loaded").count() == 0
    assert boosting.trained_from(spark, scratch) == ""


def test_missing_models_are_named(spark, scratch):
    with pytest.raises(FileNotFoundError, match="no stored demand models"):
        boosting.load_models(spark, f"{scratch}/none", ALPHAS)


def test_no_rows(rows):
    with pytest.raises(ValueError, match="no training rows"):
        boosting.fit_quantile_models(rows.limit(0), FEATURES, "y", ALPHAS, SMALL)


def test_leaf_values_are_exact_quantiles(spark):
    rng = random.Random(5)
    # Half of the residuals are equal, so many rows share the range of a quantile.
    data = [(rng.choice([0.25, rng.gauss(0, 1)]), [rng.randrange(3), rng.randrange(200)]) for _ in range(20_000)]
    rows = spark.createDataFrame(data, "_r double, _leaf array<int>").repartition(4)
    for alpha in ALPHAS:
        leaves = {}
        for value, at in data:
            for tree, leaf in enumerate(at):
                leaves.setdefault((tree, leaf), []).append(value)
        expected = {k: sorted(v)[max(math.ceil(alpha * len(v)), 1) - 1] for k, v in leaves.items()}
        found = boosting._leaf_quantiles(rows, alpha).collect()
        assert len(found) == len(expected) and {(r["_tree"], r["_at"]): r["value"] for r in found} == expected


def test_leaves_are_found_while_rows_are_read(spark):
    def read(batches):
        for batch in batches:
            values = batch.column("x").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array([[int(x) % 2, 1] for x in values], pa.list_(pa.int32()))], ["_r", "_leaf"])

    rows = spark.range(10, numPartitions=3).select(F.col("id").cast("double").alias("x"))
    found = boosting._leaf_quantiles(rows, 0.5, [2.0, 6.0], read).collect()
    assert {(r["_tree"], r["_at"]): r["value"] for r in found} == {(0, 0): 4.0, (0, 1): 5.0, (1, 1): 4.0}


def test_rows_reach_the_leaves_whose_quantiles_they_set(spark, rows):
    few = BoostSettings(n_trees=1, trees_per_round=1, learning_rate=1.0, max_depth=2, column_share=1.0)
    model = boosting.fit_quantile_models(rows, FEATURES, "y", [0.5], few)[0.5]
    (forest, leaves), = model.rounds
    tree = forest.trees[0]
    table = rows.toPandas()
    expected = {}
    for size, noise, constant, y in table.itertuples(index=False):
        at = 0
        for _ in range(few.max_depth):
            feature, cut = tree.features[at], tree.cuts[at]
            edges = [*model.edges[feature], math.inf]
            at = 2 * at + 1 + ((size, noise, constant)[feature] > edges[min(cut, len(edges) - 1)])
        expected.setdefault(at - 3, []).append(y - model.init)
    assert len(expected) == 4 and min(map(len, expected.values())) >= few.min_rows_per_leaf
    for leaf, left in expected.items():
        assert leaves[0][leaf] == sorted(left)[math.ceil(0.5 * len(left)) - 1]

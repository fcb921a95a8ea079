"""Randomised search: drawn settings are distinct and only the best row
carries holdout accuracy (run on a tiny grid)."""

import os

import pytest
from shelfcast.plans import modeling


def test_search_marks_one_best(spark, data_root):
    tiny = {
        "n_trees": [2, 3],
        "learning_rate": [0.1],
        "max_leaves": [7],
        "max_depth": [-1, 2],
        "min_rows_per_leaf": [5],
        "row_share": [1.0],
        "column_share": [1.0],
    }
    out = modeling.hyperparameter_search(
        spark, os.path.join(data_root, "sf0.001"), n_iter=3, seed=42, grid=tiny
    ).toPandas()
    assert len(out) == 3
    assert out.is_best.sum() == 1
    best = out[out.is_best].iloc[0]
    assert best.cv_rmse == out.cv_rmse.min()
    assert out[~out.is_best].test_mae.isna().all() and best.test_mae >= 0

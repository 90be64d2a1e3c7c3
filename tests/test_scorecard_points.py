"""The scorecard adds up to the model's credit score; shared boosted fits change no score."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from scorecast.ml import models as M
from scorecast.ml.preprocessors import fit_woe_preprocessor


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(12)
    rows = []
    for i in range(300):
        x, colour = rng.choice([None, rng.gauss(0, 2)]), rng.choice(["red", "blue", None])
        y = int((x or 0) + (colour == "red") + rng.gauss(0, 1) > 0.8)
        rows.append((i, x, 7.0, colour, y))
    train = spark.createDataFrame(rows, "id long, x double, same double, colour string, y int")
    pre = fit_woe_preprocessor(train, "y", ["x", "same"], (), ["colour"], add_missing=False)
    return train, PipelineModel([*pre.stages, M.fit_logistic(pre.transform(train), 1.0, label="y")])


def test_first_trees_equal_a_shorter_fit(spark):
    rng = random.Random(4)
    rows = [(Vectors.dense([rng.random(), rng.random()]), rng.randrange(2)) for _ in range(200)]
    data = M.with_balanced_weights(spark.createDataFrame(rows, ["features", "label"]), "label")

    def scores(model):
        return [tuple(r.rawPrediction) for r in model.transform(data).collect()]
    long, short = (M.fit_boosted(data, n, 0.1, min_rows=5) for n in (12, 5))
    assert scores(M.first_trees(long, 5)) == scores(short) != scores(long)


def test_grid_fits_once_per_learning_rate(spark, monkeypatch):
    rng, fits = random.Random(9), []
    rows = [(Vectors.dense([rng.random()]), float(i % 2), i % 3) for i in range(90)]
    data = spark.createDataFrame(rows, ["features", "label", "fold"])
    fit = M.fit_boosted
    monkeypatch.setattr(M, "fit_boosted", lambda *a, **k: fits.append(a[1:]) or fit(
        *a, **k, weight_col=None, min_rows=2))
    grid = [{"n_estimators": n, "learning_rate": r} for n in (2, 4) for r in (0.1, 0.3)]

    def search(candidates):
        return [auc for _, auc in M.cross_validate(data, candidates, lambda _: PipelineModel([]))]
    shared = search(M.risk_candidates((), grid))
    assert sorted(fits) == [(4, 0.1)] * 3 + [(4, 0.3)] * 3
    assert shared == [search(M.risk_candidates((), [g]))[0] for g in grid]

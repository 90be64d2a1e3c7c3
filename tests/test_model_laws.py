"""Laws of the fitted models on small rows built by the test."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from scorecast.ml import models as M


def _schema(target: str = "label") -> T.StructType:
    return T.StructType([T.StructField("features", VectorUDT()),
                         T.StructField(target, T.DoubleType())])


def _rows(n=120, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rnd.gauss(0, 1), rnd.gauss(0, 1)
        y = 1 if a + 0.5 * b + rnd.gauss(0, 0.7) > 0.3 else 0
        rows.append((Vectors.dense([a, b]), float(y)))
    rows.append((Vectors.dense([0.0, 0.0]), 1.0))   # an odd row at the origin
    rows.append((Vectors.dense([0.0, 0.0]), 0.0))   # and its contradicting twin
    return rows


def test_logistic_penalised_gradient_is_zero(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, _schema())
    C = 1.0
    model = M.fit_logistic(df, C)
    w = model.coefficients.toArray()
    b = model.intercept
    X = np.array([r[0].toArray() for r in rows])
    y = np.array([r[1] for r in rows])
    p = 1 / (1 + np.exp(-(X @ w + b)))
    grad_w = C * X.T @ (p - y) + w
    grad_b = C * np.sum(p - y)
    assert np.all(np.abs(grad_w) < 1e-3 * len(rows)) and abs(grad_b) < 1e-3 * len(rows)


def test_boosted_beats_class_rate(spark):
    rows = _rows(200)
    df = M.with_balanced_weights(spark.createDataFrame(rows, _schema()),
                                 "label")
    model = M.fit_boosted(df, 20, 0.1, min_rows=5)
    scored = M.probability_of_one(model.transform(df)).select("label", "p").collect()
    y = np.array([r.label for r in scored])
    p = np.clip(np.array([r.p for r in scored]), 1e-12, 1 - 1e-12)
    rate = y.mean()
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    assert loss < base and np.all((p >= 0) & (p <= 1))


def test_one_class_training_still_gives_two_classes(spark):
    rows = [(Vectors.dense([float(i), 1.0]), 0.0) for i in range(30)]
    df = spark.createDataFrame(rows, _schema())
    lr = M.fit_logistic(df, 1.0)
    p = M.probability_of_one(lr.transform(df)).select("p").collect()
    assert all(r.p <= 1e-6 for r in p)


def test_regressor_beats_the_mean(spark):
    rnd = random.Random(5)
    rows = [(Vectors.dense([x, rnd.random()]), 3.0 * x + rnd.gauss(0, 0.1))
            for x in [rnd.random() for _ in range(150)]]
    df = spark.createDataFrame(rows, _schema("y"))
    model = M.fit_regressor(df, "y", n_estimators=20)
    got = model.transform(df).select("y", "prediction").collect()
    y = np.array([r.y for r in got])
    pred = np.array([r.prediction for r in got])
    assert np.mean((y - pred) ** 2) < np.var(y)


def test_best_candidate_ties_go_to_grid_order():
    a = M.Candidate("logistic", {"C": 0.01}, None)
    b = M.Candidate("logistic", {"C": 0.1}, None)
    c = M.Candidate("boosted", {"n_estimators": 100}, None)
    best = M.best_per_model([(a, 0.7), (b, 0.7), (c, None)])
    assert best["logistic"][0] is a and best["boosted"][0] is c
    assert M.params_text({"n_estimators": 200, "learning_rate": 0.05}) == \
        "n_estimators=200,learning_rate=0.05"
    assert M.params_text({"C": 0.1}) == "C=0.1"

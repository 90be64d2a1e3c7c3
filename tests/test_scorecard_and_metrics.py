"""Score card, bands, heuristic, WoE, metrics and outlier fences on hand-derived cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from scorecast.operators import metrics as M
from scorecast.operators import profiling as P
from scorecast.operators import woe as W

SCORES = [  # p, default score, band, flag (p > 0.5), score with base odds 19
    (0.01, 850, "Very Low Risk", 0, 719), (0.05, 850, "Very Low Risk", 0, 600),
    (0.5, 812, "Very Low Risk", 0, 388), (0.7, 751, "Very Low Risk", 1, 326),
    (0.8, 712, "Low Risk", 1, 300), (0.95, 600, "Medium Risk", 1, 300),
    (0.99, 481, "High Risk", 1, 300), (0.999, 314, "Very High Risk", 1, 300),
    (1.0, 300, "Very High Risk", 1, 300),
]


def test_woe_fixture(spark):
    x = list(range(1, 9))
    y = [0, 0, 0, 1, 0, 1, 1, 1]
    df = spark.createDataFrame([(float(a), b) for a, b in zip(x, y)], "x double, y int")
    edges = {"x": [1.0, 4.5, 8.0]}
    bins = {r.bin: r for r in W.woe_bins(df, ["x"], "y", edges).collect()}
    assert bins[1].woe == pytest.approx(math.log(3)) and bins[2].woe == pytest.approx(-math.log(3))
    iv = W.iv_table(W.woe_bins(df, ["x"], "y", edges)).first().iv
    assert iv == pytest.approx(math.log(3))
    woes = W.woe_lookup(W.woe_bins(df, ["x"], "y", edges).collect(), ["x"])["x"]
    probe = spark.createDataFrame([(v,) for v in (1.0, 4.5, 4.6, 8.0, 0.0, 9.0, None)], "x double")
    got = [r.w for r in probe.select(W.woe_value(F.col("x"), edges["x"], woes).alias("w")).collect()]
    l3 = math.log(3)
    assert got == pytest.approx([l3, l3, -l3, -l3, 0.0, 0.0, 0.0])


def test_quantile_edges_match_fixture(spark):
    df = spark.createDataFrame([(float(a),) for a in range(1, 9)], "x double")
    edges = W.quantile_edges(df, ["x"], [0.0, 0.5, 1.0])["x"]
    assert edges == [1.0, 4.5, 8.0]


def test_one_class_woe_is_zero(spark):
    df = spark.createDataFrame([(float(a), 0) for a in range(10)], "x double, y int")
    assert all(r.woe == 0 and r.iv == 0 for r in W.woe_bins(df, ["x"], "y").collect())


def test_classification_and_auc_fixture(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, p double")
    m = M.classification_metrics(df).first()
    assert (m.n, m.accuracy, m.recall) == (4, 0.75, 1.0)
    assert m.precision == pytest.approx(2 / 3) and m.f1 == pytest.approx(0.8)
    assert M.roc_auc(df).first().auc == pytest.approx(0.875)
    one = spark.createDataFrame([(0, 0.1), (0, 0.5)], "y int, p double")
    assert M.roc_auc(one).first().auc is None


def test_auc_matches_pair_count(spark):
    import random
    rnd = random.Random(7)
    pairs = [(rnd.randint(0, 1), rnd.choice([0.1, 0.2, 0.3, 0.35, 0.9])) for _ in range(300)]
    df = spark.createDataFrame(pairs, "y int, p double")
    pos = [p for y, p in pairs if y == 1]
    neg = [p for y, p in pairs if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert M.roc_auc(df).first().auc == pytest.approx(want)


def test_regression_metrics_constant_target(spark):
    exact = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "y double, prediction double")
    off = spark.createDataFrame([(5.0, 4.0), (5.0, 5.0)], "y double, prediction double")
    assert M.regression_metrics(exact).first().r2 == 1.0
    assert M.regression_metrics(off).first().r2 == 0.0


def test_outlier_fences_fixture(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 12])],
                               "TransactionId string, x double")
    assert P.iqr_fences(df, "x") == (-3.0, 9.0)
    assert [r.x for r in P.iqr_outliers(df, "x").collect()] == [12.0]
    assert P.iqr_outliers(df, "x", upper_from="q3").count() == 0

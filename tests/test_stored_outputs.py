"""Stored outputs follow their inputs; streams and scoring give whole, right results."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from scorecast.ml import models as M
from scorecast.operators.quantiles import exact_quantiles
from scorecast.plans.inputs import score_requests, transactions


def split_folder(source: str, target: str) -> tuple[str, object]:
    """A data folder with the first half of the transactions; returns the second half too."""
    table = pq.read_table(os.path.join(source, "txn_raw.parquet"))
    folder = os.path.join(target, "txn_raw.parquet")
    os.makedirs(folder)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    requests = pq.read_table(os.path.join(source, "score_requests.parquet"))
    pq.write_table(requests, os.path.join(target, "score_requests.parquet"))
    return folder, table.slice(half)


def test_folds_of_one_class_are_not_fitted(spark):
    data = spark.range(20).select((F.col("id") % 5).cast("int").alias("fold"), F.lit(0).alias("y"))

    def fail(*_):
        raise AssertionError("nothing to fit")
    found = M.cross_validate(data, [M.Candidate("m", {}, fail)], fail, label="y")
    assert [auc for _, auc in found] == [None]


def test_quantile_rank_is_exact(spark):
    values = spark.range(91).select(F.col("id").cast("double").alias("x"))
    assert exact_quantiles(values, ["x"], [0.7]).first()["value"] == 63.0

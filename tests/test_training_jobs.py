"""The training jobs end to end on the smallest tables: their stored outputs keep their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from scorecast.operators import split


@pytest.mark.parametrize("sorted_keys", [0, 100_000])
@pytest.mark.parametrize("n, fraction", [(0, 0.2), (1, 0.2), (10, 0.2), (997, 0.2), (50, 1.0), (50, 0.0)])
def test_split_takes_the_first_keys_by_hash(spark, monkeypatch, sorted_keys, n, fraction):
    monkeypatch.setattr(split, "SORTED_KEYS", sorted_keys)
    keys = spark.range(n).select(F.concat(F.lit("k"), "id").alias("key"))
    taken = split.first_by_hash(keys, "key", fraction, seed=7)
    ordered = [r.key for r in keys.orderBy(split._hash("key", 7, "split"), "key").collect()]
    got = {r.key for r in keys.where(taken).collect()}
    assert got == set(ordered[:math.ceil(n * fraction - 1e-9)])

"""Reproducible train/test splits, stratified folds and class weights.

Assignments depend only on the key and the seed (a 64-bit hash), never on
row order or partitioning.  Splits of an exact size find the hash that parts both sides; folds
rank the hashes with the bucketed running counts of ``ordering``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.operators.ordering import rows_before

# Keys that one task may sort to find where a split lies.
SORTED_KEYS = 100_000


def _hash(key: str, seed: int, salt: str):
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key))


def first_by_hash(keys: DataFrame, key: str, fraction: float, seed: int) -> Column:
    """A condition that holds for exactly ceil(fraction * n) of the n ``keys``.

    ``keys`` has one row per key, none of them null.  The condition compares a row's hash with that
    of the last key taken, so it flags any table with the column ``key`` without a join.  That last key
    is found by counting keys per leading bits of the hash, with more bits for the one group that
    holds it, until few keys are left to sort.
    """
    hashed = keys.select(_hash(key, seed, "split").alias("h"), F.col(key).alias("key"))
    left, group = None, hashed
    for shift in (48, 32, 16, 0):
        # At most 65,536 counts come back.
        counts = sorted(tuple(r) for r in group.groupBy(F.shiftright("h", shift)).count().collect())
        if left is None:
            left = math.ceil(sum(n for _, n in counts) * fraction - 1e-9)
            if left <= 0:
                return F.lit(False)
        for bits, n in counts:
            if n >= left:
                break
            left -= n
        group = group.where(F.shiftright("h", shift) == bits)
        if n <= SORTED_KEYS:
            break
    last = group.orderBy("h", "key").offset(left - 1).first()
    h = _hash(key, seed, "split")
    return (h < last["h"]) | ((h == last["h"]) & (F.col(key) <= last["key"]))


def train_test_split(df: DataFrame, key: str = "CustomerId", test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``is_test``: exactly ceil(test_fraction * n) rows by hash rank.

    ``df`` holds one row per ``key``.  The split is unstratified.
    """
    return df.withColumn("is_test", first_by_hash(df.select(key), key, test_fraction, seed))


def stratified_folds(df: DataFrame, key: str = "CustomerId", label: str = "label",
                     folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0..folds-1): within each label, hash rank modulo ``folds``.

    Fold sizes within a label differ by at most one.
    """
    keyed = (df.select(key, label).withColumn("_h", _hash(key, seed, "fold"))
             .withColumn("_one", F.lit(1)))
    ranked = rows_before(keyed, ["_h", key], ["_one"], by=[label])
    fold = (F.col("_one_before") % F.lit(folds)).cast("int")
    return df.join(ranked.select(key, fold.alias("fold")), key, "inner")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights per label present: N / (2 n)."""
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.select("label", F.col("n").cast("long"),
                         (total.cast("double") / (F.lit(2.0) * F.col("n"))).alias("weight"))

"""Counting repeated rows of tables that one task could not hold."""

from __future__ import annotations

from scorecast.operators import profiling


def test_equal_rows_are_counted_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(profiling, "COMPARED_ROWS", 50)
    # Made-up rows: each comes twice, with zeros of either sign and missing values.
    rows = [(str(i) if i % 7 else None, i % 5, zero) for i in range(300) for zero in (0.0, -0.0)]
    df = spark.createDataFrame(rows, "TransactionId string, FraudResult int, Amount double")
    assert profiling._in_small_shares(df).rdd.getNumPartitions() == 13
    distinct = len({r[:2] for r in rows})
    assert tuple(profiling.duplicate_count(df).first()) == (600, distinct, 600 - distinct)

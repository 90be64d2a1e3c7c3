"""Stored tables: versions replace each other for readers without deleting data."""

from __future__ import annotations

import os

from scorecast.schemas import HISTORY_SCHEMA
from scorecast.sources.tables import read_history, read_table, write_table


def test_rewrite_replaces_for_readers_and_keeps_versions(spark, scratch):
    path = os.path.join(scratch, "t")
    write_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    write_table(spark.createDataFrame([(3,)], "x int"), path)
    assert [r.x for r in read_table(spark, path).collect()] == [3]
    assert len(os.listdir(os.path.join(path, "v"))) == 2


def test_round_trip_keeps_rows_nulls_and_types(spark, scratch):
    rows = [("a", None, 1.5), ("a", None, 1.5), (None, 2, None)]
    df = spark.createDataFrame(rows, "s string, i int, d double")
    path = os.path.join(scratch, "rt")
    write_table(df, path)
    back = read_table(spark, path)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_missing_history_reads_empty(spark, scratch):
    empty = read_history(spark, os.path.join(scratch, "never-written"))
    assert empty.schema == HISTORY_SCHEMA and empty.count() == 0

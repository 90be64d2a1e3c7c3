"""Histories as of each transaction, and histories that grow by new files."""

from __future__ import annotations

import math
import os
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from scorecast.operators import moments
from scorecast.operators.drift import drift_report

ROWS = "TransactionId string, CustomerId string, Amount double, TransactionStartTime string"


def statistics_of(amounts: list[float]) -> tuple:
    mean = statistics.fmean(amounts) if amounts else None
    return (sum(amounts), mean, len(amounts), statistics.stdev(amounts) if len(amounts) > 1 else 0.0)


def same(got, want) -> bool:
    return got == want or None not in (got, want) and got == pytest.approx(want, rel=1e-9, abs=1e-6)


def made_up_transactions() -> list[tuple]:
    """Few instants, so that many rows share one; nulls, replays and amounts far apart."""
    rng, start = random.Random(6), datetime(2024, 3, 1, 22)
    rows = []
    for i in range(500):
        at = start + timedelta(minutes=20 * rng.randrange(40))
        customer = rng.choice(["a", "a", "a", "b", " b", None])
        amount = rng.choice([None, 0.0, 1e7, -3.25, rng.uniform(-90, 900), 1_000_000.25])
        rows.append((f"t{i}", customer, amount, rng.choice([at.isoformat() + "Z"] * 9 + [None, "NaT"])))
    return rows + rng.choices(rows, k=60)


def test_history_before_each_row_equals_brute_force(spark):
    rows = made_up_transactions()
    table = spark.createDataFrame(rows, ROWS).repartition(3).withColumn("count_txn", F.lit("replaced"))
    got = moments.point_in_time_history(table).collect()
    assert len(got) == len(rows)

    def usable(r):
        return r[1] is not None and r[3] not in (None, "NaT")
    want = {r: statistics_of([x[2] for x in rows if usable(x) and x[1] == r[1] and x[3] < r[3]
                              and x[2] is not None]) if usable(r) else (None,) * 4 for r in rows}
    for r in got:
        assert all(map(same, r[4:], want[r[:4]])), (r, want[r[:4]])


def test_later_rows_change_no_earlier_history(spark):
    rows = [r for r in made_up_transactions() if r[3] and r[3] != "NaT"]
    cut = sorted(r[3] for r in rows)[len(rows) // 2]

    def before_cut(table):
        found = moments.point_in_time_history(spark.createDataFrame(table, ROWS))
        return sorted(map(str, found.where(F.col("TransactionStartTime") < cut).collect()))
    assert before_cut(rows) == before_cut([r for r in rows if r[3] < cut])


def test_drift_of_shares_worked_out_by_hand(spark):
    old = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b"), (None, None)], "x double, c string")
    new = spark.createDataFrame([(1.0, "a"), (9.0, "new"), (None, "new"), (-1.0, None)], "x double, c string")
    got = {r.feature: r for r in drift_report(old, new, ["x"], ["c"]).collect()}
    # x: 1.0 keeps its quarter, 2.0 and 3.0 lose theirs, half is outside the edges, nulls stay.
    gone, come = (1e-6 - 0.25) * math.log(1e-6 / 0.25), (0.5 - 1e-6) * math.log(0.5 / 1e-6)
    assert got["x"][1:3] == (4, 4) and same(got["x"].psi, 2 * gone + come)
    # c: "a" falls from a half to a quarter, "b" goes, "new" comes with a half.
    assert same(got["c"].psi, 0.25 * math.log(2) + gone + come)
    assert (got["x"].unseen_share, got["c"].unseen_share) == (0.5, 0.5)
    nothing = drift_report(old, new.limit(0), ["x"], ["c"]).collect()
    assert [r[1:] for r in nothing] == [(4, 0, None, None)] * 2
    assert all(r.psi == 0 for r in drift_report(old, old, ["x"], ["c"]).collect())

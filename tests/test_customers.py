"""Customer aggregates, RFM, ranks, loan targets and last values."""

from __future__ import annotations

import pytest
from scorecast.plans.sql import load

QUERIES = ["customer_aggregates", "rfm_metrics", "rfm_risk_score", "loan_targets",
           "customer_last_row"]


EDGE_ROWS = [
    # made-up rows for the test: seq, customer, amount, time
    (1, "A", 100.0, "2018-11-15 02:18:49"),
    (2, "A", -20.0, "2018-11-20 23:00:00"),
    (3, "A", 40.0, "2018-11-17 01:00:00"),
    (4, "B", 500.0, "2018-11-21 01:00:00"),
    (5, "C", -30.0, "2018-11-01 12:00:00"),
    (6, "D", None, "2018-11-10 00:00:00"),
    (7, None, 70.0, "2018-11-05 00:00:00"),
]


def _edge(spark):
    return spark.createDataFrame(
        EDGE_ROWS, "seq int, CustomerId string, Amount double, TransactionStartTime string")


def test_average_rank_matches_pandas(spark):
    import pandas as pd
    from hypothesis import given, settings, strategies as st

    from scorecast.operators.ordering import average_rank

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40),
           st.booleans(), st.sampled_from([0, 1_000_000]))
    def check(values, ascending, single_task_rows):
        # single_task_rows=0 forces the range-bucketed plan
        rows = [(i, None if v is None else float(v)) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, "id int, v double")
        got = {r.id: r.rk for r in average_rank(df, "v", "rk", ascending,
                                                single_task_rows=single_task_rows).collect()}
        want = pd.Series([r[1] for r in rows]).rank(ascending=ascending, method="average")
        for i, w in enumerate(want):
            assert (got[i] is None and pd.isna(w)) or got[i] == w

    check()


def test_bucketed_quantiles_match_single_task(spark):
    from scorecast.operators.quantiles import exact_quantiles, quantile_table

    rows = [(float(v % 97) * 1.5, float(v % 13)) for v in range(2000)]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    small = quantile_table(exact_quantiles(df, ["a", "b"], probs))
    bucketed = quantile_table(exact_quantiles(df, ["a", "b"], probs, single_task_rows=0))
    assert small == bucketed
    import numpy as np
    for i, c in enumerate(["a", "b"]):
        want = np.quantile(np.array([r[i] for r in rows]), probs)
        assert np.allclose(small[c], want)

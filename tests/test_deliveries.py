"""Cleaning and encoding delivered rows, and holding labels and models against outcomes."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from scorecast.operators.cleaning import (INVALID_TIME, MISSING_AMOUNT, MISSING_CUSTOMER, MISSING_ID,
                                          one_per_transaction, one_spelling)
from scorecast.plans import deliveries
from scorecast.plans.inputs import transactions
from scorecast.plans.sql import load
from scorecast.schemas import CATEGORICAL_FEATURES, TRANSACTION_SCHEMA
from scorecast.sources.tables import read_table
from tests.oracle import assert_matches_sql

AT = "2024-07-01T00:00:00Z"


def row(i, customer="C1", category="x", amount=1.0, time=AT, currency="kes"):
    """A transaction made up for the test."""
    return (i, customer, currency, "254", "P1", "Pr1", category, " ", amount, 1.0, time, "2", 0)


def test_clean_table_matches_sql_and_quarantines_the_rest(spark, mid_dir, scratch):
    target = os.path.join(scratch, "unusable")
    clean = deliveries.clean_transactions(spark, mid_dir, quarantine=target)
    assert_matches_sql(clean, load("clean_transactions"), mid_dir)
    refused = read_table(spark, target)
    reasons = [r.reason for df in (transactions(spark, mid_dir), deliveries.delivered_rows(spark, mid_dir))
               for r in one_spelling(df).select("reason").collect()]
    assert refused.count() == sum(r is not None for r in reasons) > 0
    assert refused.where("file_name IS NOT NULL").count() > 0


def test_spelling_and_reasons(spark):
    rows = [row(" 1 ", " C1 ", " Voice Credit"), row("2", "  "), row("3", amount=float("nan")),
            row("4", time="2024-02-30 10:00:00"), row(None, None)]
    got = one_spelling(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()
    assert [r.reason for r in got] == [None, MISSING_CUSTOMER, MISSING_AMOUNT, INVALID_TIME,
                                       MISSING_ID]
    first = got[0]
    assert (first.TransactionId, first.CustomerId, first.ProductCategory, first.CurrencyCode,
            first.ChannelId) == (" 1 ", "C1", "voice_credit", "KES", None)


def test_last_usable_delivery_stays_whole_and_cleaning_again_changes_nothing(spark):
    rows = [(None, None, *row("1", category="old")), ("a", 9, *row("1", category=None)),
            ("b", 1, *row("1", amount=None)), ("a", 10, *row("1", category=None, amount=5.0)),
            (None, None, *row("2")), (None, None, *row("2"))]
    place = ["file_name", "line_no"]
    df = spark.createDataFrame(rows, "file_name string, line_no long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA.fields))
    clean = one_per_transaction(one_spelling(df).where("reason IS NULL"), place)
    got = {r.TransactionId: r for r in clean.collect()}
    assert len(got) == 2 and got["1"].Amount == 5.0 and got["1"].ProductCategory is None
    again = one_per_transaction(one_spelling(clean.withColumns(
        {c: F.lit(None) for c in place})).where("reason IS NULL"), place)
    assert {r.TransactionId: r for r in again.collect()} == got


def test_export_is_encoded_by_what_the_history_taught(spark, mid_dir):
    encoded = deliveries.woe_encode_export(spark, mid_dir)
    rows = encoded.join(deliveries.delivered_rows(spark, mid_dir), ["file_name", "line_no"]).collect()
    assert len(rows) == deliveries.delivered_rows(spark, mid_dir).count() == encoded.count()
    history = transactions(spark, mid_dir).toPandas()
    bad = history.FraudResult == 1
    for c in CATEGORICAL_FEATURES:
        share = {v: [max((part[c] == v).sum() / len(part), 1e-6) for part in (history[~bad],
                                                                             history[bad])]
                 for v in history[c].dropna().unique()}
        for r in rows:
            want = math.log(share[r[c]][0] / share[r[c]][1]) if r[c] in share else 0.0
            assert r[f"{c}_woe"] == pytest.approx(want, abs=1e-9), (c, r[c])
    assert all(r.Amount_woe == 0 for r in rows if r.Amount is None)


def test_backtest_query_covers_every_customer(spark, small_dir):
    found = deliveries.label_backtest(spark, small_dir).collect()
    known = {r.CustomerId for r in transactions(spark, small_dir).select("CustomerId").collect()}
    later = [r for r in deliveries.delivered_rows(spark, small_dir).collect()
             if r.CustomerId in known - {None}]
    assert sum(r.customers for r in found) == len(known - {None})
    assert sum(r.returned for r in found) == len({r.CustomerId for r in later})
    assert sum(r.new_amount for r in found) == pytest.approx(sum(r.Amount or 0 for r in later))
    assert sum(r.is_least_engaged for r in found) == 1

"""Splits, folds, preprocessors, clustering laws and stream restarts."""

from __future__ import annotations

import math
import os
import tempfile
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from scorecast.ml.preprocessors import fit_woe_preprocessor
from scorecast.operators.split import stratified_folds, train_test_split

# Transactions made up for the test.
ONE_ROW = [("row-a", "shop-7", 640.5, 642.0, "2023-03-08T17:40:05Z", "KES", "254",
            "bill_payment", "4", "ChannelId_1", "ProviderId_2", "ProductId_31")]
ONE_ROW_SCHEMA = ("TransactionId string, CustomerId string, Amount double, Value double, "
                  "TransactionStartTime string, CurrencyCode string, CountryCode string, "
                  "ProductCategory string, PricingStrategy string, ChannelId string, "
                  "ProviderId string, ProductId string")


def test_woe_preprocessor_keeps_a_vector_without_selection(spark):
    raw = spark.createDataFrame(ONE_ROW, ONE_ROW_SCHEMA).withColumn("y", F.lit(0))
    model = fit_woe_preprocessor(raw, "y")
    out = model.transform(raw).select(vector_to_array("features").alias("f")).first().f
    assert out == [1.0] * 7


def test_split_is_exact_and_order_free(spark):
    df = spark.range(0, 1001).select(F.concat(F.lit("C"), F.col("id")).alias("CustomerId"))
    a = {r.CustomerId: r.is_test for r in train_test_split(df).collect()}
    b = {r.CustomerId: r.is_test for r in train_test_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b and sum(a.values()) == math.ceil(0.2 * 1001)


def test_folds_are_balanced(spark):
    df = spark.range(0, 503).select(F.concat(F.lit("C"), F.col("id")).alias("CustomerId"),
                                    (F.col("id") % 7 == 0).cast("int").alias("label"))
    rows = stratified_folds(df).collect()
    for lab in (0, 1):
        sizes = [sum(1 for r in rows if r.label == lab and r.fold == k) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1
    assert len({r.CustomerId for r in rows}) == 503

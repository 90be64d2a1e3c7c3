"""Weight of evidence for tables that mix numbers and text."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from scorecast.ml.stages import WoEEncoder, WoEEncoderModel


def test_mixed_table_fits_saves_and_reloads(spark, scratch):
    shops = ["a"] * 4 + ["b"] * 4 + [None]
    bad = [1, 0, 0, 0, 1, 1, 1, 0, 0]
    df = spark.createDataFrame([(float(i), s, y) for i, (s, y) in enumerate(zip(shops, bad))],
                               "x double, shop string, y int")
    model = WoEEncoder(inputCols=["x", "shop"], outputCols=["x_woe", "shop_woe"],
                       labelCol="y").fit(df)
    model.write().save(os.path.join(scratch, "woe"))
    again = WoEEncoderModel.load(os.path.join(scratch, "woe"))
    new = df.union(spark.createDataFrame([(3.0, "never seen", 0)], df.schema))
    got = {r.shop: r.shop_woe for r in again.transform(new).collect()}
    # Four bad and five good rows; the one without a shop counts in the totals.
    assert got == pytest.approx({"a": math.log((3 / 5) / (1 / 4)), "b": math.log((1 / 5) / (3 / 4)),
                                 None: 0.0, "never seen": 0.0})
    alone = WoEEncoder(inputCols=["x"], outputCols=["only"], labelCol="y").fit(df)
    both = alone.transform(again.transform(new))
    assert both.where(F.col("only") != F.col("x_woe")).count() == 0
    assert again.information_values["x"] == pytest.approx(alone.information_values["x"])
    assert again.information_values["shop"] > 0

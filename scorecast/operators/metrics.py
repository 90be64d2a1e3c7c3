"""Evaluation metrics as distributed aggregates.

ROC AUC is exact: scores are grouped per distinct value and the negatives
ranked below each positive come from the bucketed running totals in
``ordering``, so no sort of the whole table lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.operators.ordering import rows_before


def classification_metrics(df: DataFrame, label: str = "y", score: str = "p",
                           threshold: float = 0.5) -> DataFrame:
    """n, accuracy, and precision, recall and F1 of class 1 at ``p >= threshold``.

    A zero denominator gives 0.
    """
    y = F.col(label).cast("int")
    pred = (F.col(score) >= F.lit(threshold)).cast("int")
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(pred == y, 1)).alias("_correct"),
                 F.count(F.when((pred == 1) & (y == 1), 1)).alias("_tp"),
                 F.count(F.when(pred == 1, 1)).alias("_pp"),
                 F.count(F.when(y == 1, 1)).alias("_ap"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    staged = agg.select("n", ratio("_correct", "n").alias("accuracy"),
                        ratio("_tp", "_pp").alias("precision"), ratio("_tp", "_ap").alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return staged.select(F.col("n").cast("long"), "accuracy", "precision", "recall",
                         f1.alias("f1"))


def roc_auc(df: DataFrame, label: str = "y", score: str = "p") -> DataFrame:
    """Exact area under the ROC curve, ties counting one half.

    One row: positives, negatives, auc (null when either class is absent).
    """
    y = F.col(label).cast("int")
    per_score = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("_s")).agg(
        F.count(F.when(y == 1, 1)).alias("_pos"), F.count(F.when(y == 0, 1)).alias("_neg"))
    ordered = rows_before(per_score, ["_s"], ["_neg"])
    part = ordered.agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_before") + F.col("_neg") / 2.0))
        .alias("_area"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")))
    return part.select(F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                       F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
                       auc.alias("auc"))


def regression_metrics(df: DataFrame, label: str = "y", prediction: str = "prediction") -> DataFrame:
    """n, mean squared error and R^2 (1 - mse / population variance of y).

    With a constant target R^2 is 1 when every prediction is exact, else 0.
    """
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                 F.var_pop(y).alias("_var"))
    r2 = (F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
          .when(F.col("mse") == 0, F.lit(1.0)).when(F.col("n") > 0, F.lit(0.0)))
    return agg.select(F.col("n").cast("long"), "mse", r2.alias("r2"))

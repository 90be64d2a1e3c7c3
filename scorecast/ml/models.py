"""Risk classifiers, loan regressors and cross-validated tuning on MLlib.

* Logistic regression: sum-of-losses objective with an L2 penalty of
  inverse strength ``C``; MLlib's mean-loss objective matches it with
  ``regParam = 1 / (C n)`` and no standardization.
* Boosted trees: log-loss gradient boosting with balanced class weights
  ``n / (2 n_class)``; MLlib grows trees by depth, so depth 5 stands in for
  31 leaves.
* Tuning: stratified folds; preprocessing is refitted once per fold (it
  reads the label), then every (fold, candidate) fit runs concurrently from
  driver threads, since each fit is itself a distributed job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import SparkContext, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier,
                                       LogisticRegression)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOGISTIC_GRID = [{"C": c} for c in (0.01, 0.1, 1.0, 10.0)]
BOOSTED_GRID = [{"n_estimators": n, "learning_rate": r} for n in (100, 200) for r in (0.05, 0.1)]


#: Fits run a job per iteration, so small training sets are kept in few tasks.
ROWS_PER_TASK = 20_000


def in_few_tasks(train: DataFrame, n_rows: int) -> DataFrame:
    """The rows in no more tasks than their number is worth; large sets keep theirs."""
    return train.coalesce(1 + n_rows // ROWS_PER_TASK)


def with_balanced_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Add ``weight_col`` = N / (2 n_label) for each row's label."""
    counts = df.groupBy(F.col(label).alias("_lab")).agg(F.count(F.lit(1)).alias("_n"))
    total = df.select(F.count(F.lit(1))).scalar()
    weights = counts.select("_lab", (total.cast("double") / (2.0 * F.col("_n"))).alias(weight_col))
    # at most two labels: the weight table is size-bounded
    return df.join(F.broadcast(weights), df[label] == weights["_lab"], "left").drop("_lab")


def binary_label(df: DataFrame, label: str) -> DataFrame:
    """The label as a double carrying two-class metadata.

    MLlib otherwise infers the number of classes from the largest label it
    sees, so a training set holding one class would yield a one-class model.
    """
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": label}}
    return df.withColumn(label, F.col(label).cast("double").alias(label, metadata=meta))


def fit_logistic(train: DataFrame, C: float = 1.0, features: str = "features",
                 label: str = "label", max_iter: int = 1000, n_rows: int | None = None):
    n = n_rows if n_rows is not None else train.count()
    labelled = binary_label(train, label)
    classes = labelled.agg(F.count_distinct(label)).first()[0]
    # With one class present the fit is that constant class.  The binomial
    # family's constant-label shortcut points to class 1 whatever the class,
    # while the multinomial one returns the observed class with both
    # probabilities, so it stands in for that case only.
    family = "binomial" if classes >= 2 else "multinomial"
    lr = LogisticRegression(featuresCol=features, labelCol=label, regParam=1.0 / (C * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=1e-6, family=family)
    return lr.fit(labelled)


def fit_boosted(train: DataFrame, n_estimators: int = 100, learning_rate: float = 0.1,
                features: str = "features", label: str = "label", weight_col: str | None = "weight",
                max_depth: int = 5, min_rows: int = 20, seed: int = 42):
    gbt = GBTClassifier(featuresCol=features, labelCol=label, maxIter=n_estimators,
                        stepSize=learning_rate, maxDepth=max_depth, minInstancesPerNode=min_rows,
                        maxBins=255, lossType="logistic", seed=seed)
    if weight_col:
        gbt = gbt.setWeightCol(weight_col)
    return gbt.fit(binary_label(train, label))


def fit_regressor(train: DataFrame, label: str, n_estimators: int = 100,
                  learning_rate: float = 0.1, features: str = "features", max_depth: int = 5,
                  seed: int = 42):
    gbt = GBTRegressor(featuresCol=features, labelCol=label, maxIter=n_estimators,
                       stepSize=learning_rate, maxDepth=max_depth, maxBins=255,
                       lossType="squared", seed=seed)
    return gbt.fit(train)


def probability_of_one(predictions: DataFrame, out: str = "p") -> DataFrame:
    return predictions.withColumn(out, vector_to_array(F.col("probability"))[1])


def params_text(params: dict) -> str:
    return ",".join(f"{k}={v:g}" if isinstance(v, float) else f"{k}={v}"
                    for k, v in params.items())


def first_trees(model: GBTClassificationModel, n: int) -> GBTClassificationModel:
    """The model as it was after ``n`` rounds of boosting.

    Rounds only add trees, so this equals a fit with ``n`` rounds and the same seed.
    """
    jvm, new_array = model._java_obj, SparkContext._active_spark_context._gateway.new_array
    java = SparkContext._active_spark_context._jvm
    trees = new_array(java.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    weights = new_array(java.double, n)
    for i, (tree, weight) in enumerate(zip(jvm.trees()[:n], jvm.treeWeights())):
        trees[i], weights[i] = tree, weight
    cut = GBTClassificationModel(java.org.apache.spark.ml.classification.GBTClassificationModel(
        f"{model.uid}_{n}", trees, weights, model.numFeatures, model.numClasses))
    return cut.setFeaturesCol(model.getFeaturesCol())


@dataclass
class Candidate:
    """Parameters to try, and how to fit them.

    When candidates are compared, those of a ``group`` share one fit of ``largest``, from
    which ``cut`` makes each one's model.
    """

    model: str
    params: dict
    fit: Callable[[DataFrame, int], object]
    group: object = None
    largest: Callable[[DataFrame, int], object] | None = None
    cut: Callable[[object], object] | None = None


def risk_candidates(logistic_grid: Sequence[dict] = LOGISTIC_GRID,
                    boosted_grid: Sequence[dict] = BOOSTED_GRID,
                    label: str = "label") -> list[Candidate]:
    out = [Candidate("logistic", dict(g),
                     lambda df, n, g=g: fit_logistic(df, g["C"], label=label, n_rows=n))
           for g in logistic_grid]
    # One fit with the most trees gives the candidates with fewer, too.
    most = {r: max(g["n_estimators"] for g in boosted_grid if g["learning_rate"] == r)
            for r in {g["learning_rate"] for g in boosted_grid}}
    for g in boosted_grid:
        n_trees, rate = g["n_estimators"], g["learning_rate"]

        def fit(df, _, k=n_trees, rate=rate):
            return fit_boosted(df, k, rate, label=label)
        out.append(Candidate("boosted", dict(g), fit, ("boosted", rate),
                             lambda df, n, fit=fit, rate=rate: fit(df, n, most[rate]),
                             lambda model, k=n_trees: first_trees(model, k)))
    return out


def cross_validate(data: DataFrame, candidates: Sequence[Candidate],
                   fit_preprocessor: Callable[[DataFrame], PipelineModel],
                   label: str = "label", fold_col: str = "fold",
                   parallelism: int = 4, prepare: Callable[[DataFrame], DataFrame] | None = None
                   ) -> list[tuple[Candidate, float]]:
    """Mean validation ROC AUC of every candidate over the folds.

    A validation fold of one class has no AUC, so nothing is fitted for it.
    Candidates without any scored fold have None.
    """
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", numBins=0)
    found = data.groupBy(fold_col).agg(F.count_distinct(label).alias("classes")).collect()
    scored = sorted(r[fold_col] for r in found if r["classes"] == 2)

    def prep(k: int):
        train = data.where(F.col(fold_col) != k)
        valid = data.where(F.col(fold_col) == k)
        pre = fit_preprocessor(train)
        tr = pre.transform(train)
        if prepare is not None:
            tr = prepare(tr)
        n = train.count()
        tr = in_few_tasks(tr, n).persist(StorageLevel.MEMORY_AND_DISK)
        va = pre.transform(valid).persist(StorageLevel.MEMORY_AND_DISK)
        return tr, va, n

    with ThreadPoolExecutor(max(1, parallelism)) as pool:
        prepared = dict(zip(scored, pool.map(prep, scored)))

    groups: dict[object, list[int]] = {}
    for ci, candidate in enumerate(candidates):
        groups.setdefault(ci if candidate.group is None else candidate.group, []).append(ci)

    def run(task):
        k, members = task
        tr, va, n = prepared[k]
        first = candidates[members[0]]
        fitted = (first.largest or first.fit)(tr, n)
        models = [candidates[ci].cut(fitted) if first.cut else fitted for ci in members]
        return members, [evaluator.evaluate(m.transform(binary_label(va, label))) for m in models]

    tasks = [(k, members) for members in groups.values() for k in scored]
    scores: dict[int, list[float]] = {ci: [] for ci in range(len(candidates))}
    try:
        with ThreadPoolExecutor(max(1, parallelism)) as pool:
            for members, aucs in pool.map(run, tasks):
                for ci, auc in zip(members, aucs):
                    scores[ci].append(auc)
    finally:
        for tr, va, _ in prepared.values():
            tr.unpersist()
            va.unpersist()
    return [(c, sum(scores[i]) / len(scores[i]) if scores[i] else None)
            for i, c in enumerate(candidates)]


def best_per_model(results: Sequence[tuple[Candidate, float]]) -> dict[str, tuple[Candidate, float]]:
    """Highest mean AUC per model name, ties to the first in grid order."""
    best: dict[str, tuple[Candidate, float]] = {}
    for cand, auc in results:
        score = float("-inf") if auc is None else auc
        if cand.model not in best:
            best[cand.model] = (cand, auc)
            continue
        held = best[cand.model][1]
        if score > (float("-inf") if held is None else held):
            best[cand.model] = (cand, auc)
    return best

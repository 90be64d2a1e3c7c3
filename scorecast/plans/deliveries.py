"""Jobs that take in a newly delivered CSV export."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.functions.scorecard import score_card
from scorecast.ml.models import probability_of_one
from scorecast.ml.stages import WoEEncoder
from scorecast.operators import moments as M
from scorecast.operators.cleaning import CLEAN_COLUMNS, one_per_transaction, one_spelling
from scorecast.operators.customers import customer_last_row
from scorecast.operators.drift import drift_report as drift_between
from scorecast.operators.features import feature_job as add_features
from scorecast.operators.validation import label_backtest as backtest
from scorecast.plans.inputs import csv_lines, transactions
from scorecast.plans.training import (_lock, artifacts, attach_label, customer_labels,
                                      label_customers, load_risk_model, train_risk_models)
from scorecast.schemas import (AGGREGATE_COLUMNS, AMOUNT, CATEGORICAL_FEATURES, CUSTOMER_ID, LABEL,
                               TRANSACTION_COLUMNS)
from scorecast.session import materialize
from scorecast.sources.csv_export import parse_csv_lines
from scorecast.sources.tables import (is_stored, job_dir, load_model, read_history, read_table,
                                      save_model, write_table)
from scorecast.sources.transactions import clean_numbers

STATE_SCHEMA = f"CustomerId string, moments {M.MOMENTS_TYPE}, file_name string"


def delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delivered CSV export, with NaN as null."""
    return clean_numbers(parse_csv_lines(csv_lines(spark, data_dir)))


def _moments_by_customer(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(CUSTOMER_ID).isNotNull()).groupBy(CUSTOMER_ID).agg(
        M.moments_of(F.col(AMOUNT)).alias("moments"))


def history_state(rows: DataFrame) -> DataFrame:
    """The state of a history over ``rows``, from which it can grow by delivered files.

    It has a row (CustomerId, moments) per customer and a row (file_name) per file that
    was counted.  Both are one table, so that a stopped job never leaves a file's amounts without
    its name.
    """
    return _moments_by_customer(rows).withColumn("file_name", F.lit(None).cast("string"))


def grown_state(state: DataFrame, lines: DataFrame) -> DataFrame | None:
    """The state with all files in ``lines`` that it doesn't hold yet; None if it holds all."""
    counted = state.where(F.col("file_name").isNotNull()).select("file_name")
    lines = lines.join(counted, "file_name", "left_anti")
    files = lines.select("file_name").distinct()
    if files.isEmpty():
        return None
    gained = _moments_by_customer(clean_numbers(parse_csv_lines(lines))).withColumnRenamed(
        "moments", "gained")
    customers = state.where(F.col("file_name").isNull()).join(gained, CUSTOMER_ID, "full")
    merged = M.merged(*[F.coalesce(F.col(c), M.no_moments()) for c in ("moments", "gained")])
    names = files.union(counted).select(
        F.lit(None).cast("string").alias(CUSTOMER_ID),
        F.lit(None).cast(M.MOMENTS_TYPE).alias("moments"), "file_name")
    return customers.select(CUSTOMER_ID, merged.alias("moments"),
                            F.lit(None).cast("string").alias("file_name")).union(names)


def customer_history_incremental(spark: SparkSession, data_dir: str,
                                 history: str | None = None) -> DataFrame:
    """Refresh the customer history from delivered CSV files, without earlier transactions.

    The transaction export is read once, when there is no state yet.  Each file counts once,
    whatever the order of delivery and however often the job runs.  The refreshed history
    replaces the table at ``history``; pass ``scoring.history_path(...)`` for scoring to use it.
    By default it is kept apart, so that scores still follow from the export alone.
    """
    base = f"{artifacts(spark, data_dir)}/refreshed"
    history = history or f"{base}/history"
    with _lock(base):
        if not is_stored(spark, f"{base}/state"):
            write_table(history_state(transactions(spark, data_dir)), f"{base}/state")
        grown = grown_state(read_table(spark, f"{base}/state"), csv_lines(spark, data_dir))
        if grown is not None:
            write_table(grown, f"{base}/state")
        customers = read_table(spark, f"{base}/state").where(F.col("file_name").isNull())
        write_table(customers.select(CUSTOMER_ID, *M.amount_aggregates(F.col("moments"))), history)
        return read_history(spark, history)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delivered CSV export with the transactions that models learned from."""
    return drift_between(transactions(spark, data_dir), delivered_rows(spark, data_dir),
                         ["Amount", "Value"], CATEGORICAL_FEATURES)


def clean_transactions(spark: SparkSession, data_dir: str,
                       quarantine: str | None = None) -> DataFrame:
    """Merge the export and the delivered CSV files into one clean, stored transaction table.

    Each transaction has one row: the last one delivered, or that of the export.  Unusable rows
    are written with their reason, file and line to ``quarantine`` (or the job's own folder).
    A rerun replaces both tables.
    """
    base = job_dir(spark, "clean-transactions", data_dir)
    place = ["file_name", "line_no"]
    export = transactions(spark, data_dir).select(
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"),
        *TRANSACTION_COLUMNS)
    # Written once, as both tables are parts of it.
    rows = materialize(one_spelling(export.unionByName(
        delivered_rows(spark, data_dir).select(*place, *TRANSACTION_COLUMNS))))
    write_table(rows.where("reason IS NOT NULL").select("reason", *place, *CLEAN_COLUMNS),
                quarantine or f"{base}/quarantine")
    write_table(one_per_transaction(rows.where("reason IS NULL"), place), f"{base}/clean")
    return read_table(spark, f"{base}/clean")


def woe_encode_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence of each delivered row's values, learned from the export's fraud reports.

    The encoder is saved and reloaded, as a later job would use it.
    """
    columns = ["Amount", "Value", *CATEGORICAL_FEATURES]
    encoded = [f"{c}_woe" for c in columns]
    path = f"{job_dir(spark, 'woe-encoder', data_dir)}/encoder"
    encoder = WoEEncoder(inputCols=columns, outputCols=encoded, labelCol="FraudResult")
    save_model(spark, PipelineModel([encoder.fit(transactions(spark, data_dir))]), path)
    return load_model(spark, path).transform(delivered_rows(spark, data_dir)).select(
        "file_name", "line_no", *encoded)


def label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the customers of each labelled cluster did in the export that followed."""
    return backtest(customer_labels(spark, data_dir), delivered_rows(spark, data_dir))


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A current credit score for each customer of the export and the delivered files.

    All transactions together are labelled (1: the least engaged customers), processed and
    trained on anew.  The processed table, the models and the scores replace those of the last run.
    """
    base = job_dir(spark, "customer-scores", data_dir)
    rows = materialize(transactions(spark, data_dir).select(*TRANSACTION_COLUMNS).unionByName(
        delivered_rows(spark, data_dir).select(*TRANSACTION_COLUMNS)))
    labels = materialize(label_customers(rows, "least_engaged"))
    write_table(attach_label(add_features(rows), labels), f"{base}/processed")
    customers = materialize(customer_last_row(read_table(spark, f"{base}/processed")))
    train_risk_models(customers, base)
    _, model = load_risk_model(spark, base)
    # Preprocessing overwrites its inputs, so the customer's values are kept beside them.
    kept = F.struct(CUSTOMER_ID, *AGGREGATE_COLUMNS, F.col(LABEL).alias("label")).alias("_in")
    scored = probability_of_one(model.transform(customers.select("*", kept)), "_p")
    card = score_card("_p", F.lit(None), F.lit(None))
    write_table(scored.select("_in.*", *[card[c].alias(c) for c in (
        "risk_probability", "is_high_risk", "credit_score", "risk_band")]), f"{base}/scores")
    return read_table(spark, f"{base}/scores")

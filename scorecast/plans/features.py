"""Row-level feature queries over a data folder's transaction export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.functions.scorecard import heuristic_scores as heuristic_columns
from scorecast.operators import customers as C
from scorecast.operators import features as X
from scorecast.operators import moments as M
from scorecast.plans.inputs import transactions
from scorecast.schemas import AGGREGATE_COLUMNS, TRANSACTION_COLUMNS


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's time text as an instant and as written."""
    df = X.parse_times(transactions(spark, data_dir))
    return df.select("TransactionId", "TransactionStartTime", "event_time", "local_time")


def datetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of month, month and year of each transaction's time."""
    df = X.datetime_features(transactions(spark, data_dir))
    return df.select("TransactionId", "TransactionStartTime", "txn_hour", "txn_day",
                     "txn_month", "txn_year")


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and customer amount aggregates on every transaction."""
    return X.feature_job(transactions(spark, data_dir))


def attach_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its customer's four amount aggregates."""
    df = transactions(spark, data_dir)
    return X.attach_aggregates(df, C.customer_aggregates(df))


def point_in_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its customer's amount aggregates as known just before it.

    Training on these shows a model what scoring sees: no later transaction, nor the row itself.
    """
    rows = M.point_in_time_history(transactions(spark, data_dir).select(
        "TransactionId", "CustomerId", "Amount", "TransactionStartTime"))
    return rows.select("TransactionId", "CustomerId", *AGGREGATE_COLUMNS)


def ensure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with every missing model input added as a null column."""
    return X.ensure_columns(transactions(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen model inputs of the processed rows, numeric first."""
    return X.select_features(feature_job(spark, data_dir))


def positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with a positive amount."""
    return X.positive_amounts(transactions(spark, data_dir))


def loan_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of customers with loan targets, targets appended."""
    return X.loan_training_set(transactions(spark, data_dir))


def heuristic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount-only risk and loan estimates per transaction."""
    df = transactions(spark, data_dir)
    cols = heuristic_columns(F.col("Amount"))
    return df.select("TransactionId", "Amount", *[c.alias(k) for k, c in cols.items()])


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` transactions in time order (missing times first)."""
    df = transactions(spark, data_dir)
    return df.orderBy(C.transaction_order()).limit(n).select(*TRANSACTION_COLUMNS)

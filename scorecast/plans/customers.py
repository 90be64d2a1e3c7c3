"""Customer-level queries over a data folder's transaction export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.operators import customers as C
from scorecast.plans.inputs import transactions
from scorecast.session import materialize


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, count and sample deviation of amounts per customer."""
    return C.customer_aggregates(transactions(spark, data_dir))


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per customer from one pass over the export, the per-customer part stored once."""
    parts = materialize(C.rfm_parts(transactions(spark, data_dir)))
    return C.rfm_from_parts(parts)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return rfm_table(spark, data_dir)


def rfm_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM metrics with the rank-sum risk score per customer."""
    rfm = materialize(rfm_table(spark, data_dir))
    return C.rfm_risk_score(rfm).select(
        "CustomerId", "recency", "frequency", "monetary", "risk_score")


def least_engaged_customers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` customers with the lowest RFM rank-sum score.

    Lowest score means least recent, least frequent and lowest spending.  Ties
    are broken by customer id; customers without a parseable time are left
    out.  The limit is the report itself (a top-k), applied after a global
    sort that Spark runs as a per-partition top-k merge.
    """
    scored = rfm_risk_score(spark, data_dir).where(F.col("risk_score").isNotNull())
    return scored.orderBy(F.col("risk_score").asc(), F.col("CustomerId").asc()).limit(top)


def loan_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan amount and duration per customer with positive amounts."""
    return C.loan_targets(transactions(spark, data_dir))


def customer_last_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's last non-null value per customer, in time order."""
    return C.customer_last_row(transactions(spark, data_dir))

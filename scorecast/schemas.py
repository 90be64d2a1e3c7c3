"""Column roles and declared schemas of the transaction data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of a transaction export, in file order.
TRANSACTION_COLUMNS = [
    "TransactionId", "CustomerId", "CurrencyCode", "CountryCode", "ProviderId",
    "ProductId", "ProductCategory", "ChannelId", "Amount", "Value",
    "TransactionStartTime", "PricingStrategy", "FraudResult",
]

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.StringType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.DoubleType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.StringType()),
    T.StructField("FraudResult", T.IntegerType()),
])

CUSTOMER_ID = "CustomerId"
TRANSACTION_ID = "TransactionId"
AMOUNT = "Amount"
TIME_TEXT = "TransactionStartTime"

# Calendar parts and per-customer aggregates added by the feature job.
CALENDAR_COLUMNS = ["txn_hour", "txn_day", "txn_month", "txn_year"]
AGGREGATE_COLUMNS = ["total_txn_amount", "avg_txn_amount", "count_txn", "std_txn_amount"]

# Model inputs: ten numeric and seven categorical columns.
NUMERIC_FEATURES = [
    "Amount", "Value", "total_txn_amount", "avg_txn_amount", "count_txn",
    "std_txn_amount", "txn_hour", "txn_day", "txn_month", "txn_year",
]
CATEGORICAL_FEATURES = [
    "CurrencyCode", "CountryCode", "ProductCategory", "PricingStrategy",
    "ChannelId", "ProviderId", "ProductId",
]

LABEL = "is_high_risk"

HISTORY_SCHEMA = T.StructType([
    T.StructField("CustomerId", T.StringType()),
    T.StructField("total_txn_amount", T.DoubleType()),
    T.StructField("avg_txn_amount", T.DoubleType()),
    T.StructField("count_txn", T.LongType()),
    T.StructField("std_txn_amount", T.DoubleType()),
])

# Fields of a scoring request.
REQUEST_STRING_FIELDS = [
    "CurrencyCode", "CountryCode", "ProductCategory", "PricingStrategy",
    "ChannelId", "ProviderId", "ProductId",
]

REQUEST_STREAM_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

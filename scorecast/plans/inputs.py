"""Loading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorecast.sources.transactions import read_transactions, table_path


def transactions(spark: SparkSession, data_dir: str, with_row_key: bool = False) -> DataFrame:
    """The raw transaction export ``txn_raw`` of a data folder."""
    return read_transactions(spark, table_path(data_dir, "txn_raw"), with_row_key)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV export text, one row per line (``txn_csv_lines``)."""
    from scorecast.schemas import CSV_LINES_SCHEMA
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(data_dir, "txn_csv_lines"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring request messages (``score_requests``)."""
    from scorecast.schemas import REQUEST_STREAM_SCHEMA
    return spark.read.schema(REQUEST_STREAM_SCHEMA).parquet(
        table_path(data_dir, "score_requests"))

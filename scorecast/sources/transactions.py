"""Reading the transaction export with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.schemas import TRANSACTION_SCHEMA


def clean_numbers(df: DataFrame, cols=("Amount", "Value")) -> DataFrame:
    """Turn NaN into null so that comparisons and aggregates treat it as missing."""
    return df.withColumns({
        c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in cols if c in df.columns
    })


def read_transactions(spark: SparkSession, path: str, with_row_key: bool = False) -> DataFrame:
    """The raw transaction table (Parquet), typed by the declared schema.

    Column pruning and filters still reach the Parquet scan; declaring the
    schema only stops the reader from trusting whatever the files say.
    ``with_row_key`` adds ``_row_key``, the file path and row position of each
    row: a stable identity for rows that are otherwise exact copies, taken
    from the scan itself without a shuffle.
    """
    df = spark.read.schema(TRANSACTION_SCHEMA).parquet(path)
    if with_row_key:
        key = F.concat_ws("#", F.col("_metadata.file_path"),
                          F.col("_metadata.row_index").cast("string"))
        df = df.select("*", key.alias("_row_key"))
    return clean_numbers(df)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"

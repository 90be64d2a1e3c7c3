"""One clean transaction table from several deliveries.

Deliveries repeat lines, spell the same value in several ways and hold rows that no later
job can use.  Cleaning gives each value one spelling, names what is wrong with unusable rows and
keeps one row per transaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecast.functions.timestamps import event_time
from scorecast.schemas import AMOUNT, CUSTOMER_ID, TIME_TEXT, TRANSACTION_COLUMNS, TRANSACTION_ID
from scorecast.sources.transactions import clean_numbers

MISSING_ID = "missing_transaction_id"
MISSING_CUSTOMER = "missing_customer"
MISSING_AMOUNT = "missing_amount"
INVALID_TIME = "invalid_time"

CLEAN_COLUMNS = [*TRANSACTION_COLUMNS, "event_time"]


def one_spelling(df: DataFrame) -> DataFrame:
    """Transactions with one spelling per value, their instant and what makes them unusable.

    Text loses spaces at both ends, and text without anything else becomes null; transaction ids
    stay as written.  Categories are lower-case with '_' for inner spaces, currencies upper-case.
    NaN becomes null.  ``reason`` names the first missing value that every later job needs, and is
    null for usable rows.  Cleaning clean rows changes nothing.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
            and f.name in TRANSACTION_COLUMNS and f.name != TRANSACTION_ID]
    trimmed = clean_numbers(df).withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in text})
    spelled = trimmed.withColumns({
        "ProductCategory": F.replace(F.lower("ProductCategory"), F.lit(" "), F.lit("_")),
        "CurrencyCode": F.upper("CurrencyCode"),
        "event_time": event_time(F.col(TIME_TEXT))})
    reason = (F.when(F.col(TRANSACTION_ID).isNull(), MISSING_ID)
              .when(F.col(CUSTOMER_ID).isNull(), MISSING_CUSTOMER)
              .when(F.col(AMOUNT).isNull(), MISSING_AMOUNT)
              .when(F.col("event_time").isNull(), INVALID_TIME))
    return spelled.withColumn("reason", reason)


def one_per_transaction(df: DataFrame, newest: Sequence[str]) -> DataFrame:
    """The row of each transaction id that is greatest in the columns ``newest``, nulls first.

    All values come from that one row.  Copies are dropped before the shuffle, so an id that
    very many lines repeat fills no task.
    """
    rest = [c for c in CLEAN_COLUMNS if c != TRANSACTION_ID]
    # Rows alike in ``newest`` are told apart by their values, never by their place in the input.
    best = F.max(F.struct(*newest, F.struct(*rest).alias("row"))).alias("best")
    return df.groupBy(TRANSACTION_ID).agg(best).select(TRANSACTION_ID, "best.row.*").select(
        CLEAN_COLUMNS)

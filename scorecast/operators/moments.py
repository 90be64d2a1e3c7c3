"""Amount statistics that can be merged: count, sum and squared deviation from the mean.

A column of moments is a struct (n, total, m2).  Merging the moments of two sets of rows
gives those of both together, so a history can grow by new rows alone, and a long history can
be cut into ranges that are worked out side by side.  Deviations are merged around means
instead of from sums of squares, which lose all digits when amounts are large and alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecast.functions.timestamps import event_time
from scorecast.schemas import AGGREGATE_COLUMNS
from scorecast.session import materialize

MOMENTS_TYPE = "struct<n:long,total:double,m2:double>"
MICROS_PER_SLOT = 3_600_000_000


def _struct(n: Column, total: Column, m2: Column) -> Column:
    return F.struct(n.alias("n"), total.alias("total"), m2.alias("m2"))


def moments_of(amount: Column) -> Column:
    """Aggregate: the moments of the non-null amounts in a group."""
    n = F.count(amount)
    return _struct(n, F.coalesce(F.sum(amount), F.lit(0.0)),
                   F.coalesce(F.var_pop(amount) * n, F.lit(0.0)))


def no_moments() -> Column:
    """The moments of no rows."""
    return _struct(F.lit(0).cast("long"), F.lit(0.0), F.lit(0.0))


def merged(a: Column, b: Column) -> Column:
    """The moments of two sets of rows together."""
    n = a["n"] + b["n"]
    apart = a["total"] / a["n"] - b["total"] / b["n"]
    between = F.when((a["n"] > 0) & (b["n"] > 0), apart * apart * a["n"] * b["n"] / n).otherwise(0.0)
    return _struct(n, a["total"] + b["total"], a["m2"] + b["m2"] + between)


def amount_aggregates(moments: Column) -> list[Column]:
    """The four amount aggregates: sum, mean, count and sample deviation."""
    n, total, m2 = (moments[x] for x in ("n", "total", "m2"))
    mean = F.when(n > 0, total / n)
    deviation = F.when(n > 1, F.sqrt(m2 / (n - 1))).otherwise(F.when(n.isNotNull(), 0.0))
    return [c.alias(name) for c, name in zip((total, mean, n, deviation), AGGREGATE_COLUMNS)]


def with_earlier(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Add ``earlier``: the moments of all ``own`` moments before the row, within ``by``.

    ``order`` is unique within ``by``.  Deviations are summed around the group's first mean,
    which every later sum holds, so digits are lost slowly however far amounts lie apart.
    """
    window = Window.partitionBy(*by).orderBy(order)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    n, mean = F.col("own.n"), F.try_divide(F.col("own.total"), F.col("own.n"))
    shifted = df.withColumn("_from_first", F.coalesce(mean - F.first(mean, True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0.0)))
    away = F.col("_from_first")

    def total(x):
        return F.coalesce(F.sum(x).over(before), F.lit(0).cast("long") if x is n else F.lit(0.0))
    sums = shifted.withColumns({
        "_n": total(n), "_total": total(F.col("own.total")), "_away": total(n * away),
        "_square": total(F.col("own.m2") + n * away * away)})
    m2 = F.greatest(F.col("_square") - F.coalesce(F.try_divide(
        F.col("_away") * F.col("_away"), F.col("_n")), F.lit(0.0)), F.lit(0.0))
    return sums.select(*df.columns, _struct(F.col("_n"), F.col("_total"), m2).alias("earlier"))


def point_in_time_history(df: DataFrame, customer_col: str = "CustomerId",
                          amount_col: str = "Amount",
                          time_col: str = "TransactionStartTime") -> DataFrame:
    """Put the customer's amount aggregates as of just before it on every row.

    A row's history is all rows of the same customer at strictly earlier instants,
    repeated rows included.  Rows without a customer or a parseable time belong to no history
    and get nulls.  Columns named like the aggregates are replaced.

    Rows are first counted per customer and instant.  A customer's instants are cut into
    hours, which separate tasks run through; a second, small pass adds up whole hours.  So
    no task reads the whole history of a large account.
    """
    kept = [c for c in df.columns if c not in AGGREGATE_COLUMNS]
    timed = df.select(*kept, event_time(F.col(time_col)).alias("_at"))
    points = timed.where(F.col(customer_col).isNotNull() & F.col("_at").isNotNull()).groupBy(
        customer_col, "_at").agg(moments_of(F.col(amount_col)).alias("own"))
    slot = F.floor(F.unix_micros("_at") / F.lit(MICROS_PER_SLOT)).alias("_slot")
    points = materialize(with_earlier(points.select("*", slot), [customer_col, "_slot"], "_at"))
    slots = points.groupBy(customer_col, "_slot").agg(
        F.max_by(merged(F.col("earlier"), F.col("own")), "_at").alias("own"))
    slots = materialize(with_earlier(slots, [customer_col], "_slot").select(
        customer_col, "_slot", F.col("earlier").alias("_before")))
    history = materialize(points.join(slots, [customer_col, "_slot"]).select(
        customer_col, "_at", merged(F.col("_before"), F.col("earlier")).alias("_history")))
    return timed.join(history, [customer_col, "_at"], "left").select(
        *kept, *amount_aggregates(F.col("_history")))

"""Global running totals and average ranks without a single-partition window.

A window ordered over a whole table runs in one task.  Instead, work runs
over the table of distinct sort values.  A statistics pass sizes each group:
a group of at most ``SINGLE_TASK_ROWS`` distinct values is ranked by one
window task; a larger group is cut into range buckets whose bounds come from
a quantile sketch, running totals are taken inside each bucket in parallel,
and the small table of bucket totals supplies each bucket's offset.  The
result is exact either way: the sketch only decides how work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Largest number of distinct (group, value) rows that one task may rank on its
# own.  Above it the group is split into range buckets ranked in parallel.
SINGLE_TASK_ROWS = 1_000_000


def _bucket_count(df: DataFrame) -> int:
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        n = 200
    return max(1, n)


def rows_before(
    table: DataFrame,
    order: Sequence[str],
    weights: Sequence[str],
    by: Sequence[str] = (),
    buckets: int | None = None,
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add ``<w>_before`` and ``<w>_total`` for each weight column ``w``.

    ``table`` holds one row per distinct ``(by..., order...)`` combination.
    ``<w>_before`` sums ``w`` over the rows of the same ``by`` group that come
    strictly earlier in ``order`` (ascending, lexicographic); ``<w>_total``
    sums it over the whole group.  The first ``order`` column must be numeric;
    it decides the range buckets.  ``by`` should have few groups.

    One statistics pass (row count and sketch bounds per group, collected)
    decides the plan.  Groups no larger than ``single_task_rows`` are ranked
    by a window per group; larger ones are cut into range buckets at the
    sketch bounds, ranked per bucket in parallel and shifted by the running
    totals of earlier buckets.  Either way the result is exact.
    """
    by = list(by)
    order = list(order)
    lead = order[0]
    n_buckets = buckets or _bucket_count(table)
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    keys = by or ["_all"]
    keyed = table if by else table.withColumn("_all", F.lit(0))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if fractions:
        aggs.append(F.percentile_approx(F.col(lead).cast("double"), fractions, 10_000)
                    .alias("_bounds"))
    stats = keyed.groupBy(*keys).agg(*aggs).collect()
    largest = max((r["_rows"] for r in stats), default=0)

    group_all = Window.partitionBy(*keys)
    if largest <= single_task_rows or not fractions:
        running = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, -1)
        out = keyed.withColumns({
            **{f"{w}_before": F.coalesce(F.sum(w).over(running), F.lit(0)) for w in weights},
            **{f"{w}_total": F.sum(w).over(group_all) for w in weights}})
        return out if by else out.drop("_all")

    # Bucket bounds are fitted statistics: a few per group, written as literals.
    def bounds_of(row):
        return F.array(*[F.lit(float(b)) for b in (row["_bounds"] or [])])
    bound_col = None
    for r in stats:
        match = F.lit(True)
        for k in keys:
            match = match & (F.col(k) == F.lit(r[k]))
        bound_col = (F.when(match, bounds_of(r)) if bound_col is None
                     else bound_col.when(match, bounds_of(r)))
    value = F.col(lead).cast("double")
    staged = keyed.withColumn("_bucket", F.coalesce(
        F.size(F.filter(bound_col, lambda b: b < value)), F.lit(0)))

    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    for w in weights:
        staged = staged.withColumn(f"_{w}_in", F.coalesce(F.sum(w).over(inner), F.lit(0)))
    totals = staged.groupBy(*keys, "_bucket").agg(*[F.sum(w).alias(f"_{w}_bt") for w in weights])
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_{w}_bt").over(across), F.lit(0)).alias(f"_{w}_off") for w in weights],
        *[F.sum(f"_{w}_bt").over(group_all).alias(f"{w}_total") for w in weights],
    )
    # groups x buckets rows: the offsets table is size-bounded
    out = staged.join(F.broadcast(offsets), [*keys, "_bucket"], "inner")
    for w in weights:
        out = out.withColumn(f"{w}_before", F.col(f"_{w}_off") + F.col(f"_{w}_in"))
    drop = ["_bucket"] + [c for w in weights for c in (f"_{w}_in", f"_{w}_off")]
    out = out.drop(*drop)
    return out if by else out.drop("_all")


def average_rank(
    df: DataFrame,
    value: str,
    rank_col: str,
    ascending: bool = True,
    by: Sequence[str] = (),
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add ``rank_col``: the 1-based rank of ``value``, ties sharing their mean rank.

    Rows with a null value get a null rank and do not count.  Ranks are taken
    within each ``by`` group.  Counting happens per distinct value first, so a
    value shared by a third of all rows costs one row in the ranking table.
    """
    by = list(by)
    key = F.col(value) if ascending else -F.col(value)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_key", key.cast("double")))
    ordered = rows_before(counts, ["_key"], ["_n"], by, single_task_rows=single_task_rows)
    ranks = ordered.select(
        *by, value,
        (F.col("_n_before") + (F.col("_n") + F.lit(1)) / F.lit(2.0)).cast("double").alias(rank_col))
    return df.join(ranks, [*by, value], "left")


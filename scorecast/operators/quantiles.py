"""Exact and approximate quantiles of several columns at once.

Exact quantiles follow the linear interpolation between order statistics
(rank ``(n - 1) q`` counted from 0).  They are computed without gathering a
column into one buffer: values are counted per distinct value, running counts
come from :func:`scorecast.operators.ordering.rows_before`, and the order
statistics are picked by a join against the handful of wanted ranks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.operators.ordering import rows_before

DECILES = [i / 10 for i in range(11)]


def long_values(df: DataFrame, cols: Sequence[str], name: str = "column_name",
                value: str = "v") -> DataFrame:
    """Unpivot ``cols`` into (column name, double value) rows, nulls dropped."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols]))
    return df.select(pairs.alias("_p")).select("_p.*").where(F.col(value).isNotNull())


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    single_task_rows: int | None = None) -> DataFrame:
    """Rows (column_name, prob_index, prob, value) with exact interpolated quantiles.

    Computed eagerly, like any fit: the distinct-value counts are persisted
    for the few passes that need them, and the (columns x probabilities)
    result comes back as a small DataFrame.  Columns without any non-null
    value produce no rows.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    schema = "column_name string, prob_index int, prob double, value double"
    counts = (long_values(df, cols).groupBy("column_name", "v")
              .agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        extra = {} if single_task_rows is None else {"single_task_rows": single_task_rows}
        ordered = rows_before(counts, ["v"], ["_n"], by=["column_name"], **extra)
        totals = {r["column_name"]: r["t"] for r in
                  counts.groupBy("column_name").agg(F.sum("_n").alias("t")).collect()}
        wanted_rows = []
        for c, total in totals.items():
            for i, p in enumerate(probs):
                # Exact: in floating point, 90 * 0.7 falls short of 63.
                pos = (total - 1) * Fraction(str(p))
                lo = int(pos)
                hi = min(lo + 1 if pos > lo else lo, total - 1)
                for side, k in (("lo", lo), ("hi", hi)):
                    wanted_rows.append((c, i, float(p), float(pos - lo), side, k))
        if not wanted_rows:
            return spark.createDataFrame([], schema)
        wanted = spark.createDataFrame(
            wanted_rows, "_wcol string, prob_index int, prob double, _frac double, _side string, "
                         "_k long")
        # (columns x probabilities x 2) rows: broadcasting them is size-bounded
        hit = ordered.join(
            F.broadcast(wanted),
            (F.col("column_name") == F.col("_wcol"))
            & (F.col("_k") >= F.col("_n_before"))
            & (F.col("_k") < F.col("_n_before") + F.col("_n")),
            "inner").select("column_name", "prob_index", "prob", "_frac", "_side", "v")
        picked = {}
        for r in hit.collect():
            key = (r["column_name"], r["prob_index"], r["prob"])
            picked.setdefault(key, {"_frac": r["_frac"]})[r["_side"]] = r["v"]
    finally:
        counts.unpersist()
    rows = []
    for (c, i, p), got in sorted(picked.items()):
        lo, hi, frac = got["lo"], got["hi"], got["_frac"]
        rows.append((c, i, p, lo if frac == 0 else lo + frac * (hi - lo)))
    return spark.createDataFrame(rows, schema)


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Rows (column_name, prob_index, prob, value) from a quantile sketch.

    Each reported value is one of the column's values; its rank error is at
    most ``1 / accuracy`` of the count.
    """
    long = long_values(df, cols)
    agg = long.groupBy("column_name").agg(
        F.percentile_approx("v", list(probs), accuracy).alias("_qs"))
    return agg.select("column_name", F.posexplode("_qs").alias("prob_index", "value")).select(
        "column_name", "prob_index",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("prob_index") + 1)
        .alias("prob"), "value")


def quantile_table(qdf: DataFrame) -> dict[str, list[float]]:
    """Collect a (small) quantile result into {column: [value per probability]}."""
    out: dict[str, dict[int, float]] = {}
    for r in qdf.collect():
        out.setdefault(r["column_name"], {})[r["prob_index"]] = r["value"]
    return {k: [v[i] for i in sorted(v)] for k, v in out.items()}


def bin_edges(quantiles: Sequence[float]) -> list[float]:
    """Sorted quantile values with repeats removed."""
    edges: list[float] = []
    for q in quantiles:
        if q is None:
            continue
        if not edges or q != edges[-1]:
            edges.append(float(q))
    return edges


def assign_bin(x, edges: Sequence[float]):
    """Right-closed bin index of ``x`` over literal ``edges`` (first bin closed).

    Bin 1 is ``[e0, e1]`` and bin i is ``(e(i-1), e(i)]``; values outside
    ``[e0, en]`` and nulls get null.  A single edge makes a single bin.  The
    bins are a CASE chain over literals, which stays in generated code.
    """
    x = F.col(x) if isinstance(x, str) else x
    if not edges:
        return F.lit(None).cast("int")
    lo, hi = float(edges[0]), float(edges[-1])
    outside = x.isNull() | (x < F.lit(lo)) | (x > F.lit(hi))
    expr = F.when(outside, F.lit(None).cast("int"))
    for i, e in enumerate(edges[1:-1], start=1):
        expr = expr.when(x <= F.lit(float(e)), F.lit(i))
    return expr.otherwise(F.lit(max(len(edges) - 1, 1)))

"""Data profiling: the tables behind the exploration notebook's output.

Each profile is one or two aggregate passes over the table; per-column
results are unpivoted into long tables.  Quartiles are exact by default and
computed without buffering a column in one task (see ``quantiles``);
``*_approx`` variants use sketches for very large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecast.operators.quantiles import approx_quantiles, exact_quantiles, quantile_table

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _long(df_row_cols: list[tuple[str, list]], names: list[str]):
    return F.explode(F.array(*[F.struct(*[v.alias(n) for v, n in zip(vals, names)])
                               for _, vals in df_row_cols]))


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type, non-null count and numeric/text kind per column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"c{i}").cast("long").alias("non_null"),
                     F.lit("numeric" if isinstance(f.dataType, NUMERIC_TYPES) else "text")
                     .alias("kind"))
            for i, f in enumerate(fields)]
    return counts.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and share of rows per column (NaN counts as null)."""
    def is_missing(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count(F.when(is_missing(f), 1)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column_name"),
                     F.col(f"c{i}").cast("long").alias("null_count"),
                     F.try_divide(F.col(f"c{i}").cast("double"), F.col("_n")).alias("null_share"))
            for i, f in enumerate(fields)]
    return agg.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


# Whole rows that one task compares with each other.
COMPARED_ROWS = 500_000


def _in_small_shares(df: DataFrame) -> DataFrame:
    """The rows dealt by value, with more tasks for more rows; equal rows stay together.

    Numbers with a fraction take no part: grouping counts 0.0 and -0.0 as equal, dealing does not.
    """
    keys = [f.name for f in df.schema if not isinstance(f.dataType, T.DoubleType | T.FloatType)]
    rows = df.count()
    return df.repartition(1 + rows // COMPARED_ROWS, *keys) if keys and rows > COMPARED_ROWS else df


def duplicate_count(df: DataFrame) -> DataFrame:
    """Total rows, distinct rows (nulls equal) and rows repeating an earlier one."""
    df = _in_small_shares(df)
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("long").alias("row_count"),
                      F.count(F.lit(1)).cast("long").alias("distinct_rows")).select(
        F.coalesce("row_count", F.lit(0)).alias("row_count"), "distinct_rows",
        (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).alias("duplicates"))


def describe_numeric(df: DataFrame, cols: Sequence[str], approximate: bool = False,
                     accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column."""
    cols = list(cols)
    moments = df.agg(*[a for i, c in enumerate(cols) for a in (
        F.count(F.col(c)).alias(f"n{i}"), F.avg(F.col(c).cast("double")).alias(f"m{i}"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}"),
        F.min(F.col(c).cast("double")).alias(f"lo{i}"),
        F.max(F.col(c).cast("double")).alias(f"hi{i}"))])
    stats = moments.select(F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(i).alias("_pos"),
        F.col(f"n{i}").cast("long").alias("n"), F.col(f"m{i}").alias("mean"),
        F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min_value"),
        F.col(f"hi{i}").alias("max_value")) for i, c in enumerate(cols)])).alias("_r")).select("_r.*")
    probs = [0.25, 0.5, 0.75]
    q = (approx_quantiles(df, cols, probs, accuracy) if approximate
         else exact_quantiles(df, cols, probs))
    quart = q.groupBy("column_name").agg(*[
        F.max(F.when(F.col("prob_index") == i, F.col("value"))).alias(n)
        for i, n in enumerate(["p25", "p50", "p75"])])
    out = stats.join(quart, "column_name", "left").orderBy("_pos")
    return out.select("column_name", "n", "mean", "std", "min_value", "p25", "p50", "p75",
                      "max_value")


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over non-null values; left-closed, the last bin closed."""
    spark = df.sparkSession
    x = F.col(column).cast("double")
    ends = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n")).collect()[0]
    schema = "bin int, lower double, upper double, n bigint"
    if not ends["n"]:
        return spark.createDataFrame([], schema)
    lo, hi = float(ends["lo"]), float(ends["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    idx = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")).orderBy("bin")


def box_stats(df: DataFrame, cols: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest points within the fences) and outlier counts."""
    cols = list(cols)
    spark = df.sparkSession
    table = quantile_table(exact_quantiles(df, cols, [0.25, 0.5, 0.75]))
    aggs, rows = [], []
    for i, c in enumerate(cols):
        if c not in table:
            rows.append((c, None, None, None, None, None, 0))
            continue
        q1, med, q3 = table[c]
        iqr = q3 - q1
        lo_f, hi_f = q1 - whisker * iqr, q3 + whisker * iqr
        x = F.col(c).cast("double")
        aggs += [F.min(F.when(x >= lo_f, x)).alias(f"w{i}lo"),
                 F.max(F.when(x <= hi_f, x)).alias(f"w{i}hi"),
                 F.count(F.when((x < lo_f) | (x > hi_f), 1)).alias(f"o{i}")]
    got = df.agg(*aggs).collect()[0] if aggs else None
    for i, c in enumerate(cols):
        if c in table:
            q1, med, q3 = table[c]
            rows.append((c, q1, med, q3, got[f"w{i}lo"], got[f"w{i}hi"], int(got[f"o{i}"])))
    order = {c: i for i, c in enumerate(cols)}
    rows.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(rows, "column_name string, q1 double, median double, q3 double, "
                                       "lower_whisker double, upper_whisker double, outliers bigint")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count per non-null value of each column, highest first, then by value."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("_p")).select("_p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("n"))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return counts.orderBy(order, F.col("n").desc(), F.col("value").asc())


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values per column.

    Equal values are merged within each task before (column, value) pairs are shuffled.
    """
    def text(f):
        # Adding 0.0 turns -0.0 into 0.0, the same number.
        real = isinstance(f.dataType, (T.FloatType, T.DoubleType))
        return (F.col(f.name) + F.lit(0.0) if real else F.col(f.name)).cast("string")
    pairs = df.select(F.posexplode(F.array(*[text(f) for f in df.schema.fields])).alias(
        "place", "value")).where("value IS NOT NULL").distinct()
    counts = pairs.groupBy("place").agg(F.count(F.lit(1)).alias("n"))
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)),
                                            "place int, column_name string")
    return names.join(F.broadcast(counts), "place", "left").select(
        "column_name", F.coalesce("n", F.lit(0).cast("long")).alias("distinct_values"))


def distinct_counts_approx(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct counts from HyperLogLog++ sketches, exact for small columns.

    Values are unpivoted to (column, 64-bit hash) so that each column keeps
    one sketch per task; columns whose estimate is small are then counted
    exactly (their value sets are small by construction), so small counts are
    never approximations.
    """
    spark = df.sparkSession
    fields = df.schema.fields

    def key(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        return F.when(F.col(f.name).isNotNull(), F.xxhash64(c))

    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), key(f).alias("h")) for i, f in enumerate(fields)]))
        .alias("_p")).select("_p.*")
    est = {r["i"]: r["d"] for r in long.groupBy("i").agg(
        F.approx_count_distinct("h", rsd).alias("d")).collect()}
    small = [f.name for i, f in enumerate(fields) if est.get(i, 0) < exact_below]
    exact = {}
    if small:
        got = df.agg(*[F.count_distinct(F.col(c)).alias(f"e{i}")
                       for i, c in enumerate(small)]).collect()[0]
        exact = {c: got[f"e{i}"] for i, c in enumerate(small)}
    rows = [(f.name, int(exact.get(f.name, est.get(i, 0)))) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "column_name string, distinct_values bigint")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Null with fewer than two such rows or a constant column.  All pairs come
    from one aggregate pass.
    """
    cols = list(cols)
    pairs = [(a, b) for a in cols for b in cols]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_sxy(y, x).alias(f"xy{i}"), F.regr_sxx(y, x).alias(f"xx{i}"),
                 F.regr_syy(y, x).alias(f"yy{i}"), F.regr_count(y, x).alias(f"n{i}")]
    agg = df.agg(*aggs)

    def corr(i):
        value = F.try_divide(F.col(f"xy{i}"), F.sqrt(F.col(f"xx{i}") * F.col(f"yy{i}")))
        return F.when((F.col(f"n{i}") >= 2) & (F.col(f"xx{i}") > 0) & (F.col(f"yy{i}") > 0),
                      F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0)))
    rows = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                     corr(i).alias("corr")) for i, (a, b) in enumerate(pairs)]
    return agg.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def iqr_fences(df: DataFrame, column: str, factor: float = 1.5,
               upper_from: str = "q1") -> tuple[float | None, float | None]:
    """Lower and upper IQR fences of a column (exact quartiles).

    ``upper_from="q1"`` keeps the long-standing upper fence ``q1 + 1.5 iqr``;
    ``"q3"`` gives the textbook ``q3 + 1.5 iqr``.
    """
    table = quantile_table(exact_quantiles(df, [column], [0.25, 0.75]))
    if column not in table:
        return None, None
    q1, q3 = table[column]
    iqr = q3 - q1
    upper_base = q3 if upper_from == "q3" else q1
    return q1 - factor * iqr, upper_base + factor * iqr


def iqr_outliers(df: DataFrame, column: str, id_col: str = "TransactionId",
                 factor: float = 1.5, upper_from: str = "q1") -> DataFrame:
    """Rows strictly outside the IQR fences, with the fences."""
    lower, upper = iqr_fences(df, column, factor, upper_from)
    x = F.col(column)
    if lower is None:
        return df.select(id_col, column, F.lit(None).cast("double").alias("lower"),
                         F.lit(None).cast("double").alias("upper")).limit(0)
    return df.where((x < F.lit(lower)) | (x > F.lit(upper))).select(
        id_col, column, F.lit(lower).alias("lower"), F.lit(upper).alias("upper"))

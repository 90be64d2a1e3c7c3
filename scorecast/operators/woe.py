"""Weight of evidence and information value against a binary label.

Label 1 is "bad".  Per feature and bin::

    bad_pct  = max(bad  / total_bad,  1e-6)      woe = ln(good_pct / bad_pct)
    good_pct = max(good / total_good, 1e-6)      iv  = (good_pct - bad_pct) * woe

Class totals include rows whose feature has no bin.  Shares are not
renormalised after flooring; empty bins are kept and get WoE 0; with one
class present every WoE and IV is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.operators.quantiles import (DECILES, assign_bin, bin_edges, exact_quantiles,
                                           quantile_table)

MIN_SHARE = 1e-6


def quantile_edges(df: DataFrame, cols: Sequence[str],
                   probs: Sequence[float] = DECILES) -> dict[str, list[float]]:
    """Fitted equal-frequency edges per column (exact quantiles, repeats removed)."""
    table = quantile_table(exact_quantiles(df, cols, probs))
    return {c: bin_edges(table.get(c, [])) for c in cols}


def class_totals(df: DataFrame, label: str):
    """Scalar-subquery Columns for the number of bad (1) and good (0) rows."""
    lab = F.col(label).cast("int")
    bad = df.select(F.count(F.when(lab == 1, 1))).scalar()
    good = df.select(F.count(F.when(lab == 0, 1))).scalar()
    return bad, good


def _woe_terms(counts: DataFrame, bad_all, good_all, min_share: float = MIN_SHARE) -> DataFrame:
    """Shares, WoE and IV terms from per-bin counts and the class totals."""
    staged = counts.withColumns({"_bad_all": bad_all, "_good_all": good_all})
    two_class = (F.col("_bad_all") > 0) & (F.col("_good_all") > 0)
    bad_pct = F.greatest(F.try_divide(F.col("bad").cast("double"), F.col("_bad_all")),
                         F.lit(min_share))
    good_pct = F.greatest(F.try_divide(F.col("good").cast("double"), F.col("_good_all")),
                          F.lit(min_share))
    staged = staged.withColumns({"bad_pct": F.coalesce(bad_pct, F.lit(min_share)),
                                 "good_pct": F.coalesce(good_pct, F.lit(min_share))})
    woe = F.when(two_class & (F.col("total") > 0),
                 F.log(F.col("good_pct") / F.col("bad_pct"))).otherwise(F.lit(0.0))
    staged = staged.withColumn("woe", woe)
    iv = F.when(two_class, (F.col("good_pct") - F.col("bad_pct")) * F.col("woe")).otherwise(0.0)
    return staged.withColumn("iv", iv).drop("_bad_all", "_good_all")


def woe_bins(df: DataFrame, features: Sequence[str], label: str,
             edges: dict[str, list[float]] | None = None,
             min_share: float = MIN_SHARE) -> DataFrame:
    """Per numeric feature and quantile bin: counts, floored shares, WoE and IV term.

    Rows: (feature, bin, total, bad, good, bad_pct, good_pct, woe, iv), with
    every bin of the fitted edges present, empty ones included.
    """
    spark = df.sparkSession
    edges = edges if edges is not None else quantile_edges(df, features)
    lab = F.col(label).cast("int")
    binned = df.select(lab.alias("_y"), *[assign_bin(F.col(f).cast("double"), edges[f]).alias(f)
                                           for f in features])
    long = binned.select("_y", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in features])).alias("_b")
    ).select("_y", "_b.*")
    counts = long.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("_y") == 1, 1)).alias("bad"),
        F.count(F.when(F.col("_y") == 0, 1)).alias("good"))
    n_bins = [(f, i) for f in features for i in range(1, max(len(edges[f]) - 1, 1) + 1)
              if edges[f]]
    grid = spark.createDataFrame(n_bins, "feature string, bin int")
    # Each row is in one bin of every feature, the null bin included: sums over a
    # feature's bins are the class totals.
    totals = counts.groupBy("feature").agg(F.sum("bad").alias("all_bad"),
                                           F.sum("good").alias("all_good"))
    full = grid.join(F.broadcast(totals), "feature", "left").join(
        counts, ["feature", "bin"], "left").select(
        "feature", "bin", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                            for c in ("total", "bad", "good", "all_bad", "all_good")])
    out = _woe_terms(full, F.col("all_bad"), F.col("all_good"), min_share)
    return out.select("feature", "bin", "total", "bad", "good", "bad_pct", "good_pct", "woe", "iv")


def woe_categorical(df: DataFrame, feature: str, label: str,
                    min_share: float = MIN_SHARE) -> DataFrame:
    """WoE for a text feature where each distinct non-null value is its own bin."""
    lab = F.col(label).cast("int")
    counts = df.where(F.col(feature).isNotNull()).groupBy(F.col(feature).alias("value")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(lab == 1, 1)).alias("bad"),
        F.count(F.when(lab == 0, 1)).alias("good"))
    bad_all, good_all = class_totals(df, label)
    out = _woe_terms(counts, bad_all, good_all, min_share)
    return out.select("value", "total", "bad", "good", "bad_pct", "good_pct", "woe", "iv")


def iv_table(bins: DataFrame) -> DataFrame:
    """Information value per feature, highest first, then by feature name."""
    return (bins.groupBy("feature").agg(F.sum("iv").alias("iv"))
            .orderBy(F.col("iv").desc(), F.col("feature").asc()))


def woe_lookup(bins_rows, features: Sequence[str]) -> dict[str, list[float]]:
    """Collected bin rows to {feature: [woe of bin 1, bin 2, ...]}."""
    out: dict[str, dict[int, float]] = {f: {} for f in features}
    for r in bins_rows:
        out[r["feature"]][int(r["bin"])] = float(r["woe"])
    return {f: [v[i] for i in sorted(v)] for f, v in out.items()}


def woe_value(x, edges: Sequence[float], woes: Sequence[float]):
    """The WoE of the bin holding ``x``; 0 for null, out-of-range or unfitted.

    One CASE chain over the literal edges maps each value range straight to
    its WoE (bins as in :func:`assign_bin`).
    """
    x = F.col(x) if isinstance(x, str) else x
    if not edges or not woes:
        return F.lit(0.0)
    x = x.cast("double")
    n_bins = max(len(edges) - 1, 1)
    woes = list(woes) + [0.0] * (n_bins - len(woes))
    outside = x.isNull() | (x < F.lit(float(edges[0]))) | (x > F.lit(float(edges[-1])))
    expr = F.when(outside, F.lit(0.0))
    for i, e in enumerate(edges[1:-1], start=1):
        expr = expr.when(x <= F.lit(float(e)), F.lit(float(woes[i - 1])))
    return expr.otherwise(F.lit(float(woes[n_bins - 1])))


def category_woe_value(x, woes: dict[str, float]):
    """The WoE of a text value; 0 for null and for values that the fit hasn't seen."""
    x = F.col(x) if isinstance(x, str) else x
    if not woes:
        return F.lit(0.0)
    table = F.create_map(*[F.lit(part) for pair in woes.items() for part in pair])
    return F.coalesce(F.try_element_at(table, x), F.lit(0.0))

"""How far new rows have drifted from the rows that models learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.operators.quantiles import assign_bin
from scorecast.operators.woe import quantile_edges
from scorecast.session import materialize

LEAST_SHARE = 1e-6


def drift_report(old: DataFrame, new: DataFrame, numeric: Sequence[str],
                 categorical: Sequence[str]) -> DataFrame:
    """Per feature: population stability index and share of unseen values.

    Numbers are grouped into equal-frequency bins learned from ``old``, with one group for
    all values outside the edges; each text value is a group, and nulls are one.  ``psi`` is
    the sum over groups of (new - old) * ln(new / old) of their shares, each at least
    LEAST_SHARE.  ``unseen_share`` is the share of new rows with a value outside the edges or, for
    text, in none of the old rows.  Without new rows both are null.
    """
    edges = quantile_edges(old, numeric)

    def group(feature, outside, value):
        x = F.col(feature)
        return F.struct(F.lit(feature).alias("feature"), x.isNull().alias("missing"),
                        (x.isNotNull() & outside).alias("outside"), value.alias("value"))

    bins = {c: assign_bin(F.col(c), edges[c]) for c in numeric}
    groups = F.inline(F.array(
        *[group(c, b.isNull(), b.cast("string")) for c, b in bins.items()],
        *[group(c, F.lit(False), F.col(c).cast("string")) for c in categorical]))
    columns = [*numeric, *categorical]
    rows = old.select(*columns, F.lit(0).alias("_new")).union(new.select(*columns, F.lit(1)))
    counts = materialize(rows.select("_new", groups).groupBy(
        "feature", "missing", "outside", "value").agg(
        F.sum(1 - F.col("_new")).alias("old"), F.sum("_new").alias("new")))
    # Each row is in one group of every feature.
    one = counts.where(F.col("feature") == columns[0]).agg(F.sum("old"), F.sum("new")).first()
    n_old, n_new = (n or 0 for n in one)

    def share(count, rows):
        return F.greatest(F.col(count) / F.lit(max(rows, 1)), F.lit(LEAST_SHARE))

    apart = (share("new", n_new) - share("old", n_old)) * F.log(
        share("new", n_new) / share("old", n_old))
    unseen = F.col("outside") | ~F.col("missing") & (F.col("old") == 0)
    by_feature = counts.groupBy("feature").agg(
        F.sum(apart).alias("psi"), F.sum(F.when(unseen, F.col("new")).otherwise(0)).alias("unseen"))
    named = old.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return named.join(by_feature, "feature", "left").select(
        "feature", F.lit(n_old).cast("long").alias("old_rows"),
        F.lit(n_new).cast("long").alias("new_rows"),
        F.when(F.lit(n_new) > 0, F.col("psi")).alias("psi"),
        F.when(F.lit(n_new) > 0, F.col("unseen") / F.lit(max(n_new, 1))).alias("unseen_share"))

"""Profiling queries over a data folder's transaction export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.operators import profiling as P
from scorecast.plans.inputs import transactions

NUMERIC = ["Amount", "Value", "FraudResult"]
CATEGORIES = ["CurrencyCode", "CountryCode", "ProviderId", "ProductId", "ProductCategory",
              "ChannelId", "PricingStrategy", "FraudResult"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's position, type, non-null count and kind."""
    return P.column_profile(transactions(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the numeric columns."""
    return P.describe_numeric(transactions(spark, data_dir), NUMERIC)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric with quartiles from a quantile sketch."""
    return P.describe_numeric(transactions(spark, data_dir), NUMERIC, approximate=True)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share per column."""
    return P.null_profile(transactions(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column."""
    return P.duplicate_count(transactions(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of the amount."""
    return P.histogram(transactions(spark, data_dir), "Amount")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of Amount and Value."""
    return P.box_stats(transactions(spark, data_dir), ["Amount", "Value"])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the categorical columns."""
    return P.value_counts(transactions(spark, data_dir), CATEGORIES)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per column."""
    return P.distinct_counts(transactions(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-null values per column."""
    return P.distinct_counts_approx(transactions(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of numeric columns."""
    return P.correlation_matrix(transactions(spark, data_dir), NUMERIC)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose amount lies outside the IQR fences."""
    return P.iqr_outliers(transactions(spark, data_dir), "Amount")


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration profile as one long table.

    Rows (section, column_name, metric, value, text): column types, summary
    statistics, missing values, duplicates, distinct counts, histogram bins,
    box statistics, category frequencies, correlations and outlier fences.
    """
    df = transactions(spark, data_dir)

    def longify(frame: DataFrame, section: str, key: str, metrics: list[str],
                text_metrics: tuple[str, ...] = ()) -> DataFrame:
        cols = [F.struct(F.lit(m).alias("metric"),
                         (F.lit(None).cast("double") if m in text_metrics
                          else F.col(m).cast("double")).alias("value"),
                         (F.col(m).cast("string") if m in text_metrics
                          else F.lit(None).cast("string")).alias("text"))
                for m in metrics]
        return frame.select(F.lit(section).alias("section"),
                            F.col(key).cast("string").alias("column_name"),
                            F.explode(F.array(*cols)).alias("_m")).select(
            "section", "column_name", "_m.*")

    parts = [
        longify(P.column_profile(df), "columns", "column_name",
                ["position", "non_null", "data_type", "kind"], ("data_type", "kind")),
        longify(P.describe_numeric(df, NUMERIC), "summary", "column_name",
                ["n", "mean", "std", "min_value", "p25", "p50", "p75", "max_value"]),
        longify(P.null_profile(df), "missing", "column_name", ["null_count", "null_share"]),
        longify(P.duplicate_count(df).withColumn("k", F.lit("*")), "duplicates", "k",
                ["row_count", "distinct_rows", "duplicates"]),
        longify(P.distinct_counts(df), "distinct", "column_name", ["distinct_values"]),
        longify(P.histogram(df, "Amount").withColumn("k", F.concat(F.lit("Amount#"),
                                                                     F.col("bin"))),
                "histogram", "k", ["lower", "upper", "n"]),
        longify(P.box_stats(df, ["Amount", "Value"]), "box", "column_name",
                ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]),
        longify(P.value_counts(df, CATEGORIES).withColumn(
            "k", F.concat_ws("=", "column_name", "value")), "frequencies", "k", ["n"]),
        longify(P.correlation_matrix(df, NUMERIC).withColumn(
            "k", F.concat_ws("~", "column_a", "column_b")), "correlation", "k", ["corr"]),
    ]
    lower, upper = P.iqr_fences(df, "Amount")
    fences = spark.createDataFrame([("outliers", "Amount", "lower", lower, None),
                                    ("outliers", "Amount", "upper", upper, None)],
                                   "section string, column_name string, metric string, "
                                   "value double, text string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(fences)

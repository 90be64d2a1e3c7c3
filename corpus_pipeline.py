"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and is written before
the next one reads it, so a lost machine costs no finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.exact_duplicates import exact_duplicates
from scorecast.llm.language import keep_identified
from scorecast.llm.near_duplicates import near_duplicates
from scorecast.llm.packing import pack_documents
from scorecast.llm.personal_data import mask_personal_data
from scorecast.llm.queries import table, tokenizer_path
from scorecast.llm.storage import stored


def _one_of_each(docs: DataFrame, find: Callable[[DataFrame], DataFrame], group: str,
                 last: bool) -> DataFrame:
    """One row of each group: the one with the largest id if ``last``, else the smallest.

    Ids may repeat, so rows are grouped and dropped by a key of their own.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")
    found = find(keyed.select(F.col(key).alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_key"), F.col(group).alias("group"))
    members = stored(found.join(keyed.select(F.col(key).alias("row_key"), "doc_id"), "row_key"),
                     "members")
    # Rows without id stay only where no other row of the group has one.
    order = F.struct(F.col("doc_id").isNotNull() if last else F.col("doc_id").isNull(),
                     "doc_id", "row_key")
    staying = (F.max_by if last else F.min_by)("row_key", order).alias("staying")
    # Written first, so that the rows of a very large group can be split over tasks.
    groups = stored(members.groupBy("group").agg(
        staying, F.count(F.lit(1)).alias("size")).where("size > 1"), "groups")
    dropped = members.join(groups, "group").where("row_key <> staying").select(
        F.col("row_key").alias(key))
    return keyed.join(dropped, key, "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fit none of the languages that the corpus names."""
    return keep_identified(docs)


def unique_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _one_of_each(docs, exact_duplicates, "keep_id", last=True)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _one_of_each(docs, near_duplicates, "component_id", last=False)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data; n_chars follows the new text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("exact duplicates", unique_texts),
    ("near duplicates", distinct_texts),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

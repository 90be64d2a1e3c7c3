"""The corpus pipeline on odd rows and on a small corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from scorecast.llm.language import keep_identified
from tests.llm.test_text_operators import SCHEMA, made_up_rows
from tests.oracle import assert_matches_sql


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    columns, clean = docs.columns, set(range(6, 12))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns
        assert clean <= {r.doc_id for r in docs.select("doc_id").collect()}
    texts = [r.text.lower() for r in docs.where("doc_id is not null").collect()]
    assert len(texts) == len(set(texts))


def test_rows_that_share_an_id_are_told_apart(spark, small_dir):
    one, two = (" ".join(f"{w}{i}" for i in range(40)) for w in ("one", "two"))
    docs = spark.createDataFrame([(1, one), (1, two), (2, two), (3, "x"), (3, "x")],
                                 "doc_id long, text string")
    for stage in (corpus_pipeline.unique_texts, corpus_pipeline.distinct_texts):
        assert sorted(map(tuple, stage(spark, docs, small_dir).collect())) in (
            [(1, one), (1, two), (3, "x")], [(1, one), (2, two), (3, "x")])


def test_language_decides_only_where_it_can_be_learned(spark, small_dir):
    columns = "doc_id long, text string, lang string, row_key string"
    english, german = "the cat sat on the mat with its hat", "der Hund läuft über die Straße zum Haus"
    rows = [(i, f"{english} {i}", "en", "own") for i in range(40)] + [
        (50 + i, f"{german} {i}", "de", "own") for i in range(40)] + [(99, "12 34", None, "own")]
    docs = spark.createDataFrame(rows, columns)
    kept = corpus_pipeline.known_language(spark, docs, small_dir)
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows[:-1]}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, small_dir).count() == len(rows)
    assert {r.doc_id for r in keep_identified(docs, ["de"]).collect()} == set(range(50, 90))
    assert keep_identified(docs, least_score=1.1).count() == 0


def test_a_column_named_like_the_row_key_stays(spark, small_dir):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "a b", "y"), (3, "c", "z")],
                                 "doc_id long, text string, row_key string")
    kept = corpus_pipeline.unique_texts(spark, docs, small_dir)
    assert sorted(map(tuple, kept.collect())) == [(2, "a b", "y"), (3, "c", "z")]


def test_stages_take_empty_tables(spark, small_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0


def test_run_packs_each_kept_document(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).cache()
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("m"))
    assert whole.where("n <> m").count() == 0 and whole.count() > 100


def test_exact_duplicates_match_sql(spark, mid_dir):
    from scorecast.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicate_documents
    assert_matches_sql(exact_duplicate_documents(spark, mid_dir), EXACT_DUPLICATES_SQL, mid_dir)

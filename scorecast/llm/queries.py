"""Runnable queries over the ``documents`` and ``labels`` tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.bpe import encode_texts
from scorecast.llm.exact_duplicates import exact_duplicates
from scorecast.llm.fingerprints import similar_fingerprints
from scorecast.llm.language import identify_language
from scorecast.llm.near_duplicates import near_duplicates
from scorecast.llm.packing import pack_documents
from scorecast.llm.personal_data import find_personal_data
from scorecast.llm.quality_model import quality_scores
from scorecast.llm.quality_rules import quality_rules
from scorecast.llm.shared_passages import shared_passages
from scorecast.llm.source_divergence import source_divergence
from scorecast.llm.storage import stored
from scorecast.llm.vector_codes import compress_vectors

#: States exact_duplicate_documents in DuckDB, over ``documents``.
EXACT_DUPLICATES_SQL = """
WITH rows AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM rows WINDOW same AS (PARTITION BY text_sha256)
"""

#: States source_vocabularies in DuckDB, over ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           coalesce(text, '') AS text
    FROM documents),
words AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT row_no) >= 30),
langs AS (
    SELECT lang, coalesce(sum(n), 0) AS total, count(n) AS terms
    FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN kept USING (lang) GROUP BY lang),
counts AS (
    SELECT lang, source, term, count(*) AS n
    FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (
    SELECT lang, source, coalesce(sum(n), 0) AS total
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY ALL),
shares AS (
    SELECT lang, s.source, term, coalesce(c.n, 0) AS n,
           1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 5)) // (s.total + 5 * l.terms)::HUGEINT AS p,
           1 + (1000000000::HUGEINT * (k.n + 5)) // (l.total + 5 * l.terms)::HUGEINT AS q
    FROM sources s JOIN langs l USING (lang) JOIN kept k USING (lang)
    LEFT JOIN counts c USING (lang, source, term)),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
        FROM shares x JOIN shares y USING (lang, term) GROUP BY ALL) d
    ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, (row_number() OVER (
    PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose shingle sets are 85 % alike."""
    return near_duplicates(table(spark, data_dir, "documents"), percent=85)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and the rule cascade's verdict for every document."""
    return quality_rules(table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents have in common."""
    return shared_passages(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages; a third of the documents is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    found = identify_language(table(spark, data_dir, "documents"), learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    def joined(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(table(spark, data_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["pattern"])

    def count(kind):
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the token ids and of the decoded text."""
    found = encode_texts(table(spark, data_dir, "documents"), tokenizer_path(), digests=True)
    return found.select("doc_id", "n_tokens", F.col("ids").alias("ids_sha256"),
                        F.col("decoded").alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document, learned from the labelled ones."""
    return quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the vocabulary of each source departs from that of others in its language."""
    return source_divergence(table(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints differ in up to two bits."""
    found = similar_fingerprints(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, with the summed error of each label."""
    found, codebooks = compress_vectors(table(spark, data_dir, "embeddings"))
    codes = stored(found, "codes")
    # Written first, so that the rows of a very common label can be split over tasks.
    labels = stored(codes.groupBy(F.col("label").alias("same")).agg(
        F.sum("error").alias("label_error")), "labels")
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return codes.join(labels, codes.label.eqNullSafe(labels.same)).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))

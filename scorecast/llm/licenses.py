"""Licences of documents, from their own notices or from the folder they lie in.

Runs of words as long as a licence notice are compared with it by the cosine of
sparse TF-IDF vectors, wherever lines break and whatever stands beside them.  Words
are weighted by how rare they are among all documents.  A line that is nothing but a
licence's title is a notice too.  A document without a notice takes the licence of the nearest folder above it that has a licence file.
All steps are DataFrame expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.llm.license_templates import TEMPLATES, TITLES, VERSIONS
from scorecast.llm.storage import stored

LEAST_COSINE = 0.75
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-.].*)?$"
_BETWEEN = r"[^a-z0-9]+"


def _words(text: str) -> list[str]:
    return [w for w in re.split(_BETWEEN, text.lower()) if w]


def word_counts(docs: DataFrame) -> DataFrame:
    """word and seen: the number of documents that have it."""
    return docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), _BETWEEN))).alias(
        "word")).groupBy("word").agg(F.count(F.lit(1)).alias("seen"))


def telling_words(vectors: list[dict[str, float]], least: float) -> set[str]:
    """Words of which every run of words that reaches ``least`` has one.

    Without a template's heaviest words, the rest of its unit vector is a bound on
    the cosine.  Words are added until that bound is below ``least``.
    """
    out: set[str] = set()
    for vector in vectors:
        rest = sum(x * x for w, x in vector.items() if w not in out)
        for word, x in sorted(vector.items(), key=lambda i: (-i[1], i[0])):
            if rest < least * least * 0.999:
                break
            if word not in out:
                out.add(word)
                rest -= x * x
    return out


def _literal_map(values: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def titles(docs: DataFrame, named: dict[str, str] = TITLES) -> DataFrame:
    """doc_id, license and cosine 1 for each licence whose title has a line of its own."""
    gap = r"[^a-z0-9\n]"
    found = F.array_compact(F.array(*[
        F.when(F.col("low").rlike(rf"(?m)^{gap}*(the{gap}+)?{f'{gap}+'.join(_words(t))}{gap}*$"),
               F.lit(name)) for name, t in named.items()]))
    return docs.select("doc_id", F.lower("text").alias("low")).where(
        F.col("low").contains("license")).select(
        "doc_id", F.explode(found).alias("license"), F.lit(1.0).alias("cosine"))


def exact_name(template: Column, run: Column, clauses: Column) -> Column:
    """The licence that a run of words names, given the template that it is close to.

    Related licences differ in their version and in words such as "Affero", which weigh little
    in a cosine.  ``clauses`` is the BSD licence whose clauses the whole text has.  A run
    that names no known version gives null.
    """
    text = F.array_join(run, " ")

    def has(*words: str) -> Column:
        return F.arrays_overlap(run, F.array(*map(F.lit, words)))

    def versioned(name: Column, pattern: str) -> Column:
        minor = F.regexp_extract(text, pattern, 2)
        full = F.concat(name, F.lit("-"), F.regexp_extract(text, pattern, 1), F.lit("."),
                        F.when(minor == "", "0").otherwise(minor))
        return F.when(full.isin([f"{n}-{v}" for n, known in VERSIONS.items() for v in known]), full)

    after_word = r"\bv(?:ersion)? ?(\d+)(?: (\d)\b)?"
    gnu = F.when(has("affero"), "AGPL").when(has("lesser", "library"), "LGPL").otherwise("GPL")
    shared = F.concat(F.lit("CC-BY"), F.when(has("nc", "noncommercial"), "-NC").otherwise(""),
                      F.when(has("sa", "sharealike"), "-SA").when(
                          has("nd", "noderivatives", "noderivs"), "-ND").otherwise(""))
    return (F.when(template.isin("GPL-3.0", "LGPL-3.0"),
                   F.when(has("gnu"), versioned(gnu, after_word)))
            .when(template == "Apache-2.0", versioned(F.lit("Apache"), after_word))
            .when(template == "MPL-2.0", versioned(F.lit("MPL"), after_word))
            .when(template.startswith("CC-BY"), versioned(shared, r"\b(\d) (\d)\b"))
            .when(template == "BSD-3-Clause", clauses).otherwise(template))


def notices(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
            least: float = LEAST_COSINE) -> DataFrame:
    """doc_id, license and cosine of the best notice in each text that has one."""
    named = [(name, _words(t)) for name, texts in templates.items() for t in texts]
    vocabulary = sorted({w for _, words in named for w in words})
    counts, total = stored(word_counts(docs), "words"), docs.count()
    # The counts are as many as the template words, whatever the input.
    seen = {r["word"]: r["seen"] for r in counts.where(F.col("word").isin(vocabulary)).collect()}
    weight = {w: 1 + math.log((1 + total) / (1 + seen.get(w, 0))) for w in vocabulary}
    vectors = []
    for _, words in named:
        raw = {w: words.count(w) * weight[w] for w in words}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        vectors.append({w: x / norm for w, x in raw.items()})
    telling = [sorted(telling_words([v], least)) for v in vectors]
    idf = _literal_map(weight)

    def runs_near(template: int) -> Column:
        """All runs of the template's length that have one of its telling words."""
        size = len(named[template][1])
        places = F.filter(F.transform("words", lambda w, i: F.when(
            w.isin(telling[template]), i)), lambda i: i.isNotNull())
        starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(
            F.greatest(i - (size - 1), F.lit(0)), i))))
        return F.transform(starts, lambda i: F.struct(
            F.lit(template).alias("template"), F.slice("words", i + 1, size).alias("run"),
            # A run may end within the version number.
            F.slice("words", i + 1, size + 2).alias("wider")))

    def weighed(run: Column) -> Column:
        return run["squares"] + F.pow(F.coalesce(idf[run["word"]], F.lit(0.0)) * run["times"], 2)

    def add(run: Column, word: Column) -> Column:
        same = run["word"] == word
        return F.struct(word.alias("word"), F.when(same, run["times"] + 1).otherwise(1.0).alias(
            "times"), F.when(same, run["squares"]).otherwise(weighed(run)).alias("squares"))

    # Sorted words come in runs, so the squares of the counts need one pass.
    start = F.struct(F.lit("").alias("word"), F.lit(0.0).alias("times"),
                     F.lit(0.0).alias("squares"))
    squares = F.aggregate(F.array_sort("run"), start, add, weighed)

    def product(template: int) -> Column:
        values = _literal_map({w: x * weight[w] for w, x in vectors[template].items()})
        return F.aggregate("run", F.lit(0.0), lambda a, w: a + F.coalesce(values[w], F.lit(0.0)))

    products, license_name = F.lit(0.0), F.lit(None).cast("string")
    for t, (name, _) in enumerate(named):
        products = F.when(F.col("template") == t, product(t)).otherwise(products)
        license_name = F.when(F.col("template") == t, F.lit(name)).otherwise(license_name)
    every = sorted({w for words in telling for w in words})
    words = F.filter(F.split(F.lower("text"), _BETWEEN), lambda w: w != "")
    # The third clause of the BSD licences is about endorsement; notices without clauses count as it.
    clauses = F.when(F.array_contains("words", "redistributions")
                     & ~F.array_contains("words", "endorse"), "BSD-2-Clause").otherwise("BSD-3-Clause")
    runs = docs.select("doc_id", words.alias("words")).where(F.arrays_overlap(
        "words", F.array(*[F.lit(w) for w in every]))).select(
        "doc_id", clauses.alias("clauses"), F.explode(F.flatten(
            F.array(*[runs_near(t) for t in range(len(named))]))).alias("near")).select(
        "doc_id", "clauses", "near.*")
    # Every word weighs 1 or more, which bounds the cosine before other words are looked up.
    others = F.filter("run", lambda w: ~w.isin(vocabulary))
    close = runs.withColumn("product", products).where("product > 0").select(
        "doc_id", "wider", "clauses", license_name.alias("template"), "product",
        squares.alias("squares"), F.array_sort(others).alias("others")).where(
        F.col("product") >= least * F.sqrt(F.col("squares") + F.size("others"))).select(
        "doc_id", exact_name(F.col("template"), F.col("wider"), F.col("clauses")).alias("license"),
        "product", "squares", "others").where("license is not null").distinct()
    close = stored(close, "runs")
    key = ["doc_id", "license", "product", "squares", "others"]
    rare = close.select(F.explode("others").alias("word")).distinct().join(counts, "word").select(
        "word", (1 + F.log((1 + total) / (1 + F.col("seen")))).alias("weight"))
    scored = close.select(*key, F.explode_outer("others").alias("word")).groupBy(
        *key, "word").agg(F.count(F.lit(1)).alias("times")).join(rare, "word", "left").groupBy(
        *key).agg(F.sum(F.pow(F.coalesce("weight", F.lit(0.0)) * F.col("times"), 2)).alias("more"))
    cosine = F.col("product") / F.sqrt(F.col("squares") + F.col("more"))
    return scored.select("doc_id", "license", cosine.alias("cosine")).where(
        F.col("cosine") >= least).union(titles(docs)).groupBy("doc_id").agg(
        F.max_by("license", F.struct("cosine", "license")).alias("license"),
        F.max("cosine").alias("cosine"))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
                  least: float = LEAST_COSINE) -> DataFrame:
    """The licence of every document.

    Takes doc_id, path (with / between folders) and text.  Returns doc_id, license,
    cosine of the notice it comes from, and found_in: ``notice`` for the document's
    own, else the path of the nearest folder above it that has a licence file.
    Documents without either have nulls.  Null texts have no notice; null paths
    inherit nothing.  Of several licence files in a folder, the closest match counts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("path").cast("string"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = stored(notices(docs, templates, least), "notices")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    files = docs.select("doc_id", folder.alias("folder")).where(
        F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE))
    granted = files.join(own, "doc_id").groupBy("folder").agg(
        F.max(F.struct("cosine", "license")).alias("grant"))
    # Each folder looks upwards once; documents then join their own folder only.
    parts = F.split("folder", "/")
    above = docs.select(folder.alias("folder")).where("folder is not null").distinct().select(
        "folder", F.explode(F.transform(
            F.sequence(F.lit(1), F.size(parts)),
            lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("ancestor"))
    inherited = above.join(granted.withColumnRenamed("folder", "ancestor"), "ancestor").groupBy(
        "folder").agg(F.max_by("grant", F.length("ancestor")).alias("grant"),
                      F.max_by("ancestor", F.length("ancestor")).alias("from_folder"))
    return docs.select("doc_id", folder.alias("folder")).join(own, "doc_id", "left").join(
        inherited, "folder", "left").select(
        "doc_id", F.coalesce("license", "grant.license").alias("license"),
        F.coalesce("cosine", "grant.cosine").alias("cosine"),
        F.when(F.col("license").isNotNull(), "notice").otherwise(F.col("from_folder")).alias(
            "found_in"))

"""How the vocabulary of each source departs from that of other sources in its language.

Each task folds whole documents into stripes: per language, a term's document frequency
and its occurrences by source.  Stripes are sent on when they fill the task's memory, and are
merged by language and term.  A merged stripe holds all there is to know about its term, so
divergences follow from the stripes directly, without comparing documents or joining
sources.

Term shares are whole billionths with additive smoothing: 1 + floor(10**9 * (n + 5) /
(N + 5 V)), for n occurrences among N in a language with V terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecast.llm.storage import stored
from scorecast.llm.texts import blocks

#: Occurrences that a task holds before it sends its stripes on.
HELD = 400_000
#: Terms whose shares are computed together.
TERMS = 1000
#: Sums of source pairs that a task holds before it sends them on.
HELD_PAIRS = 2_000_000
SMOOTHING = 5
_TEXT_STEP = 1 << 20
#: A-Z become a-z; other characters below 0x80 separate terms.
_TERMS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in bytes(range(256)).lower())


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, about a megabyte at a time."""
    text, start = text.translate(_TERMS), 0
    while start < len(text):
        end = text.find(b" ", start + _TEXT_STEP)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class Stripes:
    """Term statistics of the documents that a task has read since it last sent any."""

    def __init__(self):
        self.documents: dict[str, Counter] = defaultdict(Counter)
        self.sources: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))

    def add(self, lang: str, source: str, text: bytes) -> None:
        counts, seen = self.sources[lang][source], set()
        for terms in term_lists(text):
            counts.update(terms)
            seen.update(terms)
        self.documents[lang].update(seen)
        counts[b""] += 0  # the stripe of the empty term names every source

    def size(self) -> int:
        return sum(len(c) for sources in self.sources.values() for c in sources.values())

    def batches(self) -> Iterator[pa.RecordBatch]:
        for lang, sources in self.sources.items():
            documents = self.documents[lang]
            found = pa.table({
                "term": pa.array([t for c in sources.values() for t in c], pa.binary()),
                "source": pa.array(np.repeat(list(sources), [len(c) for c in sources.values()])),
                "n": pa.array([n for c in sources.values() for n in c.values()], pa.int64()),
            }).group_by("term", use_threads=False).aggregate([("source", "list"), ("n", "list")])
            for b in found.to_batches(max_chunksize=10_000):
                terms = b.column("term")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * b.num_rows), terms.cast(pa.string()),
                     pa.array([documents[t] for t in terms.to_pylist()], pa.int64()),
                     b.column("source_list"), b.column("n_list")],
                    names=["lang", "term", "documents", "source", "n"])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = Stripes()
    for b in batches:
        langs, sources = b.column(0).to_pylist(), b.column(1).to_pylist()
        for block in blocks(b.column(2)):
            for i in range(block.n):
                at = block.rows.start + i
                held.add(langs[at], sources[at], block.text(i))
            if held.size() > HELD:
                yield from held.batches()
                held = Stripes()
    yield from held.batches()


def merged_stripes(docs: DataFrame, least_documents: int) -> DataFrame:
    """Rows (lang, term, cells) of the terms in enough documents; cells are (source, n).

    The empty term has a row for each language, whose cells name all sources.
    """
    stripes = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                            for c in ("lang", "source", "text")]).mapInArrow(
        _fold, "lang string, term string, documents long, source array<string>, n array<long>")
    # Dealt by term once; both sums then need no further shuffle.
    cells = stripes.repartition("lang", "term").select(
        "lang", "term", "documents", F.posexplode(F.arrays_zip("source", "n")).alias("at", "cell"))
    by_source = cells.groupBy("lang", "term", F.col("cell.source").alias("source")).agg(
        F.sum("cell.n").alias("n"),
        F.sum(F.when(F.col("at") == 0, F.col("documents"))).alias("documents"))
    merged = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"),
        F.collect_list(F.struct("source", "n")).alias("cells"))
    return merged.where((F.col("documents") >= least_documents) | (F.col("term") == "")).select(
        "lang", "term", "cells")


def shares(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10**9 * (n + SMOOTHING) / total), by long division, so that no step overflows."""
    whole, rest = np.divmod(n + SMOOTHING, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def _rows(lang: str, part: str, source: pa.Array, item: pa.Array, value: np.ndarray):
    n = len(value)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * n, pa.string()), source, pa.array([part] * n, pa.string()), item,
         pa.array(value, pa.int64())], names=["lang", "source", "part", "item", "value"])


def _pair_rows(held: dict) -> Iterator[pa.RecordBatch]:
    for lang, (sources, sums) in held.items():
        for i in range(len(sources)):
            others = np.delete(np.arange(len(sources)), i)
            yield _rows(lang, "pair", sources.take(pa.array(np.full(len(others), i))),
                        sources.take(pa.array(others)), sums[i, others])


def _divergences(top_terms: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[pa.Array, np.ndarray]] = {}
        for b in batches:
            for i in range(b.num_rows):
                lang, stripes = b.column(0)[i].as_py(), b.column(1)[i].values
                known, n_terms = b.column(2)[i].values, b.column(3)[i].as_py()
                sources, totals = known.field("source"), known.field("n").to_numpy()
                stripes = stripes.filter(pc.not_equal(stripes.field("term"), ""))
                stripes = stripes.take(pc.sort_indices(stripes.field("term")))
                terms, cells = stripes.field("term"), stripes.field("cells")
                n = np.zeros((len(terms), len(sources)), np.int64)
                sizes, cells = pc.list_value_length(cells).to_numpy(), cells.flatten()
                n[np.repeat(np.arange(len(terms)), sizes), pc.index_in(
                    cells.field("source"), value_set=sources).to_numpy()] = cells.field("n")
                p = shares(n, totals + SMOOTHING * n_terms)
                q = shares(n.sum(axis=1), int(totals.sum()) + SMOOTHING * n_terms)
                sums = held.setdefault(lang, (sources, np.zeros([len(sources)] * 2, np.int64)))[1]
                for s in range(len(sources)):
                    sums[s] += np.abs(p - p[:, s:s + 1]).sum(axis=0)
                    over = np.flatnonzero((n[:, s] > 0) & (p[:, s] > q))
                    # Terms are in order, so equal values stay in it.
                    over = over[np.argsort(q[over] - p[over, s], kind="stable")[:top_terms]]
                    if len(over):
                        yield _rows(lang, "term", sources.take(pa.array(np.full(len(over), s))),
                                    terms.take(pa.array(over)), p[over, s] - q[over])
                if sum(x.size for _, x in held.values()) > HELD_PAIRS:
                    yield from _pair_rows(held)
                    held = {}
        yield from _pair_rows(held)
    return run


def source_divergence(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare term shares between the sources of each language.

    Takes lang, source and text; other columns are ignored and nulls count as ''.  Terms are
    runs of letters and of characters outside ASCII, with A-Z in lower case; those in
    ``least_documents`` documents of their language count.

    Returns lang, source, part, item, value and rank.  Part 'pair' has each other source of
    the language and the summed difference of all term shares, 0 without terms.  Part
    'term' has the source's most overused terms and how far their share exceeds the
    language's.  Ranks run from the largest value on, equal ones by item.  Repeated rows count
    as often as they occur.  A language with one source has no pairs; an empty table gives
    no rows.
    """
    stripes = stored(merged_stripes(docs, least_documents), "stripes")
    is_term = (F.col("term") != "").cast("long")
    terms = stripes.groupBy("lang").agg(F.sum(is_term).alias("terms"))
    totals = stripes.select("lang", F.inline("cells")).groupBy("lang", "source").agg(
        F.sum("n").alias("n"))
    # Written first, so that the blocks of a very large language can be split over tasks.
    sources = stored(totals.groupBy("lang").agg(F.sort_array(F.collect_list(
        F.struct("source", "n"))).alias("sources")).join(terms, "lang"), "sources")
    blocks_of_terms = stripes.count() // TERMS + 1
    dealt = stripes.groupBy("lang", F.pmod(F.xxhash64("term"), F.lit(blocks_of_terms))).agg(
        F.collect_list(F.struct("term", "cells")).alias("stripes"))
    found = dealt.join(sources, "lang").select("lang", "stripes", "sources", "terms").mapInArrow(
        _divergences(top_terms),
        "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where(
        (F.col("part") == "pair") | (F.col("rank") <= top_terms))

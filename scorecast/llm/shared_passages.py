"""Passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of each text; a chunk ends after a word whose
last bytes hash into a fixed quarter of the hash range.  Chunk borders depend on
the sixteen bytes before them only, so words inserted elsewhere don't shift them.
Single chunks are often a common word or two, which many documents have by chance.
So windows are compared: from each chunk on, as many chunks as make up the words of
the shortest passage.  Windows that overlap here and in the other document alike
are reported as one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecast.llm.arrow import batch
from scorecast.llm.storage import stored
from scorecast.llm.texts import TextBlock, blocks, mix

#: The hash is sixteen bits wide and shifts by one bit a byte: it forgets after sixteen bytes.
GEAR = np.random.default_rng(5).integers(0, 1 << 16, 256, dtype=np.uint16)
BORDER_BITS = 2
_BASE = 0xD6E8FEB86659FD93


def gear_hashes(block: TextBlock) -> np.ndarray:
    """The rolling hash after each byte, begun anew with each text.

    ``h = (h << 1) + GEAR[byte]`` over a window of 2**k bytes is the sum of two
    neighbouring windows half as long, one of them shifted.
    """
    h = GEAR[block.data]
    inside = np.arange(len(h)) - np.repeat(block.bounds[:-1], np.diff(block.bounds))
    for width in (1, 2, 4, 8):
        older = h[:-width] << np.uint16(width) if width < len(h) else h[:0]
        added = np.zeros_like(h)
        added[width:] = older
        h = h + np.where(inside >= width, added, np.uint16(0))
    return h


def chunks(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """First word and end word of each chunk; chunks never span texts."""
    if not len(block.starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ends = gear_hashes(block)[block.ends - 1] < (1 << (16 - BORDER_BITS))
    ends[block.first_word[1:][block.n_words > 0] - 1] = True
    end = np.flatnonzero(ends) + 1
    return np.concatenate([[0], end[:-1]]), end


def windows(block: TextBlock, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and digest of the chunks from each one on that have ``least`` words.

    Equal word sequences have equal digests whatever white space stands between the words.
    """
    first, end = chunks(block)
    last = np.searchsorted(end, first + least)
    inside = np.flatnonzero(last < len(end))
    inside = inside[block.word_text[first[inside]] == block.word_text[first[last[inside]]]]
    first, end = first[inside], end[last[inside]]
    n = len(block.starts)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(block.word_hash * np.cumprod(np.full(n, _BASE, np.uint64)), out=total[1:])
    back = np.cumprod(np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64))
    return first, end, mix((total[end] - total[first]) * back[first])


def _window_rows(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(b.column(1)):
                low = block.lowered
                first, end, digest = windows(low, least)
                text = low.word_text[first]
                yield batch(doc_id=ids[block.rows][text],
                            word=(first - low.first_word[text]).astype(np.int32),
                            words=(end - first).astype(np.int32), digest=digest.view(np.int64))
    return run


def outside(start: int, end: int, ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a range that lie in none of the others, which are sorted."""
    for a, b in ranges:
        if a >= end:
            break
        if a > start:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def _separate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of passages that stay out of those that don't."""
    for b in batches:
        rows = []
        for doc, found in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            found = sorted((p["first_word"], p["end"], p["first_doc"]) for p in found)
            staying = [(start, end) for start, end, first in found if first == doc]
            rows += [(doc, start, end - start, doc, True) for start, end in staying]
            rows += [(doc, x, y - x, first, False) for start, end, first in found
                     if first != doc for x, y in outside(start, end, staying)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                [pa.int64()] * 4 + [pa.bool_()])],
            names=["doc_id", "first_word", "n_words", "first_doc_id", "kept"])


def shared_passages(docs: DataFrame, least_words: int = 24) -> DataFrame:
    """Every passage that a document shares with another one.

    Returns doc_id, first_word (number of the words before the passage in its
    text), n_words, first_doc_id (smallest id that has the passage) and kept (the
    passage stays here, as no smaller id has it).  Another document has all words of
    the passage in a row.  What several documents share in different lengths is
    reported as several passages, which may overlap.  Words that a kept passage
    needs are cut out of the others, which may leave fewer than ``least_words`` of
    them; so dropping all that isn't kept leaves each passage whole in its first
    document.  Up to a chunk before and two chunks after the passage can be in
    common too.  Letter case of A-Z and the kind of white space don't count.  Null
    and empty texts, and rows without id, have no passages; repeats within one id
    aren't shared.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null")
    # Cutting windows twice is cheaper than keeping them: they are larger than the texts.
    rows = docs.mapInArrow(_window_rows(least_words),
                           "doc_id long, word int, words int, digest long")
    repeated = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where(
        "first_doc <> last_doc")
    other = F.when(F.col("first_doc") == F.col("doc_id"), F.col("last_doc")).otherwise(
        F.col("first_doc"))
    shared = stored(rows.join(repeated, "digest").withColumn("other", other), "shared")
    places = shared.where("doc_id = first_doc or doc_id = last_doc").groupBy(
        "digest", F.col("doc_id").alias("other")).agg(F.min("word").alias("there"))
    # Windows that lie equally far apart in both documents are one passage in both.
    placed = shared.join(places, ["digest", "other"]).select(
        "doc_id", "other", (F.col("there") - F.col("word")).alias("shift"), "first_doc",
        F.col("word").cast("long").alias("word"), (F.col("word") + F.col("words")).cast(
            "long").alias("end"))
    by_place = Window.partitionBy("doc_id", "other", "shift").orderBy("word", "end")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    runs = placed.withColumn("begins", F.coalesce(reached < F.col("word"), F.lit(True)).cast(
        "int")).withColumn("run", F.sum("begins").over(by_place))
    passages = runs.groupBy("doc_id", "other", "shift", "run").agg(
        F.min("word").alias("first_word"), F.max("end").alias("end"),
        F.min("first_doc").alias("first_doc"))
    return passages.groupBy("doc_id").agg(F.collect_list(F.struct(
        "first_word", "end", "first_doc")).alias("found")).mapInArrow(
        _separate, "doc_id long, first_word long, n_words long, first_doc_id long, kept boolean")

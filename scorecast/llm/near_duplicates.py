"""Near-duplicate documents by MinHash over word shingles.

One-permutation hashing gives each text one minimum per bin of the hash range;
bins that no shingle falls into borrow the value of a bin drawn by a fixed
random sequence (optimal densification), so that equal positions of two
sketches agree with the probability of the texts' Jaccard similarity.  Bands of
consecutive bins are bucket keys.

Within a bucket only star-shaped candidate edges are made: each member is
paired with a few hubs, so pairs grow with the members and not with their
square.  Hubs are the members that share buckets with the most others: among
copies edited to different degrees, those are the ones nearest to the common
original, which link with everything that links at all.  Every candidate is
confirmed on the full shingle sets, and the confirmed links are joined into
components by alternating stars.

A member may link with others of its bucket but with none of the hubs.  So
buckets that hold several components are dealt anew into finer ones, with
other hubs, until that adds no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.llm.arrow import batch, binaries, long_lists
from scorecast.llm.storage import stored
from scorecast.llm.texts import HASH_BITS, HASH_MASK, blocks, key_text, mix

BIN_BITS = 7
BAND_ROWS = 6
BANDS = 21
#: Bins in a finer bucket's key, and finer buckets of each document.
FINE_ROWS = 18
FINE_BANDS = 64
_EMPTY = np.uint64(2**64 - 1)
_DRAWS = np.random.default_rng(11).integers(0, 1 << BIN_BITS, (1 << BIN_BITS, 64))


def sketch_bins(keys: np.ndarray, texts: int) -> np.ndarray:
    """Densified one-permutation sketch of each text from its sorted shingle keys."""
    bins = 1 << BIN_BITS
    cell = keys >> np.uint64(HASH_BITS - BIN_BITS)
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(keys) else []
    least = np.full((texts, bins), _EMPTY)
    least.ravel()[cell[first].astype(np.int64)] = keys[first] & HASH_MASK
    out = least.copy()
    row, col = np.nonzero((least == _EMPTY) & (least != _EMPTY).any(axis=1)[:, None])
    draw = 0
    while len(row):
        source = _DRAWS[col, draw] if draw < _DRAWS.shape[1] else (col + draw) % bins
        found = least[row, source]
        ok = found != _EMPTY
        out[row[ok], col[ok]] = found[ok]
        row, col, draw = row[~ok], col[~ok], draw + 1
    return out


def band_keys(bins: np.ndarray, seed: int | None = None) -> np.ndarray:
    """One bucket key per band of each sketch; with a ``seed``, of finer random bands."""
    if seed is None:
        bands = np.arange(BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
    else:
        draws = np.random.default_rng(seed).random((FINE_BANDS, 1 << BIN_BITS))
        bands = draws.argsort(axis=1)[:, :FINE_ROWS]
    out = np.zeros((len(bins), len(bands)), np.uint64)
    for r, column in enumerate(bands.T):
        out = mix(out * np.uint64(3) + bins[:, column] + np.uint64(r))
    return mix(out + np.arange(len(bands), dtype=np.uint64))


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks(b.column(1)):
                keys = block.lowered.shingles(size)
                cuts = np.searchsorted(key_text(keys), np.arange(block.n + 1))
                total = np.zeros(len(keys) + 1, np.uint64)
                np.cumsum(mix(keys & HASH_MASK), out=total[1:])
                yield batch(
                    doc_id=b.column(0).slice(block.rows.start, block.n),
                    n_shingles=np.diff(cuts),
                    set_hash=(total[cuts[1:]] - total[cuts[:-1]]).view(np.int64),
                    bands=long_lists(band_keys(sketch_bins(keys, block.n))))
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks(b.column(1)):
                keys = block.lowered.shingles(size)
                cuts = np.searchsorted(key_text(keys), np.arange(block.n + 1))
                yield batch(doc_id=b.column(0).slice(block.rows.start, block.n),
                            shingles=binaries(keys & HASH_MASK, cuts))
    return run


def _fine_bands(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks(b.column(1)):
                text = np.repeat(np.arange(block.n, dtype=np.uint64), np.diff(block.bounds) // 8)
                keys = block.data.view(np.uint64) | text << np.uint64(HASH_BITS)
                yield batch(doc_id=b.column(0).slice(block.rows.start, block.n),
                            bands=long_lists(band_keys(sketch_bins(keys, block.n), seed)))
    return run


def _confirm(percent: int):
    def linked(x: bytes, y: bytes) -> bool:
        a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= percent * (len(both) - shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ok = [linked(x.as_py(), y.as_py()) for x, y in zip(b.column(2), b.column(3))]
            yield b.select([0, 1]).filter(pa.array(ok, pa.bool_()))
    return run


def shared_buckets(rows: DataFrame, of: str = "doc_id") -> DataFrame:
    """The rows (bucket, doc_id) whose bucket has several values of ``of``, and its size."""
    sizes = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.min(of).alias("low"), F.max(of).alias("high")).where(
        "low < high").select("bucket", "size")
    return stored(rows.join(sizes, "bucket"), "buckets")


def bucket_hubs(shared: DataFrame, of: str = "doc_id") -> DataFrame:
    """Rows (bucket, hub, hub_of): up to four members of each bucket, and their ``of``.

    The hubs are the most connected member, the most connected one of either
    half of the members, and the least connected; small buckets are so covered
    in full.
    """
    weight = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    # The hash orders members of equal weight.
    weight = weight.select("doc_id", (F.col("weight") * F.lit(1 << 20) + F.pmod(
        F.xxhash64("doc_id"), F.lit(1 << 20))).alias("rank"))
    members = shared.select("bucket", "doc_id", F.col(of).alias("of"))
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    member = F.struct(F.col("doc_id").alias("hub"), F.col("of").alias("hub_of"))
    hubs = members.join(weight, "doc_id").groupBy("bucket").agg(
        F.max_by(member, "rank").alias("top"), F.min_by(member, "rank").alias("last"),
        F.max_by(member, F.when(half == 0, F.col("rank"))).alias("even"),
        F.max_by(member, F.when(half == 1, F.col("rank"))).alias("odd"))
    return hubs.select("bucket", F.inline(F.array_compact(F.array_distinct(
        F.array("top", "last", "even", "odd")))))


def candidate_pairs(shared: DataFrame, hubs: DataFrame, of: str = "doc_id") -> DataFrame:
    """Pairs (a, b), a < b, of each bucket's hubs with its members that differ in ``of``."""
    members = shared.select("bucket", "doc_id", F.col(of).alias("of"))
    return members.join(hubs, "bucket").where("of <> hub_of").select(
        F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of every linked document, by alternating stars.

    Each round hangs the neighbours of every document on the smallest one known,
    first those above it, then those below; when no edge changes, each edge
    joins a document with the smallest of its component.
    """
    edges = stored(links.select("a", "b").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        upper = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(lower.union(least.select("a", "low")).where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == seen:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        seen = now


def join_divided(found: DataFrame, others: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components with the links that the hubs of their buckets didn't show.

    ``others`` has the members (bucket, doc_id) that aren't hubs.  Hubs are
    compared with their whole bucket, so a missing link is one between others of
    different components.
    """
    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(found, "doc_id", "left").withColumn(
            "component", F.coalesce("component_id", "doc_id")).drop("component_id")

    divided = shared_buckets(placed(others), "component").select("doc_id").distinct()
    rest = stored(sets.join(divided, "doc_id", "left_semi"), "divided")
    seed = 0
    while True:
        seed += 1
        fine = rest.mapInArrow(_fine_bands(seed), "doc_id long, bands array<long>")
        rows = stored(placed(fine).select(
            "doc_id", "component", F.explode("bands").alias("bucket")), "finer")
        shared = shared_buckets(rows, "component")
        pairs = candidate_pairs(shared, bucket_hubs(shared, "component"), "component")
        links = stored(confirmed(pairs, rest, percent), "links")
        if links.isEmpty():
            return found
        found = components(links.union(found.select("doc_id", "component_id")))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike."""
    return pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select(
        "a", "b", "x", "y").mapInArrow(_confirm(percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id,
    n_shingles (distinct shingles), component_id (smallest id reachable over
    links) and kept (the row is its component's first).  Null and word-less
    texts have no shingle and link with nothing.  Texts with fewer words than a
    shingle are one shingle.  Rows that repeat an id share its component; a row
    without id keeps a null component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(docs.mapInArrow(
        _sketches(shingle_words),
        "doc_id long, n_shingles long, set_hash long, bands array<long>"), "sketches")
    # Texts with the same set stand behind one of them, whatever their number.
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    groups = stored(filled.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("leader")),
                    "groups")
    leaders = filled.join(groups.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
    shared = shared_buckets(leaders.select("doc_id", F.explode("bands").alias("bucket")))
    hubs = stored(bucket_hubs(shared), "hubs")
    pairs = stored(candidate_pairs(shared, hubs), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The candidates grow with the documents, so texts are dealt by id at every size.
    sets = stored(docs.join(wanted.hint("merge"), "doc_id", "left_semi").mapInArrow(
        _sets(shingle_words), "doc_id long, shingles binary"), "sets").dropDuplicates(["doc_id"])
    found = components(confirmed(pairs, sets, percent))
    others = stored(shared.select("bucket", "doc_id").join(
        hubs.select("bucket", F.col("hub").alias("doc_id")), ["bucket", "doc_id"], "left_anti"),
        "others")
    found = join_divided(found, others, sets, percent).toDF("leader", "least")
    groups = groups.join(found, "leader", "left").select(
        "set_hash", "n_shingles", F.coalesce("least", "leader").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_hash").join(
        groups, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))

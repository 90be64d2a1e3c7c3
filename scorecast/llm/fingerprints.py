"""Near-duplicate documents by 64-bit SimHash fingerprints.

Each bit of a fingerprint is the majority of that bit over the hashes of all shingles,
so texts that share most shingles differ in few bits.  Fingerprints are found by an
inverted index over their bytes and byte positions: two that differ in up to two bits have
at least six of eight positional bytes in common.  A posting of the index holds the
fingerprints with the same bytes at four positions.  Within it, the positional bytes that
each pair shares are tallied, pairs with six or more are retained, and their bits compared.

Large groups of near copies make crowded postings.  Their members are listed anew under
every choice of six positions.  All members of such a posting have the guaranteed
matches already, and there are at most 65,536 of them, so each one's neighbours are looked
up instead of tallied.  No posting is cut short and no task compares an unbounded number
of pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.llm.arrow import batch
from scorecast.llm.near_duplicates import components
from scorecast.llm.storage import stored
from scorecast.llm.texts import blocks

SEED = 42
MOST_BITS = 2
#: Fingerprints that differ in MOST_BITS bits share this many positional bytes at least.
LEAST_BYTES = 8 - MOST_BITS
#: Postings up to this size are tallied pair by pair.
CROWDED = 64
_PAIRS_OF_BYTES = [(0, 1), (2, 3), (4, 5), (6, 7)]
#: Two differing bytes leave two of the four pairs of bytes whole.
SHORT_KEYS = [x + y for x, y in combinations(_PAIRS_OF_BYTES, 2)]
LONG_KEYS = list(combinations(range(8), LEAST_BYTES))
_STEP = 1 << 16
_PLAIN = bytes(0x20 if 0x09 <= c <= 0x0D else c for c in bytes(range(256)).lower())
_SPACES = re.compile(rb" {2,}")


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of a UTF-8 text over its runs of ``words`` words, repeats included.

    A-Z count as a-z, white space as one space.  Shorter texts are one run; a text without
    words has fingerprint 0.
    """
    text = _SPACES.sub(b" ", text.translate(_PLAIN)).strip(b" ")
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
    runs = max(len(gaps) + 2 - words, 1)
    starts = np.concatenate([[0], gaps + 1])[:runs]
    ends = np.concatenate([gaps, [len(text)]])[-runs:]
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, _STEP):
        spans = zip(starts[at:at + _STEP].tolist(), ends[at:at + _STEP].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in spans), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks(b.column(1)):
                found = [fingerprint(block.text(i), words) for i in range(block.n)]
                yield batch(doc_id=b.column(0).slice(block.rows.start, block.n),
                            fingerprint=np.array(found, np.uint64).view(np.int64))
    return run


def near_pairs(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs of different fingerprints in a posting that differ in few bits."""
    if len(prints) <= CROWDED:
        octets = prints.view(np.uint8).reshape(-1, 8)
        tally = (octets[:, None] == octets[None]).sum(axis=2)
        a, b = np.nonzero(np.triu(tally >= LEAST_BYTES, 1))
        near = np.bitwise_count(prints[a] ^ prints[b]) <= MOST_BITS
        return a[near], b[near]
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << i for i in range(64) if varying >> i & 1]
    order = prints.argsort()
    ordered, a, b = prints[order], [], []
    for n in range(1, MOST_BITS + 1):
        for flipped in combinations(bits, n):
            wanted = ordered ^ np.uint64(sum(flipped))
            at = np.minimum(np.searchsorted(ordered, wanted), len(order) - 1)
            found = np.flatnonzero((ordered[at] == wanted) & (ordered < wanted))
            a.append(order[found])
            b.append(order[at[found]])
    return np.concatenate(a), np.concatenate(b)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the linked members of each posting with the smallest document they reach in it."""
    for rows in batches:
        links = []
        for members in rows.column(0):
            prints, docs = (members.values.field(i).to_numpy() for i in (0, 1))
            a, b = near_pairs(prints.view(np.uint64))
            least, before = docs.copy(), None
            while before is None or (least != before).any():
                before = least.copy()
                np.minimum.at(least, a, before[b])
                np.minimum.at(least, b, before[a])
            links.append(np.stack([least, docs])[:, least != docs])
        if links:
            a, b = np.concatenate(links, axis=1)
            yield batch(a=a, b=b)


def _postings(prints: DataFrame, keys: list[tuple[int, ...]]) -> DataFrame:
    """Rows (positions, octets, fingerprint, doc): each fingerprint under its bytes at each key."""
    def entry(number, positions):
        mask = sum(0xFF << 8 * p for p in positions)
        mask -= (mask >> 63) << 64  # as a signed long
        return F.struct(F.lit(number).alias("positions"),
                        F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("octets"))

    listed = F.inline(F.array(*[entry(i, k) for i, k in enumerate(keys)]))
    return prints.select("fingerprint", "doc", listed)


def _linked(postings: DataFrame) -> DataFrame:
    members = F.collect_list(F.struct("fingerprint", "doc")).alias("members")
    return postings.groupBy("positions", "octets").agg(members).where(
        "size(members) > 1").select("members").mapInArrow(_links, "a long, b long")


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents whose fingerprints differ in up to two bits.

    Takes distinct rows (fingerprint, doc).
    """
    postings = _postings(prints, SHORT_KEYS)
    sizes = stored(postings.groupBy("positions", "octets").agg(
        F.count(F.lit(1)).alias("size")).where("size > 1"), "postings")
    shared = stored(postings.join(sizes, ["positions", "octets"]), "shared")
    crowded = shared.where(F.col("size") > CROWDED).select("fingerprint", "doc").distinct()
    return _linked(shared.where(F.col("size") <= CROWDED)).union(
        _linked(_postings(crowded, LONG_KEYS)))


def similar_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in up to two bits.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: doc_id, fingerprint (a long whose bits are the fingerprint) and component_id, the
    smallest id reachable over links.  Null, empty and word-less texts have fingerprint 0
    and link like any other.  Rows that repeat an id each go by their own text.  Rows
    without id link nothing; they get the component of the documents with their
    fingerprint, else null.
    """
    found = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _fingerprints(words), "doc_id long, fingerprint long"), "fingerprints")
    # Documents with the same fingerprint stand behind one of them, whatever their number.
    prints = stored(found.where("doc_id is not null").groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc")), "prints")
    joined = components(linked_fingerprints(prints)).withColumnRenamed("doc_id", "doc")
    # Written first, so that the rows of a very common fingerprint can be split over tasks.
    prints = stored(prints.join(joined, "doc", "left").select(
        "fingerprint", F.coalesce("component_id", "doc").alias("component_id")), "components")
    return found.join(prints, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")

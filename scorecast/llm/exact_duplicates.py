"""Exact deduplication over an index of live content digests.

The index is a table (digest, keep_id, group_size).  ``update_index`` deals its
rows and a day's changes to tasks by digest; each task holds its share in a
cuckoo filter with the digests beside it, takes out withdrawn content, and adds
arrivals.  Copies meet in an index of each map task first, so a text that makes up a
third of all rows is dealt out as a few rows per map task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.llm.arrow import batch
from scorecast.llm.cuckoo import CuckooIndex
from scorecast.llm.storage import stored
from scorecast.llm.texts import blocks

INDEX_SCHEMA = "digest binary, keep_id long, group_size long"
_STORED, _WITHDRAWN, _ARRIVED = 0, 1, 2
#: About how many live digests a task holds.
DIGESTS_PER_TASK = 500_000


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for block in blocks(b.column(1)):
            # bytes.lower() changes A-Z only.
            found = [hashlib.sha256(block.text(i).lower()).digest() for i in range(block.n)]
            yield batch(doc_id=b.column(0).slice(block.rows.start, block.n),
                        digest=pa.array(found, pa.binary()))


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and SHA-256 of each text with A-Z in lower case; null counts as empty."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _digests, "doc_id long, digest binary")


def _add(index: CuckooIndex, digest: bytes, keep: int | None, size: int) -> None:
    """Count rows of a text; the largest id stays."""
    if (entry := index.find(digest)) is None:
        index.insert(digest, [keep, size])
    else:
        if keep is not None and (entry[0] is None or keep > entry[0]):
            entry[0] = keep
        entry[1] += size


def _entries(index: CuckooIndex, **more: int) -> Iterator[pa.RecordBatch]:
    live = iter(index.entries.items())
    while part := [x for _, x in zip(range(50_000), live)]:
        yield batch(digest=pa.array([d for d, _ in part], pa.binary()),
                    keep_id=pa.array([e[0] for _, e in part], pa.int64()),
                    group_size=pa.array([e[1] for _, e in part], pa.int64()),
                    **{k: pa.array([v] * len(part), pa.int32()) for k, v in more.items()})


def _count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text of a map task; a full index is handed on, and a new one begun."""
    index = CuckooIndex()
    for b in batches:
        for doc_id, digest in zip(*(c.to_pylist() for c in b.columns)):
            _add(index, digest, doc_id, 1)
        if len(index.entries) >= DIGESTS_PER_TASK:
            yield from _entries(index, step=_ARRIVED)
            index = CuckooIndex()
    yield from _entries(index, step=_ARRIVED)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = CuckooIndex()
    for b in batches:
        for digest, keep, size, step in zip(*(c.to_pylist() for c in b.columns)):
            if step == _WITHDRAWN:
                index.delete(digest)
            else:
                _add(index, digest, keep, size)
    yield from _entries(index)


def update_index(arrived: DataFrame, index: DataFrame | None = None,
                 withdrawn: DataFrame | None = None) -> DataFrame:
    """The index after a change of content.

    ``arrived`` has doc_id and digest, ``withdrawn`` the digests of content that
    is no longer live.  Withdrawals apply to ``index`` before arrivals do, so
    content that is withdrawn and delivered anew counts from its new rows only.
    ``arrived`` and ``index`` are counted first, to bound what a task holds, so both
    should be stored tables.
    """
    changes = arrived.select(F.col("doc_id").cast("long"), "digest").mapInArrow(
        _count_copies, f"{INDEX_SCHEMA}, step int")
    live = arrived.count() + (index.count() if index is not None else 0)
    if withdrawn is not None:
        changes = changes.union(withdrawn.select(
            "digest", F.lit(None).cast("long"), F.lit(0).cast("long"), F.lit(_WITHDRAWN)))
    if index is not None:
        changes = changes.union(index.select("digest", "keep_id", "group_size", F.lit(_STORED)))
    tasks = int(arrived.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changes = changes.repartition(max(tasks, 1 + live // DIGESTS_PER_TASK), "digest")
    if withdrawn is not None:
        changes = changes.sortWithinPartitions("step")
    return changes.mapInArrow(_apply, INDEX_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose texts are equal but for the case of A-Z.

    Returns doc_id, keep_id (largest id of the group, whose row stays),
    group_size, kept and text_sha256, one row per input row.  Null texts are
    equal to empty ones.  Rows that repeat the staying id are all kept, as are rows
    without an id.
    """
    rows = stored(digests(docs), "digests")
    # Most texts have no copy: only groups travel to the rows.
    groups = update_index(rows).where("group_size > 1")
    found = rows.join(groups, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(keep == F.col("doc_id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))

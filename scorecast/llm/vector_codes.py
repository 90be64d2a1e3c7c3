"""Short codes for vectors: product quantisation in whole numbers.

Components become whole numbers, and each vector is cut into equal parts.  Every part
position has a codebook; a vector's code names the nearest entry for each of its parts.
Distances come from matrix products.  Those run in float64, where sums are exact below
2**53 only, so numbers are broken into limbs small enough for that and the products
of limbs are put together again as 64-bit integers.  Codes and errors so are the same
on every machine, whatever order its linear algebra library adds in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from scorecast.llm.arrow import batch

SCALE = 256
#: Larger components count as this; squared distances of 8,192 components so fit in a long.
LARGEST = 1 << 24
LIMB_BITS = 13


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` of whole numbers up to LARGEST, exactly."""
    def limbs(v):
        return (v >> LIMB_BITS).astype(float), (v & ((1 << LIMB_BITS) - 1)).astype(float)

    (x_high, x_low), (y_high, y_low) = limbs(x), limbs(y)
    high = (x_high @ y_high.T).astype(np.int64)
    middle = (x_high @ y_low.T + x_low @ y_high.T).astype(np.int64)
    return (high << 2 * LIMB_BITS) + (middle << LIMB_BITS) + (x_low @ y_low.T).astype(np.int64)


def nearest(x: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the nearest entry of each part's codebook and their squared distances.

    The first of equally near entries counts.
    """
    parts, _, width = codebooks.shape
    codes, error = np.empty((len(x), parts), np.int64), np.zeros(len(x), np.int64)
    for p, entries in enumerate(codebooks):
        own = x[:, p * width:(p + 1) * width]
        apart = (entries ** 2).sum(axis=1) - 2 * exact_products(own, entries)
        codes[:, p] = apart.argmin(axis=1)
        error += (own ** 2).sum(axis=1) + apart[np.arange(len(x)), codes[:, p]]
    return codes, error


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """One row of scaled components per vector; all have the same length."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    scaled = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    return scaled.astype(np.int64).reshape(len(vectors), -1)


def _sums(codebooks: np.ndarray) -> Callable:
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width), np.int64)
        counts = np.zeros(parts * entries, np.int64)
        for b in batches:
            if b.num_rows:
                x = whole_numbers(b.column(0))
                cells = (nearest(x, codebooks)[0] + np.arange(parts) * entries).ravel()
                order = cells.argsort(kind="stable")
                first = np.flatnonzero(np.diff(cells[order], prepend=-1))
                totals[cells[order[first]]] += np.add.reduceat(
                    x.reshape(-1, width)[order], first, axis=0)
                counts += np.bincount(cells, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield batch(cell=used, members=counts[used], total=pa.array(
            list(totals[used]), pa.list_(pa.int64())))
    return run


def _codes(codebooks: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = 2 * len(codebooks)
        for b in batches:
            if b.num_rows:
                codes, error = nearest(whole_numbers(b.column(2)), codebooks)
                text = codes.astype(np.uint8).tobytes().hex()
                yield batch(vec_id=b.column(0), label=b.column(1), error=error,
                            code=[text[i:i + digits] for i in range(0, len(text), digits)])
    return run


def usable_vectors(vectors: DataFrame, parts: int, first: int) -> tuple[DataFrame, np.ndarray]:
    """The rows that can be coded, and the scaled vectors of their ``first`` smallest ids.

    Null vectors and those with null, infinite or NaN components are left out, as are
    vectors that can't be cut into equal parts or are not as long as most of the first.
    Equal ids are ordered by their vectors; rows without id come last.
    """
    size = F.size("embedding")
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").where(
        (size > 0) & (size % parts == 0)
        & F.forall("embedding", lambda x: F.abs(x) < float("inf")))

    def smallest(rows):
        return [r.embedding for r in rows.orderBy(
            F.col("vec_id").asc_nulls_last(), "embedding").limit(first).collect()]

    found = smallest(rows)
    lengths = Counter(map(len, found)).most_common()
    if lengths:
        rows = rows.where(size == lengths[0][0])
    if len(lengths) > 1:
        found = smallest(rows)
    return rows, whole_numbers(pa.array(found, pa.list_(pa.float64()))) if found else np.empty(
        (0, parts), np.int64)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64,
                     rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Code each vector by the nearest entries of learned codebooks.

    Takes vec_id, embedding (an array of numbers) and label; other columns are ignored.
    Codebooks start as the vectors with the smallest ids.  Each round assigns all vectors
    and moves each entry to the floored mean of its members; entries without members
    stay.  Up to 256 entries are possible.

    Returns the rows (vec_id, label, error, code) and the codebooks, an array by part,
    entry and position.  ``code`` has two hex digits per part, ``error`` is the squared
    distance of the scaled vector from its code.  ``usable_vectors`` says which rows are
    left out.  Repeated rows and ids are each coded; an empty table has no codes, and
    codebooks without entries.
    """
    rows, start = usable_vectors(vectors, parts, entries)
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy() if len(
        start) else np.empty((parts, 0, 1), np.int64)
    width = codebooks.shape[2]
    for _ in range(rounds if len(start) else 0):
        # Each task sends one row per entry at most.  Sums of all rows may exceed a long.
        sums = rows.select("embedding").mapInArrow(
            _sums(codebooks), "cell long, members long, total array<long>").groupBy("cell").agg(
            F.sum("members").alias("members"),
            *[F.sum(F.col("total")[i].cast("decimal(20,0)")).alias(f"t{i}") for i in range(width)])
        for cell, members, *totals in sums.collect():
            codebooks[divmod(cell, len(start))] = [int(t) // members for t in totals]
    schema = StructType([rows.schema["vec_id"], rows.schema["label"]]).add(
        "error", LongType()).add("code", StringType())
    return rows.select("vec_id", "label", "embedding").mapInArrow(_codes(codebooks), schema), codebooks

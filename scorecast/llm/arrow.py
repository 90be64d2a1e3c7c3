"""Building Arrow batches inside mapInArrow functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def batch(**columns) -> pa.RecordBatch:
    """A record batch from numpy arrays, Arrow arrays or lists by column name."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary per row from consecutive slices of a fixed-width array."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(cuts) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def long_lists(values: np.ndarray) -> pa.Array:
    """One list of longs per row of a matrix."""
    n, width = values.shape
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * width)
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel().view(np.int64)))


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]

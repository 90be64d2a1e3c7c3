"""Packing tokenised documents into training sequences of balanced cost.

A piece of n tokens costs n plus its attention, which grows with n squared.  Pieces
are dealt in descending length, each to the cheapest sequence with room for it;
what fits nowhere is cut to fill the gaps that are left.  Each task packs its own
documents a window at a time, so nothing is shuffled and no task holds more than a
window of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.llm.arrow import batch
from scorecast.llm.bpe import Encoder
from scorecast.llm.texts import blocks

WINDOW_TOKENS = 1 << 20
#: Cost of one token's attention to one other, in units of one token's other work.
ATTENTION_COST = 1 / 2048

#: doc_id, tokens before the piece, ids, tokens of the document.
Piece = tuple[object, int, np.ndarray, int]


def cost(tokens: np.ndarray | int) -> np.ndarray | float:
    """Estimated training cost of a piece: linear plus quadratic."""
    return tokens + ATTENTION_COST * tokens * tokens


def assign(lengths: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The sequence of each piece, or -1; ``room`` is used up."""
    spent, out = np.zeros(len(room)), np.full(len(lengths), -1)
    for i in np.argsort(-lengths, kind="stable"):
        fits = np.where(room >= lengths[i], spent, np.inf)
        best = int(np.argmin(fits)) if len(fits) else 0
        if len(fits) and fits[best] < np.inf:
            out[i], spent[best] = best, spent[best] + cost(float(lengths[i]))
            room[best] -= lengths[i]
    return out


def sequence_lengths(tokens: int, longest: int, last: bool) -> np.ndarray:
    """Lengths of the sequences for a window.

    Only full ones while documents follow; the last window also gets the
    powers of two that the rest consists of, which need no padding.
    """
    full, rest = divmod(tokens, longest)
    tail = [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]
    return np.array([longest] * full + tail * last, np.int64)


def pack(pieces: list[Piece], longest: int, last: bool
         ) -> tuple[list[tuple[int, int, Piece]], list[Piece]]:
    """(sequence, offset, piece) of all that is packed, and the pieces left for later."""
    cut = [(doc, start + k, ids[k:k + longest], total) for doc, start, ids, total in pieces
           for k in range(0, len(ids), longest)]
    lengths = np.array([len(p[2]) for p in cut], np.int64)
    sizes = sequence_lengths(int(lengths.sum()), longest, last)
    room = sizes.copy()
    to = assign(lengths, room)
    packed, filled = [], np.zeros(len(sizes), np.int64)

    def put(sequence: int, piece: Piece) -> None:
        packed.append((sequence, int(filled[sequence]), piece))
        filled[sequence] += len(piece[2])

    for piece, sequence in zip(cut, to):
        if sequence >= 0:
            put(sequence, piece)
    rest = [piece for piece, sequence in zip(cut, to) if sequence < 0][::-1]
    for gap in np.argsort(-room, kind="stable"):
        while room[gap] and rest:
            doc, start, ids, total = rest.pop()
            n = min(int(room[gap]), len(ids))
            put(int(gap), (doc, start, ids[:n], total))
            room[gap] -= n
            if n < len(ids):
                rest.append((doc, start + n, ids[n:], total))
    return packed, rest


def _pack(tokenizer: str, end_id: int, longest: int, window: int):
    def rows(packed: list[tuple[int, int, Piece]], first: int) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(packed), 4096):
            part = packed[k:k + 4096]
            yield batch(
                doc_id=pa.array([p[0] for _, _, p in part], pa.int64()),
                start=np.array([p[1] for _, _, p in part], np.int64),
                length=np.array([len(p[2]) for _, _, p in part], np.int64),
                ids=pa.array([p[2].astype("<u4").tobytes() for _, _, p in part], pa.binary()),
                doc_tokens=np.array([p[3] for _, _, p in part], np.int64),
                sequence_id=np.array([first + s for s, _, _ in part], np.int64),
                offset=np.array([o for _, o, _ in part], np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting, tokens = Encoder(tokenizer), [], 0
        # Sequences are numbered within their task's own range.
        sequence = TaskContext.get().partitionId() << 40
        for b in batches:
            docs = b.column(0).to_pylist()
            for block in blocks(b.column(1)):
                ids, bounds = encoder.encode(block)
                for i, doc in enumerate(docs[block.rows]):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], np.int32(end_id))
                    waiting.append((doc, 0, own, len(own)))
                    tokens += len(own)
                if tokens >= window:
                    packed, waiting = pack(waiting, longest, last=False)
                    yield from rows(packed, sequence)
                    sequence += tokens // longest
                    tokens = sum(len(p[2]) for p in waiting)
        yield from rows(pack(waiting, longest, last=True)[0], sequence)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096,
                   window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Tokenise all documents and pack them into sequences of up to ``longest`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids (little-endian 32-bit), doc_tokens, sequence_id and offset (place in
    the sequence).  Every document ends with ``end_id``; a null or empty text is that
    token alone.  Sequences are full, but for a few of each task whose length is a
    power of two, so none needs padding.  A document that is cut has several rows.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _pack(tokenizer, end_id, longest, window_tokens),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
        "offset long")

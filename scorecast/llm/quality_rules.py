"""Quality rules as a short-circuit cascade.

Every text gets its base counts.  Texts that pass the base limits go through a
cascade of further rules, each of which sees only what the earlier ones let
through.  The order comes from a bounded sample: rules are timed and counted on
it and sorted by the share that they reject per second.  The order changes the
work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.llm.arrow import batch
from scorecast.llm.texts import HASH_BITS, HASH_MASK, TextBlock, blocks

SAMPLE_TEXTS = 1000
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


class Counts:
    """Counts of a block's texts; each is computed when a rule first asks for it."""

    def __init__(self, block: TextBlock):
        self.block = block

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.block.bounds))

    @cached_property
    def words(self) -> np.ndarray:
        return self.block.n_words

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words: bytes that don't continue a character."""
        b = self.block
        begun = np.concatenate([[0], np.cumsum((b.data & 0xC0) != 0x80)])
        chars = np.concatenate([[0], np.cumsum(begun[b.ends] - begun[b.starts])])
        return np.diff(chars[b.first_word])

    @cached_property
    def symbols(self) -> np.ndarray:
        return self.per_text(_SYMBOLS[self.block.data])

    @cached_property
    def upper(self) -> np.ndarray:
        return self.per_text(_UPPER[self.block.data])

    @cached_property
    def letters(self) -> np.ndarray:
        return self.per_text(_LETTERS[self.block.data])

    def _repeats(self, text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order by text and hash, and whether each equals its predecessor."""
        keys = (text.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes & HASH_MASK)
        order = np.argsort(keys, kind="stable")
        same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]])[:len(keys)]
        return order, same

    @cached_property
    def dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        b = self.block
        breaks = np.flatnonzero(b.data == 10)
        starts = np.union1d(breaks + 1, b.bounds[:-1])
        ends = np.append(starts[1:], len(b.data))
        inner = np.searchsorted(breaks, ends - 1)
        on_break = (ends > starts) & (inner < len(breaks))
        on_break[on_break] = breaks[inner[on_break]] == ends[on_break] - 1
        ends = ends - on_break
        has_word = np.searchsorted(b.starts, ends) > np.searchsorted(b.starts, starts)
        starts, ends = starts[has_word], ends[has_word]
        text = np.searchsorted(b.bounds, starts, "right") - 1
        order, same = self._repeats(text, b.span_hash(starts, ends))
        return np.bincount(text[order[same]], minlength=b.n)

    @cached_property
    def stutters(self) -> np.ndarray:
        """Words equal to the word before them."""
        b = self.block
        same = (b.word_hash[1:] == b.word_hash[:-1]) & (b.word_text[1:] == b.word_text[:-1])
        return np.bincount(b.word_text[1:][same], minlength=b.n)

    @cached_property
    def repeat_words(self) -> np.ndarray:
        """Words in five-word windows that their text has twice or more."""
        b = self.block
        at, hashes = b.windows(5)
        order, same = self._repeats(b.word_text[at], hashes)
        twice = same | np.append(same[1:], False)[:len(same)]
        edge = np.zeros(len(b.starts) + 1, np.int64)
        np.add.at(edge, at[order[twice]], 1)
        np.add.at(edge, at[order[twice]] + 5, -1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
        return np.diff(covered[b.first_word])


#: Name and the texts that the rule rejects.
Rule = tuple[str, Callable[[Counts], np.ndarray]]
RULES: list[Rule] = [
    ("word length", lambda c: (c.word_chars < 2 * c.words) | (c.word_chars > 14 * c.words)),
    ("symbols", lambda c: 10 * c.symbols > c.words),
    ("few letters", lambda c: 10 * c.letters < 6 * c.word_chars),
    ("capitals", lambda c: 2 * c.upper > c.letters),
    ("stutter", lambda c: 5 * c.stutters > c.words),
    ("repeated lines", lambda c: 10 * c.dup_lines > 3 * (1 + c.per_text(c.block.data == 10))),
]


def part(block: TextBlock, chosen: np.ndarray) -> TextBlock:
    """The chosen texts of a block."""
    if len(chosen) == block.n:
        return block
    lengths = np.diff(block.bounds)[chosen]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    data = [block.data[block.bounds[i]:block.bounds[i + 1]] for i in chosen]
    return TextBlock(np.concatenate(data) if data else block.data[:0], bounds, block.rows)


def cascade(block: TextBlock, alive: np.ndarray, rules: list[Rule]) -> np.ndarray:
    """Which of the ``alive`` texts every rule lets through."""
    alive = alive.copy()
    counts, members = Counts(block), np.arange(block.n)
    for _, rejects in rules:
        left = np.flatnonzero(alive)
        if not len(left):
            break
        if 2 * len(left) < len(members):
            counts, members = Counts(part(block, left)), left
        alive[members[rejects(counts)]] = False
    return alive


def order_rules(texts: list[str], rules: list[Rule] = RULES) -> list[Rule]:
    """Sort rules by the texts that they reject per second on a sample."""
    worth = []
    for rule in rules:
        rejected, seconds = 0, 1e-9
        for block in blocks(pa.array(texts, pa.string())):
            began = time.thread_time()
            rejected += int(rule[1](Counts(block)).sum())
            seconds += time.thread_time() - began
        worth.append(rejected / seconds)
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth[i])]


def _judge(rules: list[Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks(b.column(1)):
                c = Counts(block)
                failed = (c.words < 10) | (100 * c.repeat_words > 20 * c.words)
                yield batch(
                    doc_id=b.column(0).slice(block.rows.start, block.n), n_words=c.words,
                    word_chars=c.word_chars, n_symbols=c.symbols, n_dup_lines=c.dup_lines,
                    n_repeat_words=c.repeat_words, base_failed=failed,
                    kept=cascade(block, ~failed, rules))
    return run


def quality_rules(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Base counts and verdict of each text.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines, n_repeat_words, base_failed (under ten words, or over a fifth
    of them repeated) and kept.  Null and empty texts have no words and fail.
    ``sample_texts`` bounds the sample that orders the rules.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sample = docs.where("length(text) < 100000").select("text").limit(sample_texts).collect()
    return docs.mapInArrow(
        _judge(order_rules([r.text for r in sample])),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean")

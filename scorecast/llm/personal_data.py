"""Personal data in texts: fixed patterns, and a conditional random field beside them.

The patterns find well-formed e-mail addresses, IP addresses, card numbers and
phone numbers.  A linear-chain conditional random field over the shapes of words
finds what is written otherwise.  It is trained from a small labelled table, and
tasks decode all stretches of a block together by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.llm.arrow import batch
from scorecast.llm.personal_data_examples import EXAMPLES
from scorecast.llm.texts import TextBlock, blocks

KINDS = ["email", "ip", "card", "phone", "identity", "secret"]
SPAN_TYPE = "array<struct<kind:string,start:long,end:long,pattern:boolean>>"
#: (kind, start, end, found by a pattern); places are code points, the end exclusive.
Span = tuple[str, int, int, bool]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_TELLING = re.compile(r"[0-9@]")


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind that pass its check.

    A local part is read backwards from its @, so that long runs without one cost
    no more than a look.
    """
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end(), True))
            free = m.end()
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span(), True))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span(), True))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span(), True))
    return found


def plausible(kind: str, text: str) -> bool:
    """Whether words that the trained field takes for ``kind`` can be that at all.

    Order numbers, ISBNs and account numbers look like card numbers, but lack their check digit.
    Shorter numbers are phone numbers, as a rule, and stay.
    """
    digits = _NOT_DIGIT.sub("", text)
    return kind != "card" or len(digits) < 12 or (len(digits) <= 19 and passes_luhn(digits))


_CLASSES = {"digit": "0123456789", "at": "@", "dot": ".", "dash": "-", "plus": "+()",
            "equals": "=:", "quote": "\"'"}
SHAPES = 5 * 3 * 2 * 4 * 3 * 2 * 2 * 2


def word_shapes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """A number for the make-up of each word, and whether it has a digit or an @."""
    def count(chars: str) -> np.ndarray:
        table = np.zeros(256, np.uint8)
        table[list(chars.encode())] = 1
        places = np.flatnonzero(table[block.data])
        return np.searchsorted(places, block.ends) - np.searchsorted(places, block.starts)

    n = {name: count(chars) for name, chars in _CLASSES.items()}
    letters = block.ends - block.starts - sum(n.values())
    shape = np.searchsorted([1, 3, 5, 10], n["digit"], "right")
    for value, size in ((np.searchsorted([1, 4], letters, "right"), 3), (n["at"], 2),
                        (n["dot"], 4), (n["dash"], 3), (n["plus"], 2), (n["equals"], 2),
                        (n["quote"], 2)):
        shape = shape * size + np.minimum(value, size - 1)
    return shape, (n["digit"] > 0) | (n["at"] > 0)


@dataclass
class ChainField:
    """Weights of the field: shapes of the word before, the word and the word after."""

    emission: np.ndarray
    transition: np.ndarray

    def scores(self, shape: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Score of each label (0: none, then KINDS) for each word."""
        out = self.emission[1][shape]
        if len(shape) > 1:
            joined = (text[1:] == text[:-1])[:, None]
            out[1:] += self.emission[0][shape[:-1]] * joined
            out[:-1] += self.emission[2][shape[1:]] * joined
        return out

    def decode(self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best labels of many stretches of words, in step.

        Stretches are ordered by length, so those that go on are always the first.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        best = scores[starts]
        came = np.zeros(scores.shape, np.int8)
        final = np.zeros(len(starts), np.int64)
        for t in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(-lengths, -t, "left"))
            if t:
                paths = best[:n, :, None] + self.transition
                came[starts[:n] + t] = paths.argmax(axis=1)
                best[:n] = paths.max(axis=1) + scores[starts[:n] + t]
            ended = int(np.searchsorted(-lengths, -t - 1, "left"))
            final[ended:n] = best[ended:n].argmax(axis=1)
        labels = np.zeros(len(scores), np.int8)
        for t in range(int(lengths.max(initial=0)) - 1, -1, -1):
            n = int(np.searchsorted(-lengths, -t, "left"))
            labels[starts[:n] + t] = final[:n]
            if t:
                final[:n] = came[starts[:n] + t, final[:n]]
        return labels


def parse_examples(table: str) -> tuple[TextBlock, np.ndarray]:
    """The texts of a labelled table and the label of each word."""
    texts, labels = [], []
    for line in filter(None, map(str.strip, table.split("\n"))):
        words: list[str] = []
        for part in re.split(r"(\[\w+\|[^\]]*\])", line):
            marked = re.fullmatch(r"\[(\w+)\|([^\]]*)\]", part)
            new = (marked[2] if marked else part).split()
            if words and new and not marked and not part[0].isspace():
                words[-1] += new.pop(0)
            words += new
            labels += [KINDS.index(marked[1]) + 1 if marked else 0] * len(new)
        texts.append(" ".join(words))
    return next(blocks(pa.array(texts))), np.array(labels)


def train(table: str = EXAMPLES, steps: int = 300, decay: float = 0.01) -> ChainField:
    """Fit the field by gradient ascent on the likelihood of the labelled words."""
    block, label = parse_examples(table)
    shape, _ = word_shapes(block)
    text, k = block.word_text, len(KINDS) + 1
    field = ChainField(np.zeros((3, SHAPES, k)), np.zeros((k, k)))
    joined = text[1:] == text[:-1]
    seen = np.eye(k)[label]
    for step in range(steps):
        scores = field.scores(shape, text)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for i in range(1, len(scores)):
            if joined[i - 1]:
                ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + field.transition, axis=0)
        for i in range(len(scores) - 2, -1, -1):
            if joined[i]:
                back[i] = np.logaddexp.reduce(
                    field.transition + (scores[i + 1] + back[i + 1])[None], axis=1)
        total = np.logaddexp.reduce(ahead + back, axis=1)
        error = seen - np.exp(ahead + back - total[:, None])
        pairs = np.exp(ahead[:-1, :, None] + field.transition
                       + (scores + back)[1:, None, :] - total[1:, None, None])[joined]
        slope = np.zeros_like(field.emission)
        np.add.at(slope[1], shape, error)
        np.add.at(slope[0], shape[:-1][joined], error[1:][joined])
        np.add.at(slope[2], shape[1:][joined], error[:-1][joined])
        rate = 0.3 * (1 - step / steps)
        field.emission += rate * (slope - decay * field.emission)
        change = np.einsum("ni,nj->ij", seen[:-1][joined], seen[1:][joined]) - pairs.sum(axis=0)
        field.transition += 0.1 * rate * (change - decay * field.transition)
    return field


def field_spans(block: TextBlock, field: ChainField) -> dict[int, list[tuple[str, int, int]]]:
    """Spans (kind, first byte, end byte) that the field finds, by text.

    Words without digit or @ that stand over two words away from one with them are
    ordinary by definition; the stretches between are decoded.
    """
    shape, marked = word_shapes(block)
    near, text = marked.copy(), block.word_text
    for step in (1, 2):
        same = text[step:] == text[:-step]
        near[step:] |= marked[:-step] & same
        near[:-step] |= marked[step:] & same
    at = np.flatnonzero(near)
    if not len(at):
        return {}
    begins = np.concatenate([[True], (np.diff(at) > 1) | (text[at][1:] != text[at][:-1])])
    starts = np.flatnonzero(begins)
    label = field.decode(field.scores(shape, text)[at], starts,
                         np.diff(np.append(starts, len(at))))
    breaks = begins | np.concatenate([[True], label[1:] != label[:-1]])
    first = np.flatnonzero(breaks)
    last = np.append(first[1:], len(at)) - 1
    found: dict[int, list] = {}
    for i, j in zip(first[label[first] > 0], last[label[first] > 0]):
        if marked[at[i:j + 1]].any():
            own = int(text[at[i]])
            found.setdefault(own, []).append((
                KINDS[label[i] - 1], int(block.starts[at[i]] - block.bounds[own]),
                int(block.ends[at[j]] - block.bounds[own])))
    return found


def block_spans(block: TextBlock, field: ChainField) -> list[list[Span]]:
    """All spans of each text, ordered by start, then kind."""
    telling = np.zeros(256, bool)
    telling[list(b"0123456789@")] = True
    has = np.diff(np.searchsorted(np.flatnonzero(telling[block.data]), block.bounds)) > 0
    more, out = field_spans(block, field), [[] for _ in range(block.n)]
    for i in np.flatnonzero(has):
        raw = block.text(i)
        text = raw.decode("utf-8")
        found = pattern_spans(text)
        if i in more:
            chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
            taken = np.zeros(len(text) + 1, bool)
            for _, start, end, _ in found:
                taken[start:end] = True
            for kind, first, last in more[i]:
                begin, free = int(chars[first]), ~taken[int(chars[first]):int(chars[last])]
                # Neighbours of one kind are one span, of which patterns may have found a part.
                edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
                for start, end in (edges.reshape(-1, 2) + begin).tolist():
                    while start < end and text[start] in "\"'<([{,;:. \t\n\v\f\r":
                        start += 1
                    while end > start and text[end - 1] in "\"'>)]},;:.!? \t\n\v\f\r":
                        end -= 1
                    if _TELLING.search(text, start, end) and plausible(kind, text[start:end]):
                        found.append((kind, start, end, False))
        out[i] = sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))
    return out


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets."""
    out, free = [], 0
    for kind, start, end, _ in spans:
        if start >= free:
            out += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join([*out, text[free:]])


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                   ("end", pa.int64()), ("pattern", pa.bool_())]))


def _find(field: ChainField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks(b.column(1)):
                yield batch(doc_id=b.column(0).slice(block.rows.start, block.n),
                            spans=pa.array(block_spans(block, field), _ARROW_SPANS))
    return run


def _mask(field: ChainField, column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks(b.column(column)):
                part = b.slice(block.rows.start, block.n)
                spans = block_spans(block, field)
                if any(spans):
                    texts = part.column(column).to_pylist()
                    texts = [masked(t, s) if s else t for t, s in zip(texts, spans)]
                    part = part.set_column(column, part.schema.field(column),
                                           pa.array(texts, part.schema.field(column).type))
                yield part
    return run


def find_personal_data(docs: DataFrame, examples: str = EXAMPLES) -> DataFrame:
    """doc_id and spans: kind, start, end and whether a pattern found it.

    Places count code points of the whole text, ends are exclusive.  Null and
    empty texts have no spans.  What a pattern found is cut out of the trained field's
    spans; their other parts stay if they have a digit or an @ and can be of their kind
    (twelve digits or more are a card only with a right check digit).
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _find(train(examples)), f"doc_id long, spans {SPAN_TYPE}")


def mask_personal_data(docs: DataFrame, examples: str = EXAMPLES) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced by its kind."""
    return docs.mapInArrow(_mask(train(examples), docs.columns.index("text")), docs.schema)

"""Byte-pair encoding by a segment tree over the ranks of adjacent pairs.

Leaf i of a piece's tree has the merge rank of its i-th symbol with the next one.
Inner nodes keep the smaller child, the left one if they are equal, so the root
names the leftmost merge of lowest rank.  A merge changes two leaves and empties
one, at the cost of a path to the root each.  Pieces of similar length go through
their trees in step, as rows of numpy arrays.

Texts are cut into short segments that encode alike wherever they stand; each
distinct segment is encoded once and then looked up by hash.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.llm.arrow import batch, gather
from scorecast.llm.texts import TextBlock, blocks

#: Segments that an encoder remembers at most; then it begins anew.
MOST_KEPT = 400_000
GROUP_CELLS = 1 << 16

_SPACE, _LETTER, _DIGIT, _MARK, _QUOTE, _OTHER = range(6)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[:128] = _MARK
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[[*range(0x00, 0x09), *range(0x0E, 0x20), 0x7F]] = _OTHER
_KIND[ord("'")] = _QUOTE
# Where a text can always be cut: around digits, and between an ASCII letter and an
# ASCII mark that can't begin a contraction or combine with its neighbour.
_CUT = np.zeros((6, 6), bool)
_CUT[[_SPACE, _DIGIT]] = _CUT[:, [_SPACE, _DIGIT]] = True
_CUT[_LETTER, _MARK] = _CUT[_MARK, _LETTER] = True
_CUT[_DIGIT, _OTHER] = _CUT[_OTHER, _DIGIT] = False


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """Symbols, merges and splitting pattern of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE":
            raise ValueError(f"{path}: not a byte-pair vocabulary")
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(f"\n|{split}")
        letters = byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int32)
        self.final = np.array([ids[x + suffix] for x in letters], np.int32)
        names = {i: s for s, i in ids.items()} | {i: s.decode() for s, i in self.special.items()}
        self.size = max(names) + 1
        self.names = [names.get(i, "") for i in range(self.size)]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        # Of a pair that is listed twice, the later rank holds.
        order = np.lexsort((-np.arange(len(keys)), keys))
        order = order[np.concatenate([[True], np.diff(keys[order]) != 0])]
        self.keys, self.ranks = keys[order], order
        self.joined = np.array([ids[a + b] for a, b in pairs], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of symbol pairs; -1 where a pair doesn't merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where((self.keys[at] == keys) & (right >= 0), self.ranks[at], -1)


def merge_pieces(v: Vocabulary, data: np.ndarray, lengths: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of non-empty pieces, given as consecutive bytes, and their counts."""
    ids, counts = v.inner[data], lengths.copy()
    ends = np.cumsum(lengths)
    ids[ends - 1] = v.final[data[ends - 1]]
    keep = np.ones(len(ids), bool)
    bits = np.ceil(np.log2(np.maximum(lengths - 1, 1))).astype(int)
    for k in np.unique(bits[lengths > 1]):
        members = np.flatnonzero((bits == k) & (lengths > 1))
        for i in range(0, len(members), step := max(1, GROUP_CELLS >> k)):
            group = members[i:i + step]
            starts, n = ends[group] - lengths[group], lengths[group]
            cells = np.repeat(starts - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
            merged = _merge_group(v, ids[cells], n, int(k))
            keep[cells], ids[cells] = merged >= 0, merged
            counts[group] = np.add.reduceat(merged >= 0, np.cumsum(n) - n)
    return ids[keep], counts


def _merge_group(v: Vocabulary, ids: np.ndarray, lengths: np.ndarray, bits: int) -> np.ndarray:
    """Merge pieces of 2 to 2**bits + 1 symbols; -1 where a symbol went into another."""
    leaves, n = 1 << bits, len(lengths)
    wide = np.int32 if len(v.joined) * leaves < 2**31 - 1 else np.int64
    none = np.iinfo(wide).max
    inside = np.arange(leaves + 2) < lengths[:, None]
    symbols = np.full((n, leaves + 2), -1, np.int32)
    symbols[inside] = ids
    tree = np.full((n, 2 * leaves), none, wide)
    row, col = np.nonzero(inside[:, 1:leaves + 1])
    rank = v.rank(symbols[row, col], symbols[row, col + 1])
    ok = rank >= 0
    # A node is rank * leaves + place, so the smaller one is also the one further left.
    tree[row[ok], leaves + col[ok]] = rank[ok] * leaves + col[ok]
    for level in range(bits - 1, -1, -1):
        a = 1 << level
        np.minimum(tree[:, 2 * a:4 * a:2], tree[:, 2 * a + 1:4 * a:2], out=tree[:, a:2 * a])
    after = np.tile(np.arange(1, leaves + 3, dtype=np.int32), (n, 1))
    before = np.tile(np.arange(-1, leaves + 1, dtype=np.int32), (n, 1))
    flat, symbol, following, preceding = (x.ravel() for x in (tree, symbols, after, before))
    width = leaves + 2

    def update(base: np.ndarray, node: np.ndarray) -> None:
        """Renew what stands above changed leaves."""
        for _ in range(bits):
            node = node >> 1
            child = base + 2 * node
            flat[base + node] = np.minimum(flat[child], flat[child + 1])

    def pair(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        cell = rows * width
        right = np.minimum(following[cell + at], leaves + 1)
        found = v.rank(symbol[cell + at], symbol[cell + right])
        return np.where(found >= 0, found * leaves + at, none)

    live = np.flatnonzero(tree[:, 1] < none)
    while len(live):
        best, cell = tree[live, 1].astype(np.int64), live * width
        at = best % leaves
        gone = following[cell + at].astype(np.int64)
        next_ = np.minimum(following[cell + gone], leaves + 1)
        symbol[cell + at], symbol[cell + gone] = v.joined[best // leaves], -1
        following[cell + at], preceding[cell + next_] = next_, at
        left = preceding[cell + at].astype(np.int64)
        inner, has = gone < leaves, left >= 0
        rows = np.concatenate([live[inner], live, live[has]])
        node = np.concatenate([gone[inner], at, left[has]])
        base = rows * (2 * leaves)
        k = int(inner.sum())
        flat[base[:k] + leaves + node[:k]] = none
        flat[base[k:] + leaves + node[k:]] = pair(rows[k:], node[k:])
        update(base, leaves + node)
        live = live[tree[live, 1] < none]
    return symbols[inside]


class Encoder:
    """Encodes blocks of texts and remembers the segments it has seen."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.first = self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _segments(self, block: TextBlock) -> tuple[TextBlock, np.ndarray, np.ndarray,
                                                    np.ndarray]:
        """The block in lower case where that is safe, its small letters, its segments' bounds."""
        v, low = self.vocabulary, block.lowered
        # Latin letters with accents, two bytes each, are plain letters too.
        accent = np.flatnonzero(block.data[:-1] == 0xC3)
        accent = accent[(block.data[accent + 1] | 0x20) != 0xB7]
        kind = _KIND[block.data]
        kind[accent] = kind[accent + 1] = _LETTER
        cut = np.ones(len(kind) + 1, bool)
        cut[1:-1] = _CUT[kind[:-1], kind[1:]]
        cut[block.bounds] = True
        lower = low.data.tobytes() if v.special else b""
        if any(s.lower() in lower for s in v.special):
            low, raw = block, block.data.tobytes()
            for special in v.special:
                at = raw.find(special)
                while at >= 0:
                    end = at + len(special)
                    if not cut[block.bounds[(block.bounds > at) & (block.bounds < end)]].any():
                        cut[at:end + 1] = False
                        cut[[at, end]] = True
                    at = raw.find(special, end)
        capital = accent[low.data[accent + 1] < 0x9F] + 1
        if low is not block:
            low.data[capital] += 32
        small = (kind == _LETTER) & ((low.data < 65) | (low.data > 90))
        small[capital] = low is not block
        inside = kind != _SPACE
        return low, small, np.flatnonzero(cut[:-1] & inside), np.flatnonzero(cut[1:] & inside) + 1

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a block and, per text and at the end, the ids before it."""
        block, letters, starts, ends = self._segments(block)
        hashes, at, place = np.unique(block.span_hash(starts, ends), return_index=True,
                                      return_inverse=True)
        if len(self.hashes) + len(hashes) > MOST_KEPT:
            self._forget()
        known = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inner = known < len(self.hashes)
        new[inner] = self.hashes[known[inner]] != hashes[inner]
        if new.any():
            self._learn(block.data, letters, hashes[new], starts[at[new]], ends[at[new]])
            known = np.searchsorted(self.hashes, hashes)
        entry = known[place]
        count = self.count[entry]
        before = np.concatenate([[0], np.cumsum(count)])
        return (gather(self.ids, self.first[entry], count),
                before[np.searchsorted(starts, block.bounds)])

    def _learn(self, data: np.ndarray, letters: np.ndarray, hashes: np.ndarray,
               starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new segments; those of small letters only are one piece each."""
        v = self.vocabulary
        odd = np.concatenate([[0], np.cumsum(~letters)])
        plain = odd[starts] == odd[ends]
        segment, sizes = [np.flatnonzero(plain)], [(ends - starts)[plain]]
        raw = [gather(data, starts[plain], sizes[0])]
        rest, special = np.flatnonzero(~plain), {}
        words = [data[starts[i]:ends[i]].tobytes() for i in rest]
        for i, word in zip(rest, words):
            if word in v.special:
                special[i] = v.special[word]
        text = unicodedata.normalize("NFC", b"\n".join(words).decode("utf-8"))
        # A capital sigma's small form depends on its neighbours for str.lower() only.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        pieces = v.pieces.findall(text)
        if pieces:
            encoded = np.frombuffer("\n".join([*pieces, ""]).encode("utf-8"), np.uint8)
            stops = np.flatnonzero(encoded == 10)
            begun = np.concatenate([[0], stops[:-1] + 1])
            # A line break between two segments leaves two empty pieces.
            breaks = begun == stops
            owner = rest[np.cumsum(breaks) // 2]
            good = ~breaks & ~np.isin(owner, list(special))
            segment.append(owner[good])
            sizes.append((stops - begun)[good])
            raw.append(gather(encoded, begun[good], sizes[-1]))
        segment, sizes = np.concatenate(segment), np.concatenate(sizes)
        ids, counts = merge_pieces(v, np.concatenate(raw), sizes)
        if special:
            segment = np.append(segment, list(special))
            ids = np.append(ids, np.array(list(special.values()), np.int32))
            counts = np.append(counts, np.ones(len(special), np.int64))
        order = np.argsort(segment, kind="stable")
        ids = gather(ids, (np.cumsum(counts) - counts)[order], counts[order])
        total = np.bincount(segment, counts, len(hashes)).astype(np.int64)
        first = np.cumsum(total) - total + len(self.ids)
        merged = np.concatenate([self.hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self.hashes = merged[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, total])[order]
        self.ids = np.concatenate([self.ids, ids])


class Joined:
    """Strings of token ids, each followed by a space, to be joined for many texts at once."""

    def __init__(self, strings: list[str]):
        parts = [f"{s} ".encode() for s in strings]
        self.length = np.array(list(map(len, parts)))
        self.first = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def texts(self, ids: np.ndarray, bounds: np.ndarray) -> list[memoryview]:
        """The joined strings of each text."""
        length = self.length[ids]
        cuts = np.concatenate([[0], np.cumsum(length)])[bounds]
        data = memoryview(gather(self.data, self.first[ids], length))
        return [data[a:max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:])]


def _encode(path: str, finish):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        names = encoder.vocabulary.names
        decimal, decoded = Joined([str(i) for i in range(len(names))]), Joined(names)
        for b in batches:
            for block in blocks(b.column(1)):
                ids, bounds = encoder.encode(block)
                yield batch(doc_id=b.column(0).slice(block.rows.start, block.n),
                            n_tokens=np.diff(bounds),
                            ids=list(map(finish, decimal.texts(ids, bounds))),
                            decoded=list(map(finish, decoded.texts(ids, bounds))))
    return run


def encode_texts(docs: DataFrame, tokenizer: str, digests: bool = False) -> DataFrame:
    """doc_id, n_tokens, ids and decoded text of each document.

    ids are decimal and joined by spaces; the decoded text joins the tokens' strings
    by spaces, as the tokenizer file has no decoder.  With ``digests``, both are
    SHA-256 digests in hexadecimal.  ``tokenizer`` is the path of a byte-level BPE
    file on every machine.  Null and empty texts have no tokens; special tokens in a
    text get their own ids.
    """
    def digest(x: memoryview) -> str:
        return hashlib.sha256(x).hexdigest()

    def text(x: memoryview) -> str:
        return bytes(x).decode("utf-8")

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _encode(tokenizer, digest if digests else text),
        "doc_id long, n_tokens long, ids string, decoded string")

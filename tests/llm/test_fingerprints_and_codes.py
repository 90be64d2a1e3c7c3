"""Fingerprints, source vocabularies and vector codes against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from scorecast.llm import fingerprints, source_divergence as vocabularies, vector_codes
from tests.llm.test_text_operators import SCHEMA, WORD, made_up_rows
from tests.oracle import assert_matches_sql

VECTORS = "vec_id long, label int, embedding array<double>, code string"


def lowered(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(lowered(text))
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_linked(prints: dict[int, int]) -> dict[int, int]:
    """The smallest id reachable over pairs of fingerprints that differ in two bits."""
    values = np.array(list(prints.values()), np.uint64)
    least = np.array(list(prints))
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 2
    while True:
        now = np.where(near, least[None], np.iinfo(np.int64).max).min(axis=1)
        if (now == least).all():
            return dict(zip(prints, now.tolist()))
        least = now


def test_fingerprint_components_equal_all_pairs(spark):
    rows = made_up_rows()
    own = {r[0]: plain_fingerprint(r[1]) for r in rows if r[0] is not None}
    want = smallest_linked(own)
    got = fingerprints.similar_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.fingerprint % 2**64, r.component_id) == (own[r.doc_id], want[r.doc_id])


def test_crowded_postings_lose_no_link(spark):
    """Fingerprints made by flipping bits of earlier ones, most of them in two bytes."""
    rng = random.Random(8)
    prints = [rng.getrandbits(64) for _ in range(40)]
    while len(prints) < 1500:
        start = rng.choice(prints[:3] + prints[-30:])
        for _ in range(rng.randint(1, 3)):
            start ^= 1 << rng.choice([*range(16), rng.randrange(64)])
        prints.append(start)
    own = {i: p for i, p in enumerate(dict.fromkeys(prints))}
    table = spark.createDataFrame([(p - (p >> 63 << 64), i) for i, p in own.items()],
                                  "fingerprint long, doc long")
    parent = list(range(len(own)))

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for r in fingerprints.linked_fingerprints(table).collect():
        assert r.a < r.b
        low, high = sorted((root(r.a), root(r.b)))
        parent[high] = low
    assert {i: root(i) for i in own} == smallest_linked(own)


def test_pairs_are_the_same_tallied_or_looked_up(monkeypatch):
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 1 << 12, 60, dtype=np.uint64) | np.uint64(7 << 40))
    tallied = {frozenset(x) for x in zip(*map(np.ndarray.tolist, fingerprints.near_pairs(prints)))}
    monkeypatch.setattr(fingerprints, "CROWDED", 1)
    looked_up = list(zip(*map(np.ndarray.tolist, fingerprints.near_pairs(prints))))
    assert tallied and len(looked_up) == len(tallied) and set(map(frozenset, looked_up)) == tallied


def plain_divergence(rows, least: int, top: int) -> set[tuple]:
    term = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [(r[2] or "", r[3] or "", Counter(term.findall(lowered(r[1])))) for r in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        seen = Counter(t for d in docs if d[0] == lang for t in d[2])
        kept = sorted((t for t, n in seen.items() if n >= least), key=str.encode)

        def share(of):
            n = [sum(d[2][t] for d in of) for t in kept]
            return n, [1 + 10**9 * (x + 5) // (sum(n) + 5 * len(kept)) for x in n]
        q = share([d for d in docs if d[0] == lang])[1]
        sources = {s: share([d for d in docs if d[:2] == (lang, s)])
                   for s in {d[1] for d in docs if d[0] == lang}}
        for s, (n, p) in sources.items():
            pairs = [(o, sum(abs(a - b) for a, b in zip(p, other[1])))
                     for o, other in sources.items() if o != s]
            terms = [(t, a - b) for t, c, a, b in zip(kept, n, p, q) if c and a > b]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, *x, i + 1) for i, x in enumerate(found[:most])}
    return out


@pytest.mark.parametrize("held", [1, 400_000])
def test_source_divergence_equals_plain_counts(spark, monkeypatch, held):
    monkeypatch.setattr(vocabularies, "HELD", held)
    monkeypatch.setattr(vocabularies, "TERMS", held)
    rng = random.Random(5)
    words = ["é", "the", "cat", "Sat", "日本", "o'neill", "x-1"]
    rows = [*made_up_rows(), (90, None, "xx", "only", 0, ""), (91, "lone words", "yy", None, 0, ""),
            *[(100 + i, " ".join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(["en", None]),
               rng.choice(["s0", "s1", "", None]), 0, "") for i in range(60)]]
    got = vocabularies.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), 4, 5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 4, 5)


def test_source_divergence_matches_sql(spark, small_dir):
    from scorecast.llm.queries import SOURCE_DIVERGENCE_SQL, source_vocabularies
    assert_matches_sql(source_vocabularies(spark, small_dir), SOURCE_DIVERGENCE_SQL, small_dir)


def test_shares_are_exact_for_huge_counts():
    n, total = 7 * 10**14 + 3, 9 * 10**14 + 7
    assert vocabularies.shares(np.array([n]), total)[0] == 1 + 10**9 * (n + 5) // total


def plain_codes(rows, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks in whole numbers of any size."""
    kept = sorted((r[0], [int(np.floor(256 * x)) for x in r[2]]) for r in rows)
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def assign():
        apart = {i: [[sum((a - b)**2 for a, b in zip(v[p], e)) for e in books[p]]
                     for p in range(parts)] for i, v in cut.items()}
        return {i: ([d.index(min(d)) for d in a], sum(map(min, a))) for i, a in apart.items()}
    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                if own := [cut[i][p] for i in cut if codes[i][0][p] == e]:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), books


def test_vector_codes_equal_plain_arithmetic(spark):
    rng = random.Random(2)
    rows = [(i, i % 3 or None, [rng.choice([rng.gauss(0, 1), 0.5, 60_000.0, -3.0]) for _ in range(8)], "")
            for i in range(5, 90)]
    odd = [(1, 1, None, ""), (2, 1, [1.0] * 7 + [None], ""), (3, 1, [float("nan")] * 8, ""),
           (4, 1, [float("-inf")] * 8, ""), (91, 1, [], ""), (92, 1, [1.0] * 7, ""), (93, 1, [1.0] * 12, "")]
    codes, books = plain_codes(rows, 4, 6, 2)
    found, codebooks = vector_codes.compress_vectors(
        spark.createDataFrame(rows + odd, VECTORS).repartition(3), 4, 6, 2)
    assert codebooks.tolist() == books
    assert {r.vec_id: ([*bytes.fromhex(r.code)], r.error) for r in found.collect()} == codes


def test_vector_codes_of_odd_tables(spark):
    same = spark.createDataFrame([(1, 1, [0.5] * 4, "")] * 3 + [(None, None, [0.1] * 4, "")], VECTORS)
    found, codebooks = vector_codes.compress_vectors(same, 2)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in found.collect()) == [
        (0, "0303", 0), *[(1, "0000", 0)] * 3] and codebooks.shape == (2, 4, 2)
    found, codebooks = vector_codes.compress_vectors(same.limit(0))
    assert found.columns == ["vec_id", "label", "error", "code"]
    assert found.count() == 0 and codebooks.size == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fingerprints.similar_fingerprints(empty).count() == 0
    assert vocabularies.source_divergence(empty).count() == 0

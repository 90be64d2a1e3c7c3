"""Each text operator against a brute-force version, a library or labels, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorecast.llm import (bpe, cuckoo, language, licenses, packing, personal_data,
                           quality_model)
from scorecast.llm.exact_duplicates import digests, exact_duplicates, update_index
from scorecast.llm.near_duplicates import near_duplicates
from scorecast.llm.quality_model import quality_scores
from scorecast.llm.quality_rules import RULES, Counts, cascade, quality_rules
from scorecast.llm.shared_passages import shared_passages
from scorecast.llm.texts import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
VOCABULARY = "abcdefghijklmnopqrstuvwxyz"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(VOCABULARY, k=rng.randint(2, 8))) for _ in range(n)]


def made_up_rows() -> list[tuple]:
    """Copies, edited copies, repeats, odd characters, a very long text, nulls and empties."""
    rng = random.Random(4)
    base = [prose(rng, 80) for _ in range(12)]
    texts: list[str | None] = [" ".join(w) for w in base]
    texts += [" ".join(base[0]).upper(), " ".join(base[1]), " ".join(base[1])]
    for words in base[2:6]:
        texts += ["\t".join([*words[:-k], *prose(rng, k)]) for k in (1, 2, 3)]
    texts += [None, None, "", " \n\t", "one two", "ONE two", "é ü ß 日本 \x1c x", "42 1.5 !!",
              "same line here\n" * 9, " ".join(prose(rng, 60_000)), "a" * 5000,
              "Naïve “quotes” — and don't <|endoftext|> 12,5 'tis"]
    rows = [(i, t, "en" if i % 5 else None, None if i % 7 == 0 else f"s{i % 3}",
             None if t is None else len(t), "clash") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "no id", None, None, 5, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def smallest_reachable(own: dict[int, set]):
    """The smallest id that a document reaches over links, from all pairs."""
    parent = {i: i for i in own}

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for a in own:
        for b in own:
            if a < b and own[a] and own[b] and root(a) != root(b):
                if 100 * len(own[a] & own[b]) >= 85 * len(own[a] | own[b]):
                    x, y = sorted((root(a), root(b)))
                    parent[y] = x
    return root


def test_near_duplicates_equal_all_pairs(docs, rows):
    own = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    root = smallest_reachable(own)
    got = near_duplicates(docs, percent=85).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(own[r.doc_id]), root(r.doc_id))
            assert r.kept == (r.component_id == r.doc_id)


def test_copies_of_copies_stay_together(spark):
    """Each text edits an earlier one, so most link with few of their large group."""
    rng = random.Random(21)
    texts = [prose(rng, 200)]
    for _ in range(700):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(200)] = prose(rng, 1)[0]
        texts.append(words)
    own = {i: shingles(" ".join(t)) for i, t in enumerate(texts)}
    root = smallest_reachable(own)
    got = near_duplicates(spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), percent=85)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: root(i) for i in own}


def test_exact_duplicates_equal_a_dictionary(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[1] or "").encode().lower()].append(r[0])
    want = {}
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i] = (keep, len(ids), i is None or i == keep, hashlib.sha256(text).hexdigest())
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all(want[r.doc_id] == (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got)


def test_index_takes_out_withdrawn_content(spark):
    def table(pairs):
        return digests(spark.createDataFrame(pairs, "doc_id long, text string"))
    index = update_index(table([(1, "a"), (2, "A"), (3, "b")]))
    index = update_index(table([(4, "b"), (5, "a")]), index, table([(0, "a")]))
    assert sorted((r.keep_id, r.group_size) for r in index.collect()) == [(4, 2), (5, 1)]


def test_cuckoo_index_is_a_set():
    rng, index, live = random.Random(1), cuckoo.CuckooIndex(cells=2), set()
    for _ in range(6000):
        digest = hashlib.sha256(str(rng.randrange(2500)).encode()).digest()
        assert (index.find(digest) is not None) == (digest in live)
        if digest in live:
            assert index.delete(digest)
            live.remove(digest)
        else:
            index.insert(digest, [1, 1])
            live.add(digest)
    assert set(index.entries) == live and index.cells > 2


def test_quality_counts_equal_plain_python(docs, rows):
    def counts(text):
        words = WORD.findall(text or "")
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(5)}
        seen, dup = set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                dup += line in seen
                seen.add(line)
        n = len(words)
        return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup,
                len(repeated), n < 10 or 100 * len(repeated) > 20 * n)
    want = {r[0]: counts(r[1]) for r in rows}
    for r in quality_rules(docs).collect():
        assert tuple(r)[1:7] == want[r.doc_id], r.doc_id
        assert not (r.base_failed and r.kept)


def test_cascade_order_does_not_change_the_verdict(rows):
    block = next(blocks(pa.array([r[1] for r in rows])))
    alive = Counts(block).words > 0
    assert (cascade(block, alive, RULES) == cascade(block, alive, RULES[::-1])).all()


def test_shared_passages_find_a_planted_one(spark):
    rng = random.Random(8)
    passage = prose(rng, 60)
    texts = [prose(rng, 200) for _ in range(30)]
    for i in range(0, 30, 3):
        texts[i][10 * i // 3:10 * i // 3] = passage
    found = shared_passages(spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(0, 30, 3))
    for r in found:
        shared = texts[r.doc_id][r.first_word:r.first_word + r.n_words]
        assert " ".join(shared) in " ".join(passage)


def test_each_shared_passage_keeps_one_copy(spark):
    """Early documents have every common word, but none of the passages."""
    rng = random.Random(12)
    common = prose(rng, 40)
    texts = [rng.choices(common, k=400) for _ in range(60)]
    planted = [rng.choices(common, k=50) for _ in range(12)]
    for n, passage in enumerate(planted):
        for i in rng.sample(range(20, 60), 2 + n % 3):
            at = rng.randrange(len(texts[i]))
            texts[i][at:at] = passage
    windows = defaultdict(set)
    for i, t in enumerate(texts):
        for j in range(len(t) - 23):
            windows[tuple(t[j:j + 24])].add(i)
    found = shared_passages(spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    left = [list(t) for t in texts]
    for r in found:
        words = texts[r.doc_id][r.first_word:r.first_word + r.n_words]
        assert any(f" {' '.join(words)} " in f" {' '.join(t)} "
                   for i, t in enumerate(texts) if i != r.doc_id)
        if not r.kept:
            left[r.doc_id][r.first_word:r.first_word + r.n_words] = [None] * r.n_words
    copies = Counter(w for t in left for w in {tuple(t[j:j + 24]) for j in range(len(t) - 23)})
    shared = [w for w, ids in windows.items() if len(ids) > 1]
    assert len(shared) > 200 and all(copies[w] for w in shared)
    middles = [tuple(p[13:37]) for p in planted]
    assert [copies[w] for w in middles if len(windows[w]) > 1] == [
        1 for w in middles if len(windows[w]) > 1]


def test_encoding_equals_the_tokenizer_library(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = {r[0]: library.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    for r in bpe.encode_texts(docs, path).collect():
        ids = want[r.doc_id]
        assert (r.n_tokens, r.ids) == (len(ids), " ".join(map(str, ids)))
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_holds_every_token_once(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = {r.doc_id: [*map(int, r.ids.split()), 2] for r in bpe.encode_texts(docs, path).collect()}
    pieces = packing.pack_documents(docs, path, longest=512, window_tokens=20_000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc, own in by_doc.items():
        ids = b"".join(p.ids for p in sorted(own, key=lambda p: p.start))
        copies = sum(r[0] == doc for r in rows)
        if copies == 1:
            assert ids == b"".join(i.to_bytes(4, "little") for i in want[doc])
    assert set(by_doc) == set(want)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 512 and at & (at - 1) == 0


def test_language_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 1
    found = language.identify_language(docs, learn=~held_out).join(docs, "doc_id").where(held_out)
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts(docs, rows):
    got = {r.doc_id: r for r in language.identify_language(docs).collect()}
    for i, text, *_ in rows:
        if not any(map(str.isalpha, text or "")):
            assert (got[i].lang_pred, got[i].score) == ("und", 0)
        assert 0 <= got[i].score <= 1


# Addresses and numbers in these tests are made up.
@pytest.mark.parametrize("text, want", [
    ("a.b@c.example, x@y", [("email", 0, 13)]),
    ("@b.c@d.e", [("email", 1, 8)]),
    ("a@b.c_d@e.f", [("email", 0, 5), ("email", 5, 11)]),
    ("1.2.3.4.5.6.7.8 256.1.1.1 007.0.0.1", [("ip", 0, 7), ("ip", 8, 15), ("ip", 26, 35)]),
    ("é 4000 1234 5678 9017.", [("card", 2, 21)]),
    ("+44 (20) 5550-0143 +1 2", [("phone", 0, 18)]),
    ("9" * 100_000, []),
])
def test_patterns(text, want):
    assert sorted((k, a, b) for k, a, b, _ in personal_data.pattern_spans(text)) == sorted(want)


def test_field_finds_what_patterns_miss(spark):
    text = 'the token = "0f1e2d3c4b5a69788796a5b4c3d2e1f001122334" was lost in 1999 by anyone'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, text[s.start:s.end], s.pattern) for s in found[1]] == [
        ("secret", "0f1e2d3c4b5a69788796a5b4c3d2e1f001122334", False)]
    assert found[2] == found[3] == []
    hidden = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert hidden[1] == 'the token = "<SECRET>" was lost in 1999 by anyone' and hidden[2] is None


def test_other_long_numbers_are_no_cards():
    """All numbers are made up."""
    texts = ["The book has ISBN 978-3-16-148410-0 on its back.", "Invoice 20240117000454 is open.",
             "pay to DE89 3704 0044 0532 0130 00 by Friday", "Order no. 4000 1234 5678 9011 shipped"]
    found = personal_data.block_spans(next(blocks(pa.array(texts))), personal_data.train())
    assert [[s for s in spans if s[0] == "card"] for spans in found] == [[]] * len(texts)


def test_lists_of_numbers_and_addresses_are_found_whole():
    """The numbers and addresses are made up."""
    field = personal_data.train()
    for text in ("call +44 20 5550 0143\n030 555 0188\n+44 20 5550 0144 today",
                 "write ann@mail.example\nbob@localhost\n+44 20 5550 0143\n030 555 0188 today"):
        spans = personal_data.block_spans(next(blocks(pa.array([text]))), field)[0]
        hidden = personal_data.masked(text, spans)
        assert not re.search("[0-9@]", hidden), hidden
        assert all(a[2] <= b[1] for a, b in zip(spans, spans[1:]))


def test_viterbi_equals_all_labelings():
    import itertools

    import numpy as np
    rng = np.random.default_rng(0)
    field = personal_data.ChainField(np.zeros((3, 1, 3)), rng.standard_normal((3, 3)))
    lengths = np.array([1, 4, 2, 5])
    scores, starts = rng.standard_normal((12, 3)), np.cumsum(lengths) - lengths
    labels = field.decode(scores, starts, lengths)
    for start, n in zip(starts, lengths):
        best = max(itertools.product(range(3), repeat=int(n)), key=lambda y: sum(
            scores[start + t, k] for t, k in enumerate(y)) + sum(
            field.transition[a, b] for a, b in zip(y, y[1:])))
        assert tuple(labels[start:start + n]) == best


def test_quality_scores_of_unseen_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    seen = F.col("doc_id") % 2 == 0
    found = quality_scores(docs, labels.where(seen)).join(labels.where(~seen), "doc_id")
    assert found.select(F.avg((F.col("kept").cast("int") == F.col("quality")).cast(
        "int"))).first()[0] > 0.95


def test_surest_rows_by_steps_of_odds():
    middle = quality_model.MOST_ODDS * quality_model.STEPS
    counts = np.zeros(2 * middle + 1)
    counts[[5, 9, middle, middle + 3, 2 * middle]] = 10, 20, 100, 40, 10
    low, high = quality_model.surest(counts, 20, 30)
    assert (low[5], low[9], high[middle + 3], high[2 * middle]) == (1, 0.5, 0.5, 1)
    low, high = quality_model.surest(counts, 500, 500)
    assert (low * counts).sum() == 30 and (high * counts).sum() == 50


def test_unlabelled_documents_teach_what_labels_lack(spark):
    """Labels cover two sources; for the other four, only the texts tell which are good."""
    rng = random.Random(5)
    rows = [(i, " ".join(prose(rng, 60) if i % 2 else ["#$%&"] * 60),
             f"source {i % 2 if i < 200 else i % 6}", None)
            for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    found = quality_scores(docs, labels).where("doc_id >= 200").collect()
    assert all(r.kept == bool(r.doc_id % 2) for r in found) and len(found) == 1800
    sides = [[r.metadata_score for r in found if r.doc_id % 2 == k] for k in (0, 1)]
    assert max(sides[0]) < min(sides[1])


def test_licenses_of_folders_and_notices(spark):
    notice = "some words\nLicensed under the Apache License, Version 2.0.\nmore words"
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "text"),
             (3, "a/b/y.txt", notice), (4, "d/z.txt", "the license of the version"),
             (5, "a/b/c/COPYING.md", notice), (6, None, None), (7, "top.txt", "")]
    docs = spark.createDataFrame(files, "doc_id long, path string, text string")
    got = {r.doc_id: (r.license, r.found_in) for r in licenses.scan_licenses(docs).collect()}
    assert got == {1: ("MIT", "notice"), 2: ("Apache-2.0", "a/b/c"), 3: ("Apache-2.0", "notice"),
                   4: (None, None), 5: ("Apache-2.0", "notice"), 6: (None, None),
                   7: (None, None)}


def test_notices_with_other_words_and_line_breaks(spark):
    """The holders and texts are made up."""
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions\nare met:")
    texts = {bsd: "BSD-3-Clause", "MIT License\n\nCopyright (c) 2024 Ann Example": "MIT",
             "Copyright 2024 Ann Example. Licensed under the Apache License, Version 2.0.":
                 "Apache-2.0",
             "Copyright (c) 2024 Ann Example. Released under the MIT License.": "MIT",
             "we compared the mit license with other ones": None}
    rng = random.Random(3)
    rows = [(i, "a", t) for i, t in enumerate([*texts, *(" ".join(prose(rng, 50))
                                                        for _ in range(200))])]
    got = licenses.notices(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r.doc_id: r.license for r in got.collect()} == {
        i: name for i, name in enumerate(texts.values()) if name}


def test_related_licenses_are_told_apart(spark):
    """Notices as their licences word them; the holder and version 7 are made up."""
    program = ("This program is free software: you can redistribute it and/or modify it under the "
               "terms of the GNU {} as published by the Free Software Foundation, either version {} "
               "of the License, or (at your option) any later version.")
    short = "This work is licensed under the GNU {}, version {}."
    bsd = ("Copyright 2024 Ann Example\nRedistribution and use in source and binary forms, with or "
           "without modification, are permitted provided that the following conditions are met:\n"
           "1. Redistributions of source code must retain the above copyright notice.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice.\n")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be "
             "used to endorse or promote products derived from this software.")
    names = {("General Public License", "2"): "GPL-2.0", ("General Public License", "3"): "GPL-3.0",
             ("Affero General Public License", "3"): "AGPL-3.0", ("General Public License", "7"): None,
             ("Lesser General Public License", "2.1"): "LGPL-2.1",
             ("Lesser General Public License", "3"): "LGPL-3.0"}
    texts = {form.format(*k): name for k, name in names.items() for form in (program, short)}
    texts |= {bsd: "BSD-2-Clause", bsd + third: "BSD-3-Clause", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
              "Licensed under the Apache License, Version 7.0.": None}
    rng = random.Random(3)
    rows = [(i, t) for i, t in enumerate([*texts, *(" ".join(prose(rng, 50)) for _ in range(300))])]
    got = licenses.notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.license for r in got.collect()} == {
        i: name for i, name in enumerate(texts.values()) if name}


def test_empty_tables(empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = empty.select("doc_id", F.lit(1).alias("quality"))
    for found in (near_duplicates(empty), exact_duplicates(empty), quality_rules(empty),
                  shared_passages(empty), bpe.encode_texts(empty, path),
                  packing.pack_documents(empty, path), language.identify_language(empty),
                  personal_data.find_personal_data(empty), quality_scores(empty, labels),
                  licenses.scan_licenses(empty.withColumn("path", F.lit("a/b")))):
        assert found.collect() == []


def test_odd_rows_have_scores_and_passages(docs, rows):
    assert quality_scores(docs, docs.select("doc_id", F.lit(1).alias("quality"))).count() == len(rows)
    assert {r.doc_id for r in shared_passages(docs).collect()} <= {r[0] for r in rows if r[1]}
    assert licenses.scan_licenses(docs.withColumn("path", F.col("source"))).count() >= len(rows)

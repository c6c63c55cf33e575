"""Packing, the prefix trie and the filter audit against plain computations over small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from pgfleet.llm import packing, prefix_trie
from pgfleet.llm.filter_audit import audit_filters

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# ------------------------------------------------------------------- packing


def test_every_token_is_packed_once(docs, rows, empty):
    tokenizer = Tokenizer.from_file(BYTES)
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    pieces = packing.pack_with_neighbours(docs, BYTES, 0, 256, with_ids=True).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found = np.frombuffer(p["ids"], "<u2").tolist()
        assert found == ids[p["doc_id"]][p["start"] : p["start"] + p["length"]] and len(ids[p["doc_id"]]) == p["doc_tokens"]
        assert zlib.crc32(np.array(found, "<u4")) == p["ids_crc32"]
        documents[p["doc_id"]].append((p["start"], p["length"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for spans, whole in [(documents[d], len(ids[d])) for d in ids] + [(s, None) for s in sequences.values()]:
        ends = [0, *(a + n for a, n in sorted(spans))]
        assert [a for a, _ in sorted(spans)] == ends[:-1]
        assert ends[-1] == whole if whole else ends[-1] in {1 << i for i in range(9)}
    assert sum(len(s) > 1 for s in sequences.values()) > 3
    assert packing.pack_with_neighbours(empty, BYTES, 0).count() == 0


def test_rows_without_id_are_packed(spark):
    rows = spark.createDataFrame([(None, "one"), (None, None), (4, "two"), (4, "two")], "doc_id long, text string")
    found = Counter(r["doc_id"] for r in packing.pack_with_neighbours(rows, BYTES, 0).where("start = 0").collect())
    assert found == {None: 2, 4: 2}


def test_scores_equal_bm25():
    r = np.random.default_rng(1)
    documents = [np.minimum(r.geometric(0.02, r.integers(1, 90)), 499) for _ in range(80)]
    weights = r.random(500).astype(np.float32)
    index = packing.Index(documents, weights, 40.0)
    for seed in (0, 17, 79):
        for d, found in enumerate(index.scores(seed)):
            expected = 0.0
            for token in set(documents[seed].tolist()):
                times = int((documents[d] == token).sum())
                expected += weights[token] * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(documents[d]) / 40))
            assert found == pytest.approx(expected, rel=1e-4)


def test_windows_fill_with_the_nearest_that_fit():
    documents = [np.array(d) for d in ([1] * 5, [2] * 3, [1] * 3, [1, 2, 2, 2], [9])]
    index = packing.Index(documents, np.ones(10, np.float32), 3.0)
    sequences = list(packing.fill(index, np.array([len(d) for d in documents]), 8))
    assert sequences[0] == [(0, 0, 5), (2, 0, 3)]
    assert [sum(n for *_, n in s) for s in sequences] == [8, 8]


# --------------------------------------------------------------- prefix trie


def plain_trie(conversations: dict[int, tuple]) -> Counter:
    members, children = defaultdict(set), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(held) - 1) * len(node[-1][1]) if node else 0
    rows = Counter()
    for node, held in members.items():
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        rows[min(held), len(node), above, len(held), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


@pytest.mark.parametrize(("piece", "many"), [(1024, 1000), (2, 2)])
def test_trie_equals_plain_prefixes(spark, monkeypatch, piece, many):
    """Also with pieces so short that most conversations have several."""
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(prefix_trie, "MANY", many)
    r = random.Random(5)
    made_up = {c: tuple((r.choice(["user", ""]), r.choice(["", "é", "hello"])) for _ in range(r.choice([1, 2, 3, 5, 11]))) for c in range(-3, 60)}
    made_up |= {c: made_up[1] for c in range(5000, 5060)}
    turns = [(c, None if d == 0 else d * 10, role or None, text or None, 1) for c, t in made_up.items() for d, (role, text) in enumerate(t)]
    r.shuffle(turns)
    frame = spark.createDataFrame([*turns, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, a int")
    silent = spark.createDataFrame([(c,) for c in (0, 77, 78)], "conv_id long")
    assert Counter(map(tuple, prefix_trie.prefix_trie(frame, silent).collect())) == plain_trie(made_up | {77: (), 78: ()})


def test_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


# -------------------------------------------------------------- filter audit


def test_audit_equals_applying_the_filters(spark, docs, rows, empty):
    labels = {r[0]: (i % 3 == 0, i % 4 == 0) for i, r in enumerate(rows) if i % 5}
    known = spark.createDataFrame([(d, int(q), int(t)) for d, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    failed, seen = {}, set()
    for d, text, _, source, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 200, 2 * len(set(words)) < len(words), 50 * len(re.findall("[A-Z]", text)) > len(text), re.search(r"[#$%&*|]", text), text in seen]
        failed[d] = source or "", {f for f, bad in zip("ABCDE", tests, strict=True) if bad}
        seen.add(text)
    counts, shares = defaultdict(lambda: [0] * 6), Counter()
    for order in map("".join, permutations("ABCDE")):
        for d, (part, fails) in failed.items():
            for step, name in enumerate(order, 1):
                before, row = fails & set(order[: step - 1]), counts[part, order, step]
                removed = name in fails and not before
                good, toxic = labels.get(d, (0, 0))
                now = [not before and name not in fails, removed, name in fails and bool(before), fails == {name}, removed and good, removed and toxic]
                row[:] = [a + b for a, b in zip(row, now, strict=True)]
                shares[part, name] += removed
    expected = {k: (*row, shares[k[0], k[1][k[2] - 1]]) for k, row in counts.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, known).collect()} == expected
    assert audit_filters(empty, known).count() == 0


def test_audit_of_rows_without_id_and_repeated_labels(spark):
    rows = spark.createDataFrame([(None, "x", None), (None, "x", ""), (4, "x", "s"), (4, "y", "s"), (5, "x", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(5, 0, 0), (5, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    first = {(r["part"], r["removed"], r["good_lost"], r["toxic_lost"]) for r in audit_filters(rows, labels).where("filter_order = 'EABCD' and step = 1").collect()}
    assert first == {("", 0, 0, 0), ("s", 1, 1, 0)}

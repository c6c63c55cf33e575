"""Operators that match documents or vectors, against brute force."""

from __future__ import annotations

import random
import re
import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from pgfleet.llm import near_duplicates
from pgfleet.llm.decontamination import find_contamination
from pgfleet.llm.near_duplicates import link_near_duplicates
from pgfleet.llm.neighbour_graph import search_neighbours
from pgfleet.llm.passages import align, all_chains, chain, repeated_passages
from pgfleet.llm.shingles import SPACES, grams, slices, word_hashes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def linked(rows) -> dict[int, tuple[int, int, bool]]:
    """Set size, component and kept of every document, from comparing all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and 100 * len(x & y) >= 75 * len(x | y)]
    label, before = {d: d for d in sets}, None
    while label != before:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {d: (len(s), label[d], label[d] == d) for d, s in sets.items()}


def test_near_duplicates(docs, rows, empty):
    assert {r["doc_id"]: tuple(r)[1:] for r in link_near_duplicates(docs).collect()} == linked(rows)
    assert link_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("rare", [2, 50])
def test_links_among_texts_far_from_their_group(spark, monkeypatch, rare):
    """Changed copies of one text, many below the limit, some of them with near copies of their own."""
    monkeypatch.setattr(near_duplicates, "RARE", rare)
    r = random.Random(8)
    base, texts = [f"w{i}" for i in range(140)], []

    def changed(words, times):
        words = list(words)
        for i in r.sample(range(len(words)), times):
            words[i] = r.choice(["x", "y", f"z{r.randrange(999)}"])
        return words

    for i in range(120):
        texts.append(changed(base, 8 - i % 8))
        if i % 5 == 0:
            texts.append(changed(texts[-1], 2))
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    expected = linked(rows)
    assert len({c for _, c, _ in expected.values()}) > 20
    found = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {d["doc_id"]: tuple(d)[1:] for d in found} == expected


def test_copies_of_one_text_are_compared_seldom(spark, monkeypatch):
    """A large group of changed copies, many of them just below the limit, costs a few comparisons per copy."""
    r = random.Random(3)
    base, rows, compared = [f"w{i}" for i in range(150)], [], []
    for i in range(400):
        words = list(base)
        for at in r.sample(range(150), i % 9):
            words[at] = f"z{r.randrange(10**9)}"  # made-up words
        rows.append((r.randrange(10**12), " ".join(words)))
    confirmed = near_duplicates.confirmed

    def counted(docs, pairs):
        compared.append(pairs.distinct().count())
        return confirmed(docs, pairs)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    found = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {d["doc_id"]: tuple(d)[1:] for d in found} == linked(rows)
    assert sum(compared) <= 4 * len(rows), compared


def test_benchmark_passages(spark, docs, rows, empty):
    items = [(1, "THE"), (2, rows[0][1]), (3, None), (4, " .. "), (5, " ".join(rows[6][1].split()[:9])), (6, rows[-1][1][:200]), (7, "é E")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = word.findall((text or "").translate(LOWER))
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in find_contamination(docs, benchmark).collect()}
    for doc_id, text, *_ in rows:
        w, hit, ids = word.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids |= windows[tuple(w[k : k + n])]
        digest = sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert found[doc_id] == (len(w), len(hit), len(ids), digest, len(hit) > 0 and 20 * len(hit) >= len(w))
    assert find_contamination(empty, benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_hashing_a_batch_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 200] * 2000})
    tracemalloc.start()
    for part in slices(batch):
        grams(*word_hashes(part.column("text"), SPACES), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000, peak


def test_shared_passages_are_found(spark, empty):
    r = np.random.default_rng(4)
    texts = [[f"w{x}" for x in r.integers(0, 100_000, 200)] for _ in range(12)]  # made-up words
    texts[5][20:90] = texts[2][100:170]
    texts[7][0:60] = texts[2][100:160]
    texts[7][30] = "changed"
    texts[9] = texts[8]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(20, None), (21, ""), (22, "short text")]
    found = {r["doc_id"]: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {2, 5, 7, 8, 9}
    assert (found[5]["start_word"], found[5]["end_word"]) == (20, 90)
    assert (found[7]["start_word"], found[7]["end_word"]) == (0, 60)
    assert {d: r["kept"] for d, r in found.items()} == {2: True, 5: False, 7: False, 8: True, 9: False}
    assert repeated_passages(empty).count() == 0


def test_groups_of_seeds_are_chained_at_once():
    r = np.random.default_rng(6)
    groups = [(np.cumsum(r.integers(1, 60, n)), np.cumsum(r.integers(1 - 20 * (n % 3 == 0), 60, n)) + 400) for n in r.integers(1, 12, 300)]
    starts = np.cumsum([0, *[len(a) for a, _ in groups]])[:-1]
    seeds, ends = all_chains(starts, *[np.concatenate(x) for x in zip(*groups, strict=True)])
    expected = [[int(s) + i for i in line] for s, (a, b) in zip(starts, groups, strict=True) for line in chain(a, b)]
    assert sorted(x.tolist() for x in np.split(seeds, ends[:-1])) == sorted(expected)


def test_passages_are_aligned_at_once():
    x, kinds = np.arange(100, 140), pa.list_(pa.int32())
    y = np.concatenate([[1, 2], x[5:20], [3], x[20:30], [4, 5, 6]])  # a word is added in the middle
    found = align(*[pa.array([v, v], kinds) for v in (x, y, [8, 22], [5, 20])], np.array([0, 0]), np.array([0, 0]))
    assert [v.tolist() for v in found] == [[5, 5], [30, 30], [2, 2], [28, 28], [25, 25]]


def words_of(r, n):
    """Made-up words."""
    return [f"w{x}" for x in r.integers(0, 10_000_000, n)]


def passages_of(spark, texts):
    found = repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    return {(x["doc_id"], x["kept"]): x for x in found}


def test_every_passage_keeps_one_copy(spark):
    """One text repeats an earlier one and goes on with words that a later one repeats."""
    r = np.random.default_rng(5)
    first, middle, last = words_of(r, 150), words_of(r, 250), words_of(r, 200)
    middle[:50] = first[60:110]
    last[:150] = middle[50:200]
    found = passages_of(spark, [first, middle, last])
    assert {k: (x["start_word"], x["end_word"]) for k, x in found.items()} == {(0, True): (60, 110), (1, False): (0, 50), (1, True): (50, 200), (2, False): (0, 150)}


def test_passage_search_leaves_only_what_its_result_reads(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("pgfleet.sources.storage.checkpoint_root", lambda spark: str(tmp_path))
    r = np.random.default_rng(7)
    first, second = words_of(r, 150), words_of(r, 150)
    second[:60] = first[40:100]
    assert set(passages_of(spark, [first, second])) == {(0, True), (1, False)}
    assert {p.name.rsplit("-", 1)[0] for p in (tmp_path / "pgfleet").iterdir()} == {"copies", "pieces"}


@pytest.mark.parametrize(("changed", "least"), [(0.1, 1.0), (0.15, 0.95), (0.2, 0.85), (0.25, 0.7)])
def test_changed_passages_are_found(spark, changed, least):
    """Passages of 60 words with some of them replaced, up to the share that may differ."""
    r = np.random.default_rng(6)
    texts = [words_of(r, 200) for _ in range(120)]
    for i in range(60):
        passage = np.array(texts[i][70:130], object)
        passage[r.permutation(60)[: round(60 * changed)]] = "changed"
        texts[60 + i][40:100] = passage.tolist()
    found = passages_of(spark, texts)
    hits = [i for i in range(60) if (60 + i, False) in found and i in found[60 + i, False]["other_ids"]]
    assert len(hits) >= least * 60


def test_passage_of_phrases_known_from_elsewhere(spark):
    """Every few words of a passage occur in another earlier text, and only two texts share all of it."""
    r = np.random.default_rng(7)
    passage = words_of(r, 80)
    texts = [words_of(r, 30) + passage[i : i + 15] + words_of(r, 30) for i in range(66) for _ in range(4)]
    texts += [words_of(r, 50) + passage + words_of(r, 50) for _ in range(2)]
    found = passages_of(spark, texts)
    last = len(texts) - 1
    assert set(found) == {(last - 1, True), (last, False)}
    assert (found[last, False]["start_word"], found[last, False]["end_word"]) == (50, 130)


def test_nearest_vectors(spark):
    r = np.random.default_rng(2)
    vectors = r.normal(size=(1500, 16))
    vectors[100:400] = vectors[7]  # a crowd of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows[10], rows[20], rows[30], rows[40] = (10, None), (20, [0.0] * 16), (30, [None] + [1.0] * 15), (40, [float("nan")] * 16)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for x in search_neighbours(frame, every=10).orderBy("query_id", "rank").collect():
        got.setdefault(x["query_id"], []).append((x["vec_id"], x["score"]))
    ids = np.array([i for i in range(1500) if i not in (10, 20, 30, 40)])
    hits = total = 0
    for q in ids[ids % 10 == 0]:
        d = np.sqrt(((vectors[ids] - vectors[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, d)) if ids[i] != q][:10]
        assert len(got[q]) == 10 and np.allclose([s for _, s in got[q]], sorted(s for _, s in got[q]))
        hits += len({v for v, _ in got[q]} & set(ids[order]))
        total += 10
    assert hits >= 0.9 * total
    assert search_neighbours(frame.limit(0), every=10).count() == 0


def test_nearest_vectors_beside_a_large_one(spark):
    r = np.random.default_rng(3)
    vectors = r.normal(size=(3000, 16)) / 10
    vectors[5, 3] = 100
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got: dict[int, set] = {}
    for x in search_neighbours(frame, every=50).collect():
        got.setdefault(x["query_id"], set()).add(x["vec_id"])
    hits = [len(got[q] & set(np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11])) for q in range(0, 3000, 50)]
    assert sum(hits) >= 0.9 * 10 * len(hits)

"""Operators that judge, place or weigh single documents."""

from __future__ import annotations

import tracemalloc
from collections import defaultdict

import numpy as np

from pgfleet.llm.languages import bundle, codes, identify_languages, learn_prototypes, letter_vector
from pgfleet.llm.licenses import alternatives, scan_licenses
from pgfleet.llm.mixing import mix
from pgfleet.llm.sharding import shard


def test_licence_expressions():
    assert alternatives("MIT OR (Apache-2.0 AND BSD-3-Clause) */") == {frozenset({"mit"}), frozenset({"apache-2.0", "bsd-3-clause"})}
    assert alternatives("MIT OR MIT AND ISC") == {frozenset({"mit"})}
    assert alternatives("GPL-2.0 WITH Classpath-exception-2.0") == {frozenset({"gpl-2.0 with classpath-exception-2.0"})}


def test_licence_labels(docs, rows, empty):
    found = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    by_text = {text: found[doc_id] for doc_id, text, *_ in rows}
    assert tuple(by_text["Released under the MIT License. mit license"])[1:7] == (7, 2, 3, 5, "mit", "mit")
    assert by_text["SPDX-License-Identifier: MIT OR (Apache-2.0 AND BSD-3-Clause)"]["labels"] == "spdx:apache-2.0,spdx:bsd-3-clause,spdx:mit"
    assert by_text["CC BY-NC 4.0, gnu GENERAL public license"]["base_labels"] == "cc-by,gpl"
    assert tuple(by_text[None])[1:] == (0, 0, None, None, "", "", 0.0)
    assert len(found) == len(rows) and scan_licenses(empty).count() == 0


def test_long_expressions_and_texts(spark):
    """Made-up texts that took very long when choices were multiplied out and words counted from the start."""
    pairs = " AND ".join(f"(a{i} OR b{i})" for i in range(40))
    texts = [f"SPDX-License-Identifier: {pairs}", "text under the mit license " * 400_000]
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(found[0]["labels"].split(",")) == 80
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (400_000, 3, 5 * 399_999 + 3)


def test_letter_profiles_of_many_rare_sequences():
    r = np.random.default_rng(2)
    texts = [r.integers(0x4E00, 0x9FA5, 80).astype(np.uint32) for _ in range(5000)]
    tracemalloc.start()
    found = bundle(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300_000_000
    vectors = [letter_vector(int(c)).astype(int) for c in texts[7]]
    expected = sum(np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in zip(vectors, vectors[1:], vectors[2:], strict=False))
    assert np.allclose(found[7], expected / np.linalg.norm(expected), atol=1e-5)


def test_languages_of_held_out_texts(docs, rows, empty):
    prototypes = learn_prototypes(docs.where("doc_id % 2 = 0"))
    found = {r["doc_id"]: r for r in identify_languages(docs, prototypes).collect()}
    judged = [found[d]["lang_pred"] == lang for d, text, lang, *_ in rows[:50] if d % 2]
    assert sum(judged) >= 0.95 * len(judged)
    assert all((found[d]["lang_pred"], found[d]["score"]) == ("und", 0) for d, text, *_ in rows if not any(c.isalpha() for c in text or ""))
    assert learn_prototypes(empty) == {} and identify_languages(docs, {}).where("lang_pred != 'und'").count() == 0


def test_rare_languages_are_learned(spark):
    rows = [(i, "the river and the hills", "en") for i in range(3000)] + [(i, "το ποτάμι και οι λόφοι", "el") for i in range(3000, 3003)]
    assert set(learn_prototypes(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=30)) == {"el", "en"}


def test_shards_are_level_and_gapless(docs, rows, empty):
    slots, sizes, groups = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in shard(docs.where("length(text) < 5000 or text is null"), 4).collect():
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        groups[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(len((t or "").encode()) for _, t, *_ in rows if len(t or "") < 5000)
    assert shard(empty, 4).count() == 0


def test_sources_give_their_targets(docs, rows, empty):
    found, taken, targets, sizes = mix(docs).collect(), defaultdict(int), {}, defaultdict(int)
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
    weights = dict(zip(["a", "b", "é", None], [5, 2, 1, 5], strict=True))
    capped: set = set()
    while True:  # deal out what capped sources cannot take
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(w for s, w in weights.items() if s not in capped)
        wanted = {s: 3 * sizes[s] if s in capped else rest * w / free for s, w in weights.items()}
        over = {s for s in weights if s not in capped and wanted[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    assert all(abs(targets[s] - wanted[s]) < 1e-6 and abs(taken[s] - wanted[s]) <= 0.5 for s in weights)
    assert len(found) == len(rows) and sorted(map(tuple, mix(docs).drop("source").collect())) == sorted(tuple(r)[:1] + tuple(r)[2:] for r in found)
    assert mix(empty).count() == 0


def test_profiles_of_usual_texts_take_little_memory():
    r = np.random.default_rng(1)
    texts = [codes("".join(map(chr, r.integers(97, 123, 2000)))) for _ in range(100)]  # made-up letters
    bundle(texts[:2])
    tracemalloc.start()
    bundle(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000, peak

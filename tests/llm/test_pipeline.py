"""The stages of the corpus pipeline on repeated rows and rows without an id."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from pgfleet.llm.tables import stored
from pgfleet.sources.storage import run_folder

KINDS = "doc_id long, text string, lang string, source string"


def text(name: str) -> str:
    """Made-up words."""
    return " ".join(f"{name}{i}" for i in range(50))


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, text("a"), "en", "a")] * 3 + [(None, text("b"), "en", "a"), (None, text("c"), "en", "a"), (2, text("d"), "en", "a"), (2, text("e"), "en", "a")]
    once = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, KINDS), "")
    assert Counter(map(tuple, once.collect())) == Counter(set(rows))
    mixed = corpus_pipeline.mixed_sources(spark, once, "")
    assert Counter(map(tuple, mixed.collect())) == Counter(set(rows))


def corpus(spark, rows, benchmark) -> str:
    folder = run_folder(spark, "corpus")
    spark.createDataFrame(rows, KINDS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stages(spark, folder):
    """The documents after each stage, and the token index."""
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        kept.append(Counter((r["doc_id"], r["text"]) if "text" in docs.columns else (r["doc_id"], None) for r in docs.collect()))
    return kept


def test_each_text_is_judged_on_its_own(spark):
    letters, copied, leaked = text("a"), text("b"), text("c")
    good = [(2, letters), (None, text("d")), (3, text("e")), (None, text("f"))]
    rejected = [(2, "..."), (None, "123"), (5, None)]
    rows = [(d, t, "en", "a") for d, t in [*good, *rejected, (3, copied), (7, copied), (None, leaked), (2, leaked + " x")]]
    language, single, clean, mixed, tokens = stages(spark, corpus(spark, rows, [("q", leaked)]))
    assert language == Counter((r[0], r[1]) for r in rows if (r[0], r[1]) not in rejected)
    assert set(good) < set(single) and sum(t == copied for _, t in single) == 1 and len(single) == len(good) + 2
    assert {t for _, t in clean} == {t for _, t in good} | {copied}
    assert mixed == clean and tokens == Counter((d, None) for d, _ in mixed.elements())


def test_no_documents(spark):
    assert corpus_pipeline.run(spark, corpus(spark, [], [])).count() == 0

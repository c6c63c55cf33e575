"""Rows without an id, repeated rows and one id for two texts, for every operator."""

from __future__ import annotations

import os

import pytest

from pgfleet.llm.decontamination import find_contamination
from pgfleet.llm.filter_audit import measure_texts
from pgfleet.llm.languages import identify_languages, learn_prototypes
from pgfleet.llm.licenses import scan_licenses
from pgfleet.llm.mixing import mix
from pgfleet.llm.near_duplicates import link_near_duplicates
from pgfleet.llm.neighbour_graph import search_neighbours
from pgfleet.llm.passages import repeated_passages
from pgfleet.llm.sharding import shard
from pgfleet.llm.token_counts import count_tokens
from pgfleet.llm.token_file import read_token_file, write_token_file
from pgfleet.sources.storage import run_folder

LONG = " ".join(f"word{i}" for i in range(90))  # made-up text
ROWS = [
    (None, LONG, "en", "a"), (None, None, None, None), (None, "no id here", "en", "a"),
    (1, LONG, "en", "a"), (1, LONG, "en", "a"), (2, LONG + " more", None, None), (2, "other text of one id", "en", "b"), (3, None, None, "b"),
]


def tokenized(docs):
    file = run_folder(docs.sparkSession, "tokens")
    write_token_file(docs, file, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_file(docs.sparkSession, file)


OPERATORS = {
    "token file": tokenized,
    "licences": scan_licenses,
    "languages": lambda docs: identify_languages(docs, learn_prototypes(docs)),
    "token counts": lambda docs: count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    "shards": lambda docs: shard(docs, 3),
    "mix": mix,
    "text measures": measure_texts,
    "near duplicates": link_near_duplicates,
    "contamination": lambda docs: find_contamination(docs, docs.withColumnRenamed("doc_id", "item_id")),
}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(odd, name):
    found = sorted(r["doc_id"] or 0 for r in OPERATORS[name](odd).collect())
    assert found == sorted(r[0] or 0 for r in ROWS)


def test_passages_of_rows_without_id(odd):
    found = repeated_passages(odd).collect()
    assert {r["doc_id"] for r in found} == {1, 2}


def test_vectors_without_id_or_repeated(spark):
    rows = [(None, [1.0, 2.0]), (0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 2.5]), (2, [4.0, 2.0])]
    found = search_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=10).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(0, 1), (0, 2)}

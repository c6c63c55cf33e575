"""Token files and token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pgfleet.llm import rans
from pgfleet.llm.token_counts import count_tokens
from pgfleet.llm.token_file import read_token_file, write_token_file
from pgfleet.sources.storage import run_folder


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("count", [0, 1, 1024, 300_001])
def test_coded_blocks_decode_from_any_checkpoint(count):
    symbols = np.minimum(np.random.default_rng(1).zipf(1.4, count), 999).astype(np.uint32)
    table = rans.Table.of(rans.frequencies(np.bincount(symbols, minlength=1000)))
    words, states, offsets = rans.encode(symbols, table)
    for checkpoint in range(max(1, len(states))):
        found = rans.decode(words, states, offsets, count, table, checkpoint) if count else np.empty(0)
        assert np.array_equal(found, symbols[checkpoint * rans.STEPS * rans.LANES :])


def test_token_file_round_trip(spark, docs, rows):
    file = run_folder(spark, "tokens")
    write_token_file(docs, file, path("word_bpe_49k.json"), end_id=1)
    tokenizer, start = Tokenizer.from_file(path("word_bpe_49k.json")), 0
    found = read_token_file(spark, file, with_ids=True).orderBy("doc_id").collect()
    for (doc_id, text, *_), r in zip(rows, found, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids"]) == (doc_id, start, len(ids), ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_token_file_of_no_documents(spark, empty):
    file = run_folder(spark, "tokens")
    write_token_file(empty, file, path("word_bpe_49k.json"), end_id=1)
    assert read_token_file(spark, file).count() == 0


def test_token_counts(docs, rows, empty):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    found = {r["doc_id"]: tuple(r)[1:] for r in count_tokens(docs, path("byte_bpe_50k.json")).collect()}
    for doc_id, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id] == (len((text or "").encode()), n, n > 512)
    assert count_tokens(empty, path("byte_bpe_50k.json")).count() == 0

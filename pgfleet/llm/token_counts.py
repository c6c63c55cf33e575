"""Token counts without merging whole-token words.

Most words of a text are single entries of the vocabulary.  Which entries
encode alone as exactly one token is proven once, on the driver, over the
whole vocabulary; texts then count those words by lookup, and only the other
pieces go through the tokenizer's merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pgfleet.llm.pieces import token_counter


def whole_tokens(path: str) -> tuple[str, ...]:
    """The vocabulary words that, after a space, encode as one token."""
    tokenizer = Tokenizer.from_file(path)
    words = {tokenizer.decode([i]) for i in tokenizer.get_vocab(with_added_tokens=False).values()}
    led = sorted(w[1:] for w in words if w[:1] == " " and w[1:] and not any(c.isspace() for c in w[1:]))
    return tuple(w for w in led if len(tokenizer.encode(" " + w, add_special_tokens=False).ids) == 1)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every whole text.

    A null text counts as empty: no bytes, no tokens.  Special strings inside
    a text are handled as the tokenizer does by default.  Rows with one
    doc_id stay separate; other columns are ignored.
    """
    single = whole_tokens(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_counter(tokenizer_path, single)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts = [sum(tokens.parts(t)) if t else 0 for t in texts]
            sizes = [len(t) if t.isascii() else len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                 "n_tokens": pa.array(counts, pa.int64()), "over_limit": pa.array([n > limit for n in counts], pa.bool_())}
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")

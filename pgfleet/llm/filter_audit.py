"""How quality filters interact: what each removes in every order of applying them.

A byte transducer reads the texts once.  Its table gives, for each state (between
words or inside one) and byte, what the byte means: a word starts or ends, a
code point begins, it is a capital or a sign.  The word spans go into a hash
table that compares equal hashes byte by byte.  Every document so becomes a
short mask of the filters it fails, and all orders follow from counted masks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pgfleet.llm.shingles import SPACES, slices
from pgfleet.llm.tables import stored

FILTERS = "ABCDE"
SIGNS = b"#$%&*|"

STARTS, ENDS, POINT, CAPITAL, SIGN = 1, 2, 4, 8, 16


@cache
def transducer() -> tuple[np.ndarray, np.ndarray]:
    """(next state, output) of each state and byte; state 1 is inside a word."""
    byte = np.arange(256)
    inside = ~np.isin(byte, np.frombuffer(SPACES, np.uint8))
    common = POINT * (byte & 0xC0 != 0x80) + CAPITAL * ((byte >= 0x41) & (byte <= 0x5A)) + SIGN * np.isin(byte, np.frombuffer(SIGNS, np.uint8))
    return inside.astype(np.uint16), np.concatenate([common + STARTS * inside, common + ENDS * ~inside]).astype(np.uint8)


def measured(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Words, distinct words, capitals, code points and signs of each text."""
    # A space after each text ends its last word, so that one pass can read them all.
    data = b" ".join([*texts, b""])
    next_state, output = transducer()
    codes = np.frombuffer(data, np.uint8)
    state = next_state[codes]
    out = output[np.append(np.uint16(0), state[:-1]) * np.uint16(256) + codes]
    first = np.cumsum([0] + [len(t) + 1 for t in texts])

    def count(flag: int) -> np.ndarray:
        return np.add.reduceat(out & flag != 0, first[:-1], dtype=np.int64)

    starts, ends = np.flatnonzero(out & STARTS), np.flatnonzero(out & ENDS)
    words = np.searchsorted(starts, first)
    spans = list(map(slice, starts.tolist(), ends.tolist()))
    distinct = [len(set(map(data.__getitem__, spans[a:b]))) for a, b in zip(words[:-1], words[1:], strict=True)]
    return {
        "n_words": np.diff(words), "n_distinct": np.array(distinct, np.int64), "n_capitals": count(CAPITAL),
        "n_points": count(POINT) - 1, "n_signs": count(SIGN),
    }


def measure_texts(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id, the columns ``keep``, the counts of each whole text and a digest of it; a null text is empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                digests = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
                columns = {c: part.column(c) for c in ("doc_id", *keep)}
                yield pa.RecordBatch.from_pydict(columns | measured(texts) | {"digest": pa.array(digests, pa.binary())})

    kept = docs.select("doc_id", *keep, "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(measure, f"{kinds}, n_words long, n_distinct long, n_capitals long, n_points long, n_signs long, digest binary")


def order_effects() -> list[tuple]:
    """What happens to a document at each step of each order, for every mask of failed filters."""
    rows = []
    for mask in range(1 << len(FILTERS)):
        fails = {f for i, f in enumerate(FILTERS) if mask >> i & 1}
        for order in permutations(FILTERS):
            for step, name in enumerate(order, 1):
                here, before = name in fails, bool(fails & set(order[: step - 1]))
                first_in = 120 // len(fails) if here else 0  # orders in which this filter meets the document first
                rows.append((mask, "".join(order), step, int(not here and not before), int(here and not before), int(here and before), int(fails == {name}), first_in))
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes per source, for all 120 orders and their steps.

    Filters: A under 200 words; B fewer than half of the words distinct; C more
    than 2 % capitals (A-Z); D any of ``#$%&*|``; E the same text as a smaller
    doc_id.  ``part`` is the source, a null one counts as an empty string.
    Null texts are empty.  Rows without doc_id neither fail E nor make others
    fail it, and have no labels.  If a doc_id has several labels, one that says
    good or toxic suffices.  An empty table gives no rows.
    """
    measures = stored(measure_texts(docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part")), "part"), "text-measures")
    # The first document of each text is looked up by its own id, so copies never meet in one task.
    first = measures.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    judged = measures.join(first.distinct(), ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    fails = [
        F.col("n_words") < 200,
        F.col("n_distinct") * 100 < F.col("n_words") * 50,
        F.col("n_capitals") * 100 > F.col("n_points") * 2,
        F.col("n_signs") > 0,
        F.col("first").isNull() & F.col("doc_id").isNotNull(),
    ]
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    good, bad = (F.coalesce(c, F.lit(False)).cast("int").alias(c) for c in ("good", "bad"))
    masks = stored(judged.groupBy("part", mask.alias("mask"), good, bad).agg(F.count("*").alias("n")), "failed-filters")

    kinds = "mask int, filter_order string, step int, kept int, removed int, redundant int, unique_fails int, shapley int"
    effects = F.broadcast(docs.sparkSession.createDataFrame(order_effects(), kinds))
    totals = {c: F.col(c) for c in ("kept", "removed", "redundant", "unique_fails")}
    totals |= {"good_lost": F.col("removed") * F.col("good"), "toxic_lost": F.col("removed") * F.col("bad"), "shapley": F.col("shapley")}
    return masks.join(effects, "mask").groupBy("part", "filter_order", "step").agg(*[F.sum(F.col("n") * c).alias(name) for name, c in totals.items()])

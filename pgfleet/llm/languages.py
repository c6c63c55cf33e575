"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  A sequence of letters is
bound into one vector by multiplying its letters' vectors, each rotated by
its place, and a text is the sum (bundle) of its sequences.  A language's
prototype bundles the texts known to be in it; a text belongs to the language
whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 1024  # numbers in a vector
GRAM = 3  # letters bound together, with one blank between words
SLICE = 400_000  # letters turned into vectors at once; bounds memory
BLOCK = 2_000_000  # counts held at once
DENSE = 50  # how much cheaper a number of a matrix product is than one added alone


@cache
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, SIZE, np.int8) * 2 - 1


@cache
def letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def codes(text: str) -> np.ndarray:
    """Code points of the lower-case letters, each run of anything else as one 0, also at both ends."""
    found = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    found = np.where(letters()[found], found, 0)
    return found[(found > 0) | np.append(True, found[:-1] > 0)]


def bundle(texts: list[np.ndarray]) -> np.ndarray:
    """One vector of length 1 per text; zeros for a text without letters."""
    if not texts:
        return np.zeros((0, SIZE), np.float32)
    used, symbols = np.unique(np.concatenate(texts), return_inverse=True)
    lengths = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)[: len(symbols) - GRAM + 1]
    key, last = np.zeros(max(0, len(symbols) - GRAM + 1), np.int64), np.zeros(0, int)
    for k in range(GRAM):
        key = key * len(used) + symbols[k : k + len(key)]
    inside = np.arange(len(key)) + GRAM <= np.cumsum(lengths)[owner]
    owner = owner[inside]
    grams, place, times = np.unique(key[inside], return_inverse=True, return_counts=True)
    alphabet = np.array([letter_vector(int(c)) for c in used])
    rolled = [np.roll(alphabet, GRAM - 1 - k, axis=1) for k in range(GRAM)]

    def bound(grams: np.ndarray) -> np.ndarray:
        out = np.ones((len(grams), SIZE), np.int8)
        for k in range(GRAM):
            out *= rolled[k][grams // len(used) ** (GRAM - 1 - k) % len(used)]
        return out

    vectors = np.zeros((len(texts), SIZE), np.float32)
    common = times * DENSE >= len(texts)
    # Sequences that many texts hold are bundled by products of matrices, some columns at a time.
    columns = np.cumsum(common) - 1
    dense = np.flatnonzero(common[place])
    dense = dense[np.argsort(place[dense], kind="stable")]
    width = max(64, min(1024, BLOCK // len(texts)))
    shared, column = grams[common], columns[place[dense]]
    for first in range(0, len(shared), width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        counts = np.bincount(owner[dense[part]] * width + column[part] - first, minlength=len(texts) * width).reshape(len(texts), width)
        some = bound(shared[first : first + width]).astype(np.float32)
        vectors += counts[:, : len(some)].astype(np.float32) @ some
    # The others are added one by one.
    rare = np.flatnonzero(~common[place])
    for first in range(0, len(rare), 2048):
        part = rare[first : first + 2048]
        holders, starts = np.unique(owner[part], return_index=True)
        vectors[holders] += np.add.reduceat(bound(grams[place[part]]), starts, axis=0, dtype=np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def vectors(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of a batch with their text vectors, and which texts have a letter."""
    start, held, size = 0, [], 0
    column = batch.column("text")
    for i in range(batch.num_rows):
        held.append(codes(column[i].as_py() or ""))
        size += len(held[-1])
        if size >= SLICE or i == batch.num_rows - 1:
            yield slice(start, i + 1), bundle(held), np.array([t.any() for t in held])
            start, held, size = i + 1, [], 0


def learn_prototypes(labelled: DataFrame, rows: int = 20_000) -> dict[str, np.ndarray]:
    """A prototype per language from rows with text and a non-null lang.

    About ``rows`` of each language are used, chosen by a hash of doc_id, and
    all of a language with fewer: enough to settle the sums, at a cost that does
    not grow with the corpus.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    shares = labelled.groupBy("lang").agg(F.least(F.lit(1.0), rows / F.count("*")).alias("share"))
    chosen = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for part, found, _ in vectors(batch):
                for lang in set(langs[part]):
                    sums[lang] = sums.get(lang, 0) + found[langs[part] == lang].sum(axis=0)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(list(sums), pa.string()), "at": pa.array([list(range(SIZE))] * len(sums), pa.list_(pa.int32())),
            "sum": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64())),
        })

    parts = chosen.mapInArrow(add, "lang string, at array<int>, sum array<double>").select("lang", F.explode(F.arrays_zip("at", "sum")).alias("x"))
    found: dict[str, np.ndarray] = {}
    for row in parts.groupBy("lang", "x.at").agg(F.sum("x.sum").alias("sum")).collect():
        found.setdefault(row["lang"], np.zeros(SIZE))[row["at"]] = row["sum"]
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(found.items())}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score (the cosine, not below 0) of every whole text.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if no language was learned.  Equal cosines go to the smaller name.
    """
    names = [*prototypes, "und"]
    matrix = np.array([*prototypes.values(), np.zeros(SIZE)], np.float32).T

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for _, found, lettered in vectors(batch):
                cosines = found @ matrix
                cosines[:, -1] = np.where(lettered & (len(names) > 1), -2, 2)
                best = cosines.argmax(axis=1)
                langs += [names[b] for b in best]
                scores += np.where(best == len(names) - 1, 0, np.clip(cosines.max(axis=1), 0, 1)).tolist()
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())}
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")

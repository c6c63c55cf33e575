"""Packing documents into training sequences, each with texts that resemble its first one.

Whole windows of a long document are sequences of their own.  What remains of
every document goes into an inverted index, sharded so that a task holds one
shard: postings of token ids with BM25 weights, whose statistics cover all
shards.  A seed document asks its shard for unused neighbours, and the best ones
that fit fill its window; the last gap takes the start of the next best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pgfleet.llm.pieces import id_packer
from pgfleet.llm.tables import stored
from pgfleet.llm.token_file import id_type, vocabulary_size

SHARD = 1024  # documents searched together; more find closer neighbours and take longer
COMMON = 32  # a token is common if more than one in so many documents of a shard hold it
K1, B = 1.2, 0.75  # the usual constants of BM25

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def checksum(ids: np.ndarray) -> int:
    """crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def cut_windows(docs: DataFrame, tokenizer_path: str, end_id: int, window: int, with_ids: bool) -> DataFrame:
    """Tokenized documents: a piece per whole window, and a row with ``rest`` for what remains.

    ``rarest`` is the highest id in the rest.  Merges are learned from common to
    rare, so documents that share it share an uncommon word.
    """
    packed = id_type(tokenizer_path, end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = id_packer(tokenizer_path, packed), np.array([end_id], packed).tobytes()
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.frombuffer(b"".join([*tokens.parts(text), end]) if text else end, packed)
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    part = ids[start : start + window]
                    rows.append((doc, start, window, checksum(part), len(ids), number, 0, part.tobytes() if with_ids else None, None, None))
                    number += 2  # sequences of neighbours take the odd numbers
                if whole < len(ids):
                    rest = ids[whole:]
                    rows.append((doc, whole, len(rest), None, len(ids), None, None, None, rest.tobytes(), int(rest.max())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names) if rows else empty

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "rest", "rarest"]
    types = [pa.int64()] * 7 + [pa.binary()] * 2 + [pa.int32()]
    empty = pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names)
    return docs.select("doc_id", "text").mapInArrow(cut, f"{PIECE}, ids binary, rest binary, rarest int")


def inverse_frequencies(rests: DataFrame, packed: str, size: int) -> tuple[np.ndarray, float]:
    """BM25's weight of each token id over all documents, and their mean length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(size, np.int64)
        for batch in batches:
            for rest in batch.column("rest").to_pylist():
                holders[np.unique(np.frombuffer(rest, packed))] += 1
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"token": pa.array(seen, pa.int64()), "n": pa.array(holders[seen], pa.int64())})

    documents, mean = rests.agg(F.count("*"), F.avg("length")).first()
    holders = np.zeros(size)
    for row in rests.select("rest").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        holders[row["token"]] = row["n"]
    return np.log1p((documents - holders + 0.5) / (holders + 0.5)).astype(np.float32), mean or 1.0


class Index:
    """Postings of one shard: for each token, the documents that hold it and their weights.

    Tokens that many documents hold make up most postings that searches touch.
    Their part of all scores comes from one product of matrices.
    """

    def __init__(self, documents: list[np.ndarray], weights: np.ndarray, mean: float):
        self.size = len(documents)
        lengths = np.array([len(d) for d in documents])
        keys = np.repeat(np.arange(self.size), lengths) * len(weights) + np.concatenate(documents)
        keys, times = np.unique(keys, return_counts=True)
        holder, token = np.divmod(keys, len(weights))
        weight = weights[token] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[holder] / mean))
        _, term, sizes = np.unique(token, return_inverse=True, return_counts=True)

        common = sizes > self.size // COMMON
        row, shared = np.cumsum(common) - 1, common[term]
        dense = np.zeros((int(common.sum()), self.size), np.float32)
        dense[row[term[shared]], holder[shared]] = weight[shared]
        self.common = (dense > 0).T.astype(np.float32) @ dense

        holder, term, weight = holder[~shared], term[~shared], weight[~shared]
        by_term = np.argsort(term, kind="stable")
        self.holders, self.weights = holder[by_term], weight[by_term]
        self.sizes = np.where(common, 0, sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = np.split(term, np.searchsorted(holder, np.arange(1, self.size)))

    def scores(self, document: int) -> np.ndarray:
        """How well each document answers the words of one of them."""
        terms = self.terms[document]
        sizes = self.sizes[terms]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - (np.cumsum(sizes) - sizes), sizes)
        return self.common[document] + np.bincount(self.holders[at], self.weights[at], self.size)


def fill(index: Index, lengths: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that use up all documents.

    Every sequence has ``window`` tokens until fewer are left.  Those are cut
    into sequences at powers of two, which need no padding.
    """
    used, total = np.zeros_like(lengths), int(lengths.sum())
    seed = 0
    while total:
        room = window if total >= window else 1 << (total.bit_length() - 1)
        total -= room
        while used[seed] == lengths[seed]:
            seed += 1
        sequence = []

        def take(document: int, room: int) -> int:
            n = min(int(lengths[document] - used[document]), room)
            sequence.append((document, int(used[document]), n))
            used[document] += n
            return room - n

        room = take(seed, room)
        if room:
            left = lengths - used
            near = np.argsort(-index.scores(seed), kind="stable")
            near = near[left[near] > 0]
            while room and len(fitting := near[left[near] <= room]):
                room, left[fitting[0]] = take(int(fitting[0]), room), window + 1
            if room:
                take(int(near[left[near] <= window][0]), room)
        yield sequence


def pack_with_neighbours(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 1024, with_ids: bool = False) -> DataFrame:
    """Pack every whole text into sequences of ``window`` tokens (a power of two) beside similar texts.

    Returns one row per piece: ``doc_id``, its ``start`` in the document and its
    ``length``, the checksum of its ids, the document's tokens with ``end_id``,
    the sequence and the ``offset`` there; with ``with_ids`` also the packed ids
    (see ``token_file.id_type``).  Every token is in one piece.  A sequence
    shorter than the window has a power of two as its length.  A null or empty
    text is its end id alone.  Rows that share a doc_id, or have none, are
    packed each on its own.  Other columns are ignored; no rows give no pieces.
    """
    packed = id_type(tokenizer_path, end_id)
    cut = stored(cut_windows(docs, tokenizer_path, end_id, window, with_ids), "windows")
    rests = cut.where("rest is not null")
    weights, mean = inverse_frequencies(rests, packed, vocabulary_size(tokenizer_path, end_id))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = (TaskContext.get().partitionId() << 33) + 1
        for batch in batches:
            for first in range(0, batch.num_rows, SHARD):
                shard = batch.slice(first, SHARD)
                doc, start, total = (shard.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens"))
                rests = [np.frombuffer(r, packed) for r in shard.column("rest").to_pylist()]
                rows = []
                for sequence in fill(Index(rests, weights, mean), np.array([len(r) for r in rests]), window):
                    offset = 0
                    for d, at, n in sequence:
                        ids = rests[d][at : at + n]
                        rows.append((doc[d], start[d] + at, n, checksum(ids), total[d], number, offset, ids.tobytes() if with_ids else None))
                        offset += n
                    number += 2
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 7 + [pa.binary()])], names)

    alike = rests.select("doc_id", "start", "doc_tokens", "rest", "rarest").repartitionByRange("rarest", "doc_id", "start").sortWithinPartitions("rarest", "doc_id", "start")
    filled = alike.mapInArrow(pack, f"{PIECE}, ids binary")
    pieces = cut.where("rest is null").select(names).unionByName(filled)
    return pieces if with_ids else pieces.drop("ids")

"""A compressed token file: blocks of whole documents, readable in parallel.

The file is a Parquet table with one row per block.  All blocks share one
frequency table, kept in a second small table beside them.  Each block holds a
run of documents in ascending doc_id order as an interleaved rANS stream with
checkpoints, so readers can start at any block, or inside a block at any
checkpoint, and a checksum that reading verifies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pgfleet.llm import rans
from pgfleet.llm.pieces import id_packer
from pgfleet.llm.tables import stored

BLOCK = 1 << 19  # tokens after which a block ends with its document

BLOCKS = (
    "part int, block int, doc_ids array<long>, lengths array<long>, n_tokens long, "
    "states binary, offsets array<long>, words binary, checksum long"
)


class DamagedBlock(ValueError):
    pass


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id and ids of every whole text, with ``end_id`` appended.

    Ids are packed little-endian in 16 bits where the vocabulary allows, else
    in 32 (see ``id_type``).
    """
    packed = id_type(tokenizer_path, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = id_packer(tokenizer_path, packed)
        end = np.array([end_id], packed).tobytes()
        for batch in batches:
            ids = [b"".join([*tokens.parts(t), end]) if t else end for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def vocabulary_size(tokenizer_path: str, end_id: int) -> int:
    return max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1


def id_type(tokenizer_path: str, end_id: int) -> str:
    return "<u2" if vocabulary_size(tokenizer_path, end_id) <= 1 << 16 else "<u4"


def symbol_counts(tokens: DataFrame, packed: str, size: int) -> np.ndarray:
    """How often each id occurs in all rows.  Tasks send one row per id they saw."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            column = batch.column("ids")
            if not len(column):
                continue
            ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
            ids = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view(packed)
            for start in range(0, len(ids), BLOCK):
                total += np.bincount(ids[start : start + BLOCK], minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"symbol": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    counts = np.zeros(size, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n")).collect():
        counts[row["symbol"]] = row["n"]
    return counts


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) into a new token file at ``path``.

    A null or empty text becomes the end id alone.  Rows that share a doc_id
    each keep their place.  Other columns are ignored.
    """
    packed = id_type(tokenizer_path, end_id)
    tokens = stored(token_ids(docs, tokenizer_path, end_id), "token-ids")
    freq = rans.frequencies(symbol_counts(tokens, packed, vocabulary_size(tokenizer_path, end_id)))

    def block(part: int, number: int, held: list[tuple[int, bytes]], table: rans.Table) -> dict:
        data = np.frombuffer(b"".join(ids for _, ids in held), packed).astype("<u4")
        words, states, offsets = rans.encode(data, table)
        return {
            "part": part, "block": number, "doc_ids": [d for d, _ in held],
            "lengths": [len(ids) // np.dtype(packed).itemsize for _, ids in held], "n_tokens": len(data),
            "states": states.astype("<u8").tobytes(), "offsets": offsets.tolist(),
            "words": words.astype("<u4").tobytes(), "checksum": zlib.crc32(data.tobytes()),
        }

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.Table.of(freq)
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                held.append((doc, ids))
                size += len(ids)
                if size >= BLOCK * np.dtype(packed).itemsize:
                    yield pa.RecordBatch.from_pylist([block(part, number, held, table)], schema)
                    number, held, size = number + 1, [], 0
        if held:
            yield pa.RecordBatch.from_pylist([block(part, number, held, table)], schema)

    schema = to_arrow_schema(StructType.fromDDL(BLOCKS))
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    rows = [(i, int(f)) for i, f in enumerate(freq)]
    docs.sparkSession.createDataFrame(rows, "symbol int, freq int").coalesce(1).write.parquet(f"{path}/frequencies")


def read_token_file(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """The documents of a token file: doc_id, start, n_tokens, ids_crc32, and ids if asked for.

    ``start`` counts the tokens of all documents before; ``ids_crc32`` is the
    checksum of the ids as little-endian unsigned 32-bit integers.  A block
    whose contents do not match its stored checksum raises ``DamagedBlock``.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    freq = np.array([r["freq"] for r in spark.read.parquet(f"{path}/frequencies").orderBy("symbol").collect()], np.uint32)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.Table.of(freq)
        for batch in batches:
            for i in range(batch.num_rows):
                b = {c: batch.column(c)[i] for c in batch.schema.names}
                states = np.frombuffer(b["states"].as_buffer(), "<u8").reshape(-1, rans.LANES)
                words = np.frombuffer(b["words"].as_buffer(), "<u4")
                data = rans.decode(words, states, np.array(b["offsets"].as_py()), b["n_tokens"].as_py(), table).astype("<u4")
                if zlib.crc32(data) != b["checksum"].as_py():
                    raise DamagedBlock(f"part {b['part']}, block {b['block']} of {path}")
                lengths = np.array(b["lengths"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                each = [data[e - n : e] for e, n in zip(ends, lengths, strict=True)]
                out = {
                    "part": pa.array([b["part"].as_py()] * len(each), pa.int32()),
                    "block": pa.array([b["block"].as_py()] * len(each), pa.int32()),
                    "doc_id": b["doc_ids"].values, "start": pa.array(ends - lengths), "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in each], pa.int64()),
                }
                if with_ids:
                    out["ids"] = pa.array([x.tolist() for x in each], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(out)

    kinds = "part int, block int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    documents = blocks.select("part", "block", "doc_ids", "lengths", "n_tokens", "states", "offsets", "words", "checksum").mapInArrow(decode, kinds)
    sizes = blocks.groupBy("part", "block").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.sum("n").over(earlier.orderBy("part")).alias("in_parts"))
    blocks_before = sizes.select("part", "block", F.sum("n").over(earlier.partitionBy("part").orderBy("block")).alias("in_blocks"))
    before = blocks_before.join(parts, "part").select(
        "part", "block", (F.coalesce("in_parts", F.lit(0)) + F.coalesce("in_blocks", F.lit(0))).alias("before")
    )
    return documents.join(before, ["part", "block"]).withColumn("start", F.col("start") + F.col("before")).drop("part", "block", "before")

"""The corpus operators bound to the tables of a data folder.

Each function takes a Spark session and the folder and returns one row per
document, vector or match, over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pgfleet.llm import decontamination, filter_audit, languages, licenses, mixing, near_duplicates, neighbour_graph, packing, passages, sharding, token_counts, token_file
from pgfleet.sources.storage import run_folder


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to a new token file and list what reading it gives."""
    path = run_folder(spark, "token-file")
    token_file.write_token_file(table(spark, base, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=1)
    return token_file.read_token_file(spark, path)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(table(spark, base, "documents"), tokenizer("byte_bpe_50k.json"))


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases, tags and labels of every document."""
    return licenses.scan_licenses(table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them.

    ``held_out`` marks the quarter that is never learned from, to measure accuracy on.
    """
    docs = table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages.identify_languages(docs, languages.learn_prototypes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """Eight shards of nearly equal bytes."""
    placed = sharding.shard(table(spark, base, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document a mix of its sources at 5 : 2 : 1 takes."""
    return mixing.mix(table(spark, base, "documents")).drop("source")


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents and the one kept of each."""
    return near_duplicates.link_near_duplicates(table(spark, base, "documents"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.find_contamination(table(spark, base, "documents"), table(spark, base, "benchmark"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    return neighbour_graph.search_neighbours(table(spark, base, "embeddings"), every=100)


def shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages that documents share, also with small changes."""
    return passages.repeated_passages(table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each beside texts like it."""
    return packing.pack_with_neighbours(table(spark, base, "documents"), tokenizer("byte_bpe_50k.json"), end_id=0)


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each of five quality filters removes, in every order of applying them."""
    return filter_audit.audit_filters(table(spark, base, "documents"), table(spark, base, "labels"))

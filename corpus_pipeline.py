"""From raw documents to a token file, in five stages.

Every stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last one returns the index of the token file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pgfleet.llm import decontamination, languages, mixing, near_duplicates, token_file
from pgfleet.llm.queries import table, tokenizer
from pgfleet.llm.tables import small, stored
from pgfleet.sources.storage import run_folder

#: A text of this many characters whose best cosine is lower is in no learned language.
LONG_TEXT, LOWEST_COSINE = 100, 0.1


def row_key() -> Column:
    """A number for each doc_id and text, either of which can be null."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with their row key as doc_id, so that a judgement falls on one text and not on all of one id."""
    return docs.withColumn("doc_id", row_key())


def without(docs: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The documents whose row key is not among the doc_id of ``keys``."""
    rejected = stored(keys.select(F.col("doc_id").alias("row_key")).distinct(), name)
    return docs.withColumn("row_key", row_key()).join(small(rejected), "row_key", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages that ``lang`` names.

    Rows without doc_id, and several texts of one id, are judged each on its own.
    """
    found = languages.identify_languages(keyed(docs), languages.learn_prototypes(docs))
    doubtful = stored(found.where((F.col("lang_pred") == "und") | (F.col("score") < LOWEST_COSINE)), "languages")
    judged = keyed(docs).select("doc_id", "text").join(small(doubtful), "doc_id")
    foreign = (F.length("text") >= LONG_TEXT) & (F.col("score") < LOWEST_COSINE)
    return without(docs, judged.where((F.col("lang_pred") == "und") | foreign), "rejected")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and one row per doc_id and text."""
    left = without(docs, near_duplicates.link_near_duplicates(keyed(docs)).where("not kept"), "near-copies").withColumn("row_key", row_key())
    repeated = small(stored(left.groupBy("row_key").count().where("count > 1").select("row_key"), "repeated-rows"))
    once = left.join(repeated, "row_key", "left_semi").groupBy("row_key").agg(F.min(F.struct(docs.columns)).alias("row")).select("row.*")
    return left.join(repeated, "row_key", "left_anti").select(docs.columns).unionByName(once)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text.

    Rows without doc_id, and several texts of one id, are judged each on its own.
    """
    found = decontamination.find_contamination(keyed(docs), table(spark, sf_dir, "benchmark"))
    return without(docs, found.where("contaminated"), "contaminated")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target shares.

    The one document per source that the mix takes in part goes in whole if at
    least half of it is taken.  No two rows may share both doc_id and text.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    mix = mixing.mix(docs.withColumn("doc_id", row_key()))
    taken = stored(mix.where("taken > 0").select(F.col("doc_id").alias("row_key"), times.alias("times")), "repetitions")
    repeated = docs.withColumn("row_key", row_key()).join(small(taken.where("times > 0")), "row_key")
    return repeated.withColumn("time", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token file and return its index of documents."""
    path = run_folder(spark, "token-file")
    token_file.write_token_file(docs, path, tokenizer("word_bpe_49k.json"), end_id=1)
    return token_file.read_token_file(spark, path)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result but the last is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

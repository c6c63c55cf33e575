"""Near-duplicate documents by circulant MinHash.

Two permutations serve all coordinates of a signature: the first shuffles the
hashed shingles, the second is applied after a circular shift by 0, 1, 2, ...
and each shift gives one minimum.  Documents that agree in a whole band of
minima are compared, and a link needs the exact similarity of their full sets.
Each document first meets only the most central one it shares a band with, so
a group of n copies costs n comparisons.  Further rounds take one member of
each band for those left apart, and the few links that may then be missing are
found by rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pgfleet.llm.components import components
from pgfleet.llm.shingles import SPACES, grams, mixed, slices, word_hashes
from pgfleet.llm.tables import small, stored

WORDS = 5  # in a shingle
BANDS, ROWS = 40, 4  # a pair at similarity 0.75 meets in no band once in four million times
SHARED = 75  # percent of the union that linked documents share
#: Of 160 one-bit minima, a pair at 0.75 differs in 20; more than 50 is over 7 standard deviations away.
DIFFERING = 50
RARE = 50  # documents that a rare shingle occurs in at most; a matter of speed only
MARKS = 4  # 64-bit words that mark the common shingles of a text


def sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and their number."""
    hashes, counts = grams(*word_hashes(batch.column("text"), SPACES), WORDS)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(counts))


def minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """BANDS * ROWS coordinates per set, from one shuffle and one shifted permutation of 32-bit numbers."""
    shuffled = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((BANDS * ROWS, len(starts)), np.uint32)
    for k in range(BANDS * ROWS):
        x = shuffled + np.uint32(k)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        out[k] = np.minimum.reduceat(x, starts)
    return out.T


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a hash of the whole set, band keys and a sketch of one bit per coordinate."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, counts = sets(part)
                some = np.flatnonzero(counts)
                keys, sketch, whole = np.zeros((len(counts), BANDS), np.int64), np.zeros((len(counts), 3), np.int64), np.zeros(len(counts), np.int64)
                if len(some):
                    starts = (np.cumsum(counts) - counts)[some]
                    found = minima(hashes, starts)
                    key = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(some), 1), np.uint64)
                    for r in range(ROWS):
                        key = mixed(key * np.uint64(31) + found[:, r::ROWS])
                    keys[some] = key.view(np.int64)
                    bits = np.packbits(np.pad((found & 1).astype(bool), ((0, 0), (0, 192 - BANDS * ROWS))), axis=1)
                    sketch[some] = np.ascontiguousarray(bits).view(np.int64)
                    whole[some] = np.add.reduceat(mixed(hashes + np.uint64(1)), starts).view(np.int64)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.where(counts > 0, BANDS, 0))).astype(np.int32), keys[some].reshape(-1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_shingles": pa.array(counts, pa.int64()), "set_hash": pa.array(whole), "bands": lists,
                    "s1": pa.array(sketch[:, 0]), "s2": pa.array(sketch[:, 1]), "s3": pa.array(sketch[:, 2]),
                })

    kinds = "doc_id long, n_shingles long, set_hash long, bands array<long>, s1 long, s2 long, s3 long"
    return docs.select("doc_id", "text").mapInArrow(sign, kinds)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the sorted distinct shingle hashes of its text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, counts = sets(part)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), hashes.view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def alike(a: str, b: str) -> Column:
    """Whether sizes and sketches leave a link possible."""
    differing = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in ("s1", "s2", "s3")), F.lit(0))
    few, many = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (few * 100 >= many * SHARED) & (differing <= DIFFERING)


def confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    pairs = stored(pairs.distinct(), "pairs")
    wanted = small(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted"))
    found = stored(shingle_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")), "shingle-sets")
    both = pairs.join(found.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        found.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * 100 >= (F.size("x") + F.size("y") - common) * SHARED).select("a", "b")


def marks(shingle: str, chosen: Column) -> list[Column]:
    """Aggregates m0, m1, ... with one of 256 bits set for each chosen shingle."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(shingle, F.lit(64)).cast("int"))
    word = F.pmod(F.shiftright(shingle, 6), F.lit(MARKS))
    return [F.coalesce(F.bit_or(F.when(chosen & (word == k), bit)), F.lit(0).cast("long")).alias(f"m{k}") for k in range(MARKS)]


def apart(docs: DataFrame, outside: DataFrame, placed: DataFrame, facts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that may be linked although no centre connected them.

    With shingles ordered from rare to common, linked sets share one of their
    first quarter.  If that one is rare, a join on rare shingles finds the
    pair.  Otherwise the two share no rare shingle at all, and must have
    enough common ones that the other does not lack; few texts far from their
    group's centre do.  A shingle of one text only never counts as shared.
    """
    members = stored(placed.join(outside.select("band").distinct(), "band", "left_semi"), "open-bands")
    open_docs = outside.select("doc_id").distinct().withColumn("open", F.lit(True))
    known = stored(members.select("doc_id", "component").distinct().join(open_docs, "doc_id", "left"), "open-documents")
    texts = docs.select("doc_id", "text").join(small(known.select("doc_id")), "doc_id", "left_semi")
    shingles = stored(shingle_sets(texts).select("doc_id", F.explode("shingles").alias("shingle")), "open-shingles")
    several = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    rare = F.sort_array(F.collect_list(F.when(F.col("n") <= RARE, F.struct("n", "shingle")))).alias("rare")
    listed = shingles.join(several, "shingle").groupBy("doc_id").agg(F.count("*").alias("several"), rare, *marks("shingle", F.col("n") > RARE))
    listed = stored(listed.withColumn("common", F.col("several") - F.size("rare")).join(facts, "doc_id").join(known, "doc_id"), "shared-shingles")

    def enough(shared: Column) -> Column:
        return shared * (100 + SHARED) >= (F.col("x.n_shingles") + F.col("y.n_shingles")) * SHARED

    once = F.col("y.open").isNull() | (F.col("x.doc_id") < F.col("y.doc_id"))
    fresh = (F.col("x.component") != F.col("y.component")) & once & alike("x", "y")
    left = F.floor(F.col("n_shingles") * (100 - SHARED) / 100) + 1 - (F.col("n_shingles") - F.col("several"))
    first = F.slice("rare", 1, F.greatest(left, F.lit(0)).cast("int"))
    narrow = ["doc_id", "component", "open", "n_shingles", "several", "s1", "s2", "s3"]
    keys = stored(listed.select(*narrow, F.explode(first).alias("key")).select(*narrow, "key.shingle"), "rare-keys")
    x, y = keys.where("open").alias("x"), keys.alias("y")
    by_rare = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & fresh & enough(F.least("x.several", "y.several")))

    rich = members.select("band", "doc_id").join(listed.drop("rare", "several"), "doc_id")
    lowest = rich.groupBy("band").agg(F.min("n_shingles").alias("lowest"))
    partner = F.greatest(F.col("lowest"), F.ceil(F.col("n_shingles") * SHARED / 100))
    rich = rich.join(lowest, "band").where(F.col("common") * (100 + SHARED) >= (F.col("n_shingles") + partner) * SHARED)
    rich = stored(rich.drop("lowest"), "rich-in-common")
    x, y = rich.where("open").alias("x"), rich.alias("y")

    def held(a: str, b: str) -> Column:
        """At most so many common shingles of ``a`` are in ``b``."""
        lacking = (F.bit_count(F.col(f"{a}.m{k}").bitwiseAND(F.bitwise_not(f"{b}.m{k}"))) for k in range(MARKS))
        return F.col(f"{a}.common") - sum(lacking, F.lit(0))

    by_common = x.join(y, (F.col("x.band") == F.col("y.band")) & fresh & enough(F.least(held("x", "y"), held("y", "x"))))
    pair = [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")]
    return by_rare.select(*pair).unionByName(by_common.select(*pair))


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    A document's set holds the hashes of its distinct five-word shingles; a
    shorter text is one shingle; a text without words, or null, has an empty
    set and no links.  Documents are linked if their sets share at least 75 %
    of their union, and ``component_id`` is the smallest doc_id reachable over
    links.  ``kept`` marks that one document.  Rows without doc_id have neither; texts
    that share a doc_id share their links.  Other columns are ignored.
    """
    signed = stored(signatures(docs), "signatures")
    filled = signed.where("n_shingles > 0")
    groups = filled.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copied = small(stored(groups.where("n > 1").drop("n"), "copied-sets"))
    same = filled.select("doc_id", "n_shingles", "set_hash").join(copied, ["n_shingles", "set_hash"], "left")
    same = stored(same.select("doc_id", F.coalesce("first", "doc_id").alias("first")), "equal-sets")
    narrow = ["doc_id", "n_shingles", "s1", "s2", "s3"]
    single = filled.join(same.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    members = single.select("doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    bands = stored(members.join(shared.select("band", "n"), "band"), "shared-bands")
    # A document is central if it is in large bands.
    met = stored(bands.select("band", "doc_id").join(bands.groupBy("doc_id").agg(F.sum("n").alias("weight")), "doc_id"), "weighted-bands")
    central = met.groupBy("band").agg(F.max(F.struct("weight", "doc_id")).alias("centre"))
    nearest = met.join(central, "band").groupBy("doc_id").agg(F.max("centre").alias("centre")).where("doc_id != centre.doc_id")
    first = stored(nearest.select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b")).distinct(), "first-pairs")
    facts = single.select(*narrow)

    def possible(pairs: DataFrame) -> DataFrame:
        a = facts.select(F.col("doc_id").alias("a"), F.struct(*narrow).alias("x"))
        b = facts.select(F.col("doc_id").alias("b"), F.struct(*narrow).alias("y"))
        return pairs.join(a, "a").join(b, "b").where(alike("x", "y")).select("a", "b")

    def links_of(pairs: DataFrame) -> DataFrame:
        return stored(confirmed(docs, possible(pairs.distinct())), "new-links")

    # Each round compares the members of a band that are not yet connected to one of its members, another each time.
    links, turn = links_of(first), 0
    while True:
        found = stored(components(links), "star-components").withColumnRenamed("node", "doc_id")
        placed = met.join(found, "doc_id", "left").select("band", "doc_id", "weight", F.coalesce("component", "doc_id").alias("component"))
        placed = stored(placed, "placed")
        order = F.xxhash64("doc_id", F.lit(turn)) if turn else F.struct("weight", "doc_id")
        pick = F.max_by(F.struct("doc_id", "component"), order).alias("centre")
        centres = placed.groupBy("band").agg(pick, F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        outside = placed.join(centres.where("low < high").select("band", "centre", "n"), "band").where("component != centre.component")
        outside = stored(outside, "outside")
        pairs = outside.select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b"))
        new = links_of(pairs.join(first, ["a", "b"], "left_anti"))
        outside = outside.where("n > 2")  # the two of a pair have met
        if new.count() * 10 <= outside.select("doc_id").distinct().count():
            break
        links, turn = links.unionByName(new), turn + 1
    more = new.unionByName(links_of(apart(docs, outside, placed, facts)))
    all_links = links.unionByName(more).unionByName(same.where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    final = components(all_links).withColumnRenamed("node", "doc_id")
    joined = signed.select("doc_id", "n_shingles").join(final, "doc_id", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))

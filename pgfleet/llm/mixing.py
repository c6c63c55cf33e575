"""Mixing the sources of a corpus to target weights.

Each source has a weight and a most-allowed number of repetitions.  Shares
that a small source cannot fill are dealt out again by weight among the
others until every target can be met.  Documents then repeat whole, and a
seeded choice of them once more, until the source has given its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.llm.tables import numbered, stored

WORDS = r"[^\x20\x09-\x0D]+"
#: Parts into which a source's documents fall by hash; only one is put in order.
PARTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, most: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: shares of all sizes, at most ``most`` times the own size.

    The targets add up to the sum of all sizes.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * F.lit(float(most))
    level = 0.0  # words per unit of weight
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(F.sum(F.when(full, cap)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row["open"] or (found := (total - (row["given"] or 0.0)) / row["open"]) <= level:
            return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))
        level = found


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, seed: int = 17) -> DataFrame:
    """doc_id, source, size, source_size, target and taken for every document.

    ``size`` counts the words of a text (null: 0).  Sources in code point
    order, null last as a source of its own, take the given weights in turn.
    ``taken`` is how many words the mix takes of a document, repeats counted:
    every document of a source goes in equally often or once more, and one
    document in part, so that the source's words equal its rounded target.
    The same seed and rows give the same mix.  Other columns are ignored.
    """
    seeded = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("order", seeded)
        .withColumn("part", F.pmod("order", F.lit(PARTS)).cast("int")),
        "mix-sizes",
    )
    parts = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mix-parts")
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    key = F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce("source", F.lit("")))
    turn = F.pmod("turn", F.lit(len(weights))).cast("int") + 1
    ranked = numbered(sources.withColumn("key", key), "key", "turn")
    ranked = stored(ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)), "mix-sources")
    targets = fill_targets(ranked, most).select("source", "source_size", "target")
    goal = F.round("target").cast("long")
    targets = (
        targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("rest", goal - F.col("whole") * F.col("source_size"))
        .withColumn("same", F.coalesce("source", F.lit("")))
        .withColumn("unnamed", F.col("source").isNull())
        .drop("source")
    )
    # Parts before the one that reaches the rest repeat once more; inside that one, documents do in seeded order.
    known = [F.coalesce("source", F.lit("")).alias("same"), F.col("source").isNull().alias("unnamed")]
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*known, "part", "part_size", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("start"))
    plan = starts.join(targets, ["same", "unnamed"]).withColumn("left", F.col("rest") - F.col("start"))
    joined = rows.select("*", *known).join(plan, ["same", "unnamed", "part"])
    cut = (F.col("left") > 0) & (F.col("left") < F.col("part_size"))
    sure = joined.where(~cut).withColumn("more", F.when(F.col("left") > 0, F.col("size")).otherwise(0))
    inside = Window.partitionBy("same", "unnamed").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("left") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    edge = joined.where(cut).withColumn("more", F.greatest(F.lit(0), F.least("size", room)))
    taken = (F.col("whole") * F.col("size") + F.col("more")).cast("long").alias("taken")
    return sure.unionByName(edge).select("doc_id", "source", "size", "source_size", "target", taken)

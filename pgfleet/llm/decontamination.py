"""Finding benchmark passages in a corpus by winnowing.

Of the hashed five-word runs in each stretch of 13 words, a text keeps the
smallest as a fingerprint.  Two texts that share any 13 words in a row keep the
same fingerprint there, so joining fingerprints misses no such passage.  Only
documents with a common fingerprint are then compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pgfleet.llm.tables import small, stored

WINDOW = 13  # words in a row that count as taken from a benchmark
GRAM = 5  # words in a fingerprint's run
SIGNS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Runs of letters and digits; every character beyond ASCII counts as a letter."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SIGNS), lambda w: w != "")


def each(count: Column, value: Callable[[Column], Column]) -> Column:
    """Values for 1 to ``count``, or an empty array."""
    return F.transform(F.slice(F.sequence(F.lit(0), F.greatest(count, F.lit(0))), 2, F.greatest(count, F.lit(0))), value)


def runs(hashes: Column, size: int) -> Column:
    return each(F.size(hashes) - size + 1, lambda i: F.xxhash64(F.slice(hashes, i, size)))


def prints(found: Column, short: list[int]) -> Column:
    """Winnowed fingerprints, and all runs of the ``short`` lengths, for items that have no full window."""
    span = WINDOW - GRAM + 1

    def winnowed(grams: Column) -> Column:
        return each(F.size(grams) - span + 1, lambda i: F.array_min(F.slice(grams, i, span)))

    def both(hashes: Column) -> Column:
        return F.array_distinct(F.concat(let(runs(hashes, GRAM), winnowed), *[runs(hashes, n) for n in short]))

    return let(F.transform(found, lambda w: F.xxhash64(F.lower(w))), both)


def windows(text: Column, lengths: list[int]) -> Column:
    """place, words and a 96-bit key of every window of the given lengths."""

    def of(found: Column, size: int) -> Column:
        def one(i: Column) -> Column:
            run = F.slice(found, i, size)
            return F.struct(i.alias("place"), F.lit(size).alias("length"), F.xxhash64(run).alias("key"), F.hash(run).alias("check"))

        return each(F.size(found) - size + 1, one)

    lowered = words(F.translate(text, UPPER, UPPER.lower()))
    return let(lowered, lambda found: F.concat(*[of(found, n) for n in lengths]))


def covered(places: Column) -> Column:
    """Words inside at least one (place, length), from an array of them."""

    def add(sofar: Column, w: Column) -> Column:
        end = w["place"] + w["length"]
        return F.struct(
            (sofar["words"] + F.greatest(F.lit(0), end - F.greatest(sofar["end"], w["place"]))).alias("words"),
            F.greatest(sofar["end"], end).alias("end"),
        )

    return F.aggregate(F.array_sort(places), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), add, lambda s: s["words"])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What every document shares with the items of a benchmark (item_id, text).

    A window is 13 words in a row of an item, or a shorter item as a whole;
    items without words are never found.  A-Z match a-z.  Returned are:

    - n_words, and n_hit: words inside any occurrence of a window;
    - n_items and items_sha256: items with occurring windows, and the SHA-256
      of their sorted, comma-joined ids;
    - contaminated: at least one word in twenty is hit.

    A null text has no words.  Rows without doc_id are never hit, and texts that
    share a doc_id share their hits.  Other columns are ignored.
    """
    sized = benchmark.select("item_id", "text", words(F.col("text")).alias("found")).withColumn("n", F.size("found")).where("n > 0")
    lengths = sorted({r["n"] for r in sized.select(F.least("n", F.lit(WINDOW)).alias("n")).distinct().collect()})
    short = [n for n in lengths if n < WINDOW]
    marks = sized.select(F.explode(F.when(F.col("n") < WINDOW, let(F.transform("found", lambda w: F.xxhash64(F.lower(w))), lambda h: F.array(F.xxhash64(h)))).otherwise(prints(F.col("found"), []))).alias("print")).distinct()
    own = sized.select("item_id", "n", F.explode(windows(F.col("text"), lengths or [WINDOW])).alias("w")).where(F.col("w.length") == F.least("n", F.lit(WINDOW)))
    own = stored(own.select("item_id", "w.length", "w.key", "w.check").distinct(), "item-windows")

    rows = docs.select("doc_id", let(words(F.col("text")), lambda w: F.struct(F.size(w).alias("n_words"), prints(w, short).alias("prints"))).alias("x"))
    read = stored(rows.select("doc_id", F.col("x.n_words").cast("long").alias("n_words"), "x.prints"), "fingerprints")
    suspects = stored(read.select("doc_id", F.explode("prints").alias("print")).join(small(marks), "print").select("doc_id").distinct(), "suspects")

    spread = docs.select("doc_id", "text").join(small(suspects), "doc_id", "left_semi").select("doc_id", F.explode(windows(F.col("text"), lengths or [WINDOW])).alias("w"))
    keys = ["length", "key", "check"]
    hits = stored(spread.select("doc_id", "w.*").join(small(own.select(*keys).distinct()), keys), "window-hits")
    counts = hits.groupBy("doc_id").agg(covered(F.collect_set(F.struct("place", "length"))).cast("long").alias("n_hit"))
    items = hits.select("doc_id", *keys).distinct().join(small(own), keys).select("doc_id", F.col("item_id").cast("string").alias("item")).distinct()
    named = items.groupBy("doc_id").agg(F.count("*").alias("n_items"), F.array_join(F.array_sort(F.collect_list("item")), ",").alias("ids"))
    result = read.select("doc_id", "n_words").join(counts.join(named, "doc_id"), "doc_id", "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return result.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"), ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"),
    )

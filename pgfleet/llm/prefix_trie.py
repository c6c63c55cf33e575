"""A trie of conversations that start alike, with totals for the subtree of every node.

The work follows van Emde Boas' recursion.  Sequences of turns are cut at half
their depth.  Upper parts and lower parts are treated alike, all at once, and
each lower part is then put under the prefix that the cut left above it: its
names get that prefix's name, and its totals are grafted onto the prefix.  The
number of rounds grows with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.llm.shingles import FACTOR, mixed
from pgfleet.llm.tables import numbered, small, stored

PIECE = 1024  # turns of one conversation that a task holds at once
MANY = 1000  # children from which on a node's name is sent to them instead of the other way round

ROWS = "conv_id long, at long, a long, b long, above_a long, above_b long, chars long, last boolean"


def under(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Names of lower prefixes put under upper ones; two 64-bit numbers each."""
    return mixed(upper * np.uint64(FACTOR) + lower)


def name_prefixes(turns: np.ndarray, k: np.ndarray, span: int) -> np.ndarray:
    """The name of every prefix of every sequence.

    ``turns`` holds the names of the turns of all sequences, one after the
    other, and ``k`` their places in them, below ``span``, a power of two.
    """
    if span == 1:
        return turns
    half = span // 2
    names = name_prefixes(turns, k % half, half)
    lower = np.flatnonzero(k >= half)
    names[lower] = under(names[lower - k[lower] + half - 1], names[lower])
    return names


def graft_totals(values: np.ndarray, k: np.ndarray, span: int) -> np.ndarray:
    """The total of each element's values and those after it in its sequence."""
    if span == 1:
        return values
    half = span // 2
    totals = graft_totals(values, k % half, half)
    upper = np.flatnonzero(k < half)
    cut = upper - k[upper] + half
    # A sequence that ends above the cut has an element of a later one there, nearer to its start.
    there = cut < len(k)
    there[there] = k[cut[there]] == half
    totals[upper[there]] += totals[cut[there]]
    return totals


def places(lists: pa.ListArray) -> tuple[np.ndarray, int]:
    """The place of each element in its list, and a power of two above all."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    k = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return k, 1 << int(sizes.max(initial=1) - 1).bit_length()


def in_pieces(rows: DataFrame, *order: str) -> DataFrame:
    """One row per PIECE turns of a conversation, sorted."""
    held = F.struct(*order, *[c for c in rows.columns if c not in ("conv_id", *order)])
    return rows.groupBy("conv_id", F.floor(F.col("at") / PIECE).alias("piece")).agg(F.sort_array(F.collect_list(held)).alias("held"))


def numbers(held: pa.StructArray, *names: str) -> np.ndarray:
    return np.stack([held.field(n).to_numpy(zero_copy_only=False) for n in names], axis=1)


def named(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, at, a, b, chars), ``at`` from 0, with the names of the prefix they end and the one above."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("held")
            held, (k, span) = lists.flatten(), places(lists)
            names = name_prefixes(numbers(held, "a", "b").view(np.uint64), k, span).view(np.int64)
            above = np.where(k[:, None] > 0, np.roll(names, 1, axis=0), 0)
            last = np.append(k[1:] == 0, True)[: len(k)]
            convs = np.repeat(batch.column("conv_id").to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [pa.array(convs), held.field("at"), *map(pa.array, (names[:, 0], names[:, 1], above[:, 0], above[:, 1])), held.field("chars"), pa.array(last)],
                ["conv_id", "at", "a", "b", "above_a", "above_b", "chars", "last"],
            )

    found = stored(in_pieces(turns, "at").select("conv_id", "held").mapInArrow(name, ROWS), "prefixes")
    ends = found.where((F.col("at") + 1) % PIECE == 0)
    if ends.isEmpty():
        return found
    # Longer conversations: the names of whole pieces are a sequence too, and each piece goes under those before it.
    whole = named(ends.select("conv_id", F.floor(F.col("at") / PIECE).alias("at"), "a", "b", F.lit(0).cast("long").alias("chars")))
    before = whole.select("conv_id", (F.col("at") + 1).alias("piece"), F.struct("a", "b").alias("before"))
    until = whole.select("conv_id", F.col("at").alias("piece"), F.struct("a", "b").alias("until"))
    joined = found.withColumn("piece", F.floor(F.col("at") / PIECE)).join(before, ["conv_id", "piece"], "left").join(until, ["conv_id", "piece"], "left")
    later, place = F.col("before").isNotNull(), F.col("at") % PIECE
    for c in ("a", "b"):
        above = F.when(place == 0, F.col(f"before.{c}")).otherwise(F.xxhash64(f"before.{c}", f"above_{c}"))
        own = F.when(place == PIECE - 1, F.col(f"until.{c}")).otherwise(F.xxhash64(f"before.{c}", c))
        joined = joined.withColumn(f"above_{c}", F.when(later, above).otherwise(F.col(f"above_{c}"))).withColumn(c, F.when(later, own).otherwise(F.col(c)))
    return stored(joined.select(found.columns), "long-prefixes")


def subtree_totals(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Childless nodes and saved characters in the subtree of each node (a, b).

    Each node's own values lie with its smallest conversation.  The totals
    from a turn to the end of its conversation, summed over all conversations
    that share the prefix, so count every node below it once.
    """
    zero = F.lit(0).cast("long")
    own = nodes.select("conv_id", "at", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    rows = prefixes.select("conv_id", "at", F.lit(0).alias("kind"), "a", "b", zero.alias("leaves"), zero.alias("saved")).unionByName(
        own.select("conv_id", "at", F.lit(1).alias("kind"), zero.alias("a"), zero.alias("b"), "leaves", "saved")
    )

    def graft(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("held")
            held, (k, span) = lists.flatten(), places(lists)
            totals = graft_totals(numbers(held, "leaves", "saved"), k, span)
            prefix = held.field("kind").to_numpy() == 0
            names = numbers(held, "a", "b")[prefix]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[:, 0], names[:, 1], *totals[prefix].T)], ["a", "b", "n_leaves", "saved"])

    kinds = "a long, b long, n_leaves long, saved long"
    found = in_pieces(rows, "at", "kind").select("held").mapInArrow(graft, kinds)
    if not prefixes.where(F.col("at") >= PIECE).isEmpty():
        pieces = own.groupBy("conv_id", F.floor(F.col("at") / PIECE).alias("piece")).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
        ends = prefixes.groupBy("conv_id", F.floor(F.col("at") / PIECE).alias("piece")).agg(F.max("at").alias("at"))
        later = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
        after = ends.join(pieces, ["conv_id", "piece"], "left").select(
            "conv_id", "piece", *[F.coalesce(F.sum(c).over(later), zero).alias(c) for c in ("n_leaves", "saved")]
        )
        below = prefixes.withColumn("piece", F.floor(F.col("at") / PIECE)).join(after, ["conv_id", "piece"])
        found = found.unionByName(below.select("a", "b", "n_leaves", "saved"))
    return found.groupBy("a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conversation numbers that end at each node (a, b).

    A digest has to be fed in order.  The numbers of a node are first joined to
    texts of up to 4096 of them, so that few rows meet in its task, which
    passes them on one by one.
    """
    listed = F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")))
    texts = ends.groupBy("a", "b", F.shiftright("conv_id", 12).alias("part")).agg(listed.alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *now, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text")), strict=True):
                if now == node:
                    running.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = now, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), ["a", "b", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, running.hexdigest())], ["a", "b", "ends_sha256"])

    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "part").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct start of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns count in the order of ``turn``, a null one first; equal ones in a
    fixed order.  A null role or text is empty, and every row is a turn, also a
    repeated one.  ``conversations`` may name further ones (conv_id) that have
    no turns.  Rows without conv_id are left out.  Other columns are ignored.

    Returns per node its smallest conversation ``conv_id``, its ``depth`` in
    turns, the smallest conversation of the node above, the numbers of
    conversations and of children, and for its subtree, itself included, the
    childless nodes and the characters that storing each turn once saves.
    ``ends_sha256`` identifies the conversations that end there.  Without
    conversations there is no node.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.length(text).cast("long").alias("chars")
    )
    ordered = numbered(rows.withColumn("order", F.struct("conv_id", "turn", "a", "b")), "order", "at", "conv_id")
    prefixes = named(ordered.select("conv_id", "at", "a", "b", "chars"))

    members = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionByName(conversations.select("conv_id").where("conv_id is not null"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = members.distinct().select("conv_id", F.lit(-1).cast("long").alias("at"), zero.alias("a"), zero.alias("b"), none.alias("above_a"), none.alias("above_b"), zero.alias("chars"), F.lit(True).alias("last"))
    prefixes = stored(prefixes.unionByName(root).withColumn("at", F.col("at") + 1), "conversation-prefixes")

    facts = [F.min(c).alias(c) for c in ("conv_id", "at", "above_a", "above_b", "chars")]
    nodes = prefixes.groupBy("a", "b").agg(F.count("*").alias("n_convs"), *facts)
    children = nodes.where("above_a is not null").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["a", "b"], "left").fillna(0, "n_children"), "trie-nodes")

    last = prefixes.where("last").groupBy("conv_id").agg(F.max(F.struct("at", "a", "b")).alias("end")).select("conv_id", "end.a", "end.b")
    whole = nodes.join(subtree_totals(prefixes, nodes), ["a", "b"]).join(digests_of_ends(last), ["a", "b"], "left")

    parents = nodes.where("n_children > 0").select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n"))
    popular = small(parents.where(F.col("n") >= MANY))
    above = ["above_a", "above_b"]
    placed = whole.join(popular, above).unionByName(whole.join(popular, above, "left_anti").join(parents.where(F.col("n") < MANY), above, "left"))
    return placed.select(
        "conv_id", F.col("at").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )

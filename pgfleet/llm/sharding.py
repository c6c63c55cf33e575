"""Sharding a corpus by a k-d tree over document metadata.

The tree splits the documents at the weighted median of the widest dimension,
again and again, until each leaf holds its share of the bytes.  Similar
documents so come to lie in one shard, and shards are equally large.  Medians
are found from sums over value ranges that narrow step by step, so the driver
sees a bounded number of sums and no task sorts a whole node.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pgfleet.llm.tables import numbered, stored

BINS = 2048  # ranges summed per node and step
FEW = 10_000  # rows of which a node's values are summed one by one
SLACK = 0.002  # part of a node's bytes that a split may miss to keep equal texts together


def per_node(values: dict[int, Any], kind: str) -> Column:
    """The value for a row's node, or null; nodes count from 0."""
    return F.get(F.array(*[F.lit(values.get(n)).cast(kind) for n in range(max(values, default=0) + 1)]), F.col("node"))


def split_points(rows: DataFrame, key: str, wanted: dict[int, float]) -> dict[int, tuple[int, int, int]]:
    """Per node, the value of ``key`` at which the running sum of ``size`` reaches the wanted bytes.

    Returns (value, bytes below it, bytes at it).
    """
    rows = rows.select("node", F.col(key).alias("key"), "size")
    ends = rows.groupBy("node").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("n")).collect()
    span = {r["node"]: (r["low"], r["high"], 0, r["n"]) for r in ends if r["node"] in wanted}
    found: dict[int, tuple[int, int, int]] = {}
    while span:
        low, high = (per_node({n: v[i] for n, v in span.items()}, "long") for i in (0, 1))
        steps = {n: 1 if v[3] <= FEW else (v[1] - v[0]) // BINS + 1 for n, v in span.items()}
        bins = rows.where(F.col("key").between(low, high)).withColumn("low", low).withColumn("step", per_node(steps, "long"))
        sums: dict[int, list[tuple[int, int, int]]] = {n: [] for n in span}
        for r in bins.groupBy("node", F.expr("(key - low) div step").alias("bin")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
            sums[r["node"]].append((r["bin"], r["size"], r["n"]))
        for n, (first, last, below, _) in list(span.items()):
            ranges = sorted(sums[n])
            for b, here, count in ranges:
                if below + here >= wanted[n] or b == ranges[-1][0]:
                    break
                below += here
            start = first + b * steps[n]
            if steps[n] == 1:
                found[n] = (start, below, here)
                del span[n]
            else:
                span[n] = (start, min(last, start + steps[n] - 1), below, count)
    return found


def shard(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    ``size`` is the text's UTF-8 bytes plus 1 (null text: 1).  The dimensions
    are length, lines and mean line length.  Shards come near to equal sizes.
    Equal texts stay together unless a split would then miss its median by more
    than ``SLACK``; such a group is divided by doc_id.  ``slot`` numbers the
    documents of a shard from 0 in doc_id order.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    tree = stored(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), lines.cast("long").alias("lines"))
        .withColumn("line_length", (F.col("size") / F.col("lines")).cast("long"))
        .withColumn("node", F.lit(0)),
        "shard-rows",
    )
    dims = ["size", "lines", "line_length"]
    spread = [(F.max(d) - F.min(d)).alias(f"of_{d}") for d in dims]
    whole = tree.agg(*spread).first()
    leaves = {0: (0, shards)}  # node: first shard, number of shards
    while any(n > 1 for _, n in leaves.values()):
        nodes = {r["node"]: r for r in tree.groupBy("node").agg(F.sum("size").alias("bytes"), *spread).collect()}
        split = [n for n, (_, count) in leaves.items() if count > 1 and n in nodes]
        widest = {n: max(range(len(dims)), key=lambda i: nodes[n][f"of_{dims[i]}"] / (whole[f"of_{dims[i]}"] or 1)) for n in split}
        wanted = {n: nodes[n]["bytes"] * (leaves[n][1] // 2) / leaves[n][1] for n in split}
        value = F.get(F.array(*dims), per_node(widest, "int"))
        tree = tree.withColumn("place", F.shiftleft(F.least(value, F.lit((1 << 31) - 1)), 32) + F.col("text_crc32"))
        last, cut = {}, {}
        for n, (at, below, here) in (points := split_points(tree, "place", wanted)).items():
            left, right = wanted[n] - below, below + here - wanted[n]
            last[n] = at if right <= left else at - 1
            if min(left, right) > SLACK * nodes[n]["bytes"]:
                cut[n] = at
        group = F.col("place") == per_node(cut, "long")
        inner = split_points(tree.where(group), "doc_id", {n: wanted[n] - points[n][1] for n in cut}) if cut else {}
        in_group = F.col("doc_id") <= per_node({n: p[0] for n, p in inner.items()}, "long")
        right = F.when(group, ~in_group).otherwise(F.col("place") > per_node(last, "long"))
        side = F.col("node") * 2 + F.coalesce(right, F.lit(False)).cast("int")
        tree = stored(tree.withColumn("node", side).drop("place"), "shard-tree")
        grown = {}
        for n, (first, count) in leaves.items():
            half = count // 2
            grown |= {2 * n: (first, half), 2 * n + 1: (first + half, count - half)} if count > 1 else {2 * n: (first, 1)}
        leaves = grown
    names = per_node({n: first for n, (first, _) in leaves.items()}, "int")
    return numbered(tree.select("doc_id", "size", "text_crc32", names.alias("shard")), "doc_id", "slot", within="shard")

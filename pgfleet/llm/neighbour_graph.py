"""Nearest neighbours from a neighbour graph built by NN-descent.

Neighbours of neighbours are likely to be neighbours: every round joins each
vector's neighbours, forward and backward, compares them with each other, and
keeps the nearest found.  A query then walks the graph greedily.  Graph and
walk use 8-bit copies of the vectors, each with a scale of its own, so that one
large vector does not blur the others; results carry exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.llm.tables import discard, small, stored

DEGREE = 24  # neighbours kept per vector
BLOCK = 512  # vectors compared with each other for the first graph
BEAM = 640  # nearest vectors a query's walk holds
STEP = 160  # of which it follows up to so many at once
SENT = 16_000_000  # bytes of coded vectors that may be broadcast


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def squared(x: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to each other; a row to itself is infinitely far."""
    norm = (x * x).sum(axis=1)
    d = norm[:, None] + norm[None, :] - 2 * (x @ x.T)
    np.fill_diagonal(d, np.inf)
    return d


def pair_batch(a: np.ndarray, b: np.ndarray, d: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array(a, pa.int64()), "nbr": pa.array(b, pa.int64()), "d": pa.array(d, pa.float32())})


PAIRS = "node long, nbr long, d float"


def encoded(vector: np.ndarray) -> bytes:
    """The vector's scale as a 32-bit float, then its components in 8 bits each."""
    scale = np.float32(np.clip(np.abs(vector).max() / 127, 1e-15, 1e15))
    return scale.tobytes() + np.clip(np.round(vector / scale), -127, 127).astype(np.int8).tobytes()


def code_matrix(codes: pa.BinaryArray) -> np.ndarray:
    """The encoded vectors, all of one length, as rows of 32-bit floats."""
    ends = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset : codes.offset + len(codes) + 1]
    parts = np.frombuffer(codes.buffers()[2], np.uint8)[ends[0] : ends[-1]].reshape(len(codes), -1)
    return parts[:, 4:].view(np.int8) * parts[:, :4].copy().view(np.float32)


def first_graph(nodes: DataFrame, dims: int, seed: int) -> DataFrame:
    """Nearest pairs inside blocks of vectors that lie on the same sides of random planes."""
    planes = np.random.default_rng(seed).normal(size=(dims, 16)).astype(np.float32)

    def side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = code_matrix(batch.column("code")) @ planes > 0 if batch.num_rows else np.zeros((0, 16), bool)
            yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "code": batch.column("code"), "side": pa.array(signs @ (1 << np.arange(16)), pa.int64())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(max(0, min(start, batch.num_rows - BLOCK)), BLOCK)
                ids, d = block.column("node").to_numpy(), squared(code_matrix(block.column("code")))
                near = np.argsort(d, axis=1)[:, : min(DEGREE, len(ids) - 1)]
                yield pair_batch(np.repeat(ids, near.shape[1]), ids[near].reshape(-1), np.take_along_axis(d, near, 1).reshape(-1))

    placed = stored(nodes.mapInArrow(side, "node long, code binary, side long"), "plane-sides")
    return placed.repartitionByRange("side", "node").sortWithinPartitions("side", "node").mapInArrow(compare, PAIRS)


def nearest(pairs: DataFrame, by: str = "node", other: str = "nbr", most: int = DEGREE) -> DataFrame:
    order = Window.partitionBy(by).orderBy("d", other)
    return pairs.withColumn("r", F.row_number().over(order)).where(F.col("r") <= most).drop("r")


def both_ways(graph: DataFrame) -> DataFrame:
    """The graph's edges as (centre, member, fresh), and the nearest of those that lead to each centre."""
    back = nearest(graph, "nbr", "node").select(F.col("nbr").alias("centre"), F.col("node").alias("member"), "fresh")
    return graph.select(F.col("node").alias("centre"), F.col("nbr").alias("member"), "fresh").union(back)


def build_graph(nodes: DataFrame, dims: int, settled: float = 0.03) -> DataFrame:
    """The ``DEGREE`` nearest found neighbours (node, nbr, d, fresh) of all nodes (node, code).

    Each round compares the members around a centre with each other, but for
    pairs whose edges are both older than the last round: those have met
    before.  Rounds end when one changes less than ``settled`` of the edges.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                groups = batch.column("members").slice(start, 1024)
                ids, fresh, worst, codes = groups.flatten().flatten()
                ids, fresh, worst, vectors = ids.to_numpy(), fresh.to_numpy(zero_copy_only=False), worst.to_numpy(), code_matrix(codes)
                ends, found = np.cumsum(groups.value_lengths().to_numpy()), []
                for s, e in zip(np.append(0, ends[:-1]), ends, strict=True):
                    d, new = squared(vectors[s:e]), fresh[s:e]
                    i, j = np.nonzero((d < worst[s:e, None]) & (new[:, None] | new))
                    found.append((i + s, j + s, d[i, j]))
                i, j, d = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pair_batch(ids[i], ids[j], d)

    first = first_graph(nodes, dims, 1).unionByName(first_graph(nodes, dims, 2)).distinct()
    graph = stored(nearest(first).withColumn("fresh", F.lit(True)), "graph")
    while True:
        moved = F.max("fresh").over(Window.partitionBy("centre"))
        around = both_ways(graph).withColumn("moved", moved).where("moved").groupBy("centre", "member").agg(F.max("fresh").alias("fresh"))
        worst = graph.groupBy("node").agg(F.when(F.count("*") < DEGREE, float("inf")).otherwise(F.max("d")).cast("float").alias("worst"))
        facts = nodes.join(worst, "node", "left").select(F.col("node").alias("member"), F.coalesce("worst", F.lit(float("inf")).cast("float")).alias("worst"), "code")
        facts = small(facts, SENT // (dims + 16))
        groups = around.join(facts, "member").groupBy("centre").agg(F.collect_list(F.struct("member", "fresh", "worst", "code")).alias("members"))
        found = groups.select("members").mapInArrow(compare, PAIRS).withColumn("fresh", F.lit(True))
        edges = graph.withColumn("fresh", F.lit(False)).unionByName(found)
        merged = stored(nearest(edges.groupBy("node", "nbr").agg(F.min("d").alias("d"), F.min("fresh").alias("fresh"))), "graph")
        discard(graph)
        graph = merged
        if graph.where("fresh").count() <= settled * graph.count():
            return graph


def walk(graph: DataFrame, nodes: DataFrame, queries: DataFrame, dims: int) -> DataFrame:
    """(query, node) for the ``BEAM`` nearest nodes a greedy walk finds for queries (query, v, start).

    A walk follows the nearest nodes it has not followed yet, and ends when it
    has followed all that it holds.  Distances are taken where the neighbours'
    vectors lie, so that only ids and distances travel.
    """
    edges = both_ways(graph).select(F.col("centre").alias("node"), F.col("member").alias("nbr")).distinct()
    lists = edges.join(small(nodes.select(F.col("node").alias("nbr"), "code"), SENT // (dims + 16)), "nbr")
    lists = stored(lists.groupBy("node").agg(F.collect_list(F.struct("nbr", "code")).alias("nbrs")), "neighbour-lists")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids, codes = part.column("nbrs").flatten().flatten()
                owner = np.repeat(np.arange(part.num_rows), part.column("nbrs").value_lengths().to_numpy())
                at = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)
                apart = code_matrix(codes) - at[owner]
                d = np.einsum("ij,ij->i", apart, apart)
                near = d < part.column("bound").to_numpy()[owner]
                yield pair_batch(part.column("query").to_numpy()[owner[near]], ids.to_numpy()[near], d[near])

    def ranked(held: DataFrame) -> DataFrame:
        """The nearest nodes of each query, the next ones to follow, and how near others must be."""
        order, query = Window.partitionBy("query").orderBy("d", "node"), Window.partitionBy("query")
        held = held.withColumn("r", F.row_number().over(order)).where(F.col("r") <= BEAM)
        turn = F.row_number().over(Window.partitionBy("query", "followed").orderBy("d", "node"))
        held = held.withColumn("next", ~F.col("followed") & (turn <= STEP))
        bound = F.when(F.max("r").over(query) == BEAM, F.max("d").over(query)).otherwise(float("inf")).cast("float")
        return held.withColumn("bound", bound).withColumn("going", F.max("next").over(query)).drop("r")

    start = queries.select("query", F.col("start").alias("node"), F.lit(0.0).cast("float").alias("d"), F.lit(False).alias("followed"))
    state, ended = stored(ranked(start), "walks"), []
    while True:
        ended.append(state.where("not going").select("query", "node"))
        going = state.where("going")
        if going.isEmpty():
            break
        steps = small(going.where("next").select("query", "node", "bound")).join(lists, "node")
        steps = steps.join(small(queries.select("query", "v"), SENT // (4 * dims + 16)), "query")
        found = steps.select("query", "v", "bound", "nbrs").mapInArrow(measure, PAIRS).select(F.col("node").alias("query"), F.col("nbr").alias("node"), "d", F.lit(False).alias("followed"))
        held = going.select("query", "node", "d", (F.col("followed") | F.col("next")).alias("followed")).unionByName(found)
        held = held.repartition("query").groupBy("query", "node").agg(F.min("d").alias("d"), F.max("followed").alias("followed"))
        state = stored(ranked(held), "walks")
    out = ended[0]
    for more in ended[1:]:
        out = out.unionByName(more)
    return out


def search_neighbours(vectors: DataFrame, every: int, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each row whose vec_id is divisible by ``every``.

    ``vectors`` has a unique vec_id and an embedding.  Returned are query_id,
    rank (from 1), vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id.  Null and zero vectors, and those
    with null or non-finite components, take no part.  Equal vectors are one
    node of the graph, so copies never crowd out other neighbours.
    """
    good = vectors.where(usable(F.col("embedding"))).select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    good = stored(good.withColumn("h1", F.xxhash64("v")).withColumn("h2", F.hash("v")), "vectors")
    same = ["h1", "h2"]
    largest = F.array_max(F.transform("v", F.abs))
    top = good.agg(F.percentile_approx(largest, 0.5).alias("usual"), F.max(F.size("v")).alias("dims")).first()
    firsts = good.groupBy(*same).agg(F.min("vec_id").alias("node"))
    named = stored(good.join(firsts, same).select("vec_id", "node", "v"), "nodes")
    unit, dims = top["usual"] or 1.0, top["dims"] or 1

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [encoded(np.resize(np.array(v) / unit, dims)) for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "code": pa.array(codes, pa.binary())})

    nodes = stored(named.where("vec_id = node").select("node", "v").mapInArrow(quantize, "node long, code binary"), "codes")
    graph = build_graph(nodes, dims)
    asked = named.where(F.col("vec_id") % every == 0)
    times = F.ceil(F.lit(dims) / F.size("v")).cast("int")
    filled = F.slice(F.flatten(F.array_repeat("v", times)), 1, dims)  # all vectors as long as the longest
    exact = F.transform(filled, lambda x: (x / unit).cast("float"))
    queries = asked.select(F.col("vec_id").alias("query"), F.col("node").alias("start"), exact.alias("v"))
    found = walk(graph, nodes, queries, dims)

    # Of equal vectors only the smallest ids can be among the k nearest; parts of a group are ranked first.
    part = Window.partitionBy("node", F.pmod(F.xxhash64("vec_id"), F.lit(256))).orderBy("vec_id")
    group = Window.partitionBy("node").orderBy("vec_id")
    copies = named.select("node", "vec_id").withColumn("r", F.row_number().over(part)).where(F.col("r") <= k + 1)
    copies = copies.withColumn("r", F.row_number().over(group)).where(F.col("r") <= k + 1).drop("r")
    targets = named.where("vec_id = node").select("node", F.col("v").alias("y"))
    apart = F.sqrt(F.aggregate(F.zip_with("x", "y", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, d: s + d))
    scored = found.join(asked.select(F.col("vec_id").alias("query"), F.col("v").alias("x")), "query").join(targets, "node").select("query", "node", apart.alias("score"))
    rows = scored.join(copies, "node").where("vec_id != query")
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", "vec_id", "score")

"""Passages that repeat across documents, also with small changes.

Short runs of words that several documents share are seeds.  Each document is
compared with the first holder of its seeds: a Fenwick tree chains seeds that
keep their order in both texts, at a cost for gaps, and aligning the words
along a chain gives the passage's bounds and how much of it is equal.  Where
the seeds of a passage each occur earlier in another text, longer and longer
runs of them lead to the documents that share the passage itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pgfleet.llm.shingles import FACTOR, SPACES, grams, mixed, slices, word_hashes
from pgfleet.llm.tables import discard, small, stored

SEED = 5  # words in a seed
SPREAD = 4  # of so many seeds in a row, the one with the smallest hash is kept
RUN = 8  # seeds in the shortest run that is looked up; 40 equal words hold as many
GAP_COST = 0.02  # per word between two seeds, where a seed is worth 1
WIDEST = 40  # words between two seeds of one passage
MARGIN = 64  # words beyond a chain's ends that may belong to its passage
PART = 16  # words of the shortest aligned piece
EQUAL = 0.75  # of a piece's words
ROWS = 1000  # chains aligned at once; bounds memory


def seeds(docs: DataFrame) -> DataFrame:
    """Kept seeds of every text: key, doc_id and the word place."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, counts = grams(*word_hashes(part.column("text"), SPACES), SEED)
                ends = np.cumsum(counts)
                owner = np.repeat(np.arange(len(counts)), counts)
                if len(found) < SPREAD:
                    continue
                n = len(found) - SPREAD + 1
                least, low = found[:n].copy(), np.arange(n)
                for k in range(1, SPREAD):
                    less = found[k : k + n] < least
                    np.copyto(least, found[k : k + n], where=less)
                    np.copyto(low, np.arange(k, k + n), where=less)
                at = low[owner[:n] == owner[SPREAD - 1 :]]
                at = at[np.diff(at, prepend=-1) > 0]
                ids = part.column("doc_id").to_numpy()[owner[at]]
                place = at - (ends - counts)[owner[at]]
                yield pa.RecordBatch.from_pydict({"key": pa.array(found[at].view(np.int64)), "doc_id": pa.array(ids), "place": pa.array(place.astype(np.int32))})

    return docs.select("doc_id", "text").mapInArrow(pick, "key long, doc_id long, place int")


def shared_seeds(docs: DataFrame) -> DataFrame:
    """The seeds (key, doc_id, place) that several documents share, each with its first holder (doc_id, place).

    Most seeds occur in one document only.  All cross one exchange, which drops those.
    """
    order = Window.partitionBy("key").orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = {"first": F.first("doc_id"), "at": F.first("place"), "last": F.last("doc_id")}
    every = seeds(docs).withColumns({name: value.over(order) for name, value in ends.items()}).where("first < last")
    return every.select("key", "doc_id", "place", F.struct(F.col("first").alias("doc_id"), F.col("at").alias("place")).alias("holder"))


def with_holders(runs: DataFrame) -> DataFrame:
    """The runs (key, doc_id, place) that several documents share, each with its first holder (doc_id, place)."""
    holder = F.min(F.struct("doc_id", "place")).alias("holder")
    shared = runs.groupBy("key").agg(holder, F.max("doc_id").alias("last")).where("holder.doc_id < last").drop("last")
    return runs.join(shared, "key")


def anchors(runs: DataFrame) -> DataFrame:
    """Places pa and pb where a run's first holder a and another document b have it."""
    names = {"a": "holder.doc_id", "b": "doc_id", "pa": "holder.place", "pb": "place"}
    return runs.where("doc_id != holder.doc_id").select(*[F.col(c).alias(n) for n, c in names.items()])


def tracks(runs: DataFrame, pieces: DataFrame) -> DataFrame:
    """A row per document with its runs of one seed in order, as arrays key, place and end.

    ``reach`` is the farthest end of the pieces that repeat an earlier document
    and start no later than the run.
    """
    kinds = "doc_id long, key array<long>, place array<int>, end array<int>, reach array<int>"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["doc_id"]):
            ids, place = table.column("doc_id").to_numpy()[starts], table.column("place").to_numpy()
            key, reach = (table.column(c).fill_null(0).to_numpy() for c in ("key", "reach"))
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(place)))) << 32
            reach, is_run = np.maximum.accumulate(group + reach) - group, reach == 0
            ends = np.append(0, np.cumsum(np.bincount(group[is_run] >> 32, minlength=len(starts)))).astype(np.int32)
            columns = key[is_run], place[is_run], place[is_run] + np.int32(SEED), reach[is_run].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(ids), *[pa.ListArray.from_arrays(ends, c) for c in columns]], ["doc_id", "key", "place", "end", "reach"])

    found = pieces.select(F.col("b").alias("doc_id"), F.col("b0").alias("place"), F.col("b1").alias("reach"))
    both = runs.select("key", "doc_id", "place").unionByName(found, allowMissingColumns=True)
    return both.repartition("doc_id").sortWithinPartitions("doc_id", "place", F.col("reach").isNull()).mapInArrow(gather, kinds)


def lengthened(runs: DataFrame, size: int) -> DataFrame:
    """Runs of twice ``size`` seeds from all runs of ``size`` seeds, as arrays per document."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pa.compute.list_value_length(batch.column("key")).to_numpy().astype(np.int64)
            k, owner = counted(n - size)
            first = k + (np.cumsum(n) - n)[owner]
            key, place, end, reach = (batch.column(c).flatten().to_numpy() for c in ("key", "place", "end", "reach"))
            both = mixed(key.view(np.uint64)[first] * np.uint64(FACTOR) + key.view(np.uint64)[first + size]).view(np.int64)
            ends = np.append(0, np.cumsum(n - size)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, c) for c in (both, place[first], end[first + size], reach[first])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], batch.schema.names)

    return runs.where(F.size("key") > size).mapInArrow(join, runs.schema)


def missed(runs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Anchors of runs that earlier documents hold, but that lie in no piece found; ``pieces`` are those not in ``reach``."""
    each = runs.select("doc_id", F.inline(F.arrays_zip("key", "place", "end", "reach")))
    bounds = each.groupBy("key").agg(F.min("doc_id").alias("first"), F.max(F.when(F.col("reach") < F.col("end"), F.col("doc_id"))).alias("open"))
    wanted = stored(bounds.where("first < open").select("key"), "open-keys")
    held = with_holders(each.join(small(wanted), "key")).where("doc_id != holder.doc_id and reach < end").drop("reach")
    found = stored(anchors(uncovered(held, pieces)), "missed-runs")
    discard(wanted)
    return found


def uncovered(runs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The runs that lie in no piece found to repeat an earlier document."""
    found = pieces.select(F.col("b").alias("doc_id"), F.col("b0").alias("place"), F.col("b1").alias("reach"))
    order = Window.partitionBy("doc_id").orderBy("place", F.col("reach").isNull())
    both = runs.unionByName(found, allowMissingColumns=True).withColumn("covered", F.max("reach").over(order))
    return both.where("reach is null and (covered is null or covered < end)").select(runs.columns)


def chain(a: np.ndarray, b: np.ndarray) -> list[list[int]]:
    """Chains of seeds, as indexes into their places ``a`` (ascending) and ``b``; best chains first.

    Both places grow strictly along a chain.
    """
    ranks = np.unique(b, return_inverse=True)[1] + 1
    size = int(ranks.max()) + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * size  # largest worth of chains ending at ranks up to here
    worth, before, waiting = [0.0] * len(a), [-1] * len(a), []
    places, others, ranks = a.tolist(), b.tolist(), ranks.tolist()
    for i, (x, y, r) in enumerate(zip(places, others, ranks, strict=True)):
        if waiting and places[waiting[0]] < x:
            for j in waiting:
                entry, k = (worth[j] + GAP_COST * (places[j] + others[j]), j), ranks[j]
                while k < size:
                    if tree[k] < entry:
                        tree[k] = entry
                    k += k & -k
            waiting = []
        best, k = (-np.inf, -1), r - 1
        while k:
            if tree[k] > best:
                best = tree[k]
            k -= k & -k
        gain = best[0] - GAP_COST * (x + y)
        worth[i], before[i] = (1 + gain, best[1]) if gain > 0 else (1.0, -1)
        waiting.append(i)
    used, out = [False] * len(a), []
    for i in sorted(range(len(a)), key=worth.__getitem__, reverse=True):
        line: list[int] = []
        while i >= 0 and not used[i]:
            if line and max(places[line[-1]] - places[i], others[line[-1]] - others[i]) > WIDEST + SEED:
                break
            used[i] = True
            line.append(i)
            i = before[i]
        if line:
            out.append(line[::-1])
    return out


def ends_of_line(a: list[int], b: list[int]) -> list[bool]:
    """Where ``chain`` parts seeds whose places both grow strictly: each can only follow the one before it."""
    worth, joined = [1.0], [False]
    for i in range(1, len(a)):
        gain = worth[-1] + GAP_COST * (a[i - 1] + b[i - 1]) - GAP_COST * (a[i] + b[i])
        worth.append(1 + gain if gain > 0 else 1.0)
        joined.append(gain > 0 and max(a[i] - a[i - 1], b[i] - b[i - 1]) <= WIDEST + SEED)
    out, best = [True] * len(a), worth[-1]
    for i in range(len(a) - 2, -1, -1):
        out[i] = not joined[i + 1] or worth[i] >= best
        best = worth[i] if out[i] else best
    return out


def all_chains(starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(seeds, ends): the seeds of all chains one after another, and where each chain ends, for groups of seeds."""
    stops = np.append(starts[1:], len(a))
    first = np.zeros(len(a), bool)
    first[starts] = True
    da, db = np.diff(a, prepend=0), np.diff(b, prepend=0)
    last = np.append(first[1:], True)
    crossed = np.logical_or.reduceat(~first & ((da <= 0) | (db <= 0)), starts)
    # Seeds so close together are worth more with each one, and stay one chain.
    wide = np.logical_or.reduceat(~first & (da + db > WIDEST), starts)
    for g in np.flatnonzero(wide & ~crossed):
        s, e = starts[g], stops[g]
        last[s:e] = ends_of_line(a[s:e].tolist(), b[s:e].tolist())
    plain = np.flatnonzero(~np.repeat(crossed, stops - starts))
    seeds, sizes = [plain], [np.diff(np.flatnonzero(last[plain]), prepend=-1)]
    for g in np.flatnonzero(crossed):
        lines = chain(a[starts[g] : stops[g]], b[starts[g] : stops[g]])
        seeds.append(starts[g] + np.concatenate(lines))
        sizes.append(np.array([len(x) for x in lines]))
    return np.concatenate(seeds), np.cumsum(np.concatenate(sizes))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows with the starts of their groups of equal ``keys``; no group is split."""
    held: list[pa.RecordBatch] = []
    for batch in with_end(batches):
        if batch is not None and not batch.num_rows:
            continue
        if batch is not None and held and all(batch.column(k)[-1] == held[0].column(k)[0] for k in keys):
            held.append(batch)  # still the same group
            continue
        table = pa.Table.from_batches([*held, *([batch] if batch is not None else [])]).combine_chunks() if held or batch is not None else None
        if table is None:
            return
        fresh = np.zeros(table.num_rows, bool)
        fresh[0] = True
        for k in keys:
            values = table.column(k).to_numpy()
            fresh[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(fresh)
        if batch is None:
            yield table, starts
        else:
            if len(starts) > 1:
                yield table.slice(0, starts[-1]), starts[:-1]
            held = table.slice(starts[-1]).to_batches()


def chains(anchors: DataFrame) -> DataFrame:
    """Chains (a, b, at_a, at_b) of shared seeds (a, b, pa, pb), with the seeds' places."""
    kinds = "a long, b long, at_a array<int>, at_b array<int>"

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["a", "b"]):
            a, b, at_a, at_b = (table.column(c).to_numpy() for c in ("a", "b", "pa", "pb"))
            seeds, ends = all_chains(starts, at_a, at_b)
            offsets, ids = np.append(0, ends).astype(np.int32), seeds[ends - 1]
            lists = [pa.ListArray.from_arrays(offsets, at[seeds]) for at in (at_a, at_b)]
            yield pa.RecordBatch.from_arrays([pa.array(a[ids]), pa.array(b[ids]), *lists], ["a", "b", "at_a", "at_b"])

    return anchors.repartition("a", "b").sortWithinPartitions("a", "b", "pa", "pb").mapInArrow(link, kinds)


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def counted(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For stretches of these lengths, one after another: each word's number in its stretch, and the stretch."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return np.arange(len(owner)) - (np.cumsum(lengths) - lengths)[owner], owner


def leading(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray, lengths: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from each pair of places on, before the first that differs."""
    k, owner = counted(lengths)
    other = np.flatnonzero(x[at_x[owner] + step * k] != y[at_y[owner] + step * k])
    which, first = np.unique(owner[other], return_index=True)
    out = lengths.copy()
    out[which] = k[other[first]]
    return out


def extension(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray, lengths: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """How far passages go on, and the equal words there: the length with the best balance of equal (+1) and other words (-2)."""
    k, owner = counted(lengths)
    balance = np.cumsum(np.where(x[at_x[owner] + step * k] == y[at_y[owner] + step * k], 1, -2))
    starts, some = np.cumsum(lengths) - lengths, np.flatnonzero(lengths)
    balance -= np.append(0, balance)[starts][owner]
    best, size = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    if len(some):
        best[some] = np.maximum(0, np.maximum.reduceat(balance, starts[some]))
    reached = np.flatnonzero((balance == best[owner]) & (balance > 0))
    which, first = np.unique(owner[reached], return_index=True)
    size[which] = k[reached[first]] + 1
    return size, (best + 2 * size) // 3


def align(x: pa.ListArray, y: pa.ListArray, at_x: pa.ListArray, at_y: pa.ListArray, from_x: np.ndarray, from_y: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start and end in x, start and end in y, equal words) of the passages along chains of seeds.

    ``x`` and ``y`` hold the texts' words from the places ``from_x`` and ``from_y`` on.
    """
    n_x, n_y, n = (pa.compute.list_value_length(c).to_numpy().astype(np.int64) for c in (x, y, at_x))
    end_x, end_y, ends = np.cumsum(n_x), np.cumsum(n_y), np.cumsum(n)
    x, y, row = x.flatten().to_numpy(), y.flatten().to_numpy(), np.repeat(np.arange(len(n)), n)
    moved_x, moved_y = end_x - n_x - from_x, end_y - n_y - from_y
    at_x, at_y = at_x.flatten().to_numpy() + moved_x[row], at_y.flatten().to_numpy() + moved_y[row]
    shift = at_x - at_y
    parted = (row[1:] != row[:-1]) | (shift[1:] != shift[:-1])
    i, j = np.flatnonzero(np.append(True, parted)), np.flatnonzero(np.append(parted, True))
    k, owner = counted(at_x[j] + SEED - at_x[i])
    equal = np.bincount(row[i][owner[x[at_x[i][owner] + k] == y[at_y[i][owner] + k]]], minlength=len(n))
    # Words were added or left out before the next seed: match from both sides.
    inner = np.flatnonzero(row[i[1:]] == row[j[:-1]])
    before, after = j[inner], i[inner + 1]
    m = np.maximum(0, np.minimum(at_x[after] - at_x[before], at_y[after] - at_y[before]) - SEED)
    both = leading(x, y, at_x[before] + SEED, at_y[before] + SEED, m, 1) + leading(x, y, at_x[after] - 1, at_y[after] - 1, m, -1)
    equal = equal + np.bincount(row[before], np.minimum(m, both), len(n)).astype(np.int64)
    first, last = ends - n, ends - 1
    room = np.minimum(np.minimum(at_x[first] - end_x + n_x, at_y[first] - end_y + n_y), MARGIN)
    left, more = extension(x, y, at_x[first] - 1, at_y[first] - 1, room, -1)
    room = np.minimum(np.minimum(end_x - at_x[last], end_y - at_y[last]) - SEED, MARGIN)
    right, most = extension(x, y, at_x[last] + SEED, at_y[last] + SEED, room, 1)
    bounds = [v for at, moved in ((at_x, moved_x), (at_y, moved_y)) for v in (at[first] - left - moved, at[last] + SEED + right - moved)]
    return *bounds, equal + more + most


def word_lists(docs: DataFrame) -> DataFrame:
    """doc_id and 32-bit hashes of the text's words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, counts = word_hashes(part.column("text"), SPACES)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), (found >> np.uint64(32)).astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "words"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, words array<int>")


def aligned(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """The passages along chains of anchors, written: a, its bounds a0 and a1, b, b0, b1, and the equal share."""
    kinds = "a long, a0 int, a1 int, b long, b0 int, b1 int, equal double"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                c = {n: batch.column(n).slice(start, ROWS) for n in batch.schema.names}
                a0, a1, b0, b1, equal = align(c["x"], c["y"], c["at_a"], c["at_b"], c["from_a"].to_numpy(), c["from_b"].to_numpy())
                share = equal / np.maximum(a1 - a0, b1 - b0)
                good = np.flatnonzero((share >= EQUAL) & (b1 - b0 >= PART))
                a, b = (c[n].to_numpy()[good] for n in ("a", "b"))
                ints = [v[good].astype(np.int32) for v in (a0, a1, b0, b1)]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (a, *ints[:2], b, *ints[2:], share[good])], ["a", "a0", "a1", "b", "b0", "b1", "equal"])

    found = linked = stored(chains(anchors), "chains")
    needed = found.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    words = stored(word_lists(docs.select("doc_id", "text").join(small(needed), "doc_id", "left_semi")), "word-lists")
    for side, cut in (("a", "x"), ("b", "y")):
        start = F.greatest(F.lit(0), F.element_at(f"at_{side}", 1) - MARGIN)
        length = F.element_at(f"at_{side}", -1) + SEED + MARGIN - start
        found = found.join(words.withColumnRenamed("doc_id", side), side).withColumn(f"from_{side}", start)
        found = found.withColumn(cut, F.slice("words", F.col(f"from_{side}") + 1, length)).drop("words")
        found = found.where(F.size(cut) >= length - MARGIN)  # else it is another text of that id
    pieces = stored(found.mapInArrow(measure, kinds), "pieces")
    discard(linked)
    discard(words)
    return pieces


def repeated_passages(docs: DataFrame, least: int = 40) -> DataFrame:
    """Passages of ``least`` words or more that a document shares with others.

    One row per document and passage: doc_id, start_word and end_word (words
    are parted by white space and count from 0; the end is exclusive), n_words,
    other_ids (documents that hold it, the first holder among them), equal (the
    largest equal share of words) and kept, false where documents with smaller
    ids hold all of it.  A kept passage can contain one that is not kept: what
    those rows leave of a text has every passage once.  Equal texts are one long
    passage.  Texts that are null, too short or without doc_id have none.  doc_id should be
    unique; other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    texts = stored(docs.select("doc_id", F.xxhash64("text").alias("h1"), F.hash("text").alias("h2")), "text-hashes")
    firsts = texts.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = stored(texts.join(firsts.where("copies > 1"), ["h1", "h2"]).where("doc_id != first").select("doc_id", "first"), "copies")
    discard(texts)
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    lengths = docs.join(small(copies.select(F.col("first").alias("doc_id")).distinct()), "doc_id", "left_semi")
    lengths = lengths.groupBy(F.col("doc_id").alias("first")).agg(F.max(n_words).alias("n"))
    single = docs.join(small(copies.select("doc_id")), "doc_id", "left_anti")

    shared = stored(shared_seeds(single), "shared-seeds")
    pieces = aligned(docs, anchors(shared))
    runs, size, later = stored(tracks(shared, pieces), "runs"), 1, pieces.where("false")
    discard(shared)
    while True:
        longer, before = runs, runs
        while size < RUN or longer is before:
            longer, size = lengthened(longer, size), 2 * size
        runs = stored(longer, "runs")
        discard(before)
        left = missed(runs, later)
        if left.isEmpty():
            break
        later = later.unionByName(aligned(docs, left))
        discard(left)
    discard(runs)
    discard(left)
    pieces = pieces.unionByName(later)

    whole = copies.join(lengths, "first").select(F.col("first").alias("a"), F.lit(0).alias("a0"), F.col("n").alias("a1"), F.col("doc_id").alias("b"), F.lit(0).alias("b0"), F.col("n").alias("b1"), F.lit(1.0).alias("equal"))
    pieces = pieces.unionByName(whole)
    later = pieces.select(F.col("b").alias("doc_id"), F.col("b0").alias("start"), F.col("b1").alias("end"), F.col("a").alias("other"), "equal", F.lit(False).alias("kept"))
    earlier = pieces.groupBy(F.col("a").alias("doc_id"), F.col("a0").alias("start"), F.col("a1").alias("end")).agg(F.min("b").alias("other"), F.max("equal").alias("equal"))
    earlier = earlier.withColumn("kept", F.lit(True))
    spans = later.unionByName(earlier.select(*later.columns))
    # Pieces that touch or overlap are one passage if an earlier document holds all of them or none.
    order = Window.partitionBy("doc_id", "kept").orderBy("start", "end", "other")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce((F.col("start") > reach + 2).cast("int"), F.lit(1))
    islands = spans.withColumn("fresh", fresh).withColumn("island", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("doc_id", "kept", "island").agg(
        F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.array_sort(F.collect_set("other")).alias("other_ids"), F.max("equal").alias("equal")
    )
    merged = merged.withColumn("n_words", F.col("end_word") - F.col("start_word")).where(F.col("n_words") >= least)
    return merged.select("doc_id", "start_word", "end_word", "n_words", "other_ids", "equal", "kept")

"""Exact n-gram Jaccard join with signature trees.

A set that links shares most of its shingles with one other set, so documents
with too many shingles of their own leave first, after a compact count. For the
rest, shingles are ordered from rare to frequent: linked sets must share one of
their rarest few, which brings all possible partners into one cluster and keeps
passages that many documents hold from joining them. Inside a cluster a
signature tree joins the sets: nodes hold OR-combined token bitmaps and size ranges, and a
dual traversal drops node pairs whose greatest possible overlap is too small.
Pairs of one component need no further link, so copies are never expanded into
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrend.llm.components import connected_components
from dosetrend.llm.storage import small_side, written
from dosetrend.llm.text_hashing import BYTE_CODES, flat_bytes, lower_ascii, mix, shingles, slices, span_hashes, words

LEAF = 16
NODE_ROWS = 1_024
#: Shingles that one task counts, about; more shingles make more buckets.
BUCKET_SHINGLES = 4_000_000
#: Parts in which a task counts its bucket (a power of two), so that only one of them is sorted at a time.
COUNT_PARTS = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every document and their document rows, both ascending."""
    lower = lower_ascii(data)
    starts, ends, rows = words(lower, offsets)
    hashes, first = shingles(span_hashes(BYTE_CODES[lower], starts, ends), rows, size)
    rows = rows[first]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])] if len(rows) else np.zeros(0, bool)
    return hashes[fresh], rows[fresh]


def size_bands(percent: int) -> np.ndarray:
    """Lower ends of size bands: sets that link lie in one band or in neighbours."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(max(lows[-1] + 1, -(-lows[-1] * 100 // percent)))
    return np.array(lows, np.int64)


def prefix_length(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of its lowest shingles a set shows, and how many of those may stand in no other set if it links.

    A set lacks at most ``sizes - needed`` of its shingles in a partner. Showing
    ``extra`` more leaves at least the smallest partner's ``extra`` in common.
    """

    def extra(n: np.ndarray) -> np.ndarray:
        return np.minimum(np.maximum(3 * n // 10, 1), n)

    needed = -(-percent * sizes // 100)
    shown = np.minimum(sizes - needed + extra(sizes), sizes)
    return shown, np.where(sizes > 0, shown - extra(needed), -1)


def places_of_single(hashes: np.ndarray) -> np.ndarray:
    """Places of the values that stand once in ``hashes``, in no order."""
    part = (hashes & (COUNT_PARTS - 1)).astype(np.uint8)
    found = []
    for k in range(COUNT_PARTS):
        at = np.flatnonzero(part == k)
        _, first, times = np.unique(hashes[at], return_index=True, return_counts=True)
        found.append(at[first[times == 1]])
    return np.concatenate(found)


def _lists(values: np.ndarray, rows: np.ndarray, documents: int) -> pa.Array:
    ends = np.r_[0, np.cumsum(np.bincount(rows, minlength=documents))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


class SignatureTree:
    """Sets in leaves of ``LEAF``, under nodes that join two children each.

    A node holds the OR of its sets' token bitmaps, the smallest and largest
    set size, and the most tokens that any of its sets hides behind shared bits.
    """

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.sets = sets
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        maps = np.zeros((len(sets), bits), bool)
        maps[owner, (np.concatenate(sets) & np.uint64(bits - 1)).astype(np.int64)] = True
        hidden = sizes - maps.sum(axis=1)
        maps = np.packbits(maps, axis=1).view(np.uint64)
        cuts = np.arange(0, len(sets), LEAF)
        level = (np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(sizes, cuts), np.maximum.reduceat(sizes, cuts), np.maximum.reduceat(hidden, cuts))
        self.levels = [(maps, sizes, sizes, hidden), level]
        while len(level[1]) > 1:
            cuts = np.arange(0, len(level[1]), 2)
            level = tuple(f.reduceat(x, cuts) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), level))
            self.levels.append(level)

    def may_link(self, level: int, mine: np.ndarray, other: SignatureTree, theirs: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of nodes can hold a link, by size ranges and greatest possible overlap."""
        maps, low, high, hidden = self.levels[level]
        maps2, low2, high2, hidden2 = other.levels[level]
        a, b = mine, theirs
        fits = (100 * high[a] >= percent * low2[b]) & (100 * high2[b] >= percent * low[a])
        shared = np.bitwise_count(maps[a] & maps2[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden2[b])
        return fits & (shared * (100 + percent) >= percent * (low[a] + low2[b]))


def tree_links(left: SignatureTree, right: SignatureTree, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all linked sets of two trees of equal height.

    ``group`` labels the sets of the left tree and then those of the right one;
    sets already in one group are not compared again. It is updated in place.
    """
    same = left is right
    links = []
    shift = 0 if same else len(left.sets)
    top = max(len(left.levels), len(right.levels)) - 1
    for tree in (left, right):
        while len(tree.levels) <= top:
            tree.levels.append(tree.levels[-1])
    stack = [(top, 0, 0)]
    while stack:
        level, a, b = stack.pop()
        if level > 1:
            width = [len(t.levels[level - 1][1]) for t in (left, right)]
            below = [[x] if len(t.levels[level][1]) == w else [c for c in (2 * x, 2 * x + 1) if c < w] for t, x, w in zip((left, right), (a, b), width)]
            pairs = np.array([(x, y) for x in below[0] for y in below[1] if not same or x <= y])
            if not len(pairs):
                continue
            for x, y in pairs[left.may_link(level - 1, pairs[:, 0], right, pairs[:, 1], percent)]:
                stack.append((level - 1, int(x), int(y)))
            continue
        mine = np.arange(a * LEAF, min((a + 1) * LEAF, len(left.sets)))
        theirs = np.arange(b * LEAF, min((b + 1) * LEAF, len(right.sets)))
        x, y = (g.ravel() for g in np.meshgrid(mine, theirs, indexing="ij"))
        apart = (group[x] != group[y + shift]) & ((x < y) if same else True)
        x, y = x[apart], y[apart]
        close = left.may_link(0, x, right, y, percent)
        for i, j in zip(x[close].tolist(), y[close].tolist()):
            if group[i] == group[j + shift]:
                continue
            shared = len(np.intersect1d(left.sets[i], right.sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(left.sets[i]) + len(right.sets[j]) - shared):
                links.append((i, j))
                group[group == group[j + shift]] = group[i]
    return links


def _profile(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per document: set size and two digests of the set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(text))
            for start, end in slices(offsets):
                count = end - start
                own = offsets[start : end + 1]
                hashes, rows = shingle_sets(data[own[0] : own[-1]], own - own[0], size)
                sums = np.zeros((2, count), np.uint64)
                np.add.at(sums[0], rows, mix(hashes))
                np.add.at(sums[1], rows, mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(key).slice(start, count).cast(pa.int64()),
                        pa.array(np.bincount(rows, minlength=count)),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                    ],
                    names=["id", "n_shingles", "digest", "digest2"],
                )

    return docs.select(key, text).mapInArrow(profile, "id long, n_shingles long, digest long, digest2 long")


def _may_link(docs: DataFrame, key: str, text: str, size: int, percent: int, buckets: int) -> DataFrame:
    """``id`` of every document that shares enough of its lowest shingles with any others.

    Each slice of documents sends every shingle once to the bucket of its hash,
    so a passage that stands everywhere costs one entry a slice. Buckets answer
    with the number of shingles that stand nowhere else, per document.
    """
    schema = "slice long, ids array<long>, spare array<long>, places array<int>, counts array<int>"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = flat_bytes(batch.column(text))
            for start, end in slices(offsets):
                count = end - start
                own = offsets[start : end + 1]
                hashes, rows = shingle_sets(data[own[0] : own[-1]], own - own[0], size)
                sizes = np.bincount(rows, minlength=count)
                shown, spare = prefix_length(sizes, percent)
                low = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows] < shown[rows]
                hashes, first, times = np.unique(hashes[low], return_index=True, return_counts=True)
                places = np.where(times == 1, rows[low][first], -1)  # -1: known to be shared
                bucket = (mix(hashes) % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((places, bucket))
                used, sent = np.unique(bucket, return_counts=True)
                owner = np.repeat(np.arange(len(used)), sent)
                ids = batch.column(key).slice(start, count).cast(pa.int64())
                none = pa.nulls(len(used), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.r_[name % buckets, used]),
                        pa.array(np.full(len(used) + 1, name)),
                        pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), ids), none]),
                        pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), pa.array(spare)), none]),
                        pa.concat_arrays([pa.array([[]], pa.list_(pa.int32())), _lists(places[order].astype(np.int32), owner, len(used))]),
                        pa.concat_arrays([pa.array([[]], pa.list_(pa.int64())), _lists(hashes[order].view(np.int64), owner, len(used))]),
                    ],
                    names=["bucket", "slice", "ids", "spare", "places", "hashes"],
                )
                name += 1

    def answer(table: pa.Table) -> pa.Table:
        lists = table.column("hashes").combine_chunks()
        alone = places_of_single(lists.flatten().to_numpy())
        places = table.column("places").combine_chunks().flatten().to_numpy()
        alone = alone[places[alone] >= 0]
        row = np.searchsorted(lists.offsets.to_numpy() - lists.offsets[0].as_py(), alone, side="right") - 1
        found, counts = np.unique(row << 32 | places[alone], return_counts=True)
        owner = found >> 32
        replies = [_lists(v.astype(np.int32), owner, len(table)) for v in (found & 0xFFFFFFFF, counts)]
        return pa.table([*table.select(["slice", "ids", "spare"]).columns, *replies], names=["slice", "ids", "spare", "places", "counts"])

    def decide(table: pa.Table) -> pa.Table:
        ids, spare = (table.column(n).combine_chunks().flatten() for n in ("ids", "spare"))
        alone = np.zeros(len(ids), np.int64)
        np.add.at(alone, *(table.column(n).combine_chunks().flatten().to_numpy() for n in ("places", "counts")))
        return pa.table({"id": ids.filter(pa.array(alone <= spare.to_numpy()))})

    asked = docs.select(key, text).mapInArrow(
        ask, "bucket long, slice long, ids array<long>, spare array<long>, places array<int>, hashes array<long>"
    )
    return asked.groupBy("bucket").applyInArrow(answer, schema).groupBy("slice").applyInArrow(decide, "id long")


def _rare_links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all sets that share one of their rarest shingles, as many as linked sets must."""
    single = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    ranked = single.join(common, "shingle").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("common"))
    # Shingles that no other set holds come first in the order and take up places.
    places = F.size("common") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    rare = ranked.withColumn("places", places).where("places > 0")
    rare = written(rare.select("id", F.explode(F.slice("common", F.lit(1), F.col("places"))["shingle"]).alias("shingle")), "rare_shingles")
    lowest = rare.groupBy("shingle").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return rare.join(lowest, "shingle").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()


def _sets(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``id``, ``cluster`` and sorted shingles of the given documents."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(text))
            for start, end in slices(offsets):
                own = offsets[start : end + 1]
                hashes, rows = shingle_sets(data[own[0] : own[-1]], own - own[0], size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(start, end - start).cast(pa.int64()), _lists(hashes.view(np.int64), rows, end - start)], names=["id", "shingles"]
                )

    return docs.select(key, text).mapInArrow(build, "id long, shingles array<long>")


def _cluster_links(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links that connect all linked sets of every cluster.

    A cluster is one node of up to ``NODE_ROWS`` sets, or else many nodes by
    size band and hash, and every pair of nodes whose sizes allow a link is a
    task of its own.
    """
    bands = F.array(*[F.lit(int(b)) for b in size_bands(percent)])
    sized = clusters.withColumn("band", F.size(F.filter(bands, lambda low: low <= F.col("n_shingles"))))
    totals = clusters.groupBy("cluster").agg(F.count("*").alias("total"))
    sized = sized.join(totals, "cluster").withColumn("band", F.when(F.col("total") > NODE_ROWS, F.col("band")).otherwise(0))
    nodes = sized.groupBy("cluster", "band").agg(F.ceil(F.count("*") / NODE_ROWS).alias("cuts"))
    sized = sized.join(nodes, ["cluster", "band"]).withColumn("cut", F.pmod(F.xxhash64("id"), F.col("cuts")))
    nodes = nodes.select("cluster", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)).alias("cut"))
    other = nodes.select("cluster", F.col("band").alias("band2"), F.col("cut").alias("cut2"))
    near = (F.col("band2") == F.col("band") + 1) | ((F.col("band2") == F.col("band")) & (F.col("cut2") >= F.col("cut")))
    pairs = nodes.join(other, "cluster").where(near)
    own = pairs.select("cluster", "band", "cut", F.struct("band", "cut", "band2", "cut2").alias("pair"), F.lit(0).alias("side"))
    far = pairs.where(F.struct("band", "cut") != F.struct("band2", "cut2")).select(
        "cluster", F.col("band2").alias("band"), F.col("cut2").alias("cut"), F.struct("band", "cut", "band2", "cut2").alias("pair"), F.lit(1).alias("side")
    )
    placed = sized.join(own.unionByName(far), ["cluster", "band", "cut"]).select("id", "cluster", "pair", "side")

    def link(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        ids = table.column("id").to_numpy()
        lists = table.column("shingles").combine_chunks()
        ends = lists.offsets.to_numpy()
        values = lists.values.to_numpy().view(np.uint64)
        sizes = np.diff(ends)
        order = np.lexsort((ids, sizes, side))
        ids, side = ids[order], side[order]
        sets = [values[ends[k] : ends[k + 1]] for k in order]
        bits = max(512, 1 << int(4 * sizes.max()).bit_length())
        half = int((side == 0).sum())
        left = SignatureTree(sets[:half], bits) if half else None
        right = SignatureTree(sets[half:], bits) if half < len(sets) else left
        found = tree_links(left, right, np.arange(len(sets)), percent) if half else []
        shift = 0 if right is left else half
        return pa.table({"a": pa.array([int(ids[i]) for i, _ in found], pa.int64()), "b": pa.array([int(ids[j + shift]) for _, j in found], pa.int64())})

    return placed.join(sets, "id").groupBy("cluster", "pair").applyInArrow(link, "a long, b long")


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """Set size and component of every document under exact Jaccard links.

    Words are runs of bytes other than white space, with A-Z in lower case; a
    set holds the distinct runs of ``size`` words, or the whole sequence if
    there are fewer. Two documents link when their intersection is at least
    ``percent`` percent of their union. Null, empty and blank texts have no
    shingles and link with nothing. Returns the key, n_shingles and
    component_id, the smallest key that links reach, itself included.
    """
    profiles = written(_profile(docs, key, text, size), "profiles")
    digests = ["n_shingles", "digest", "digest2"]
    firsts = written(profiles.where("n_shingles > 0").groupBy(*digests).agg(F.min("id").alias("first")), "first_copies")
    shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    maybe = _may_link(docs, key, text, size, percent, 1 + shingles // BUCKET_SHINGLES)
    maybe = written(maybe.join(firsts.select(F.col("first").alias("id")), "id", "left_semi"), "candidates")
    near = docs.join(small_side(maybe.select(F.col("id").alias(key))), key, "left_semi")
    sets = written(_sets(near, key, text, size), "sets")
    clusters = connected_components(_rare_links(sets, percent)).withColumnRenamed("component", "cluster")
    clusters = written(clusters.join(sets.select("id", F.size("shingles").cast("long").alias("n_shingles")), "id"), "clusters")
    links = connected_components(_cluster_links(sets, clusters, percent))
    classes = firsts.join(links.withColumnRenamed("id", "first"), "first", "left")
    classes = classes.select(*digests, F.coalesce("component", "first").alias("component_id"))
    return profiles.join(classes, digests, "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )

"""Hard negatives for training embeddings, by exact search over segment summaries.

Every vector is cut into short segments, and each segment's mean and deviation
from it are stored once. For two vectors, the products of the means plus or minus
the products of the deviations bound the inner product from both sides. Pairs are
bounded by long segments first, those still open by shorter ones, and only what is
then left is scored exactly. The first search finds each anchor's positives; their
scores set the window in which the second search looks for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetrend.llm.storage import written

#: Components of a stored segment; a coarse segment spans this many stored ones.
SEGMENT = 4
#: Bytes of exact vectors on each side of a tile, and anchors that are compared at a time.
ANCHOR_BYTES = 4 << 20
ROW_BYTES = 16 << 20
BLOCK = 64
_EXACT = float(1 << 52)
_LONG = (1 << 63) - 1


def summarise(vectors: np.ndarray, width: int = SEGMENT) -> tuple[np.ndarray, np.ndarray]:
    """Mean (times the root of the width) and deviation of every segment; the last one is filled up with zeros."""
    cut = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % width))).reshape(len(vectors), -1, width)
    mean = cut.mean(axis=2)
    return mean * np.sqrt(width), np.sqrt(((cut - mean[:, :, None]) ** 2).sum(axis=2))


def _matrix(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    column = table.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


@dataclass
class Side:
    """Vectors of one side of a tile with their summaries, the coarse ones first."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Side:
        vectors, means, rests = (_matrix(table, c) for c in ("vector", "means", "rests"))
        coarse, apart = summarise(means)
        inner = np.pad(rests, ((0, 0), (0, -rests.shape[1] % SEGMENT))).reshape(len(rests), -1, SEGMENT)
        levels = [(coarse, np.sqrt(apart**2 + (inner**2).sum(axis=2))), (means, rests)]
        ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
        return cls(ids, labels, vectors, levels, np.sqrt((vectors**2).sum(axis=1)))

    def part(self, rows: slice) -> Side:
        return Side(self.ids[rows], self.labels[rows], self.vectors[rows], [(m[rows], r[rows]) for m, r in self.levels], self.norms[rows])


def _products(left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Inner products of the given pairs, one by one if they are few."""
    if len(pairs[0]) * 64 > len(left) * len(right):
        return (left @ right.T)[pairs]
    return np.einsum("ij,ij->i", left[pairs[0]], right[pairs[1]])


def bounds(anchors: Side, rows: Side, level: int, pairs: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that the summaries of ``level`` allow each pair."""
    (means, rests), (other_means, other_rests) = anchors.levels[level], rows.levels[level]
    middle = _products(means, other_means, pairs)
    slack = _products(rests, other_rests, pairs) + 1e-9 * (1 + anchors.norms[pairs[0]] * rows.norms[pairs[1]])
    return middle - slack, middle + slack


def exact_scores(anchors: Side, rows: Side, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whole inner products; those too large for exact doubles are summed one by one and limited to a long."""
    scores = _products(anchors.vectors, rows.vectors, pairs)
    large = np.flatnonzero(anchors.norms[pairs[0]] * rows.norms[pairs[1]] >= _EXACT)
    scores[large] = 0
    scores = scores.astype(np.int64)
    for n in large:
        whole = sum(int(x) * int(y) for x, y in zip(anchors.vectors[pairs[0][n]], rows.vectors[pairs[1][n]]))
        scores[n] = max(-_LONG, min(_LONG, whole))
    return scores


def search_windows(anchors: Side, rows: Side, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For every anchor and window (``low`` and ``high``: one column each) the k best allowed rows with a score in it.

    Yields anchor place, window, row places and scores, ties to the smaller
    id. A window that is empty or NaN finds nothing.
    """
    open_pairs = allowed
    for level in range(2):
        pairs = np.nonzero(open_pairs)
        least, most = np.full((2, *allowed.shape), -np.inf)
        least[pairs], most[pairs] = bounds(anchors, rows, level, pairs)
        open_pairs = np.zeros(allowed.shape, bool)
        for n in range(low.shape[1]):
            bottom, top = low[:, n, None], high[:, n, None]
            if len(rows.ids) > k:  # the k-th of the rows that are surely inside
                inside = np.where((least >= bottom) & (most <= top), least, -np.inf)
                bottom = np.maximum(bottom, np.partition(inside, -k, axis=1)[:, -k, None])
            open_pairs |= (most >= bottom) & (least <= top)
    pairs = np.nonzero(open_pairs)
    scores = exact_scores(anchors, rows, pairs)
    ends = np.searchsorted(pairs[0], np.arange(len(anchors.ids) + 1))
    for a, (start, end) in enumerate(zip(ends, ends[1:])):
        order = np.lexsort((rows.ids[pairs[1][start:end]], -scores[start:end]))
        ranked, at = scores[start:end][order], pairs[1][start:end][order]
        for n in range(low.shape[1]):
            first, last = np.searchsorted(-ranked, -high[a, n]), np.searchsorted(-ranked, -low[a, n], side="right")
            if first < last:
                yield a, n, at[first : min(last, first + k)], ranked[first : min(last, first + k)]


def _summarised(rows: DataFrame) -> DataFrame:
    """The rows with their vectors' length and segment summaries, written once for both searches."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                lists = [pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * x.shape[1], x.ravel()) for x in summarise(_matrix(part, "vector"))]
                yield pa.RecordBatch.from_arrays([*part.columns, *lists], names=[*part.schema.names, "means", "rests"])

    sized = rows.select("id", "label", "vector", F.size("vector").alias("size")).where("label IS NOT NULL AND size > 0")
    return written(sized.mapInArrow(add, sized.schema.simpleString()[7:-1].replace(":", " ") + ", means array<double>, rests array<double>"), "vector_summaries")


def _meet(anchors: DataFrame, rows: DataFrame, keys: list[str], search, schema: str) -> DataFrame:
    """``search`` over every pair of tiles; both sides are dealt by id into tiles of bounded size, and ``keys`` must agree."""
    longest = rows.agg(F.max("size")).first()[0] or 1
    tiles = [max(1, -(-side.count() * longest * 8 // size)) for side, size in ((anchors, ANCHOR_BYTES), (rows, ROW_BYTES))]

    def dealt(side: DataFrame, own: int) -> DataFrame:
        names = ["anchor_tile", "row_tile"]
        other = F.explode(F.sequence(F.lit(0), F.lit(tiles[1 - own] - 1))).alias(names[1 - own])
        return side.select("*", F.pmod(F.xxhash64("id"), F.lit(tiles[own])).cast("int").alias(names[own]), other)

    on = ["size", *keys, "anchor_tile", "row_tile"]
    return dealt(anchors, 0).groupBy(*on).cogroup(dealt(rows, 1).groupBy(*on)).applyInArrow(search, schema)


def _blocks(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, Side, Side]]:
    if anchors.num_rows and rows.num_rows:
        left, right = Side.of(anchors), Side.of(rows)
        for start in range(0, anchors.num_rows, BLOCK):
            yield slice(start, start + BLOCK), left.part(slice(start, start + BLOCK)), right


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, k: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the k best rows of other labels within a window.

    ``rows`` hold ``id``, ``label`` (both long) and an integer-valued
    ``vector`` (see ``vector_search.scaled_vectors``). Scores are inner
    products; the window spans ``low`` to ``high`` percent of the positive's
    score, so a negative positive score has none. Ties go to the smaller id;
    anchors with fewer positives or negatives get all of them.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Null labels and null or empty vectors
    take no part; only vectors of equal length are compared. An anchor never
    meets a row with its own id; anchors that share one count once (the
    smallest label and vector), other rows that do are ranked each. Scores
    beyond a long count as the largest long.
    """
    rows = _summarised(rows)
    rest = [c for c in rows.columns if c != "id"]
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct(*rest)).alias("row")).select("id", *[F.col(f"row.{c}").alias(c) for c in rest])
    anchors = written(anchors, "anchors")

    def nearest(a: pa.Table, r: pa.Table) -> pa.Table:
        found = []
        for _, left, right in _blocks(a, r):
            every = np.full((len(left.ids), 1), _LONG)
            for n, _, at, scores in search_windows(left, right, left.ids[:, None] != right.ids, -every, every, positives):
                found.append((np.full(len(at), left.ids[n]), right.ids[at], scores))
        return _table(found, ["id", "positive_id", "positive_score"])

    near = _meet(anchors, rows, ["label"], nearest, "id long, positive_id long, positive_score long")
    best = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best) - 1).where(F.col("place") < positives)
    near = near.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("near"))
    near = near.select("id", F.col("near.positive_id").alias("positive_ids"), F.col("near.positive_score").alias("positive_scores"))
    asked = written(anchors.join(near, "id"), "anchors_with_positives")

    def negatives(a: pa.Table, r: pa.Table) -> pa.Table:
        found = []
        ids, scores = (a.column(c).to_pylist() for c in ("positive_ids", "positive_scores"))
        for block, left, right in _blocks(a, r):
            bottom, top = np.ones((len(left.ids), positives), np.int64), np.zeros((len(left.ids), positives), np.int64)
            for n, own in enumerate(scores[block]):
                bottom[n, : len(own)] = [-(-low * s // 100) for s in own]
                top[n, : len(own)] = [high * s // 100 for s in own]
            for n, place, at, score in search_windows(left, right, left.labels[:, None] != right.labels, bottom, top, k):
                own = block.start + n
                found.append((*(np.full(len(at), x) for x in (left.ids[n], place, ids[own][place], scores[own][place])), right.ids[at], score))
        return _table(found, ["anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"])

    schema = "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long"
    far = _meet(asked, rows, [], negatives, schema)
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Exact top-k inner products with vector-approximation cells.

Every integer vector also has a short approximation: each component's cell of
fixed width, and the length of what the cells leave out. A scan of the cells
alone bounds every score from both sides; exact vectors are then read in order
of their best possible score until the k-th result cannot change any more.
Queries meet all rows in tiles of bounded size, so no task holds a whole side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_TILE = 2_048
ROW_TILE = 16_384
CELL_WIDTH = 4
_EXACT = float(1 << 52)
_LONG = (1 << 63) - 1


def scaled_vectors(rows: DataFrame, key: str, vector: str, scale: float, *more: Column) -> DataFrame:
    """``id``, ``vector`` with components floor(scale * x), and ``more`` columns; vectors that are null or hold null or non-finite components are left out."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return rows.where(F.col(vector).isNotNull() & fine).select(
        F.col(key).cast("long").alias("id"),
        # floor() of a double gives a long; flooring by remainder keeps even the largest values.
        F.transform(vector, lambda x: (x.cast("double") * scale) - F.pmod(x.cast("double") * scale, F.lit(1.0))).alias("vector"),
        *more,
    )


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 0))


def search_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the row places and scores of its k best rows, ties to the smaller id."""
    largest = max(np.abs(queries).max(initial=0), 1) * max(np.abs(rows).max(initial=0), 1) * max(rows.shape[1], 1)
    if largest >= _EXACT:  # beyond exact doubles: whole numbers of any size, limited to a long at the end
        whole = np.array([[int(x) for x in r] for r in rows], object).reshape(rows.shape)
        out = []
        for q, own in zip(queries, query_ids):
            score = np.array([max(-_LONG, min(_LONG, int(s))) for s in whole @ np.array([int(x) for x in q], object)], np.int64)
            at = np.flatnonzero(ids != own)
            at = at[np.lexsort((ids[at], -score[at]))][:k]
            out.append((at, score[at]))
        return out
    cells = np.floor(rows / CELL_WIDTH)
    centres = cells * CELL_WIDTH + (CELL_WIDTH - 1) / 2
    rest = np.sqrt(((rows - centres) ** 2).sum(axis=1))
    guess = queries @ centres.T
    slack = np.sqrt((queries**2).sum(axis=1))[:, None] * rest * (1 + 1e-9) + 1e-6 * (1 + largest * 1e-9)
    best, worst = guess + slack, guess - slack
    own = query_ids[:, None] == ids
    best[own] = worst[own] = -np.inf
    certain = np.partition(worst, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(queries), -np.inf)
    out = []
    for q, bound, floor in zip(queries, best, certain):
        at = np.flatnonzero((bound >= floor) & (bound > -np.inf))
        at = at[np.argsort(-bound[at], kind="stable")]
        found, scores, read = at[:0], np.zeros(0), 0
        while read < len(at) and (len(found) < k or bound[at[read]] >= scores[-1]):
            more = at[read : read + 4 * k]
            read += len(more)
            found, scores = np.r_[found, more], np.r_[scores, rows[more] @ q]
            order = np.lexsort((ids[found], -scores))[:k]
            found, scores = found[order], scores[order]
        out.append((found, scores.astype(np.int64)))
    return out


def top_k_inner_products(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The k rows with the highest inner product for every query, without the query's own row.

    Both inputs hold ``id`` and an integer-valued ``vector`` (see
    ``scaled_vectors``). Only vectors of equal length are compared; ties go to
    the smaller id; a query with fewer other rows gets all of them. Returns
    query_id, rank (from 1), vec_id and score.
    """
    query_tiles = max(1, -(-queries.count() // QUERY_TILE))
    row_tiles = max(1, -(-rows.count() // ROW_TILE))
    size = F.size("vector").alias("size")

    def tile(own: int, others: int) -> list:
        spread = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return [F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"), spread]

    own, other = tile(query_tiles, row_tiles)
    left = queries.select("id", "vector", size, own.alias("query_tile"), other.alias("row_tile"))
    own, other = tile(row_tiles, query_tiles)
    right = rows.select("id", "vector", size, own.alias("row_tile"), other.alias("query_tile"))
    keys = ["size", "query_tile", "row_tile"]

    def search(q: pa.Table, r: pa.Table) -> pa.Table:
        query_ids, ids = q.column("id").to_numpy(), r.column("id").to_numpy()
        found = search_tile(_matrix(q), query_ids, _matrix(r), ids, k) if len(query_ids) and len(ids) else []
        sizes = [len(at) for at, _ in found]
        return pa.table({
            "query_id": np.repeat(query_ids[: len(sizes)], sizes).astype(np.int64),
            "vec_id": ids[np.concatenate([np.zeros(0, np.int64), *(at for at, _ in found)])],
            "score": np.concatenate([np.zeros(0, np.int64), *(s for _, s in found)]),
        })

    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

"""Cells around pivots: which standardized series can be near which others.

Pivots are typical series, found on a bounded sample. Every series of one side
belongs to the cell of its nearest pivot; a cell's radius is its farthest
member. By the triangle inequality a series lies within ``reach`` of a member
only if its distance to the pivot is under the radius plus ``reach``, so
it visits those cells and no others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

# Series that the pivots are fitted on, and the largest number of pivots.
SAMPLE_SERIES = 2_000
MAX_PIVOTS = 256

# Distances of equal series come out as up to 1e-8 instead of 0.
ROUNDING = 1e-6


def choose_pivots(sample: np.ndarray, count: int, turns: int = 5) -> np.ndarray:
    """Up to ``count`` pivots: means of the sample's series that lie nearest to each other, refined over some turns."""
    pivots = np.unique(sample, axis=0)
    pivots = pivots[np.linspace(0, len(pivots) - 1, min(count, len(pivots))).astype(int)]
    for _ in range(turns):
        apart = (pivots**2).sum(axis=1) - 2 * sample @ pivots.T
        nearest = apart.argmin(axis=1)
        members = np.bincount(nearest, minlength=len(pivots))
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        pivots = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], pivots)
    return np.unique(pivots, axis=0)


def fit_pivots(series: DataFrame, z: str, sign: float, order: list[str]) -> np.ndarray:
    """Pivots of the series ``sign * z``, from the sample whose keys hash lowest."""
    known = series.where(F.col(z).isNotNull())
    rows = known.orderBy(F.xxhash64(*order)).limit(SAMPLE_SERIES).select(z).collect()
    if not rows:
        return np.zeros((0, 0))
    return choose_pivots(sign * np.array([row[0] for row in rows]), min(MAX_PIVOTS, -(-len(rows) // 3)))


def series_matrix(column: pa.Array) -> np.ndarray:
    """Series of equal length, none of them null, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _place(series: DataFrame, z: str, sign: float, pivots: np.ndarray, choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """A row for every series that has a ``z`` and each of its cells, which ``choose`` picks by the distances of ``sign * z`` to all pivots."""
    names = [*series.columns, "cell", "distance"]
    squares = (pivots**2).sum(axis=1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A standardized series has length 1.
            apart = np.sqrt(np.maximum(1.0 + squares - 2 * sign * series_matrix(batch.column(z)) @ pivots.T, 0.0))
            rows, cells = choose(apart)
            placed = [c.take(pa.array(rows)) for c in batch.columns]
            yield pa.RecordBatch.from_arrays([*placed, pa.array(cells.astype(np.int32)), pa.array(apart[rows, cells])], names=names)

    schema = StructType([*series.schema.fields, StructField("cell", IntegerType()), StructField("distance", DoubleType())])
    return series.where(F.col(z).isNotNull()).mapInArrow(place, schema)


def with_own_cell(series: DataFrame, z: str, sign: float, pivots: np.ndarray) -> DataFrame:
    """Series that have a ``z``, with ``cell`` (the nearest pivot of ``sign * z``) and their ``distance`` to it."""
    return _place(series, z, sign, pivots, lambda apart: (np.arange(len(apart)), apart.argmin(axis=1)))


def with_cells_in_reach(series: DataFrame, z: str, pivots: np.ndarray, radii: dict[int, float], reach: float) -> DataFrame:
    """A row per series and ``cell`` that may hold members within ``reach`` of it, with ``distance``, which is that to the cell's pivot."""
    limits = np.array([radii.get(k, -10.0) + reach + ROUNDING for k in range(len(pivots))])
    return _place(series, z, 1.0, pivots, lambda apart: np.nonzero(apart < limits))

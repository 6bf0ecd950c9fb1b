"""All-pairs Pearson correlation of series, thresholds, labels and grids.

Each series is centred and scaled once (``standardize``), so the Pearson
correlation of a pair is one dot product.
Two pairing strategies follow from what the caller asks for:

- **Every pair** (no threshold). The answer has one row per pair, so its
  size is the product of the sides. The smaller side is checkpointed and
  counted; under ``MAX_BROADCAST_SERIES`` it is broadcast and each slice of
  the larger side is paired with it where it lies. Above the bound both sides are
  cut into tiles by a hash of their keys and every tile of one side meets every
  tile of the other in its own task (an equi-join on the tile pair). Slices and
  tiles hold ``PAIRS_PER_TASK`` pairs, whatever the sides or the cluster are.
- **Pairs under a threshold** (``below=t``, ``t < 0``). For standardized
  series ``a . b < t`` is the same as ``|a + b| < sqrt(2 (1 + t))``: one series
  lies near the mirror image of the other. The smaller side's mirrored series are
  dealt into cells around pivots taken from the data (``operators.pivots``), and
  each series of the other side visits the few cells in its reach. All that meet in a
  cell go to one task, which scores them by matrix products, block by block. Both
  sides of a full cell are split, and every part of one meets every part of the
  other in a task of its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dosetrend.constants import DEFAULT_YEARS, OPPOSED_BELOW
from dosetrend.functions.series import array_of, dot, quoted, series_total, series_valid, sum_of
from dosetrend.operators.pivots import ROUNDING, fit_pivots, series_matrix, with_cells_in_reach, with_own_cell
from dosetrend.operators.series import series_length

# Standardized series that may be broadcast: each is 27 doubles and a short
# key, so 250,000 of them stay around 60 MB per executor.
MAX_BROADCAST_SERIES = 250_000

# Pairs that one task scores and its caller writes: some ten seconds of work
# and a file of about 100 MB.
PAIRS_PER_TASK = 10_000_000

# Rows of either side that one cell may send to one task before the side
# is split there.
ROWS_PER_CELL_TASK = 50_000

# Series of either side that are scored in one matrix product (8 MB of results).
BLOCK_SERIES = 1_000


def standardize(series: DataFrame, keys: Sequence[str], prefix: str, years: tuple[int, int], values: str) -> DataFrame:
    """``prefix + key`` columns and the standardized series ``prefix + 'z'``.

    ``z = (v - mean) / ||v - mean||`` per element, NULL when the series holds
    a missing or non-finite value or is constant. The dot product of two such
    series is their Pearson correlation. Built in three projections (mean,
    centred values, scaled values) so each expression stays linear in the
    series length.
    """
    n = series_length(years)
    renamed = [F.col(k).alias(prefix + k) for k in keys]
    key_cols = [prefix + k for k in keys]
    mean = (series_total(values, n) / F.lit(float(n))).alias("_mean")
    step1 = series.select(*renamed, F.col(values).alias("_v"), series_valid(values, n).alias("_ok"), mean)
    step2 = step1.select(*key_cols, "_ok", array_of("get(_v, #) - _mean", range(n)).alias("_c"))
    step3 = step2.select(*key_cols, "_ok", "_c", F.sqrt(dot("_c", "_c", n)).alias("_norm"))
    return step3.select(*key_cols, F.when(F.col("_ok"), array_of("get(_c, #) / _norm", range(n))).alias(prefix + "z"))


def _spread(side: DataFrame, n: int) -> DataFrame:
    """The standardized series as ``n`` columns that are never null; NaN stands for a missing series.

    A product of plain columns compiles to a short method, which the JVM
    turns into machine code; looking up 2 n array elements a pair does not.
    """
    z = next(c for c in side.columns if c.endswith("_z"))
    elements = [F.expr(f"coalesce(get({quoted(z)}, {i}), double('NaN'))").alias(f"{z}{i}") for i in range(n)]
    return side.select(*[c for c in side.columns if c != z], *elements)


def _pairs_out(pairs: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], n: int) -> DataFrame:
    keys = ["left_" + k for k in left_keys] + ["right_" + k for k in right_keys]
    product = pairs.select(*keys, F.expr(sum_of("left_z# * right_z#", range(n))).alias("_dot"))
    corr = F.when(~F.isnan("_dot"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "_dot"))).alias("corr")
    return product.select(*keys, corr)


def _keys(side: DataFrame) -> list[str]:
    return [c for c in side.columns if re.match(r"(left|right)_(?!z\d*$)", c)]


def _tile(df: DataFrame, key_cols: Sequence[str], tiles: int, name: str) -> DataFrame:
    return df.withColumn(name, F.pmod(F.xxhash64(*key_cols), F.lit(tiles)).cast("int"))


def plan_tiles(n_small: int, n_big: int, pairs_per_task: int = PAIRS_PER_TASK) -> tuple[int, int]:
    """Tiles of the small and of the big side, so that a pair of tiles holds at most about ``pairs_per_task`` pairs.

    Tiles are square as far as the small side allows, which copies the least.
    """
    side = math.isqrt(pairs_per_task)
    small = max(1, -(-n_small // side))
    per_tile = max(1, -(-n_small // small))
    return small, max(1, -(-n_big * per_tile // pairs_per_task))


def even_slices(pairs: int, cores: int, pairs_per_task: int = PAIRS_PER_TASK) -> int:
    """Slices of at most about ``pairs_per_task`` pairs, as many for every core, so that none waits for a last odd task."""
    return cores * max(1, -(-pairs // (pairs_per_task * cores)))


def _all_pairs(zl, zr, n_left, n_right, max_broadcast_series, pairs_per_task, spark) -> DataFrame:
    """Every (left, right) pair: broadcast the bounded side, else tile both."""
    small, big = (zr, zl) if n_right <= n_left else (zl, zr)
    n_small, n_big = min(n_left, n_right), max(n_left, n_right)
    if n_small <= max_broadcast_series:
        slices = even_slices(n_small * n_big, spark.sparkContext.defaultParallelism, pairs_per_task)
        return big.repartition(max(1, min(n_big, slices))).join(F.broadcast(small), how="cross")
    tiles_small, tiles_big = plan_tiles(n_small, n_big, pairs_per_task)
    big_keys, small_keys = _keys(big), _keys(small)
    big_t = _tile(big, big_keys, tiles_big, "_tb").withColumn(
        "_ts", F.explode(F.sequence(F.lit(0), F.lit(tiles_small - 1)))
    )
    small_t = _tile(small, small_keys, tiles_small, "_ts").withColumn(
        "_tb", F.explode(F.sequence(F.lit(0), F.lit(tiles_big - 1)))
    )
    return big_t.join(small_t, on=["_tb", "_ts"]).drop("_tb", "_ts")


def _opposed_in_cell(left_keys: list[str], right_keys: list[str], below: float, reach: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores the series of both sides that met in one cell, block by block, and returns the pairs under ``below``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)).combine_chunks().sort_by("distance")
        left, right = (rows.filter(rows[z].is_valid()).combine_chunks() for z in ("left_z", "right_z"))
        if not len(left) or not len(right):
            return
        a, b = (series_matrix(side[z].combine_chunks()) for side, z in ((left, "left_z"), (right, "right_z")))
        near, far = (side["distance"].to_numpy() for side in (left, right))
        for i in range(0, len(a), BLOCK_SERIES):
            block = near[i : i + BLOCK_SERIES]
            # Series whose distances to the pivot differ by more than the reach are farther apart than that.
            first, last = np.searchsorted(far, [block[0] - reach - ROUNDING, block[-1] + reach + ROUNDING])
            for j in range(first, last, BLOCK_SERIES):
                corr = np.maximum(a[i : i + BLOCK_SERIES] @ b[j : min(j + BLOCK_SERIES, last)].T, -1.0)
                x, y = np.nonzero(corr < below)
                if len(x):
                    keys = [side[k].take(pa.array(at)).combine_chunks() for side, names, at in ((left, left_keys, i + x), (right, right_keys, j + y)) for k in names]
                    yield pa.RecordBatch.from_arrays([*keys, pa.array(corr[x, y])], names=[*left_keys, *right_keys, "corr"])

    return score


def opposed_candidates(zl, zr, n_left, n_right, below, max_broadcast_series, rows_per_cell_task, spark) -> DataFrame:
    """Pairs whose correlation is under ``below``, with ``corr``; only series that share a cell are scored."""
    reach = math.sqrt(max(0.0, 2.0 * (1.0 + below)))
    small, big = (zl, zr) if n_left <= n_right else (zr, zl)
    small_z, big_z = ("left_z", "right_z") if n_left <= n_right else ("right_z", "left_z")
    left_keys, right_keys = _keys(zl), _keys(zr)
    schema = StructType([*zl.select(left_keys).schema.fields, *zr.select(right_keys).schema.fields, StructField("corr", DoubleType())])
    pivots = fit_pivots(small, small_z, -1.0, _keys(small))
    if not len(pivots):
        return spark.createDataFrame([], schema)
    # A checkpointed table of series may sit in a few partitions.
    slices = max(spark.sparkContext.defaultParallelism, -(-max(n_left, n_right) // rows_per_cell_task))
    small, big = small.repartition(slices), big.repartition(slices)
    members = with_own_cell(small, small_z, -1.0, pivots)
    radii = {row["cell"]: row["radius"] for row in members.groupBy("cell").agg(F.max("distance").alias("radius")).collect()}
    visitors = with_cells_in_reach(big, big_z, pivots, radii, reach)

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_cell_task)).alias(name))

    def split(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.join(F.broadcast(cuts), on="cell").withColumn(own, F.pmod(F.xxhash64(*_keys(side)), F.col(own)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))

    cuts = parts(visitors, "_cut_big").join(parts(members, "_cut_small"), on="cell")
    met = split(visitors, "_cut_big", "_cut_small").unionByName(split(members, "_cut_small", "_cut_big"), allowMissingColumns=True)
    return met.groupBy("cell", "_cut_big", "_cut_small").applyInArrow(_opposed_in_cell(left_keys, right_keys, below, reach), schema)


def pair_correlations(
    left: DataFrame,
    right: DataFrame | None,
    left_keys: Sequence[str],
    right_keys: Sequence[str] | None = None,
    years: tuple[int, int] = DEFAULT_YEARS,
    values: str = "values",
    below: float | None = None,
    max_broadcast_series: int = MAX_BROADCAST_SERIES,
    rows_per_cell_task: int = ROWS_PER_CELL_TASK,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Pearson ``corr`` for every (left row, right row) pair.

    ``right=None`` pairs ``left`` with itself: both orders and the diagonal.
    Output columns are ``left_<key>...``, ``right_<key>...``, ``corr``;
    ``corr`` is NULL when either series holds a NULL or non-finite value or
    is constant, and is clamped to [-1, 1]. With ``below`` only pairs whose
    ``corr`` is strictly under it are returned (NULL never qualifies); a
    negative ``below`` is answered by the exact join on cells described above.
    Series of another length than ``years`` would never pair (their
    standardized form is NULL).
    """
    n = series_length(years)
    right_keys = list(right_keys if right_keys is not None else left_keys)
    zl = standardize(left, left_keys, "left_", years, values).checkpoint(eager=True)
    if right is None and list(right_keys) == list(left_keys):
        zr = zl.select(*[F.col("left_" + k).alias("right_" + k) for k in left_keys], F.col("left_z").alias("right_z"))
    else:
        zr = standardize(right if right is not None else left, right_keys, "right_", years, values).checkpoint(eager=True)

    n_left, n_right = zl.count(), zr.count()
    spark = left.sparkSession
    if below is not None and below < 0:
        return opposed_candidates(zl, zr, n_left, n_right, below, max_broadcast_series, rows_per_cell_task, spark)
    pairs = _all_pairs(_spread(zl, n), _spread(zr, n), n_left, n_right, max_broadcast_series, pairs_per_task, spark)
    out = _pairs_out(pairs, left_keys, right_keys, n)
    return out if below is None else out.filter(F.col("corr") < F.lit(below))


def skim_correlations(pairs: DataFrame, below: float = OPPOSED_BELOW, value: str = "corr") -> DataFrame:
    """Pairs whose correlation is strictly below ``below``; NULL never qualifies."""
    return pairs.filter(F.col(value) < F.lit(below))


def label_pairs(
    pairs: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    key_sep: str = " ",
    pair_sep: str | None = None,
    value: str = "corr",
) -> DataFrame:
    """Fold each side's key columns into one label.

    ``left_label``/``right_label`` join a side's keys with ``key_sep`` (for
    instance ``item area``); with ``pair_sep`` both sides fold into a single
    ``pair`` label such as ``left-right``.
    """
    left_label = F.concat_ws(key_sep, *[F.col(k) for k in left_keys])
    right_label = F.concat_ws(key_sep, *[F.col(k) for k in right_keys])
    if pair_sep is not None:
        return pairs.select(F.concat_ws(pair_sep, left_label, right_label).alias("pair"), value)
    return pairs.select(left_label.alias("left_label"), right_label.alias("right_label"), value)


def correlation_matrix(
    pairs: DataFrame,
    row: str,
    column: str,
    value: str = "corr",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot pairs into a grid: one row per ``row`` label, one column per ``column`` label.

    Columns are sorted by label and rows are ordered by label. Pass
    ``columns`` when they are known; otherwise one job finds them. A grid is
    for display: every label becomes a column, so keep large results as pairs.
    """
    if columns is None:
        columns = [r[0] for r in pairs.select(column).distinct().collect()]
    grid = pairs.groupBy(row).pivot(column, sorted(columns)).agg(F.first(value))
    return grid.orderBy(row)

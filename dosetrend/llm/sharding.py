"""Reproducible shuffle of rows into shards by a keyed Feistel permutation.

Rows are numbered in key order; a Feistel network permutes the numbers, and
cycle walking (permuting again while the value lies outside) confines it to
exactly the numbers in use. Shard and slot follow from the permuted number, so
anyone can compute where row i went, or which row fills a slot, without a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrend.llm.storage import scratch_folder
from dosetrend.llm.text_hashing import mix

ROUNDS = 6


def _network(x: np.ndarray, half: int, seed: int, inverse: bool) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & mask
    for k in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
        key = np.uint64((seed * 0x9E3779B97F4A7C15 + (k + 1) * 0xBF58476D1CE4E5B9) % (1 << 64))
        if inverse:
            left, right = right ^ (mix(left ^ key) & mask), left
        else:
            left, right = right, left ^ (mix(right ^ key) & mask)
    return (left << np.uint64(half)) | right


def permute(numbers: np.ndarray, total: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Where each of the numbers 0 to total - 1 goes; ``inverse`` leads back."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    out = _network(np.asarray(numbers).astype(np.uint64), half, seed, inverse)
    while len(away := np.flatnonzero(out >= np.uint64(total))):
        out[away] = _network(out[away], half, seed, inverse)
    return out.astype(np.int64)


def number_rows(rows: DataFrame, key: str, number: str) -> tuple[DataFrame, int]:
    """Add the row's position in ``key`` order, from 0 and without gaps; also return the row count.

    The rows are range-partitioned, sorted and written once, so the numbers
    stay the same when an executor is lost; only one count per partition
    reaches the driver.
    """
    spark = rows.sparkSession
    place = f"_place_{uuid.uuid4().hex[:8]}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_folder(spark, "numbered_rows")
    rows.repartitionByRange(parts, F.col(key)).sortWithinPartitions(key).withColumn(
        place, F.monotonically_increasing_id()
    ).write.parquet(path)
    written = spark.read.parquet(path)
    part = F.shiftright(place, 33)
    counts = written.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts, total = [], 0
    for row in counts:
        starts.append((row["part"], total))
        total += row["count"]
    offsets = spark.createDataFrame(starts, f"{place}_part long, {place}_start long")
    numbered = written.join(F.broadcast(offsets), part == F.col(f"{place}_part"))
    offset = F.col(place).bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.select(*rows.columns, (F.col(f"{place}_start") + offset).alias(number)), total


def assign_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` shards whose row counts differ by one at most.

    Adds ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each
    shard); columns of these names in the input are replaced. Rows with equal
    or null keys are all kept, in an order of their own; an empty table stays empty.
    """
    numbered, total = number_rows(rows.drop("shard", "slot"), key, "_row_number")

    @F.pandas_udf("long")
    def permuted(numbers: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in numbers:
            yield pd.Series(permute(batch.to_numpy(), total, seed))

    moved = numbered.withColumn("_row_number", permuted("_row_number"))
    return moved.withColumns(
        {"shard": (F.col("_row_number") % shards).cast("int"), "slot": F.floor(F.col("_row_number") / shards)}
    ).drop("_row_number")

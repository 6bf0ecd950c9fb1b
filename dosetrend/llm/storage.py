"""Folders for intermediate tables that every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the session's shared checkpoint folder.

    ``spark.checkpoint.dir`` names it; a folder set on the Spark context
    serves where that is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new shared folder and read them back, which ends their lineage."""
    path = scratch_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


#: Rows of ids up to this many are broadcast (about 16 bytes each); longer lists are joined by shuffling.
BROADCAST_IDS = 2_000_000


def small_side(ids: DataFrame) -> DataFrame:
    """The ids with a broadcast hint if their count allows it."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

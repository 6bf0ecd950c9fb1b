"""Streaming jobs over a folder of input tables, run until the input is drained.

Each job takes every fact file that it has not seen yet, in as many micro-batches
as the source makes, and stops. Its table keeps the progress, so a second run
goes on where the first stopped and takes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosetrend.plans.tables import Tables
from dosetrend.sources.readers import table_file
from dosetrend.streaming.jobs import (
    land_versions,
    read_current_facts,
    read_opioid_series,
    read_yearly_totals,
    running_opioid_series,
    running_yearly_totals,
)


def fact_files(root: str) -> str:
    """The fact table that batch jobs read, as a pattern: a file stream takes a single file only that way."""
    path = table_file(root, "utilization")
    return f"{path[:-1]}[{path[-1]}]"


def stream_ingest_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Stream the fact files into the fact table and return its current rows (one per fact key, latest wins)."""
    table = Tables(spark, root).lasting_output("fact_versions")
    land_versions(spark, fact_files(root), table).awaitTermination()
    return read_current_facts(spark, table)


def stream_yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stream the fact files into running yearly totals of unsuppressed units."""
    table = Tables(spark, root).lasting_output("running_yearly_totals")
    running_yearly_totals(spark, fact_files(root), table).awaitTermination()
    return read_yearly_totals(spark, table)


def stream_trends_opioid_national(spark: SparkSession, root: str) -> DataFrame:
    """Stream the fact files into the national opioid series."""
    t = Tables(spark, root)
    table = t.lasting_output("running_opioid_series")
    running_opioid_series(spark, fact_files(root), t.opioid_catalog(), table).awaitTermination()
    return read_opioid_series(spark, table)

"""Structured Streaming jobs that keep tables current while fact files arrive.

Every job reads the fact files as a file stream with the declared schema and only
ever appends to its table; readers merge what was appended:

- ``land_versions`` appends every version of every fact. The newest one is
  picked on read, so rows may arrive in any order.
- ``run_sums`` appends the partial sums of each micro-batch. Partial sums add
  up on read, so no file is read twice and nothing has to be rewritten.

A job's progress lies in the table's own folder (``_progress``). A stopped job
goes on from there, also in another session; a table and its progress
cannot come apart. A batch that is replayed after a failure appends its sums again
under the same number, and readers take one copy of each batch. Files are taken
once, by their path; a corrected file needs a name of its own.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dosetrend.constants import DEFAULT_YEARS
from dosetrend.functions.parsing import FOUR_DIGITS
from dosetrend.operators.aggregate import yearly_totals
from dosetrend.operators.catalog import fact_key, filter_by_catalog, opioid_keys
from dosetrend.operators.clean import clean_facts, project_usage
from dosetrend.operators.series import collapse_series, dense_series
from dosetrend.operators.versions import latest_versions
from dosetrend.sources.schemas import FACT_COLUMNS, FACT_SCHEMA
from dosetrend.sources.writers import unsorted_session

BATCH_FIELDS = "batch long, attempt long"


def fact_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fact parquet files under ``path`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def land_versions(
    spark: SparkSession, source: str, table: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append all arriving fact rows, unchanged, to ``table``, in folders by year."""
    year = F.when(F.col("year").rlike(FOUR_DIGITS), F.col("year")).otherwise("other")
    rows = fact_stream(unsorted_session(spark), source, max_files_per_trigger).withColumn("fact_year", year)
    writer = rows.writeStream.format("parquet").partitionBy("fact_year").option("path", table).option("checkpointLocation", f"{table}/_progress")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_current_facts(spark: SparkSession, table: str) -> DataFrame:
    """One row per fact key: the latest of the versions that ``land_versions`` has appended."""
    return latest_versions(spark.read.schema(FACT_SCHEMA).parquet(table).select(*FACT_COLUMNS))


def run_sums(
    spark: SparkSession,
    source: str,
    table: str,
    sums: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append ``sums(batch)`` of every micro-batch of facts to ``table``.

    The number of the batch and the attempt are in the folder's name, not in the
    rows, so that Spark compiles the plan once for all batches.
    """

    def append(batch: DataFrame, number: int) -> None:
        sums(batch).write.parquet(f"{table}/batch={number}/attempt={time.time_ns()}")

    writer = fact_stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", f"{table}/_progress").foreachBatch(append)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_batches(spark: SparkSession, table: str, keys: Sequence[str], value: str, schema: str) -> DataFrame:
    """The appended sums (``keys`` and ``value``), one row per key and batch."""
    rows = spark.read.schema(f"{schema}, {BATCH_FIELDS}").parquet(table)
    return rows.groupBy("batch", *keys).agg(F.max_by(value, "attempt").alias(value))


def running_yearly_totals(spark: SparkSession, source: str, table: str, **options) -> StreamingQuery:
    """Keep the yearly totals of all facts read so far, by the rules of the batch job: swap repair, flag exactly 'false', placeholder state kept."""
    return run_sums(spark, source, table, lambda facts: yearly_totals(clean_facts(facts, flag_mode="false", drop_unassigned=False)), **options)


def read_yearly_totals(spark: SparkSession, table: str) -> DataFrame:
    """``year, units`` over all batches."""
    batches = read_batches(spark, table, ["year"], "units", "year int, units double")
    return batches.groupBy("year").agg(F.sum("units").alias("units"))


def running_opioid_series(
    spark: SparkSession, source: str, catalog: DataFrame, table: str, years: tuple[int, int] = DEFAULT_YEARS, **options
) -> StreamingQuery:
    """Keep the national opioid series of all facts read so far; the class list is a fixed lookup."""
    keys = opioid_keys(catalog)

    def series(facts: DataFrame) -> DataFrame:
        kept = filter_by_catalog(fact_key(clean_facts(facts), "opioid"), keys)
        return dense_series(project_usage(kept), ["item"], years)

    return run_sums(spark, source, table, series, **options)


def read_opioid_series(spark: SparkSession, table: str, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """``item, values`` over all batches."""
    return collapse_series(read_batches(spark, table, ["item"], "values", "item string, values array<double>"), ["item"], years)

"""Adding delivered fact files to the state series one by one, and reporting what each of them changed.

A delivery's facts are summed to one partial series per package and state, which
is appended to the series table. Partial series add up, so a new file costs
only itself. A file that is delivered again under another path is known by its
``source_file`` and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dosetrend.constants import DEFAULT_YEARS
from dosetrend.functions.series import series_total
from dosetrend.operators.catalog import broadcast_if_bounded, fact_key, opioid_keys
from dosetrend.operators.clean import clean_facts
from dosetrend.operators.series import collapse_series, dense_series, series_length
from dosetrend.streaming.jobs import BATCH_FIELDS, run_sums

SCHEMA = f"source_file string, item string, area string, values array<double>, first_loaded timestamp, {BATCH_FIELDS}"


def add_deliveries(
    spark: SparkSession, source: str, catalog: DataFrame, table: str, years: tuple[int, int] = DEFAULT_YEARS, **options
) -> StreamingQuery:
    """Append the partial opioid series of every new fact file below ``source`` to ``table``.

    A file without a fact of the class leaves one row without package and
    state, so that it is known too. Options are those of ``run_sums``.
    """
    keys = broadcast_if_bounded(opioid_keys(catalog))

    def partial_series(facts: DataFrame) -> DataFrame:
        kept = fact_key(clean_facts(facts), "opioid").join(keys, "item", "left_semi")
        kept = kept.select("source_file", "item", F.col("state").alias("area"), F.col("year").try_cast("int").alias("year"), "units")
        files = facts.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded"))
        return dense_series(kept, ["source_file", "item", "area"], years).join(F.broadcast(files), "source_file", "right")

    return run_sums(spark, source, table, partial_series, **options)


def delivered_parts(spark: SparkSession, table: str) -> DataFrame:
    """The partial series of every delivered file, each file counted once."""
    rows = spark.read.schema(SCHEMA).parquet(table)
    last = rows.groupBy("source_file", "batch").agg(F.max("attempt").alias("attempt"))
    taken = last.groupBy("source_file").agg(F.min(F.struct("batch", "attempt")).alias("taken")).select("source_file", "taken.*")
    return rows.join(taken, ["source_file", "batch", "attempt"], "left_semi").drop("batch", "attempt")


def delivered_series(spark: SparkSession, table: str, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """State series (``item, area, values``) over all files delivered so far."""
    return collapse_series(delivered_parts(spark, table).where("item IS NOT NULL"), ["item", "area"], years)


def delivery_report(spark: SparkSession, table: str, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """What each file changed, in the order of loading (ties by name).

    Per file: its position, the series it has facts for, how many of them no
    earlier file had, the units it added and the units of all series after it.
    """
    order = ["first_loaded", "source_file"]
    first = Window.partitionBy("item", "area").orderBy(*order)
    known = F.col("item").isNotNull()
    parts = delivered_parts(spark, table).withColumn("new", (known & (F.row_number().over(first) == 1)).cast("int"))
    files = parts.groupBy(*order).agg(
        F.count("item").alias("n_series"),
        F.sum("new").alias("n_new"),
        F.coalesce(F.sum(series_total("values", series_length(years))), F.lit(0.0)).alias("units_added"),
    )
    # One row per file is left, so one task may number them.
    return files.select(
        "source_file",
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "n_series",
        "n_new",
        "units_added",
        F.sum("units_added").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)).alias("units_after"),
    )

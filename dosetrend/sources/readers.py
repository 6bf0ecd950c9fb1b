"""Readers for the utilization facts, class lists, populations and series files.

All readers declare their schema. Parquet tables are read by column name;
delimited text files are read by position, which is how the yearly files
were delivered (their headers drift between years, see
``operators.clean.repair_swapped_columns``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetrend.constants import DEFAULT_YEARS
from dosetrend.functions.parsing import parse_double
from dosetrend.sources.schemas import (
    DIRECTORY_SCHEMA,
    FACT_SCHEMA,
    OPIOID_CATALOG_SCHEMA,
    RAW_FACT_SCHEMA,
    SERIES_LINES_SCHEMA,
)

# Name of a column that holds one year's values.
YEAR_NAME = re.compile(r"^\d{4}$")


def table_file(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_utilization(spark: SparkSession, path: str) -> DataFrame:
    """Landed utilization facts (parquet): 20 text fields plus delivery columns."""
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def read_utilization_csv(spark: SparkSession, path: str) -> DataFrame:
    """Yearly utilization CSV files under ``path`` (any depth), by position.

    Each file's header line is skipped. Quoted fields may hold commas, so a
    product name or location with a comma stays in its own field; a short
    row gets NULL in its missing fields. ``source_file`` and ``loaded_at``
    come from the file's name and modification time.
    """
    raw = (
        spark.read.schema(RAW_FACT_SCHEMA)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(
        *RAW_FACT_SCHEMA.fieldNames(),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def read_opioid_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The opioid class list (parquet): ndc, drug, strength, MME factor."""
    return spark.read.schema(OPIOID_CATALOG_SCHEMA).parquet(path)


def read_opioid_catalog_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Opioid class list files ``NDC,Drug,Strength_Per_Unit,MME_Conversion_Factor``."""
    return (
        spark.read.schema(OPIOID_CATALOG_SCHEMA)
        .option("header", header)
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def read_ndc_directory(spark: SparkSession, path: str) -> DataFrame:
    """The non-opioid product directory (parquet), 19 text fields."""
    return spark.read.schema(DIRECTORY_SCHEMA).parquet(path)


def read_ndc_directory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Quoted product-directory CSV files, one per substance, by position.

    The files open with a byte-order mark, which Spark's UTF-8 decoder drops,
    and their header row is skipped.
    """
    return (
        spark.read.schema(DIRECTORY_SCHEMA)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def read_population(spark: SparkSession, path: str) -> DataFrame:
    """Wide state population table: ``state`` plus one column per year."""
    return spark.read.parquet(path)


def read_population_csv(spark: SparkSession, path: str) -> DataFrame:
    """Population CSV with a header: a state column, then one column per year."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_series_lines(spark: SparkSession, path: str) -> DataFrame:
    """Archived series text lines kept as a table: path, line_no, line."""
    return spark.read.schema(SERIES_LINES_SCHEMA).parquet(path)


def number_lines(spark: SparkSession, path: str, file_col: str = "_metadata.file_path") -> DataFrame:
    """Text lines under ``path`` as ``(file, line_no, line)``; numbers restart at 1 per file.

    Numbering needs no window over a whole file, so one huge file is still
    read by many tasks. A file is read in splits, each by one task in file
    order, and ``monotonically_increasing_id`` grows by one per row within a
    task, so a row's place in its split is its id minus the smallest id of
    that split. Adding the line count of the file's earlier splits (a
    running sum over the small table of split counts, ordered by split
    start) gives its place in the file.
    """
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(
            F.col(file_col).alias("file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    splits = lines.groupBy("file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = lines.join(offsets, on=["file", "_start"])
    return numbered.select(
        "file",
        (F.col("_before") + (F.col("_id") - F.col("_first")) + 1).cast("long").alias("line_no"),
        "line",
    )


def read_series_text(spark: SparkSession, path: str) -> DataFrame:
    """Series text files under ``path`` as (path, line_no, line) rows.

    Line numbers restart at 1 in every file (see ``number_lines``).
    """
    return number_lines(spark, path).withColumnRenamed("file", "path")


def read_headed_series(spark: SparkSession, path: str) -> DataFrame:
    """Series files with a header line and one column per year: key columns, then ``values``.

    Every file's own header says which column holds which year, so files may
    order their columns differently; ``values`` ascend by year. Columns whose
    name is not a four-digit year are keys and stay text; all files need the
    same ones. Fields hold no commas. Empty or unreadable cells are NULL.
    """
    lines = number_lines(spark, path).withColumn("fields", F.split("line", ",", -1))
    headers = lines.where("line_no = 1").select("file", F.transform("fields", lambda name: F.trim(name)).alias("names"))
    first = headers.first()
    keys = [name for name in first["names"] if not YEAR_NAME.match(name)] if first else ["item"]
    years = F.array_sort(F.filter("names", lambda name: name.rlike(YEAR_NAME.pattern)))

    def cell(name: Column) -> Column:
        return F.get("fields", (F.array_position("names", name) - 1).cast("int"))

    rows = lines.where("line_no > 1").join(headers, "file")
    return rows.select(*[cell(F.lit(key)).alias(key) for key in keys], F.transform(years, lambda year: parse_double(cell(year))).alias("values"))


def read_keyed_series(spark: SparkSession, path: str, keys: Sequence[str], years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Headerless series lines whose first fields are the declared ``keys``: the keys as text, then ``values``.

    Nothing is guessed from the fields, so a numeric area code stays a key with
    its leading zeros. A line with another number of fields than the keys
    and one value per year is returned whole as ``rejected``, with null keys and
    values; ``rejected`` is null for all other lines. Unreadable values are null.
    """
    fields = F.split("value", ",", -1)
    fits = F.size("fields") == len(keys) + years[1] - years[0] + 1
    lines = spark.read.text(path).select("value", fields.alias("fields"))
    values = F.transform(F.slice("fields", len(keys) + 1, years[1] - years[0] + 1), lambda v: parse_double(v))
    named = [F.when(fits, F.get("fields", place)).alias(key) for place, key in enumerate(keys)]
    return lines.select(*named, F.when(fits, values).alias("values"), F.when(~fits, F.col("value")).alias("rejected"))


def read_correlation_pairs(spark: SparkSession, path: str, keys: Sequence[str] = ("left_item", "right_item")) -> DataFrame:
    """Pair files ``left,right,r`` with a declared schema; ``keys`` names the fields before ``r``.

    State-level files have four: left item and area, right item and area.
    Lines written by older tools end in a tab and leave ``r`` empty when it is
    undefined; trailing white space is ignored and an empty ``r`` is NULL.
    """
    return (
        spark.read.schema(", ".join(f"`{key}` string" for key in keys) + ", corr double")
        .option("header", False)
        .option("ignoreTrailingWhiteSpace", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("nullValue", "")
        .csv(path)
    )

"""Writers: parquet tables and the headerless text layouts older tools read.

Every writer creates its target folder and, by default, fails when it
already exists: a rerun never appends a second copy and never replaces
files it did not make. Jobs write each run to a folder of their own (see
``plans.tables``); pass ``mode="overwrite"`` only for a folder the caller
made itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders that one task may write to at the same time; rows for more than these are sorted first.
OPEN_FILES = 64


@contextmanager
def unsorted_folders(spark: SparkSession) -> Iterator[None]:
    """Tables written meanwhile with ``partitionBy`` are not sorted first: each task keeps a file open per folder."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def unsorted_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that never sorts rows by folder before it writes them.

    A stream's file sink looks the setting up at every batch, long after the
    call that started it has returned, so ``unsorted_folders`` does not reach it.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
    return own


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as the parquet table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def number_text(col: Column) -> Column:
    """Text of a double that parses back to the same double (NULL stays NULL)."""
    return col.cast("string")


def series_line(keys: Sequence[str], values: str = "values", sep: str = ",") -> Column:
    """One text line: the key fields, then every series value, separated."""
    value_text = F.array_join(F.transform(F.col(values), lambda v: number_text(v)), sep)
    return F.concat_ws(sep, *[F.col(k) for k in keys], value_text)


def write_lines(
    df: DataFrame, line: Column, path: str, order_by: Sequence[str] | None = None, mode: str = "errorifexists"
) -> None:
    """Write headerless text lines to ``path``, in key order when asked.

    A global ``orderBy`` range-partitions the rows, so part file i holds the
    i-th key range and the files read in name order give the lines in order.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(line.alias("value")).write.mode(mode).text(path)


def write_series_text(series: DataFrame, path: str, keys: Sequence[str], values: str = "values") -> None:
    """Series as ``key[,area],v1,...,vN`` lines, ascending by key."""
    write_lines(series, series_line(keys, values), path, order_by=list(keys))


def write_pair_lines(pairs: DataFrame, path: str, columns: Sequence[str], value: str = "corr") -> None:
    """Pairs as ``left,right,r`` lines ending in a tab; ``r`` empty when NULL."""
    text = F.concat(
        F.concat_ws(",", *[F.col(c) for c in columns], F.coalesce(number_text(F.col(value)), F.lit(""))),
        F.lit("\t"),
    )
    write_lines(pairs, text, path)


def write_tab_separated(df: DataFrame, path: str, columns: Sequence[str], order_by: Sequence[str] | None = None) -> None:
    """Lines of the given columns joined by a tab, e.g. ``year<TAB>sum``."""
    text = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    write_lines(df, text, path, order_by=order_by)

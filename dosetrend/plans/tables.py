"""Access to one folder of input tables and to the job's output folder."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from dosetrend.session import table_path
from dosetrend.sources.readers import (
    read_ndc_directory,
    read_opioid_catalog,
    read_population,
    read_series_lines,
    read_utilization,
    table_file,
)
from dosetrend.sources.writers import unsorted_folders


def current_folder(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of output ``name`` as the newest finished run over ``root`` wrote it, or None.

    A rerun thereby replaces the output for its readers, who never see a run
    that is still writing; the files of earlier runs stay until someone
    expires them. Text outputs are found in the same way as tables.
    """
    jvm = spark.sparkContext._jvm
    runs = jvm.org.apache.hadoop.fs.Path(f"{table_path(spark, root, name)}/run-*/_SUCCESS")
    found = runs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(runs)
    return max((status.getPath().getParent().toString() for status in found or []), default=None)


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` as the newest finished run over ``root`` wrote it, or None."""
    path = current_folder(spark, root, name)
    return spark.read.parquet(path) if path else None


class Tables:
    """The input tables under ``root`` (``<name>.parquet`` each) and output locations.

    Outputs go below the session's shared checkpoint folder, in a sub-folder
    named after ``root``, so jobs over different inputs never collide. A
    batch job's outputs are scoped to its run (``<name>/run-<id>``), so a
    run only ever writes new folders and never replaces files an earlier run
    made; tables that live across runs (streaming targets, checkpoints and
    upsert tables) use ``lasting_output``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.run_id = f"{time.time_ns():x}-{uuid.uuid4().hex[:8]}"
        self._written: set[str] = set()
        #: Finished series of each drug class, as far as this run has looked for them.
        self.series_folders: dict[str, str] = {}

    def utilization(self) -> DataFrame:
        return read_utilization(self.spark, table_file(self.root, "utilization"))

    def opioid_catalog(self) -> DataFrame:
        return read_opioid_catalog(self.spark, table_file(self.root, "opioid_catalog"))

    def ndc_directory(self) -> DataFrame:
        return read_ndc_directory(self.spark, table_file(self.root, "ndc_directory"))

    def state_population(self) -> DataFrame:
        return read_population(self.spark, table_file(self.root, "state_population"))

    def series_lines(self) -> DataFrame:
        return read_series_lines(self.spark, table_file(self.root, "series_lines"))

    def class_list(self, drug_type: str) -> DataFrame:
        """The list that defines a class: opioid catalog or product directory."""
        return self.opioid_catalog() if drug_type == "opioid" else self.ndc_directory()

    def output(self, name: str) -> str:
        """Folder of this run's output table ``name``."""
        return f"{table_path(self.spark, self.root, name)}/run-{self.run_id}"

    def lasting_output(self, name: str) -> str:
        """Folder of table ``name`` kept across runs (streams, checkpoints, upserts)."""
        return table_path(self.spark, self.root, name)

    def persist(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write this run's output table ``name`` from ``df`` and return it read back.

        Writing the same name twice in one run replaces the run's own copy.
        """
        path = self.output(name)
        writer = df.write.mode("overwrite" if path in self._written else "errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with unsorted_folders(self.spark):
            writer.parquet(path)
        self._written.add(path)
        return self.spark.read.parquet(path)

"""Where jobs keep the tables they write.

Jobs that must persist results (series tables, side tables, quarantine,
streaming checkpoints) write below one shared root.  The root is the
cluster's checkpoint folder, read from the session: ``spark.checkpoint.dir``
or the directory set with ``SparkContext.setCheckpointDir``.  A job never
invents a machine-local folder, because on a cluster every executor must see
the same files.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


class WorkRootMissing(RuntimeError):
    """Raised when the session names no shared folder for written tables."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and tables.

    It is the same for every application with the same setting, so streams
    and upsert tables go on where the last application stopped.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and (own := spark.sparkContext.getCheckpointDir()):
        root = own.rstrip("/").rpartition("/")[0]  # the context adds a new folder per application
    if not root:
        raise WorkRootMissing(
            "set spark.checkpoint.dir (a folder every executor can reach) "
            "before running jobs that write tables"
        )
    return root.rstrip("/")


def dataset_tag(source_dir: str) -> str:
    """A short stable name for an input folder, to keep outputs apart."""
    norm = os.path.normpath(source_dir)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "root"
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    return f"{safe}-{digest}"


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Output location of table ``name`` derived from ``source_dir``."""
    return f"{checkpoint_root(spark)}/dosetrend/{dataset_tag(source_dir)}/{name}"

"""Finished series of the drug classes, built in one scan of the facts and reused while their input files stay the same.

Facts that belong to a class are tagged with it, so one scan and one exchange
give the state series of every class asked for; grouping sets over that small
table give the national and the per-state series. The result is kept under a
mark of the input files (names, sizes, modification times). Later studies over the
same files read it; a new, changed or missing file gives another mark, and
the series are built again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrend.constants import DEFAULT_YEARS
from dosetrend.functions.keys import package_key, segment_key
from dosetrend.functions.series import series_sums
from dosetrend.operators.catalog import filter_by_catalog
from dosetrend.operators.clean import clean_facts
from dosetrend.operators.series import dense_series, series_length
from dosetrend.plans.tables import Tables, current_folder
from dosetrend.plans.trends import DRUG_TYPES, check_options, class_list_keys
from dosetrend.sources.readers import table_file

KEYS = {"state": ["item", "area"], "national": ["item"], "area": ["area"]}
SCHEMA = "item string, area string, values array<double>, level string"

#: Number of the rules for cleaning and matching facts; a new number sets aside all series built before.
RULES = 1


def files_mark(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short text that changes when a file below ``paths`` is added, changed or removed; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    mark = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    count, total = files.agg(F.count(F.lit(1)), mark).first()
    return f"{count}-{int(total or 0) % (1 << 64):016x}"


def tagged_facts(raw: DataFrame, class_lists: dict[str, DataFrame]) -> DataFrame:
    """Cleaned facts as ``class, item, area, year, units``: one row for each of the classes that lists the fact's package."""
    rules = {"opioid": package_key("ndc"), "nonopioid": segment_key("labeler_code", "product_code", "package_size")}
    tags = F.array(*[F.struct(F.lit(c).alias("class"), rules[c].alias("item")) for c in class_lists])
    facts = clean_facts(raw).select(F.explode(tags).alias("tag"), F.col("state").alias("area"), F.col("year").try_cast("int").alias("year"), "units")
    facts = facts.select(F.concat_ws(" ", "tag.class", "tag.item").alias("key"), "tag.*", "area", "year", "units").where("item IS NOT NULL")
    keys = None
    for drug_type, listed in class_lists.items():
        own = class_list_keys(listed, drug_type).select(F.concat_ws(" ", F.lit(drug_type), "item").alias("key"))
        keys = own if keys is None else keys.unionByName(own)
    return filter_by_catalog(facts, keys, on="key").drop("key")


def _rolled_up(state: DataFrame) -> DataFrame:
    """State series of one class with those per package (``national``) and per state (``area``) added."""
    sums = series_sums("values", series_length(DEFAULT_YEARS)).alias("values")
    level = F.when(F.grouping("area") == 1, "national").otherwise("area").alias("level")
    rolled = state.groupingSets([["item"], ["area"]], "item", "area").agg(sums, level)
    return state.select("item", "area", "values", F.lit("state").alias("level")).unionByName(rolled)


def series_folders(t: Tables, classes: Sequence[str]) -> dict[str, str]:
    """Folder of each class's finished series; those that no job has built from the same files are built in one scan."""
    lists = {"opioid": "opioid_catalog", "nonopioid": "ndc_directory"}
    names = {}
    for drug_type in classes:
        check_options(drug_type)
        if drug_type not in t.series_folders:
            mark = files_mark(t.spark, [table_file(t.root, table) for table in ("utilization", lists[drug_type])])
            names[drug_type] = f"class_series/{drug_type}-{RULES}-{mark}"
            found = current_folder(t.spark, t.root, names[drug_type])
            if found is not None:
                t.series_folders[drug_type] = found
    missing = [c for c in names if c not in t.series_folders]
    if missing:
        facts = tagged_facts(t.utilization(), {c: t.class_list(c) for c in missing})
        state = t.persist(dense_series(facts, ["class", "item", "area"], DEFAULT_YEARS), f"series_by_state_{'_'.join(missing)}")
        for drug_type in missing:
            path = t.output(names[drug_type])
            _rolled_up(state.where(F.col("class") == drug_type)).write.partitionBy("level").parquet(path)
            t.series_folders[drug_type] = path
    return t.series_folders


def finished_series(t: Tables, drug_type: str, level: str) -> DataFrame:
    """The finished series of one class at one level (``state``, ``national`` or ``area``) with the level's keys.

    Jobs that need both classes start from ``tables_with_series``, so that
    one scan builds them.
    """
    if level not in KEYS:
        raise ValueError(f"unknown level {level!r}; expected one of {tuple(KEYS)}")
    rows = t.spark.read.schema(SCHEMA).parquet(series_folders(t, [drug_type])[drug_type])
    return rows.where(F.col("level") == level).select(*KEYS[level], "values")


def tables_with_series(spark: SparkSession, root: str) -> Tables:
    """The tables below ``root``, with the series of both classes finished."""
    t = Tables(spark, root)
    series_folders(t, DRUG_TYPES)
    return t

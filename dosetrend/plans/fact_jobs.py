"""Jobs on the raw fact table and the side tables.

Landing (validate, quarantine, merge versions), loading the class lists,
populations and archived series, auditing the key rules, state totals for
one year and their comparison with population change, and text exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetrend.constants import DEFAULT_K, DEFAULT_YEARS
from dosetrend.functions.keys import (
    canonical_directory_key,
    canonical_segment_key,
    directory_key,
    segment_key,
)
from dosetrend.operators.aggregate import rank_ascending, state_year_units, units_per_population_change, yearly_totals as sum_per_year
from dosetrend.operators.catalog import broadcast_if_bounded, class_keys as merged_class_keys
from dosetrend.operators.clean import classify_facts, clean_facts, rejected_facts, valid_facts
from dosetrend.operators.reference_data import clean_directory, opioid_lookup, parse_series_lines, population_long
from dosetrend.operators.versions import latest_versions
from dosetrend.plans.tables import Tables
from dosetrend.plans.trend_jobs import class_series
from dosetrend.sources.schemas import FACT_COLUMNS
from dosetrend.sources.readers import number_lines
from dosetrend.sources.writers import write_series_text, write_tab_separated

YEARS = DEFAULT_YEARS


# ---------------------------------------------------------------- landing


def land_facts(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Write valid facts (partitioned by year) and the quarantine; return both read back.

    One classification feeds both writes; each write re-reads the source
    instead of caching it, which is cheaper than holding the facts in memory
    at scale. A rerun writes both tables to new folders, which readers then find.
    """
    classified = classify_facts(t.utilization())
    valid = t.persist(valid_facts(classified), "facts", partition_by=["year"])
    rejected = t.persist(rejected_facts(classified, FACT_COLUMNS), "facts_quarantine")
    return valid, rejected


def ingest_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Typed, repaired and validated fact table; every valid row kept."""
    valid, _ = land_facts(Tables(spark, root))
    columns = [
        "utilization_type", "state", "labeler_code", "product_code", "package_size", "ndc", "product_name",
        "year", "quarter", "suppressed", "units", "source_file", "loaded_at",
    ]
    return valid.select(*columns)


def quarantine_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows that fail validation, as stored, with the first rule they break."""
    _, rejected = land_facts(Tables(spark, root))
    return rejected


def current_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Write the current fact table: one row per fact key, the latest load wins.

    A rerun writes the same rows to a new folder, which readers then find.
    """
    t = Tables(spark, root)
    return t.persist(latest_versions(t.utilization().select(*FACT_COLUMNS)), "current_facts")


# ---------------------------------------------------------------- side tables


def load_opioid_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Opioid class list as a lookup: one row per distinct code text, taken verbatim."""
    return opioid_lookup(Tables(spark, root).opioid_catalog())


def load_ndc_directory(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned product directory with plain and canonical package keys."""
    return clean_directory(Tables(spark, root).ndc_directory())


def class_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (class, item) keys of both drug classes, as the fact filter uses them."""
    t = Tables(spark, root)
    return merged_class_keys(t.opioid_catalog(), t.ndc_directory())


def load_population(spark: SparkSession, root: str) -> DataFrame:
    """State populations as one row per state and year."""
    return population_long(Tables(spark, root).state_population(), "state")


# ---------------------------------------------------------------- archived series


def parsed_archive(t: Tables) -> DataFrame:
    """Parse archived series lines; bad lines are written aside with their reason."""
    parsed = parse_series_lines(t.series_lines())
    t.persist(parsed.filter(F.col("reason").isNotNull()), "series_archive_rejected")
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def read_series_archive(spark: SparkSession, root: str) -> DataFrame:
    """Good archived series lines as keyed yearly value arrays."""
    return parsed_archive(Tables(spark, root))


# Folder of archived national opioid series, and the folder of share files.
ARCHIVE_OPIOID_NATIONAL = "trend_opioid_national"
ARCHIVE_SHARES = "normalized"


def archived_opioid_national(t: Tables) -> DataFrame:
    """Good archived lines of national opioid series, shares left out."""
    parts = F.split(F.col("path"), "/")
    folder = F.get(parts, F.size(parts) - 2)
    return parsed_archive(t).filter((folder == ARCHIVE_OPIOID_NATIONAL) & ~F.array_contains(parts, ARCHIVE_SHARES))


def top_k_archived_series(spark: SparkSession, root: str) -> DataFrame:
    """The ten archived national opioid series with the largest all-years total."""
    national = archived_opioid_national(Tables(spark, root))
    with_total = national.withColumn("total", F.aggregate("values", F.lit(0.0), lambda acc, v: acc + v))
    order = [F.col("total").desc(), F.col("key").desc(), F.col("path").asc(), F.col("line_no").asc()]
    top = with_total.orderBy(*order).limit(DEFAULT_K)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("path", "line_no", "key", "values", "total", "rank")


# ---------------------------------------------------------------- key audits


def unmatched_catalog_codes(spark: SparkSession, root: str) -> DataFrame:
    """Directory codes no fact matches under the plain key rule, and whether the canonical rule would.

    The facts are scanned once: each row yields its plain and its canonical
    key, tagged, and a broadcast semi join against the (size-checked)
    directory keys keeps only the keys that match something. What reaches the
    shuffle is bounded by the directory, not by the facts.
    """
    t = Tables(spark, root)
    codes = t.ndc_directory().select("ndc_package_code").distinct()
    codes = codes.select(
        "ndc_package_code",
        directory_key("ndc_package_code").alias("item"),
        canonical_directory_key("ndc_package_code").alias("canonical_item"),
    )
    wanted = (
        codes.select(F.lit("plain").alias("rule"), F.col("item").alias("key"))
        .unionByName(codes.select(F.lit("canonical").alias("rule"), F.col("canonical_item").alias("key")))
        .filter(F.col("key").isNotNull())
        .distinct()
    )
    facts = t.utilization()
    fact_keys = facts.select(
        F.explode(
            F.array(
                F.struct(F.lit("plain").alias("rule"), segment_key("labeler_code", "product_code", "package_size").alias("key")),
                F.struct(F.lit("canonical").alias("rule"), canonical_segment_key("labeler_code", "product_code", "package_size").alias("key")),
            )
        ).alias("_k")
    ).select("_k.rule", "_k.key")
    matched = fact_keys.join(broadcast_if_bounded(wanted), ["rule", "key"], "left_semi").distinct()
    plain_hit = matched.filter(F.col("rule") == "plain").select(F.col("key").alias("item"))
    canonical_hit = matched.filter(F.col("rule") == "canonical").select(
        F.col("key").alias("canonical_item"), F.lit(True).alias("canonical_match")
    )
    unmatched = codes.join(plain_hit, "item", "left_anti")
    flagged = unmatched.join(canonical_hit, "canonical_item", "left")
    return flagged.select("ndc_package_code", "item", F.coalesce("canonical_match", F.lit(False)).alias("canonical_match"))


def colliding_segment_keys(spark: SparkSession, root: str) -> DataFrame:
    """Plain non-opioid keys that more than one package code produces."""
    facts = Tables(spark, root).utilization()
    keyed = facts.select(segment_key("labeler_code", "product_code", "package_size").alias("item"), "ndc")
    per_key = keyed.groupBy("item").agg(F.count_distinct("ndc").alias("n_codes"), F.count(F.lit(1)).alias("n_rows"))
    return per_key.filter(F.col("n_codes") >= 2)


# ---------------------------------------------------------------- state totals


REPORT_YEAR = 2015
GROWTH_YEARS = (2000, 2015)


def state_units_for_year(spark: SparkSession, root: str) -> DataFrame:
    """Reimbursed units per state in 2015, all drugs, ranked from smallest."""
    units = state_year_units(Tables(spark, root).utilization(), [REPORT_YEAR])
    present = units.filter(F.col(f"units_{REPORT_YEAR}").isNotNull()).select(
        "state", F.col(f"units_{REPORT_YEAR}").alias("units")
    )
    return rank_ascending(present, "units", "state")


def growth_vs_population(spark: SparkSession, root: str) -> DataFrame:
    """Per state: change in units 2000 to 2015 over the change in population."""
    t = Tables(spark, root)
    y0, y1 = GROWTH_YEARS
    units = state_year_units(t.utilization(), [y0, y1])
    population = population_long(t.state_population(), "state")
    return units_per_population_change(units, population, y0, y1, "state")


# ---------------------------------------------------------------- totals and exports


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total units per year over all unsuppressed facts (flag exactly 'false'), written as text."""
    t = Tables(spark, root)
    totals = sum_per_year(clean_facts(t.utilization(), flag_mode="false", drop_unassigned=False))
    out = t.persist(totals, "yearly_totals")
    write_tab_separated(out, t.output("yearly_totals_text"), ["year", "units"], order_by=["year"])
    return out


def export_series_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the opioid national series as headerless text lines in item order; read them back.

    ``line_no`` is the line's position in the export: part files hold
    consecutive key ranges, so a line's number is its position in its file
    plus the line count of all earlier files (numbered per split, then a
    running sum over the small per-file count table, one row per part file).
    """
    t = Tables(spark, root)
    path = t.output("trend_opioid_national_text")
    write_series_text(class_series(t, "opioid", "national"), path, ["item"])
    in_file = number_lines(spark, path, file_col="_metadata.file_name")
    counts = in_file.groupBy("file").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "file",
        (F.sum("_c").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = in_file.join(offsets, "file")
    return numbered.select(
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("line_no")).cast("int").alias("line_no"),
        F.substring_index("line", ",", 1).alias("item"),
        "line",
    )


"""Correlation studies: which series move together, which move against each other.

Every study turns both sides into shares of their own total (which leaves a
Pearson correlation unchanged when the total is positive, and makes the
series comparable), optionally narrows each side to its top ten, and pairs
them with ``operators.correlate.pair_correlations``. Studies over bounded
sets (top ten, states) also write a matrix view for display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrend.constants import DEFAULT_K, DEFAULT_YEARS, OPPOSED_BELOW
from dosetrend.operators.correlate import correlation_matrix, label_pairs, pair_correlations
from dosetrend.operators.series import normalize_share, top_k_series
from dosetrend.plans.series_store import tables_with_series
from dosetrend.plans.tables import Tables
from dosetrend.plans.trend_jobs import area_series, class_series
from dosetrend.sources.readers import read_correlation_pairs
from dosetrend.sources.writers import write_lines, write_pair_lines

YEARS = DEFAULT_YEARS


def shares(series: DataFrame) -> DataFrame:
    return normalize_share(series, YEARS)


def _national_shares(t: Tables, drug_type: str) -> DataFrame:
    return shares(class_series(t, drug_type, "national"))


def _write_matrix(t: Tables, pairs: DataFrame, row: str, column: str, name: str) -> None:
    """Write the display grid of a bounded pair set."""
    t.persist(correlation_matrix(pairs, row, column), name)


# ---------------------------------------------------------------- national, all pairs


def correlate_opioid_nonopioid(spark: SparkSession, root: str) -> DataFrame:
    """Every opioid national share series against every non-opioid one (written)."""
    t = tables_with_series(spark, root)
    pairs = pair_correlations(_national_shares(t, "opioid"), _national_shares(t, "nonopioid"), ["item"], ["item"], YEARS)
    return t.persist(pairs, "corr_opioid_nonopioid")


def correlate_opioid_opioid(spark: SparkSession, root: str) -> DataFrame:
    """Every opioid national share series against every other, both orders and self pairs."""
    t = Tables(spark, root)
    return pair_correlations(_national_shares(t, "opioid"), None, ["item"], years=YEARS)


def correlate_nonopioid_nonopioid(spark: SparkSession, root: str) -> DataFrame:
    """Every non-opioid national share series against every other."""
    t = Tables(spark, root)
    return pair_correlations(_national_shares(t, "nonopioid"), None, ["item"], years=YEARS)


def anticorrelated_opioid_nonopioid(spark: SparkSession, root: str) -> DataFrame:
    """Opioid and non-opioid packages whose shares move strongly against each other (r < -0.89)."""
    t = tables_with_series(spark, root)
    pairs = pair_correlations(
        _national_shares(t, "opioid"), _national_shares(t, "nonopioid"), ["item"], ["item"], YEARS, below=OPPOSED_BELOW
    )
    return t.persist(pairs, "anticorrelated_opioid_nonopioid")


def _skimmed(t: Tables, drug_type: str, name: str) -> DataFrame:
    pairs = pair_correlations(_national_shares(t, drug_type), None, ["item"], years=YEARS, below=OPPOSED_BELOW)
    labelled = label_pairs(pairs, ["left_item"], ["right_item"], pair_sep="-")
    out = t.persist(labelled, name)
    write_lines(out, F.concat_ws(",", F.col("pair"), F.col("corr").cast("string")), t.output(name + "_text"))
    return out


def skimmed_opioid_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Strongly opposed opioid package pairs as ``left-right`` labels (both orders)."""
    return _skimmed(Tables(spark, root), "opioid", "skimmed_opioid_pairs")


def skimmed_nonopioid_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Strongly opposed non-opioid package pairs as ``left-right`` labels."""
    return _skimmed(Tables(spark, root), "nonopioid", "skimmed_nonopioid_pairs")


def state_pairs_anticorrelated(spark: SparkSession, root: str) -> DataFrame:
    """All strongly opposed (opioid package, state) x (non-opioid key, state) pairs."""
    t = tables_with_series(spark, root)
    left = shares(class_series(t, "opioid", "state"))
    right = shares(class_series(t, "nonopioid", "state"))
    return pair_correlations(left, right, ["item", "area"], ["item", "area"], YEARS, below=OPPOSED_BELOW)


def read_correlation_pairs_back(spark: SparkSession, root: str) -> DataFrame:
    """Write the opioid x non-opioid pairs as tab-ended text lines and read them back typed."""
    t = tables_with_series(spark, root)
    pairs = pair_correlations(_national_shares(t, "opioid"), _national_shares(t, "nonopioid"), ["item"], ["item"], YEARS)
    path = t.output("corr_opioid_nonopioid_text")
    write_pair_lines(pairs, path, ["left_item", "right_item"])
    return read_correlation_pairs(spark, path)


# ---------------------------------------------------------------- per-state totals


def corr_sum_state(spark: SparkSession, root: str) -> DataFrame:
    """Each state's opioid total series against each state's non-opioid total series."""
    t = tables_with_series(spark, root)
    pairs = pair_correlations(shares(area_series(t, "opioid")), shares(area_series(t, "nonopioid")), ["area"], ["area"], YEARS)
    out = t.persist(pairs, "corr_sum_state")
    _write_matrix(t, out, "left_area", "right_area", "corr_sum_state_matrix")
    return out


def corr_sum_state_opioids(spark: SparkSession, root: str) -> DataFrame:
    """Every state's opioid total series against every other state's."""
    t = Tables(spark, root)
    pairs = pair_correlations(shares(area_series(t, "opioid")), None, ["area"], years=YEARS)
    out = t.persist(pairs, "corr_sum_state_opioids")
    _write_matrix(t, out, "left_area", "right_area", "corr_sum_state_opioids_matrix")
    return out


# ---------------------------------------------------------------- top ten studies


def _top(series: DataFrame, keys: list[str]) -> DataFrame:
    return top_k_series(series, keys, DEFAULT_K, YEARS).select(*keys, "values")


def topk_national_pairs(t: Tables) -> DataFrame:
    """Correlations of the ten largest national series of each class."""
    left = shares(_top(class_series(t, "opioid", "national"), ["item"]))
    right = shares(_top(class_series(t, "nonopioid", "national"), ["item"]))
    return pair_correlations(left, right, ["item"], ["item"], YEARS)


def corr_topk_national(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest opioid national series against the ten largest non-opioid ones."""
    t = tables_with_series(spark, root)
    out = t.persist(topk_national_pairs(t), "corr_topk_national")
    _write_matrix(t, out, "left_item", "right_item", "corr_topk_national_matrix")
    return out


def correlation_matrix_topk_national(spark: SparkSession, root: str) -> DataFrame:
    """Grid of the top-ten national study: a row per opioid package, a column per non-opioid key."""
    return correlation_matrix(topk_national_pairs(tables_with_series(spark, root)), "left_item", "right_item")


def _state_top_pairs(t: Tables, right_class: str | None) -> DataFrame:
    left_top = _top(class_series(t, "opioid", "state"), ["item", "area"])
    left = shares(left_top)
    if right_class is None:
        pairs = pair_correlations(left, None, ["item", "area"], years=YEARS)
    else:
        right = shares(_top(class_series(t, right_class, "state"), ["item", "area"]))
        pairs = pair_correlations(left, right, ["item", "area"], ["item", "area"], YEARS)
    return label_pairs(pairs, ["left_item", "left_area"], ["right_item", "right_area"], key_sep=" ")


def corr_topk_state(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest opioid (package, state) series against the ten largest non-opioid ones, labelled."""
    t = tables_with_series(spark, root)
    out = t.persist(_state_top_pairs(t, "nonopioid"), "corr_topk_state")
    _write_matrix(t, out, "left_label", "right_label", "corr_topk_state_matrix")
    return out


def corr_topk_state_opioid(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest opioid (package, state) series against each other, labelled."""
    t = Tables(spark, root)
    out = t.persist(_state_top_pairs(t, None), "corr_topk_state_opioid")
    _write_matrix(t, out, "left_label", "right_label", "corr_topk_state_opioid_matrix")
    return out


def corr_topk_sum_state(spark: SparkSession, root: str) -> DataFrame:
    """Ten states with most opioid units against ten states with most non-opioid units."""
    t = tables_with_series(spark, root)
    left = shares(_top(area_series(t, "opioid"), ["area"]))
    right = shares(_top(area_series(t, "nonopioid"), ["area"]))
    out = t.persist(pair_correlations(left, right, ["area"], ["area"], YEARS), "corr_topk_sum_state")
    _write_matrix(t, out, "left_area", "right_area", "corr_topk_sum_state_matrix")
    return out


def corr_topk_sum_state_opioid(spark: SparkSession, root: str) -> DataFrame:
    """The opioid series of the ten states with most opioid units, against each other."""
    t = Tables(spark, root)
    left = shares(_top(area_series(t, "opioid"), ["area"]))
    out = t.persist(pair_correlations(left, None, ["area"], years=YEARS), "corr_topk_sum_state_opioid")
    _write_matrix(t, out, "left_area", "right_area", "corr_topk_sum_state_opioid_matrix")
    return out

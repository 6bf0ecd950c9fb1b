"""Declared schemas of every input, so no reader infers types."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 fields of a yearly utilization file, by position. Every field is
# text as delivered; cleaning decides what is a number.
RAW_FACT_FIELDS = (
    "utilization_type",
    "state",
    "labeler_code",
    "product_code",
    "package_size",
    "year",
    "quarter",
    "product_name",
    "suppression_used",
    "units_reimbursed",
    "number_of_prescriptions",
    "total_amount_reimbursed",
    "medicaid_amount_reimbursed",
    "non_medicaid_amount_reimbursed",
    "quarter_begin",
    "quarter_begin_date",
    "latitude",
    "longitude",
    "location",
    "ndc",
)

# Delivery columns added when the yearly files are landed as one table.
DELIVERY_FIELDS = ("source_file", "loaded_at")

FACT_COLUMNS = RAW_FACT_FIELDS + DELIVERY_FIELDS

RAW_FACT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RAW_FACT_FIELDS])

FACT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RAW_FACT_FIELDS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

OPIOID_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("ndc", T.StringType()),
        T.StructField("drug", T.StringType()),
        T.StructField("strength_per_unit", T.DoubleType()),
        T.StructField("mme_conversion_factor", T.DoubleType()),
    ]
)

# The 19 quoted fields of a product-directory file, by position.
DIRECTORY_FIELDS = (
    "proprietary_name",
    "ndc_package_code",
    "strength",
    "dosage_form",
    "route",
    "appl_no",
    "labeler_name",
    "product_ndc",
    "nonproprietary_name",
    "substance_name",
    "product_type_name",
    "start_marketing_date",
    "end_marketing_date",
    "market_category",
    "package_description",
    "pharm_class",
    "dea",
    "sample_package",
    "listing_record_certified_through",
)

DIRECTORY_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in DIRECTORY_FIELDS])

SERIES_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

"""Readers and writers."""

from dosetrend.sources.readers import (
    read_correlation_pairs,
    read_headed_series,
    read_keyed_series,
    read_ndc_directory,
    read_ndc_directory_csv,
    read_opioid_catalog,
    read_opioid_catalog_csv,
    read_population,
    read_population_csv,
    read_series_lines,
    read_series_text,
    read_utilization,
    read_utilization_csv,
    table_file,
)
from dosetrend.sources.writers import (
    write_lines,
    write_pair_lines,
    write_series_text,
    write_tab_separated,
    write_table,
)

__all__ = [
    "read_correlation_pairs",
    "read_headed_series",
    "read_keyed_series",
    "read_ndc_directory",
    "read_ndc_directory_csv",
    "read_opioid_catalog",
    "read_opioid_catalog_csv",
    "read_population",
    "read_series_lines",
    "read_series_text",
    "read_utilization",
    "read_utilization_csv",
    "table_file",
    "write_lines",
    "write_pair_lines",
    "write_series_text",
    "write_tab_separated",
    "write_table",
]

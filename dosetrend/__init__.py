"""dosetrend: trend analysis of drug-utilization records on Apache Spark.

The library turns raw quarterly reimbursement facts (one row per drug
package, state, year, quarter and utilization type) into dense yearly
series per drug class, then ranks, normalizes, correlates and fits them.
Every operator is a plain function from DataFrame to DataFrame built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the
whole chain and the work scales with the cluster.

Subpackages:

- ``sources``   readers and writers (parquet tables, raw CSV, series text)
- ``functions`` column expressions: code keys, number parsing, series math,
                Student t probabilities
- ``operators`` DataFrame operators: cleaning, class filters, aggregation,
                series reshaping, correlation, regression, version merge
- ``plans``     end-to-end jobs that chain the operators and write tables
- ``streaming`` Structured Streaming jobs that keep tables current
"""

from dosetrend.constants import DEFAULT_YEARS, SWAPPED_YEARS

__all__ = ["DEFAULT_YEARS", "SWAPPED_YEARS"]

"""Merging revisions and repeated deliveries into one current row per key.

The latest version of a key is the row with the greatest ``(loaded_at,
source_file)``. Taking a maximum is associative, commutative and
idempotent, so the merge does not depend on row order or on how the input
is split, and merging the same rows twice changes nothing, which is what
makes replays of a streaming batch harmless.

The rows are dealt out by key first, and each task then aggregates
``max_by(row, struct(order...))`` over its share. Spark sorts rows to
aggregate them by such a buffer; before the exchange it would sort whole input
splits, nearly all in vain, as most keys have a single version. Rows that tie on the whole version are copies of one
delivered row, so which of them ``max_by`` keeps does not matter. (Comparing
only the version, rather than the whole row, is about a third cheaper than
a maximum over the packed row.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrend.constants import FACT_KEY, VERSION_ORDER


def latest_versions(
    df: DataFrame,
    key: Sequence[str] = FACT_KEY,
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` columns.

    Output columns keep the input's names and order.
    """
    columns = df.columns
    rest = [c for c in columns if c not in key]
    row = F.struct(*[F.col(c) for c in rest])
    version = F.struct(*[F.col(c) for c in order])
    best = df.repartition(*key).groupBy(*key).agg(F.max_by(row, version).alias("_v"))
    return best.select(*[F.col(c) if c in key else F.col("_v." + c).alias(c) for c in columns])

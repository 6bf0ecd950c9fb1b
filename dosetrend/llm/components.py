"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrend.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id in ``links``, a table of long pairs (a, b).

    Each round hangs all neighbours under the smallest one seen, so the number
    of rounds grows with the logarithm of the longest chain. Every round is
    written to the shared folder; the driver sees only a count and a checksum.
    Links of an id with itself, or with null, are left out.
    """
    stars = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"), "a", "b")
    stars = written(stars.where(F.col("a") != F.col("b")).select("u", "v").distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("s"))
        small = small.select(F.col("s.u").alias("u"), F.col("s.m").alias("v")).where(F.col("u") != F.col("v"))
        stars = written(small.distinct(), "links")

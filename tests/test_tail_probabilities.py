"""Student t probabilities far out, against numeric integration of the density."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dosetrend.functions.stats import t_two_sided_p, t_two_sided_p_col


def integrated(t: float, df: int) -> float:
    nodes, weights = np.polynomial.legendre.leggauss(200)
    s = (nodes + 1) / 2
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    density = scale * (1 + (t / s) ** 2 / df) ** (-(df + 1) / 2)
    return float((weights * density * t / s**2).sum())


@pytest.mark.parametrize("df", [1, 2, 9, 19])
def test_tails_keep_their_digits(spark, df):
    values = [1.5, 5.0, 20.0, 100.0, 200.0]
    rows = spark.createDataFrame([(v,) for v in values], "t double").select("t", t_two_sided_p_col(F.col("t"), df).alias("p")).collect()
    for row in rows:
        assert row["p"] == pytest.approx(integrated(row["t"], df), rel=1e-8)
        assert t_two_sided_p(row["t"], df) == pytest.approx(row["p"], rel=1e-8)

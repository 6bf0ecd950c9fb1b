"""Hard negatives against plain inner products over small random vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dosetrend.llm import hard_negatives
from dosetrend.llm.hard_negatives import mine_hard_negatives


def _expected(rows: list[tuple], positives: int, k: int) -> set[tuple]:
    usable = [(i, label, [int(x) for x in v]) for i, label, v in rows if label is not None and v]
    found = set()
    for a, label, vector in usable:
        if a % 10:
            continue
        scores = [(-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in usable if i != a and len(v) == len(vector)]
        for top, positive, _ in sorted(s for s in scores if s[2] == label)[:positives]:
            inside = sorted(s for s in scores if s[2] != label and 30 * -top <= 100 * -s[0] <= 90 * -top)
            found |= {(a, positive, n + 1, i, -top, -s) for n, (s, i, _) in enumerate(inside[:k])}
    return found


@pytest.mark.parametrize("tile", [4 << 20, 3_000])
def test_negatives_match_plain_products(spark, tile, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", tile)
    monkeypatch.setattr(hard_negatives, "ROW_BYTES", 2 * tile)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(4, 10)) * 3
    rows = [(k, int(k % 4), [float(x) for x in np.floor(centres[rng.integers(4)] + rng.normal(size=10) * 2)]) for k in range(200)]
    rows += [(k, 1, rows[3][2]) for k in range(200, 230)] + [(230, 9, [1.0] * 10), (240, None, [1.0] * 10), (250, 1, None), (260, 1, []), (270, 2, [0.0] * 10)]
    rows += [(280, 1, [5.0, 1.0]), (281, 1, [4.0, 1.0]), (282, 2, [3.0, 0.0]), (283, 1, [float(1 << 28)] * 10), (284, 2, [float(1 << 27)] * 10)]
    vectors = spark.createDataFrame(rows, "id long, label long, vector array<double>").repartition(4)
    found = mine_hard_negatives(vectors, F.col("id") % 10 == 0, positives=3, k=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == _expected(rows, 3, 4)


def test_summaries_bound_every_product():
    rng = np.random.default_rng(7)
    vectors = rng.integers(-50, 50, (30, 21)).astype(float)
    means, rests = hard_negatives.summarise(vectors)
    import pyarrow as pa

    table = pa.table({"id": np.arange(30), "label": np.zeros(30, np.int64), **{n: [list(x) for x in m] for n, m in (("vector", vectors), ("means", means), ("rests", rests))}})
    side = hard_negatives.Side.of(table)
    pairs = np.nonzero(np.ones((30, 30), bool))
    exact = hard_negatives.exact_scores(side, side, pairs)
    widths = []
    for level in range(2):
        least, most = hard_negatives.bounds(side, side, level, pairs)
        assert (least <= exact).all() and (exact <= most).all()
        widths.append((most - least).mean())
    assert widths[1] < widths[0]


def test_empty_table_and_repeated_anchor(spark):
    schema = "id long, label long, vector array<double>"
    assert mine_hard_negatives(spark.createDataFrame([], schema), F.col("id") == 0).count() == 0
    rows = [(0, 1, [2.0, 0.0]), (0, 1, [2.0, 0.0]), (1, 1, [3.0, 0.0]), (1, 1, [3.0, 0.0]), (2, 2, [1.0, 5.0]), (3, 2, [9.0, 0.0])]
    found = mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("id") == 0).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 2, 6, 2)] * 2

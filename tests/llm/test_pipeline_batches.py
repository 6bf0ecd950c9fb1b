"""The text pipeline hands long texts to Python in small batches."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline


def test_stages_bound_the_bytes_of_a_batch(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    docs = spark.range(0, 400, 1, 1).selectExpr("id AS doc_id", "repeat('long text ', 10000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    try:
        stage = corpus_pipeline.in_small_batches(lambda spark, docs, sf_dir: docs.mapInArrow(sizes, "size long"))
        found = [row["size"] for row in stage(spark, docs, "").collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(found) > 40_000_000 and max(found) < 2 * corpus_pipeline.BATCH_BYTES

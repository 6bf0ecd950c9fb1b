"""From raw documents to token lists: five stages, each over all that the one before it kept.

Every stage is ``(spark, docs, sf_dir) -> DataFrame``. Its result is written
and read again as the next one's documents; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrend.llm import bpe, decontamination, jaccard_join, language, secrets
from dosetrend.llm.jobs import tokenizer_file
from dosetrend.llm.storage import small_side, written

#: A document stays if its language has at least this mean probability.
LEAST_LANGUAGE_SCORE = 0.3
REDACTED = "[secret]"
#: Bytes of texts that a task hands to Python at once, about.
BATCH_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with batches of ``BATCH_BYTES`` at most, as both sides hold whole batches in memory.

    The session keeps the setting, because a stage's result is computed after the stage has returned.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or without a recognisable language.

    If no document is labelled with a language, all that have a letter stay.
    """
    model = language.fit_language(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = language.label_languages(docs, model)
    return labelled.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies (five-word shingles, similarity 0.8)."""
    linked = jaccard_join.link_documents(docs, size=5, percent=80)
    copies = linked.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    copies = written(copies, "copies")
    return docs.join(small_side(copies), "doc_id", "left_anti").select(*docs.columns)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.contaminated_documents(docs, benchmark).select("doc_id").distinct()
    return docs.join(small_side(written(leaks, "leaks")), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every likely secret in the texts; all documents stay."""
    return secrets.redact(docs, REDACTED).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@in_small_batches
def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs, tokenizer_file()).select("doc_id", "lang", "source", "token_ids")


STAGES: list[tuple[str, Stage]] = [
    ("languages", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

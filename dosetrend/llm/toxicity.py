"""Toxic passages as maximum-scoring segments of word log-odds.

Word weights are log-odds between toxic and clean documents under an
informative Dirichlet prior. One linear scan per document finds every maximal
segment whose weights add up highest; extreme-value statistics of such segments
in clean documents turn their scores into significance, and a logistic curve
turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrend.llm.storage import written
from dosetrend.llm.text_hashing import BYTE_CODES, flat_bytes, lower_ascii, slices, span_hashes, tokens

#: Labelled documents that a model is fitted on, at most.
SAMPLE = 12_000
#: Strength of the prior, as a share of all counted words, and the least z-score of a weight.
PRIOR_SHARE = 0.05
LEAST_Z = 4.0
#: What every word costs a segment, so that chance finds end it.
COST = 0.25
SEGMENT = pa.struct([("first_byte", pa.int64()), ("last_byte", pa.int64()), ("weight", pa.float64())])


@dataclass
class ToxicityModel:
    """Weights by sorted word hash, extreme-value parameters and the calibration curve."""

    words: np.ndarray
    weights: np.ndarray
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def token_scores(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(hashes), -COST)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.weights[at], 0.0) - COST

    def significance(self, segments: np.ndarray, words: int) -> float:
        """Sum over segments of -log(expected number of chance segments as good), where that is below one."""
        return float(np.maximum(self.decay * segments - np.log(self.scale * max(words, 1)), 0).sum())

    def probability(self, significance: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * significance + self.offset, -30, 30)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score), in time linear in the number of scores."""
    total = np.r_[0.0, np.cumsum(scores)]
    found: list[list] = []  # start, end, sum before, sum after, index of the nearest earlier one that starts lower
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, total[at], total[at + 1]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                found.append([start, at + 1, low, high, k])
                break
            start, low = found[k][0], found[k][2]
            del found[k:]
    return [(start, end, float(high - low)) for start, end, low, high, _ in found]


def _documents(batch: pa.RecordBatch, text: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First and last row, word hashes, their rows, and their first and last bytes in their texts, slice by slice."""
    data, offsets = flat_bytes(batch.column(text))
    for start, end in slices(offsets):
        own = offsets[start : end + 1]
        lower = lower_ascii(data[own[0] : own[-1]])
        starts, ends, rows = tokens(lower, own - own[0])
        yield start, end, span_hashes(BYTE_CODES[lower], starts, ends), rows, np.stack([starts, ends]) - (own - own[0])[rows]


def _segments(docs: DataFrame, key: str, text: str, model) -> DataFrame:
    """``key``, number of words and the maximal segments of every document, with their first and last bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, hashes, rows, places in _documents(batch, text):
                scores = model.value.token_scores(hashes)
                bounds = np.searchsorted(rows, np.arange(end - start + 1))
                hot = np.zeros(end - start, bool)
                hot[rows[scores > 0]] = True
                lists = [
                    [(places[0, a + first], places[1, a + last - 1], s) for first, last, s in maximal_segments(scores[a:b])] if h else []
                    for a, b, h in zip(bounds, bounds[1:], hot)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(start, end - start), pa.array(np.diff(bounds)), pa.array(lists, pa.list_(SEGMENT))],
                    names=[key, "n_words", "segments"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, n_words long, segments array<struct<first_byte: long, last_byte: long, weight: double>>")


def _word_counts(docs: DataFrame, text: str, label: str) -> DataFrame:
    """In how many toxic and clean documents every word stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(label).to_numpy(zero_copy_only=False)
            for start, _, hashes, rows, _ in _documents(batch, text):
                order = np.lexsort((rows, hashes))
                hashes, rows = hashes[order], rows[order]
                fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])][: len(rows)]
                words, place = np.unique(hashes[fresh], return_inverse=True)
                bad = np.bincount(place, weights=toxic[start + rows[fresh]], minlength=len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(bad), pa.array(np.bincount(place, minlength=len(words)) - bad)],
                    names=["word", "toxic", "clean"],
                )

    counts = docs.select(text, label).mapInArrow(count, "word long, toxic long, clean long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _weights(words: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds with a Dirichlet prior in proportion to overall counts; uncertain weights are left out."""
    both = toxic + clean
    prior = PRIOR_SHARE * both
    odds = [np.log((n + prior) / np.maximum(n.sum() + prior.sum() - n - prior, 1e-9)) for n in (toxic, clean)]
    z = (odds[0] - odds[1]) / np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    keep = np.flatnonzero(np.abs(z) >= LEAST_Z)
    keep = keep[np.argsort(words[keep])]
    return words[keep], (odds[0] - odds[1])[keep]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(y = 1 | x), by damped Newton steps with a weak ridge."""
    design, theta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        pull = design.T @ (y - p) - 1e-2 * theta
        bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        theta += np.clip(np.linalg.solve(bend, pull), -2, 2)
    return float(theta[0]), float(theta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on up to ``sample`` labelled documents, picked by a hash of the key.

    Rows with a null label are left out. Without labelled rows of both classes
    the model gives every document the share of toxic labels.
    """
    picked = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("_label"))
    picked = picked.orderBy(F.xxhash64(key), key).limit(sample)
    rows = written(docs.select(key, text).join(F.broadcast(picked), key).repartition(8), "labelled")
    counts = _word_counts(rows, text, "_label").where(F.col("toxic") + F.col("clean") >= 5).toPandas()
    words = counts["word"].to_numpy(np.int64).view(np.uint64)
    model = ToxicityModel(*_weights(words, counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)))
    shared = rows.sparkSession.sparkContext.broadcast(model)
    seen = _segments(rows, key, text, shared).withColumn("segments", F.col("segments.weight")).join(F.broadcast(picked), key).toPandas()
    toxic = seen["_label"].to_numpy(float)
    best = np.array([max(s, default=0.0) if s is not None and len(s) else 0.0 for s in seen["segments"]])
    chance = (toxic == 0) & (best > 0)
    if chance.sum() >= 20:  # the tail of the best segment in clean documents is exponential
        floor = np.quantile(best[chance], 0.5)
        model.decay = float(1 / max(np.mean(best[chance & (best >= floor)] - floor), 0.05))
        share = (chance & (best >= floor)).sum() / max(seen["n_words"][toxic == 0].sum(), 1)
        model.scale = float(share * np.exp(min(model.decay * floor, 50.0)))
    elif len(toxic):
        model.scale = float(1 / max(seen["n_words"].mean(), 1))
    found = np.array([model.significance(np.asarray(s, float), n) for s, n in zip(seen["segments"], seen["n_words"])])
    model.slope, model.offset = _logistic(found, toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability that a document is toxic, and its toxic passages.

    ``passages`` are the significant ones: ``first_byte`` and ``last_byte``
    (exclusive) in the text's UTF-8, and ``strength``, by which a passage beats
    what chance makes of so many words. Null and empty texts have none and get the
    model's lowest score. Returns key, score and passages, one row per input row.
    """
    segments = _segments(docs, key, text, docs.sparkSession.sparkContext.broadcast(model))
    chance = F.log(F.lit(model.scale) * F.greatest("n_words", F.lit(1)))
    found = F.transform(
        "segments", lambda s: F.struct(s["first_byte"].alias("first_byte"), s["last_byte"].alias("last_byte"), (s["weight"] * model.decay - chance).alias("strength"))
    )
    passages = segments.select(key, F.filter(found, lambda p: p["strength"] > 0).alias("passages"))
    total = F.aggregate("passages.strength", F.lit(0.0), lambda a, e: a + e)
    score = 1 / (1 + F.exp(-(F.least(F.greatest(total * model.slope + model.offset, F.lit(-30.0)), F.lit(30.0)))))
    return passages.select(key, score.alias("score"), "passages")

"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained here, in numpy, by backpropagation through time. It
reads texts in windows of bytes, forwards and backwards, labels every position
with language probabilities, and a document's probabilities are the means over
all of its positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrend.llm.text_hashing import flat_bytes, slices

SPAN = 64
HIDDEN = 8
#: Labelled documents that a model is trained on, at most, and windows taken from each.
SAMPLE = 4_000
WINDOWS = 6
STEPS = 200
BATCH = 256
UNKNOWN = "und"


def _tanh_gates(x: np.ndarray, hidden: int) -> np.ndarray:
    """Logistic function of the first two thirds' columns, in place."""
    gates = x[: 2 * hidden]
    np.multiply(gates, 0.5, out=gates)
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    return x


class Direction:
    """One gated recurrent layer; arrays are (units, windows), so that a step works on whole rows."""

    NAMES = ("inputs", "recurrent", "candidate")

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.hidden = hidden
        self.inputs = (rng.normal(size=(3 * hidden, 257)) * 0.3).astype(np.float32)
        self.inputs[:hidden] += 1  # start by keeping the state
        self.recurrent = (rng.normal(size=(2 * hidden, hidden)) / np.sqrt(hidden)).astype(np.float32)
        self.candidate = (rng.normal(size=(hidden, hidden)) / np.sqrt(hidden)).astype(np.float32)

    def forward(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (steps, units, windows) for byte codes (steps, windows); ``keep`` gets what ``backward`` needs."""
        h = self.hidden
        state = np.zeros((h, steps.shape[1]), np.float32)
        out = np.empty((len(steps), *state.shape), np.float32)
        for t, codes in enumerate(steps):
            x = np.take(self.inputs, codes, axis=1, mode="clip")
            x[: 2 * h] += self.recurrent @ state
            _tanh_gates(x, h)
            update, reset, fresh = x[:h], x[h : 2 * h], x[2 * h :]
            fresh += self.candidate @ (reset * state)
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep.append((codes, state, x))
            np.subtract(state, fresh, out=out[t])
            out[t] *= update
            out[t] += fresh
            state = out[t]
        return out

    def backward(self, kept: list, pull: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, given those of all states."""
        h = self.hidden
        grads = [np.zeros_like(getattr(self, n)) for n in self.NAMES]
        onward = np.zeros_like(pull[0])
        columns = []
        for t in reversed(range(len(kept))):
            codes, state, x = kept[t]
            update, reset, fresh = x[:h], x[h : 2 * h], x[2 * h :]
            d = pull[t] + onward
            d_fresh = d * (1 - update) * (1 - fresh**2)
            d_inner = self.candidate.T @ d_fresh
            d_gates = np.concatenate([d * (state - fresh) * update * (1 - update), d_inner * state * reset * (1 - reset)])
            onward = d * update + d_inner * reset + self.recurrent.T @ d_gates
            grads[1] += d_gates @ state.T
            grads[2] += d_fresh @ (reset * state).T
            columns.append((codes, np.concatenate([d_gates, d_fresh])))
        codes = np.concatenate([c for c, _ in columns])
        flows = np.concatenate([g for _, g in columns], axis=1)
        for row, flow in zip(grads[0], flows):
            row += np.bincount(codes, weights=flow, minlength=257)
        return grads


@dataclass
class LanguageModel:
    """The trained network: two directions and the layer that labels positions."""

    languages: list[str]
    ahead: Direction
    back: Direction
    output: np.ndarray
    bias: np.ndarray

    def positions(self, steps: np.ndarray, keep: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities (languages, steps * windows) and the states that they follow from."""
        first = self.ahead.forward(steps, keep and keep[0])
        second = self.back.forward(steps[::-1], keep and keep[1])[::-1]
        states = np.concatenate([first, second], axis=1)
        scores = np.matmul(self.output, states) + self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, states

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean language probabilities (documents, languages) over all bytes of each document."""
        sizes = np.diff(offsets)
        if not self.languages:
            return np.zeros((len(sizes), 0))
        counts = -(-sizes // SPAN)
        owner = np.repeat(np.arange(len(sizes)), counts)
        start = offsets[:-1][owner] + (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) * SPAN
        length = np.minimum(offsets[1:][owner] - start, SPAN)
        total = np.zeros((len(sizes), len(self.languages)))
        padded = np.r_[data, np.zeros(SPAN, np.uint8)]
        for k in range(0, len(owner), 2_048):
            part = slice(k, k + 2_048)
            steps = padded[start[part] + np.arange(SPAN)[:, None]].astype(np.intp)
            real = np.arange(SPAN)[:, None] < length[part]
            steps[~real] = 256
            found, _ = self.positions(steps)
            found = np.einsum("tlw,tw->lw", found, real.astype(np.float32))
            for n, row in enumerate(found):
                total[:, n] += np.bincount(owner[part], weights=row, minlength=len(sizes))
        return total / np.maximum(sizes, 1)[:, None]


def train(texts: list[bytes], classes: np.ndarray, languages: list[str], seed: int = 7) -> LanguageModel:
    """Train on windows of the texts by backpropagation through time and Adam steps."""
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages, Direction(rng, HIDDEN), Direction(rng, HIDDEN), np.zeros((len(languages), 2 * HIDDEN), np.float32), np.zeros(len(languages), np.float32)
    )
    windows, target = [], []
    for text, label in zip(texts, classes):
        for at in rng.integers(0, max(len(text) - SPAN, 0) + 1, WINDOWS):
            piece = np.frombuffer(text[at : at + SPAN], np.uint8)
            windows.append(np.r_[piece, np.full(SPAN - len(piece), 256)])
            target.append(label)
    if len(languages) < 2 or not windows:
        return model
    codes, target = np.array(windows, np.intp).T.copy(), np.array(target)
    weights = [*(getattr(d, n) for d in (model.ahead, model.back) for n in Direction.NAMES), model.output, model.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, codes.shape[1], BATCH)
        steps, keep = codes[:, pick], ([], [])
        found, states = model.positions(steps, keep)
        slope = found
        slope[:, target[pick], np.arange(BATCH)] -= 1
        slope *= (steps < 256)[:, None] / np.float32(BATCH * SPAN)
        pull = np.matmul(model.output.T, slope)
        grads = model.ahead.backward(keep[0], pull[:, :HIDDEN]) + model.back.backward(keep[1], pull[::-1, HIDDEN:])
        grads += [np.einsum("tlw,tsw->ls", slope, states, optimize=True), slope.sum(axis=(0, 2))]
        rate = 0.03 * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for w, g, (mean, square) in zip(weights, grads, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def fit_language(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Train on up to ``sample`` documents with text and language, picked by a hash of the key.

    Of each, windows from its whole length are used. Without any such document
    the model knows no language.
    """
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    chosen = usable.select(key).orderBy(F.xxhash64(key), key).limit(sample)
    rows = usable.join(F.broadcast(chosen), key, "left_semi").select(key, F.col(text).alias("text"), F.col(lang).alias("lang")).toPandas()
    rows = rows.sort_values(key)
    languages = sorted(rows["lang"].unique().tolist())
    return train([t.encode() for t in rows["text"]], rows["lang"].map(languages.index).to_numpy(int), languages)


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's mean probability) to every document.

    Null texts and texts without a letter get ``und`` and the score 0, as do all
    texts if the model knows no language; columns named lang_pred or score in
    the input are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score").withColumn("_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            data, offsets = flat_bytes(batch.column(text))
            found = [np.zeros((0, len(model.languages)))]
            for start, end in slices(offsets):
                own = offsets[start : end + 1]
                found.append(model.documents(data[own[0] : own[-1]], own - own[0]))
            chance = np.concatenate(found)
            known = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool) & (len(model.languages) > 0)
            best = np.where(known, chance.argmax(axis=1) if len(model.languages) else 0, len(model.languages))
            score = np.where(known, np.clip(chance.max(axis=1, initial=0), 0, 1), 0.0)
            columns = [c for c, n in zip(batch.columns, batch.schema.names) if n != "_letters"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                names=[*(n for n in batch.schema.names if n != "_letters"), "lang_pred", "score"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "_letters")
    return docs.mapInArrow(label, f"{kept}, lang_pred string, score double")

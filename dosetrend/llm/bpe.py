"""Byte-pair encoding and decoding of text columns with a public tokenizer file.

Words are encoded in numpy: the symbols of many words lie in one flat array,
and every round merges the lowest-rank pair of each word at once. A pair's rank
is found by binary search over the sorted pair keys of the merge list. Each
Python worker keeps the pieces of words that it has seen, so only new words are
merged; document ids are then gathered by array arithmetic.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from dosetrend.llm.text_hashing import slices, span_hashes, text_slices

WORDS_KEPT = 400_000
#: Bytes of text that are encoded at a time; the working arrays take many times as much.
SLICE_TEXT = 1 << 18
#: Tokens that are decoded at a time.
SLICE_TOKENS = 1 << 18
#: The split pattern that ``word_bounds`` follows.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    spare = iter(range(256, 512))
    return [letters.get(b) or chr(next(spare)) for b in range(256)]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Of every code point: 0 white space, 1 letter, 2 number, 3 anything else."""
    kinds = np.full(0x110000, 3, np.uint8)
    points = np.r_[np.arange(0xD800), np.arange(0xE000, 0x110000)].astype(np.uint32)
    letters = points.tobytes().decode("utf-32-le")
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        for m in regex.finditer(pattern, letters):
            kinds[points[m.start() : m.end()]] = kind
    return kinds


def word_bounds(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words that ``WORD_PATTERN`` finds in lower-case code points."""
    if not len(symbols):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _kinds()[symbols]
    begins = np.r_[True, kind[1:] != kind[:-1]] | (kind == 2)
    quotes = np.flatnonzero(begins & (symbols == ord("'")))
    near = np.r_[symbols, 0, 0]
    one, two = near[quotes + 1], near[quotes + 2]
    single = np.isin(one, [ord(c) for c in "stmd"])
    double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    begins[quotes[single | double] + 1] = False
    after = np.r_[quotes[single] + 2, quotes[double] + 3]
    begins[after[after < len(symbols)]] = True
    bounds = np.flatnonzero(begins)
    solid = kind[bounds] > 0
    return bounds[solid], np.r_[bounds[1:], len(symbols)][solid]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of many ranges, one range after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


class WordTokenizer:
    """Merge list, vocabulary and text rules of one tokenizer file.

    The file must describe byte-level BPE with a word-end suffix and the
    text rules NFC, lower case and a split pattern; special tokens that stand
    in a text are kept as such.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        if spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] != WORD_PATTERN:
            raise ValueError("the tokenizer file splits words by another pattern")
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, made = (np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in merges)))
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = made
        # A merge may be applied to all its places in a word at once if no pair with its result has a lower rank.
        first_use = np.full(max(vocab.values()) + 1, _NONE)
        np.minimum.at(first_use, np.r_[left, right], np.r_[np.arange(len(left)), np.arange(len(left))])
        self.joint = first_use[made] > np.arange(len(made))
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in special.items()}
        pieces = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.piece_sizes = np.array([len(p) for p in pieces], np.int64)
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.forget()

    def forget(self) -> None:
        """Start the table of known words, by 64-bit hash, anew."""
        self.known: dict[int, int] = {}
        self.word_ids = self.word_sizes = self.word_starts = np.zeros(0, np.int64)

    def merge_rounds(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge list to the symbols of many words; ``owner`` numbers each symbol's word, ascending."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.append(np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], _NONE), _NONE)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[first, len(owner)])
            lowest = np.minimum.reduceat(rank, first)
            best = np.repeat(lowest, sizes)
            active = best < _NONE
            if not active.all():
                done.append((symbols[~active], owner[~active]))
                symbols, owner, rank, best = symbols[active], owner[active], rank[active], best[active]
                if not len(symbols):
                    break
            here = np.flatnonzero(rank == best)
            fresh = np.r_[True, owner[here[1:]] != owner[here[:-1]]]
            run = np.r_[True, np.diff(here) != 1]  # of overlapping places, every second one merges
            start = np.maximum.accumulate(np.where(run, np.arange(len(here)), 0))
            here = here[np.where(self.joint[rank[here]], (np.arange(len(here)) - start) % 2 == 0, fresh)]
            symbols = symbols.copy()
            symbols[here] = self.made[rank[here]]
            keep = np.ones(len(symbols), bool)
            keep[here + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        if not done:
            return symbols, owner
        symbols, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def learn(self, words: list[str], hashes: list[int]) -> np.ndarray:
        """Encode new words and add them to the table of known ones; returns their places."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        ids, owner = self.merge_rounds(symbols, np.repeat(np.arange(len(raw)), sizes))
        counts = np.bincount(owner, minlength=len(raw))
        self.word_starts = np.r_[self.word_starts, len(self.word_ids) + np.cumsum(counts) - counts]
        self.word_sizes = np.r_[self.word_sizes, counts]
        self.word_ids = np.r_[self.word_ids, ids]
        base = len(self.known)
        self.known.update(zip(hashes, range(base, base + len(words))))
        return np.arange(base, base + len(words))

    def normal(self, text: str) -> str:
        """NFC in lower case; every character is lowered by itself, so a capital sigma never becomes a final one."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts back to back, and len + 1 offsets."""
        pieces, first, marks = [], [0], []
        for text in texts:
            at = 0
            if text and self.special and any(t in text for t in self.special):
                for m in self.special_pattern.finditer(text):
                    pieces.append(self.normal(text[at : m.start()]))
                    marks.append((len(pieces), self.special[m[0]]))
                    at = m.end()
            pieces.append(self.normal(text[at:]) if text else "")
            first.append(len(pieces))
        whole = "\n".join(pieces)
        symbols = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        starts, ends = word_bounds(symbols)
        codes, fresh = pd.factorize(span_hashes(symbols.astype(np.uint64) + np.uint64(1), starts, ends))
        if len(self.known) + len(fresh) > WORDS_KEPT:
            self.forget()
        place = np.array([self.known.get(h, -1) for h in fresh.tolist()], np.int64)
        if len(new := np.flatnonzero(place < 0)):
            example = np.zeros(len(fresh), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            at = example[new]
            place[new] = self.learn([whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], fresh[new].tolist())
        place = place[codes]
        sizes = self.word_sizes[place]
        ids = self.word_ids[_ranges(self.word_starts[place], sizes)]
        begin = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        offsets = np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, begin)]
        if marks:
            where, special = (np.array(x, np.int64) for x in zip(*marks))
            ids = np.insert(ids, offsets[where], special)
            offsets = offsets + np.searchsorted(where, np.arange(len(offsets)), side="left")
        return ids, offsets[first]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all token lists, tokens joined by one space, and len + 1 offsets."""
        last = np.zeros(len(ids), bool)
        last[offsets[1:][np.diff(offsets) > 0] - 1] = True
        sizes = self.piece_sizes[ids]
        room = sizes + ~last
        ends = np.r_[0, np.cumsum(room)]
        out = np.full(ends[-1], 32, np.uint8)
        out[_ranges(ends[:-1], sizes)] = self.piece_bytes[_ranges(self.piece_starts[ids], sizes)]
        return out, ends[offsets]


@lru_cache(maxsize=2)
def _loaded(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])


def _schema(rows: DataFrame, name: str, kind: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), f"`{name}` {kind}"])


def encode_texts(rows: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text; a null or empty text has none.

    The file is read once, here, and travels with the job: a tokenizer is a
    few megabytes whatever the data. A column already named ``ids`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())
    rows = rows.drop(ids)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(definition.value)
        for batch in batches:
            for part in text_slices(batch, text, SLICE_TEXT):
                found, offsets = tokenizer.encode(part.column(text).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))
                yield _with_column(part, ids, lists)

    return rows.mapInArrow(encode, _schema(rows, ids, "array<int>"))


def decode_tokens(rows: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of every token list, special tokens included; null or no tokens give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())
    rows = rows.drop(text)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(definition.value)
        for batch in batches:
            counts = batch.column(ids).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for start, end in slices(np.r_[0, np.cumsum(counts, dtype=np.int64)], SLICE_TOKENS):
                part = batch.slice(start, end - start)
                tokens = part.column(ids).flatten().to_numpy()
                data, offsets = tokenizer.decode(tokens, np.r_[0, np.cumsum(counts[start:end], dtype=np.int64)])
                column = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
                yield _with_column(part, text, column.cast(pa.string()))

    return rows.mapInArrow(decode, _schema(rows, text, "string"))

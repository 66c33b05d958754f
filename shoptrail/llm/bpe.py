"""Byte-pair encoding and decoding with a ``tokenizers`` JSON vocabulary.

Each word keeps its parts side by side with an array of the ranks of adjacent
pairs.  The smallest rank is looked up, its boundary deleted and the ranks of
the two neighbours refreshed, until no pair can merge.  All new words of a piece
of text take these steps together, a row each.  Words longer than ``SHORT``
bytes merge the same way through a heap, which keeps texts without any white
space linear.

Supported vocabularies: BPE over byte-level characters with an end-of-word
suffix, normalised by NFC, white space and lower case.
"""

from __future__ import annotations

import gc
import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoptrail.llm.common import bound_batches, pieces

SHORT = 200
#: A worker remembers at least so many runs of text that it met last.
CACHED_WORDS = 100_000
#: Texts are encoded in pieces of about so many bytes.
PIECE = 1 << 20
NO_MERGE = 1 << 60
#: Each is a word of its own at the end of a run of letters.
MARKS = frozenset(".,;:!?")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def merge_short(parts: np.ndarray, lengths: np.ndarray, rank: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge the parts of many words, a row each with ``lengths`` parts; returns the parts left and their numbers."""
    out, left = parts.copy(), lengths.copy()
    rows, column = np.arange(len(parts)), np.arange(parts.shape[1])
    ranks = np.full(parts.shape, NO_MERGE)
    pair = column + 1 < lengths[:, None]
    ranks[pair] = rank(parts[pair], np.roll(parts, -1, axis=1)[pair])
    while True:
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(rows)), at]
        open_ = best < NO_MERGE
        if not open_.all():
            done = rows[~open_]
            out[done], left[done] = parts[~open_], lengths[~open_]
            rows, parts, ranks, lengths, at, best = (x[open_] for x in (rows, parts, ranks, lengths, at, best))
            if not len(rows):
                return out, left
        each, merged = np.arange(len(rows)), best & 0xFFFFF
        gone = column[:-1] > at[:, None]
        np.copyto(parts[:, :-1], parts[:, 1:].copy(), where=gone)
        np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=gone | (column[:-1] == at[:, None]))
        parts[each, at] = merged
        lengths -= 1
        i = np.flatnonzero(at > 0)
        ranks[i, at[i] - 1] = rank(parts[i, at[i] - 1], merged[i])
        i = np.flatnonzero(at + 1 < lengths)
        ranks[i, at[i]] = rank(merged[i], parts[i, at[i] + 1])


def merge_long(parts: list[int], merges: dict[int, int]) -> list[int]:
    """As ``merge_short``, with a heap of pairs and links between the parts that are left."""
    end = len(parts)
    after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
    rank = lambda i: merges.get(parts[i] << 20 | parts[after[i]], NO_MERGE) if after[i] < end else NO_MERGE
    heap = [(r, i) for i in range(end) if (r := rank(i)) < NO_MERGE]
    heapq.heapify(heap)
    while heap:
        best, i = heapq.heappop(heap)
        if parts[i] < 0 or rank(i) != best:
            continue
        gone = after[i]
        parts[i], parts[gone], after[i] = best & 0xFFFFF, -1, after[gone]
        if after[i] < end:
            before[after[i]] = i
        for j in (i, before[i]):
            if j >= 0 and (r := rank(j)) < NO_MERGE:
                heapq.heappush(heap, (r, j))
    return [p for p in parts if p >= 0]


class Bpe:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {vocab[a] << 20 | vocab[b]: rank << 20 | vocab[a + b] for rank, (a, b) in enumerate(pairs)}
        self.inner = [vocab[c] for c in byte_characters()]
        self.last = [vocab[c + suffix] for c in byte_characters()]
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.added = {t["content"]: np.uint32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        names = vocab | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max(names.values()) + 1)
        for token, i in names.items():
            self.tokens[i] = token
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.ranks = np.append([self.merges[k] for k in self.pairs.tolist()], NO_MERGE)
        self.runs: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, with the token it becomes in the lower 20 bits."""
        wanted = a << 20 | b
        at = np.searchsorted(self.pairs, wanted)
        return self.ranks[np.where(self.pairs[np.minimum(at, len(self.pairs) - 1)] == wanted, at, len(self.pairs))]

    def long_word(self, word: str) -> bytes:
        data = word.encode("utf-8")
        parts = merge_long([*(self.inner[b] for b in data[:-1]), self.last[data[-1]]], self.merges)
        return pack(f"<{len(parts)}I", *parts)

    def short_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids; words of about equal length are merged together."""
        coded = [w.encode("utf-8") for w in words]
        sizes = np.array([len(c) for c in coded], np.int64)
        low = 0
        for high in (8, 12, 16, 24, 48, SHORT):
            chosen = np.flatnonzero((sizes > low) & (sizes <= high)).tolist()
            low = high
            if chosen:
                lengths = sizes[chosen]
                inside = np.arange(high) < lengths[:, None]
                parts = np.zeros((len(chosen), high), np.int64)
                data = np.frombuffer(b"".join([coded[i] for i in chosen]), np.uint8)
                parts[inside] = np.array(self.inner)[data]
                parts[np.arange(len(chosen)), lengths - 1] = np.array(self.last)[data[np.cumsum(lengths) - 1]]
                parts, lengths = merge_short(parts, lengths, self.rank)
                ids = parts[np.arange(high) < lengths[:, None]].astype("<u4").tobytes()
                ends = (np.cumsum(lengths) * 4).tolist()
                yield from ((words[i], ids[start:end]) for i, start, end in zip(chosen, [0, *ends], ends))

    def learn(self, runs: set[str]) -> None:
        """Find the ids of runs of text without white space, and remember them for the texts to come."""
        if len(self.runs) > CACHED_WORDS:
            self.older, self.runs = self.runs, {}
        fresh = runs.difference(self.runs)
        known = {r: ids for r in fresh if (ids := self.older.get(r)) is not None} if self.older else {}
        self.runs.update(known)
        fresh.difference_update(known)
        words = {r for r in fresh if r.isalpha()}  # letters alone are one word
        mixed = [(r, (r[:-1], r[-1]) if r[-1:] in MARKS and r[:-1].isalpha() else tuple(self.words.findall(r))) for r in fresh - words]
        words.update(chain.from_iterable(found for _, found in mixed))
        words.difference_update(self.runs)
        long = {w for w in words if len(w) * 4 > SHORT and len(w.encode("utf-8")) > SHORT}
        self.runs.update(self.short_words(list(words - long)))
        self.runs.update((w, self.long_word(w)) for w in long)
        get = self.runs.__getitem__
        self.runs.update([(r, b"".join(map(get, found))) for r, found in mixed])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; special tokens in the text keep their id."""
        parts = [self.split.split(t) if self.split and any(a in t for a in self.added) else [t] for t in texts]
        runs = [[[p] if p in self.added else self.plain(p) for p in split] for split in parts]
        gc.disable()  # nothing here refers to itself, and the collector would walk the whole cache again and again
        try:
            self.learn({r for split in runs for part in split for r in part}.difference(self.added))
        finally:
            gc.enable()
        find = (self.runs | self.added).__getitem__ if any(len(split) > 1 for split in parts) else self.runs.__getitem__
        return [b"".join([b"".join(map(find, part)) for part in split]) for split in runs]

    def plain(self, text: str) -> list[str]:
        """The runs of a text between white space, normalised."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # a capital sigma never becomes a final one
        text = text.lower()
        # str.split also cuts at the four separators U+001C to U+001F, which aren't white space to the vocabulary
        return regex.split(r"\s+", text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def loaded(path: str) -> Bpe:
    """The vocabulary of a file, kept by the worker process from task to task."""
    return Bpe(path)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids", short: bool = False) -> DataFrame:
    """``docs`` with a binary column ``ids``: the whole text's token ids as little-endian unsigned 32-bit integers.

    With ``short`` they are 16-bit integers, for vocabularies whose ids are all below
    65,536.  A null or empty text has no tokens.  An existing column ``ids`` is replaced.
    ``vocabulary`` is a file that every executor can open.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop(ids)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = loaded(vocabulary)
        for b in pieces(batches, text, PIECE):
            coded = coder.encode([t or "" for t in b.column(text).to_pylist()])
            if short:
                coded = [np.frombuffer(i, "<u4").astype("<u2").tobytes() for i in coded]
            out = pa.array(coded, pa.binary())
            yield pa.RecordBatch.from_arrays([*b.columns, out], names=[*b.schema.names, ids])

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with a string column ``text`` decoded from ``ids``; null ids decode to an empty text."""
    bound_batches(docs.sparkSession)
    docs = docs.drop(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = loaded(vocabulary)
        for b in pieces(batches, ids):
            out = pa.array([coder.decode(i or b"") for i in b.column(ids).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns, out], names=[*b.schema.names, text])

    return docs.mapInArrow(run, schema)

"""Phrases whose words come together more often than by chance, from suffix trees built in parts.

All suffixes of the texts, cut to a few words, make up one tree: the count of a
phrase is the sum of the leaves below it.  The tree is divided by prefixes into
groups that each fit in a task's memory.  A prefix too common for one group is
extended by another word, so its suffixes spread over many groups.  Each group's
subtree is built alone; only counts above a divided prefix are added up later.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.common import bound_batches, broadcast_if_small, pieces, saved

#: Lower case for A to Z, and a line feed for whatever ends a piece of text.
PLAIN = bytes(ord("\n") if c in b".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
TOKEN = re.compile(rb"[^ \t\n]+|\n")

Hot = dict[str, set[tuple[bytes, ...]]]


def suffixes(text: bytes, depth: int) -> tuple[list[bytes | None], np.ndarray]:
    """The distinct words of a text, after a null, and the suffixes cut to ``depth`` words, a column each.

    A suffix that meets the end of its piece has zeros from there on.
    """
    coded = pa.array(TOKEN.findall(text.translate(PLAIN)), pa.binary()).dictionary_encode()
    words = coded.dictionary.to_pylist()
    number = np.array([0 if w == b"\n" else i + 1 for i, w in enumerate(words)], np.int32)
    codes = np.append(number[coded.indices.to_numpy()] if words else [], np.zeros(depth)).astype(np.int32)
    columns = np.stack([codes[i:len(codes) - depth + i] for i in range(depth)])
    for i in range(1, depth):
        columns[i][columns[i - 1] == 0] = 0
    return [None, *words], columns[:, columns[0] > 0]


def starts(columns: np.ndarray) -> np.ndarray:
    """Where a new prefix begins among sorted suffixes."""
    return np.flatnonzero(np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0))[:columns.shape[1]])


def leaves(columns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes sorted, each once, with its total count."""
    order = np.lexsort(columns[::-1])
    columns, counts = columns[:, order], counts[order]
    first = starts(columns)
    return columns[:, first], np.add.reduceat(counts, first) if len(first) else counts


def joined(words: pa.Array, columns: np.ndarray) -> pa.Array:
    """Each suffix or prefix as its words with blanks between."""
    return pc.binary_join_element_wise(*(words.take(pa.array(c)) for c in columns), b" ", null_handling="skip").view(pa.string())


def by_language(docs: DataFrame, depth: int, emit, schema: str) -> DataFrame:
    """``emit`` applied to the subtree of each language in each few megabytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text"):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text").view(pa.binary()).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, parts in texts.items():
                words, columns = suffixes(b"\n".join(parts), depth)
                if columns.shape[1]:
                    columns, counts = leaves(columns, np.ones(columns.shape[1], np.int64))
                    yield from emit(lang, words, columns, counts)

    return docs.mapInArrow(run, schema)


def common_prefixes(docs: DataFrame, depth: int, groups: int) -> Hot:
    """Prefixes that hold more than a group's share of all suffixes, by language: a few for each group at most.

    Each part of the texts names the prefixes that reach half that share in it,
    which a prefix above the share overall must do for half of its suffixes.
    """

    def name(lang: str, words: list, columns: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for length in range(1, depth):
            first = starts(columns[:length])
            totals = np.add.reduceat(counts, first)
            large = (totals * 2 * groups >= counts.sum()) & (columns[length - 1][first] > 0) & (totals > 1)
            found = joined(pa.array(words, pa.binary()), columns[:length, first[large]])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), found, pa.array(totals[large])], names=["lang", "prefix", "n"])

    named = by_language(docs, depth, name, "lang string, prefix string, n long").groupBy("lang", "prefix").agg(F.sum("n").alias("n"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hot: Hot = {}
    for r in named.where(F.col("n") * 2 * groups * 6 >= size).collect():  # a word and its blank take about six bytes
        hot.setdefault(r.lang, set()).add(tuple(r.prefix.encode("utf-8", "surrogatepass").split(b" ")))
    return hot


def group_of(words: list, columns: np.ndarray, hot: set[tuple[bytes, ...]], groups: int) -> np.ndarray:
    """The group of each sorted suffix: a hash of its shortest prefix that isn't too common."""
    hashes = np.array([0, *map(crc32, words[1:])], np.uint64)
    out, divided = hashes[columns[0]], np.ones(columns.shape[1], bool)
    for length in range(1, len(columns)):
        first = starts(columns[:length])
        sizes = np.diff(np.append(first, columns.shape[1]))
        seen = np.flatnonzero(divided[first])
        common = np.zeros(len(first), bool)
        common[seen] = [tuple(words[c] for c in row) in hot for row in columns[:length, first[seen]].T.tolist()] if hot else False
        divided = np.repeat(common, sizes)
        out = np.where(divided, (out * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[columns[length]], out)
    return ((out ^ (out >> np.uint64(29))) % np.uint64(groups)).astype(np.int32)


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, group_bytes: int = 6 << 20) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs, by language.

    ``docs`` has lang and text.  Returns lang, phrase (words with a blank
    between), words (their number) and n, for phrases with at least ``least``
    occurrences, and one row without words for each language, whose n counts
    all words.  ``group_bytes`` is the text whose suffixes one task takes at a time.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    groups = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes
    hot = common_prefixes(docs, longest, groups)

    def deal(lang: str, words: list, columns: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(counts), pa.string()), pa.array(group_of(words, columns, hot.get(lang, set()), groups)),
            joined(pa.array(words, pa.binary()), columns), pa.array(counts),
        ], names=["lang", "part", "suffix", "n"])

    def build(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, parts, size = key[0].as_py(), [], 0
        total = lambda: pa.Table.from_batches(parts).group_by("suffix", use_threads=False).aggregate([("n", "sum")]).rename_columns(["suffix", "n"]).combine_chunks().to_batches()
        for b in batches:
            parts.append(b.select(["suffix", "n"]))
            size += b.num_rows
            if size > group_bytes:  # a suffix comes again from every part of the texts
                parts = total()
                size = sum(p.num_rows for p in parts)
        leaf = total()[0]
        split = pc.split_pattern(leaf.column("suffix").view(pa.binary()), b" ")
        coded = split.flatten().dictionary_encode()
        lengths = pc.list_value_length(split).to_numpy()
        columns = np.zeros((longest, len(lengths)), np.int32)
        row = np.repeat(np.arange(len(lengths)), lengths)
        columns[np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths), row] = coded.indices.to_numpy() + 1
        words = [None, *coded.dictionary.to_pylist()]
        columns, counts = leaves(columns, leaf.column("n").to_numpy())
        yield node_rows(lang, pa.array([""]), 0, counts.sum(keepdims=True))
        common = hot.get(lang, set())
        for length in range(1, longest + 1):
            first = starts(columns[:length])
            totals = np.add.reduceat(counts, first)
            whole = columns[length - 1][first] > 0
            kept = whole & (totals >= least)
            if common and length < longest:  # other groups hold the rest of these
                rare = np.flatnonzero(whole & ~kept)
                kept[rare] = [tuple(words[c] for c in r) in common for r in columns[:length, first[rare]].T.tolist()]
            yield node_rows(lang, joined(pa.array(words, pa.binary()), columns[:length, first[kept]]), length, totals[kept])

    def node_rows(lang: str, phrase: pa.Array, length: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrase, pa.array(np.full(len(n), length, np.int32)), pa.array(n)], names=["lang", "phrase", "words", "n"])

    dealt = by_language(docs, longest, deal, "lang string, part int, suffix string, n long")
    nodes = dealt.groupBy("lang", "part").applyInArrow(build, "lang string, phrase string, words int, n long")
    return nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(f"n >= {least} or words = 0")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000, covered: int = 50) -> DataFrame:
    """The ``best`` phrases of each language, of 2 to ``longest`` words with at least ``least`` occurrences.

    ``docs`` has lang (null: ``und``) and text (null: empty).  A phrase stays
    within its piece of text; pieces end at ``.,;:!?`` and line ends, and A to Z
    count as lower case.  Cut in two parts with l and r occurrences, a phrase
    with a occurrences scores 1000000 * a * a / (l * r), rounded down; its worst
    cut counts, and the earliest of equal ones.  A phrase is left out if a longer
    one around it has at least ``covered`` percent of its occurrences.  Equal
    scores are ordered by a, then by phrase.  Returns lang, rank, phrase, a, l,
    r, n (words of the language) and score; a table without texts gives no rows.
    """
    counts = saved(phrase_counts(docs, longest, least), "phrases")
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    parts = broadcast_if_small(counts.where(f"words between 1 and {longest - 1}").select("lang", F.col("phrase").alias("part"), "n"))
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).withColumn("head", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("tail", F.expr("substring_index(phrase, ' ', cut - words)"))
    for side, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(parts.toDF("lang", side, count), ["lang", side])
    exact = "1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))"
    scored = cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    # a phrase two words longer is no more frequent than the one between, so one word more is enough
    around = phrases.where("words > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))",
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a").select("lang", "phrase", "a", "worst.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(f"rank <= {best}")
    words = counts.where("words = 0").select("lang", "n")
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

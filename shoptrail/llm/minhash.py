"""Near-duplicate texts by MinHash signatures joined coordinate by coordinate.

Each text becomes a signature of ``COORDINATES`` minima over its set of word
shingles.  Every pair of coordinate and value is a key under which texts are
posted.  Texts as similar as the threshold agree on at least ``MATCHES``
coordinates (at a similarity of 0.8 all but about one pair in ten million), so

* values that one text alone has are dropped, and texts with fewer than
  ``MATCHES`` values left have no partner (they are skipped);
* the others post only a prefix of their values, rarest first, that any
  partner must share, which keeps very common values out of the join.

Pairs that agree often enough are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.common import bound_batches, broadcast_if_small, pieces, saved
from shoptrail.llm.hashing import mix, word_hashes
from shoptrail.operators.components import connected_components

COORDINATES = 64
MATCHES = 32
#: Texts compared at once within a loose group.
BLOCK = 512
_random = np.random.default_rng(7)
_FLIPS = _random.integers(0, 1 << 32, COORDINATES, np.uint32)
_FACTORS = _random.integers(0, 1 << 32, COORDINATES, np.uint32) | np.uint32(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; of all words if there are fewer; none without words."""
    hashes = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    n = min(words, len(hashes))
    if not n:
        return hashes
    runs = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        runs = mix(runs + hashes[i:len(hashes) - n + 1 + i])
    return np.unique(runs)


def signature(hashes: np.ndarray) -> np.ndarray:
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    best = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 1024):
        np.minimum(best, ((low[start:start + 1024, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=best)
    return best


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the shingle set (``high``, ``low``) and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text"):
            sets = [shingles(t, words) for t in b.column("text").to_pylist()]
            digest = lambda salt: pa.array([int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([
                b.column("doc_id"), pa.array(map(len, sets), pa.int64()), digest(1), digest(2),
                pa.array([signature(s).tobytes() for s in sets], pa.binary()),
            ], names=["doc_id", "n_shingles", "high", "low", "signature"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, high long, low long, signature binary")


def postings(classes: DataFrame) -> DataFrame:
    """A row for each coordinate of each signature: doc_id and ``key``, the coordinate above the value's 32 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(COORDINATES, dtype=np.int64) << 32
        for b in batches:
            values = np.frombuffer(b"".join(b.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)
            ids = np.repeat(b.column("doc_id").to_numpy(), COORDINATES)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array((values + places).ravel())], names=["doc_id", "key"])

    return classes.select("doc_id", "signature").mapInArrow(run, "doc_id long, key long")


def prefixes(classes: DataFrame) -> DataFrame:
    """doc_id and the keys under which it has to be posted so that no partner is missed."""
    posted = postings(classes)
    shared = posted.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    whole = Window.partitionBy("doc_id")
    rarest = Window.partitionBy("doc_id").orderBy("texts", "key")
    ranked = posted.join(shared, "key").select(
        "doc_id", "key", F.row_number().over(rarest).alias("place"), F.count("*").over(whole).alias("values"), F.sum("texts").over(whole).alias("company"),
    )
    return ranked.where(f"place <= values - {MATCHES - 1}").select("doc_id", "key", "company")


def agreeing(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree on at least ``MATCHES`` coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            a, c = (np.frombuffer(b"".join(b.column(n).to_pylist()), np.uint32).reshape(-1, COORDINATES) for n in ("sig_a", "sig_b"))
            yield b.select(["a", "b"]).filter(pa.array((a == c).sum(axis=1) >= MATCHES))

    known = classes.select("doc_id", "signature")
    both = pairs.join(known.toDF("a", "sig_a"), "a").join(known.toDF("b", "sig_b"), "b")
    return both.select("a", "b", "sig_a", "sig_b").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have 100 * intersection >= percent * union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text_b"):
            keep = []
            for text_a, text_b in zip(b.column("text_a").to_pylist(), b.column("text_b").to_pylist()):
                own, other = shingles(text_a, words), shingles(text_b, words)
                union = len(np.union1d(own, other))
                keep.append(100 * (len(own) + len(other) - union) >= percent * union)
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    ids = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return saved(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "texts")


class Block:
    """Up to a few hundred shingle sets, inverted so that one more set is compared with all of them at once."""

    def __init__(self, rows: list[tuple[int, int, np.ndarray]]):
        self.ids, self.components = (np.array(c, np.int64) for c in zip(*((i, c) for i, c, _ in rows)))
        self.sizes = np.array([len(s) for _, _, s in rows])
        values, owners = np.concatenate([s for _, _, s in rows]), np.repeat(np.arange(len(rows)), self.sizes)
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], owners[order]

    def links(self, component: int, hashes: np.ndarray, percent: int) -> np.ndarray:
        """Ids of the similar texts that aren't in ``component``."""
        first, end = np.searchsorted(self.values, hashes, "left"), np.searchsorted(self.values, hashes, "right")
        found = end - first
        at = np.repeat(first - np.cumsum(found) + found, found) + np.arange(found.sum())
        common = np.bincount(self.owners[at], minlength=len(self.ids))
        return self.ids[(100 * common >= percent * (self.sizes + len(hashes) - common)) & (self.components != component)]


def telling_shingles(placed: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, loose and those shingles of which two similar texts of different components share one at least.

    Similar texts have at least ``percent`` of either's shingles in common, so
    they meet in the others and one more, in any order that holds for the whole
    group.  Shingles that only one component has come first and are left out
    here; the rarest of the others follow.  The wording of a template, which
    the whole group has, comes last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text"):
            for i, loose, component, text in zip(*(c.to_pylist() for c in b.columns)):
                own = shingles(text, words)
                ids = [pa.array(np.full(len(own), x, np.int64)) for x in (i, loose, component, len(own))]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(own.view(np.int64))], names=["doc_id", "loose", "component", "size", "shingle"])

    listed = placed.join(texts, "doc_id").select("doc_id", "loose", "component", "text")
    listed = saved(listed.mapInArrow(run, "doc_id long, loose long, component long, size long, shingle long"), "shingles")
    mixed = listed.groupBy("loose", "shingle").agg(F.count("*").alias("texts"), F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    whole = Window.partitionBy("doc_id")
    ranked = listed.join(mixed, ["loose", "shingle"]).select(
        "doc_id", "loose", "shingle", "size", F.row_number().over(whole.orderBy("texts", "shingle")).alias("place"), F.count("*").over(whole).alias("shared"))
    return ranked.where(f"place <= shared - (size * {percent} + 99) div 100 + 1").select("doc_id", "loose", "shingle")


def links_within(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different components of the same loose group.

    ``groups`` has doc_id, loose and component.  Each group is dealt into
    blocks of about ``BLOCK`` texts.  Texts outside the group's largest
    component visit every block that holds a text with one of their telling
    shingles.  So each pair of components is covered, the largest one, which
    holds most of a big group of copies, is never compared with itself, and
    texts that share no more than a template don't meet.
    """
    sizes = groups.groupBy("loose", "component").agg(F.count("*").alias("texts"))
    mixed = sizes.groupBy("loose").agg(
        F.max_by("component", F.struct("texts", "component")).alias("largest"), F.ceil(F.sum("texts") / BLOCK).alias("blocks"), F.count("*").alias("components"),
    ).where("components > 1")
    placed = saved(groups.join(broadcast_if_small(saved(mixed, "mixed")), "loose").withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)")), "placed")
    telling = saved(telling_shingles(placed.where("blocks > 1"), texts, words, percent), "telling")
    holders = telling.join(placed.select("doc_id", "block"), "doc_id").select("loose", "shingle", "block").distinct()
    guests = placed.where("component <> largest")
    called = telling.join(guests.select("doc_id"), "doc_id", "left_semi").join(holders, ["loose", "shingle"]).select("doc_id", "block").distinct()
    visits = guests.where("blocks = 1").select("doc_id", "block").union(called)
    columns = ["loose", "block", "visits", "doc_id", "component"]
    dealt = placed.withColumn("visits", F.lit(0)).select(columns).union(
        guests.drop("block").join(visits, "doc_id").withColumn("visits", F.lit(1)).select(columns)).join(texts, "doc_id").select(*columns, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, members, block = None, [], None
        for b in pieces(batches, "text"):
            found = []
            for loose, at, visits, i, component, text in zip(*(c.to_pylist() for c in b.columns)):
                if (loose, at) != here:
                    here, members, block = (loose, at), [], None
                own = shingles(text, words)
                if not visits:
                    members.append((i, component, own))
                elif members:
                    block = block or Block(members)
                    found += [(i, j) for j in block.links(component, own, percent).tolist()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    ordered = dealt.repartition("loose", "block").sortWithinPartitions("loose", "block", "visits")
    return ordered.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs doc_id (unique, long) and text; other columns are ignored.
    Words are runs of characters other than blanks, with A to Z lower-cased,
    and a text's set holds its distinct runs of ``words`` words.  A text with
    fewer words has one run of all of them.  Null and blank texts have an
    empty set and are linked with nothing.

    Returns one row per document: doc_id, n_shingles, component_id (smallest
    doc_id reachable over links, itself included) and kept (doc_id is
    component_id).

    Equal sets are one class, compared once.  Each class is first compared with
    the most central text of every list it is posted in, which joins most of a
    group of copies.  What this leaves in several parts is compared in full,
    within the loose groups of texts that agree with the same central texts,
    and pair by pair across those groups.
    """
    bound_batches(docs.sparkSession)
    known = saved(signatures(docs, words), "signatures")
    classes = known.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    classes = saved(classes, "classes")
    posted = saved(prefixes(classes), "postings")

    central = posted.groupBy("key").agg(F.max_by("doc_id", F.struct("company", -F.col("doc_id"))).alias("centre"))
    pairs = posted.join(central, "key").selectExpr("least(doc_id, centre) as a", "greatest(doc_id, centre) as b").where("a < b").distinct()
    pairs = saved(agreeing(pairs, classes), "pairs")
    texts = texts_of(pairs, docs)
    links = saved(confirmed(pairs, texts, words, percent), "links")

    parts = connected_components(links).toDF("doc_id", "component")
    loose = connected_components(pairs).toDF("doc_id", "loose")
    at = saved(posted.select("doc_id").distinct().join(loose, "doc_id", "left").join(parts, "doc_id", "left").selectExpr(
        "doc_id", "coalesce(loose, doc_id) as loose", "coalesce(component, doc_id) as component"), "groups")
    within = links_within(at, texts, words, percent)

    listed = posted.select("doc_id", "key").join(at.select("doc_id", "loose"), "doc_id")
    across = listed.join(listed.toDF("other", "key", "other_loose"), "key").where("loose < other_loose")
    across = saved(agreeing(across.selectExpr("doc_id as a", "other as b").distinct(), classes), "across")
    links = links.union(within).union(confirmed(across, texts_of(across, docs), words, percent))

    linked = connected_components(links).toDF("class", "component")
    classes = classes.select("high", "low", F.col("doc_id").alias("class")).join(linked, "class", "left")
    return known.join(classes, ["high", "low"], "left").selectExpr(
        "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, coalesce(component, class)) as component_id",
    ).withColumn("kept", F.expr("doc_id = component_id"))

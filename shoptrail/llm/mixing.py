"""Mixing the sources of a corpus to target weights, dealt into output shards.

Documents are hashed into a fixed number of blocks per source.  Each source's
target becomes a quota of blocks (every block as often as the whole source is
repeated, then permuted blocks up to the target).  A tree of multivariate
hypergeometric draws splits the quotas among the shards, so every shard gets a
random mix and the totals stay exact, and each shard takes its own run of the
permuted blocks.  Only sizes per source and block reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.common import WORD, broadcast_if_small


def targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of all sizes by weight; none gets over ``most`` times its size, and the excess goes to the others."""
    left, open_, out = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        whole = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / whole > most * sizes[i]]
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else left * weights[i] / whole
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= set(full)
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Each shard's blocks per source: half of the shards draw theirs from all, then each half is split again."""
    if shards == 1:
        return [quotas]
    half = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return split_quotas(drawn, half, rng) + split_quotas(quotas - drawn, shards - half, rng)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, shards: int = 16, blocks: int = 1024, seed: int = 11) -> DataFrame:
    """``docs`` with where the mix takes them: the same for the same rows and seed.

    ``docs`` needs doc_id, text and source.  A document's size is its number of
    words (runs without blanks; 0 for a null text).  Sources in code point
    order, null last, get the ``weights`` in turn; their targets share the sum
    of all sizes, and none exceeds ``most`` times its source.

    Adds size, source_size, target and places, an array with one (shard, place)
    for each time that the mix takes the document, which may be none; sort a
    shard by place to shuffle it.  Columns of ``docs`` with these names are
    replaced.  A source misses its target by half of a document at most, the smallest left where documents are few.  One row
    per source and block, ``blocks`` for each source, reaches the driver.
    """
    docs = docs.drop("size", "source_size", "target", "places")
    columns = docs.columns
    keyed = docs.withColumns({
        "size": F.regexp_count("text", F.lit(WORD)), "_source": F.expr("coalesce(concat('=', source), '')"),
        "_block": F.expr(f"cast(pmod(xxhash64(doc_id, {seed}), {blocks}) as int)"), "_draw": F.expr(f"xxhash64(doc_id, {seed + 1})"),
    }).withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    words: dict[str, np.ndarray] = {}
    for r in keyed.groupBy("_source", "_block").agg(F.sum("size").alias("size")).toLocalIterator():
        words.setdefault(r._source, np.zeros(blocks, np.int64))[r._block] = r.size
    names = sorted(words, key=lambda s: (not s, s))
    sizes = [int(words[s].sum()) for s in names]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], most)

    rng = np.random.default_rng(seed)
    orders, quotas, last = [], [], {}
    for s, size, target in zip(names, sizes, wanted):
        order = rng.permutation(blocks).tolist()
        passes = int(target // size) if size else 0
        rest = target - passes * size
        fits, more = [], rest
        for b in order if rest > 0 else []:
            if words[s][b] <= more:  # a block that is too large makes way for smaller ones
                fits.append(b)
                more -= words[s][b]
        over = sorted(set(order) - set(fits), key=lambda b: (words[s][b], b))
        orders.append(fits + over)
        quotas.append(passes * blocks + len(fits))
        if over and more > 0:
            last[s] = (over[0], float(more), passes)
            quotas[-1] += 1

    spark = docs.sparkSession
    limits = {}
    if last:
        cut = spark.createDataFrame([(s, b, more) for s, (b, more, _) in last.items()], "_source string, _block int, more double")
        running = F.expr("sum(size) over (partition by _source order by _draw, doc_id) - size / 2")
        chosen = keyed.select("doc_id", "_source", "_block", "_draw", "size").join(F.broadcast(cut), ["_source", "_block"])
        limits = {r[0]: r[1] for r in chosen.withColumn("middle", running).where("middle <= more").groupBy("_source").agg(F.max("_draw")).collect()}

    taken, start = [], np.zeros(len(names), np.int64)
    for shard, counts in enumerate(split_quotas(np.array(quotas, np.int64), shards, rng) if names else []):
        for i, n in enumerate(counts):
            for draw in range(start[i], start[i] + n):
                block, cut_here = int(orders[i][draw % blocks]), names[i] in last and draw == quotas[i] - 1
                taken.append((names[i], block, draw // blocks, shard, limits.get(names[i], -(1 << 63)) if cut_here else (1 << 63) - 1))
        start += counts
    plan = spark.createDataFrame(taken, "_source string, _block int, time int, shard int, upto long").groupBy("_source", "_block").agg(
        F.collect_list(F.struct("time", "shard", "upto")).alias("_taken"))
    known = spark.createDataFrame(list(zip(names, sizes, wanted)), "_source string, source_size long, target double")
    placed = keyed.join(broadcast_if_small(known), "_source", "left").join(broadcast_if_small(plan), ["_source", "_block"], "left")
    return placed.select(*columns, "size", "source_size", "target", F.expr(f"""
        transform(filter(coalesce(_taken, array()), t -> _draw <= t.upto), t -> struct(t.shard as shard, xxhash64(doc_id, t.time, {seed + 2}) as place)) as places
    """))


def shuffled(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each time that a document is taken, in shards, each in random order."""
    rows = mixed.select(*[c for c in mixed.columns if c != "places"], F.explode("places").alias("_at"))
    return rows.repartition("_at.shard").sortWithinPartitions("_at.shard", "_at.place").drop("_at")

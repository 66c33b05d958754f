"""Exact top-k inner products from a bit-sliced index.

The quantised values of a block of vectors are stored as bitmaps: one for each
bit of each dimension, with a bit per vector.  A query adds up the slices of
the dimensions, by the bits of its own values, with bitmap logic alone.  The
best rows are then read off the sums from the highest slice down.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.common import saved

ROWS = 1 << 15
QUERIES = 256
#: Dimensions whose sums are prepared together, for each choice of none, plus or minus.
TOGETHER = 3
#: Scaled components from here on leave no room to add.
LARGEST = 1 << 61


def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of two bit-sliced numbers of equally many slices; the last carry is dropped."""
    out, carry = np.empty_like(a), np.zeros_like(a[0])
    for i in range(len(a)):
        half = a[i] ^ b[i]
        out[i] = half ^ carry
        carry = (a[i] & b[i]) | (half & carry)
    return out


class SlicedBlock:
    """Bitmaps of a block of quantised vectors (rows x dimensions), in the order of their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.low = int(values.min())
        self.bits = max(1, int(values.max() - self.low).bit_length())
        words = -(-len(ids) // 64)
        padded = np.zeros((values.shape[1], words * 64), np.int64)
        padded[:, :len(ids)] = values.T - self.low
        slices = np.stack([np.packbits((padded >> b) & 1, axis=1, bitorder="little").view(np.uint64) for b in range(self.bits)], axis=1)
        self.all = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)
        self.width = self.bits + len(slices).bit_length()
        flipped = ~slices  # the highest value minus the value: what a negative weight adds
        zero = np.zeros((self.width, words), np.uint64)
        wide = lambda s: np.concatenate([s, zero[self.bits:]])
        self.sums = []
        for start in range(0, len(slices), TOGETHER):
            sums = {(): zero}
            for d in range(start, min(start + TOGETHER, len(slices))):
                sums = {(*k, sign): v if not sign else add(v, wide(slices[d] if sign > 0 else flipped[d])) for (k, v), sign in product(sums.items(), (0, 1, -1))}
            self.sums.append(sums)

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Bit-sliced sums for a query, and what to add to each for the inner product."""
        size, sign = np.abs(query), np.sign(query)
        bits = max(1, int(size.max()).bit_length())
        total = np.zeros((self.width + bits, len(self.all)), np.uint64)
        for b in range(bits):
            signs = np.where((size >> b) & 1, sign, 0).tolist()
            kept, carry = np.zeros((2, self.width, len(self.all)), np.uint64)
            for g, sums in enumerate(self.sums):
                key = tuple(signs[g * TOGETHER:(g + 1) * TOGETHER])
                if any(key):  # carries are kept aside, so that all slices are added at once
                    more = sums[key]
                    half = kept ^ carry
                    both = kept & carry
                    both |= half & more
                    np.bitwise_xor(half, more, out=kept)
                    carry[1:] = both[:-1]
            total[b:] = add(total[b:], np.concatenate([add(kept, carry), np.zeros((bits - b, len(self.all)), np.uint64)]))
        highest = (1 << self.bits) - 1
        return total, self.low * sum(query.tolist()) - highest * sum(size[sign < 0].tolist())

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, list[int]]:
        """Ids and scores of the ``k`` best rows other than the query's own; among equal scores the smallest ids."""
        total, shift = self.scores(query)
        open_, sure, missing = self.all.copy(), np.zeros_like(self.all), k
        for row in range(np.searchsorted(self.ids, own, "left"), np.searchsorted(self.ids, own, "right")):
            open_[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        for bitmap in total[::-1]:
            high = open_ & bitmap
            n = int(np.bitwise_count(high).sum())
            if n > missing:
                open_ = high
            else:
                sure, open_, missing = sure | high, open_ & ~high, missing - n
        at = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        rows = np.concatenate([at(sure), at(open_)[:missing]])
        bits = (total[:, rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)
        wide = np.int64 if len(total) < 63 else object
        return self.ids[rows], [int(s) + shift for s in (bits.astype(wide) << np.arange(len(total)).astype(wide)[:, None]).sum(axis=0)]


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and values, floor(scale * x) of each component, of the vectors that can be compared."""
    whole = "embedding is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(floor({0}D * x)) >= {1})"
    return vectors.where(whole.format(scale, LARGEST)).select("vec_id", F.expr(f"transform(embedding, x -> cast(floor({scale}D * x) as bigint))").alias("values"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query, over all vectors but itself.

    Both tables have vec_id (long) and embedding; components are taken as
    floor(scale * x) in double precision.  Vectors that are null or empty, or
    hold a null or non-finite component, or one of 2^61 or more when scaled, take
    no part, and vectors are compared with those of their own length.  A score
    that doesn't fit 64 bits is null and ranks last.  Returns
    query_id, rank (from 1), vec_id and score; equal scores go to the smaller
    vec_id, and a query with fewer than ``k`` candidates gets them all.
    """
    rows = saved(quantised(vectors, scale).withColumn("length", F.size("values")), "quantised")
    asked = quantised(queries, scale).withColumn("length", F.size("values"))
    sizes = rows.groupBy("length").agg(F.ceil(F.count("*") / ROWS).alias("blocks"))
    asked_sizes = asked.groupBy("length").agg(F.ceil(F.count("*") / QUERIES).alias("parts"))

    def pack(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values = [], []
        for b in batches:
            ids.append(b.column("vec_id").to_numpy())
            values.append(b.column("values").flatten().to_numpy().astype("<i8"))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int64()), *(pa.array([np.concatenate(c).tobytes()], pa.binary()) for c in (ids, values))], names=["length", "part", "ids", "values"])

    packed = "length int, part long, ids binary, values binary"
    deal = lambda df, counts, n: df.join(F.broadcast(counts), "length").withColumn("part", F.expr(f"pmod(xxhash64(vec_id), {n})")).select("length", "part", "vec_id", "values").groupBy("length", "part").applyInArrow(pack, packed)
    index = deal(rows, sizes, "blocks")
    asked = deal(asked, asked_sizes, "parts").toDF("length", "part", "query_ids", "query_values")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for length, ids, values, query_ids, query_values in zip(*(c.to_pylist() for c in b.columns)):
                block = SlicedBlock(np.frombuffer(ids, np.int64), np.frombuffer(values, "<i8").reshape(-1, length))
                for own, query in zip(np.frombuffer(query_ids, np.int64).tolist(), np.frombuffer(query_values, "<i8").reshape(-1, length)):
                    found, scores = block.best(query, own, k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), own)), pa.array(found), pa.array([s if -(1 << 63) <= s < 1 << 63 else None for s in scores], pa.int64())], names=["query_id", "vec_id", "score"])

    pairs = index.join(F.broadcast(asked_sizes), "length").withColumn("asked", F.explode(F.expr("sequence(0L, parts - 1)")))
    pairs = pairs.join(asked.withColumnRenamed("part", "asked"), ["length", "asked"]).repartition("length", "part", "asked")
    found = pairs.select("length", "ids", "values", "query_ids", "query_values").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")

"""Token sequences written in training order, in blocks of fixed stride.

A keyed Feistel network permutes the numbers of all sequences, walking on
until it meets a number in range, so each sequence has one place in the
training order, and the place can be computed without a sort or a table.  The
sequences are range-partitioned by place and laid side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.bpe import encode
from shoptrail.llm.common import broadcast_if_small, saved
from shoptrail.llm.hashing import mix

#: Documents are numbered within so many groups; one count for each reaches the driver.
GROUPS = 1024


def permuted(numbers: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """Places of the ``numbers`` in a permutation of 0 to size - 1 that the key sets."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & mask
        for i in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * 0x9E3779B97F4A7C15 + i + 1) % (1 << 64))) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def training_order(docs: DataFrame, vocabulary: str, end: int, length: int = 1024, block: int = 256, key: int = 1) -> DataFrame:
    """All texts as token sequences in a random training order that the key sets.

    ``docs`` needs doc_id (unique, long) and text; a null text counts as empty.
    Each text's ids and the id ``end`` are cut into sequences of ``length``,
    the last filled up with ``end``.  Sequences never mix documents.

    Returns blocks of up to ``block`` sequences: first_slot, sequences, tokens
    (unsigned 16-bit little-endian ids, ``length`` for each sequence, in slot
    order) and doc_ids (64-bit, one for each).  The sequence at a slot is in
    the block ``slot // block`` at byte ``slot % block * length * 2``, so a
    reader can go on from any slot.  The same rows and key give the same order
    however they are partitioned.  Ids must be below 65,536.
    """
    stride = 2 * length

    group = F.expr(f"pmod(xxhash64(doc_id), {GROUPS})")
    # Encoding is the only Python step here: with a second one, each task would keep two workers that hold the vocabulary.
    coded = encode(docs.select("doc_id", "text"), vocabulary, short=True)
    coded = coded.select("doc_id", F.concat("token_ids", F.lit(np.uint16(end).tobytes())).alias("ids"))
    coded = saved(coded.select("doc_id", F.expr(f"(octet_length(ids) + {stride - 1}) div {stride}").alias("sequences"), "ids"), "tokens")
    counts = {r[0]: r[1] for r in coded.groupBy(group).agg(F.sum("sequences")).collect()}
    starts = np.cumsum([0, *(counts.get(g, 0) for g in range(GROUPS))])
    total = int(starts[-1])
    before = F.coalesce(F.sum("sequences").over(Window.partitionBy("group").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = coded.select("doc_id", "sequences", group.alias("group")).withColumn("first", before + F.element_at(F.lit(starts.tolist()), F.col("group").cast("int") + 1))
    numbered = coded.join(broadcast_if_small(first.select("doc_id", "first")), "doc_id").select("doc_id", "first", "ids")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.uint16(end).tobytes()
        for b in batches:
            for at in range(0, b.num_rows, 256):
                owners, numbers, parts = [], [], []
                for doc_id, number, ids in zip(*(c.to_pylist() for c in b.slice(at, 256).columns)):
                    cuts = [ids[i:i + stride] for i in range(0, len(ids), stride)]
                    cuts[-1] += last * ((stride - len(cuts[-1])) // 2)
                    owners += [doc_id] * len(cuts)
                    numbers += range(number, number + len(cuts))
                    parts += cuts
                slots = permuted(np.array(numbers, np.int64), total, key)
                yield pa.RecordBatch.from_arrays([pa.array(slots // block), pa.array(slots), pa.array(owners, pa.int64()), pa.array(parts, pa.binary())], names=["block", "slot", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []

        def out() -> pa.RecordBatch:
            slots, owners, parts = zip(*held)
            return pa.RecordBatch.from_arrays([
                pa.array(slots[:1], pa.int64()), pa.array([len(slots)], pa.int64()), pa.array([b"".join(parts)], pa.binary()), pa.array([np.array(owners, "<i8").tobytes()], pa.binary()),
            ], names=["first_slot", "sequences", "tokens", "doc_ids"])

        for b in batches:
            for slot, owner, ids in zip(*(b.column(c).to_pylist() for c in ("slot", "doc_id", "ids"))):
                if held and held[0][0] // block != slot // block:
                    yield out()
                    held = []
                held.append((slot, owner, ids))
        if held:
            yield out()

    placed = numbered.mapInArrow(place, "block long, slot long, doc_id long, ids binary")
    parts = max(1, min(-(-total // block), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    width = max(1, -(-total // (parts * block)))
    return placed.repartition(parts, F.expr(f"block div {width}")).sortWithinPartitions("slot").mapInArrow(write, "first_slot long, sequences long, tokens binary, doc_ids binary")

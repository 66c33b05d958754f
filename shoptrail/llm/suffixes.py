"""Removal of passages that repeat across documents, by a sparse sorted list of suffixes.

A passage of ``length`` bytes is two tokens of half that length, each coded in
64 bits.  Suffixes are listed only where the code of their leading token is the
smallest among those that one passage can start with, a choice that depends on
the passage alone, so equal passages are listed at the same place in each
document.

1. Suffixes go to buckets by the range of their leading token, between
   splitters taken from a sample.  Each bucket is sorted, and suffixes whose
   leading token two documents share stay.
2. Those are sent again with the bytes around the leading token, and every
   passage around it is looked up in the sorted bucket.

A suffix's range holds all suffixes with the same leading token, so no match
crosses a bucket's boundary.  Suffixes equal to one of a smaller document of
the same task are settled there, so a passage in very many documents adds one
row per task to its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.llm.common import bound_batches, broadcast_if_small, pieces, saved
from shoptrail.llm.hashing import mix, prefix_sums

#: Suffixes that a task holds before it sorts and sends them.
HELD = 1_000_000
PACKED = "to int, docs binary, values binary"


def multikey_order(*columns: np.ndarray) -> np.ndarray:
    """The order of the rows by the columns: quicksort by the first, then only runs of equal values by the next."""
    order = np.argsort(columns[0])
    for depth in range(1, len(columns)):
        tied = np.ones(len(order), bool)
        for c in columns[:depth]:
            tied[1:] &= c[order][1:] == c[order][:-1]
        run = np.cumsum(~tied)
        in_run = np.flatnonzero(tied | np.append(tied[1:], False)) if len(order) else order
        rows = order[in_run]
        order[in_run] = rows[np.lexsort((columns[depth][rows], run[in_run]))]
    return order


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of each ``width`` values in a row, by doubling."""
    span = 1
    while 2 * span <= width:
        values, span = best(values[:-span], values[span:]), 2 * span
    return best(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def listed_suffixes(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the suffixes to list and the codes of their leading tokens."""
    half = length // 2
    if len(data) < length:
        return np.zeros(0, np.int32), np.zeros(0, np.uint64)
    sums, shifts = prefix_sums(np.frombuffer(data, np.uint8))
    codes = mix((sums[half:] - sums[:-half]) * shifts[:len(sums) - half])
    width = length - half + 1
    lowest = sliding(np.minimum, codes, width)
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, lowest, edge]), width) == codes)
    return places.astype(np.int32), codes[places]


def by_document(docs: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    order = np.argsort(docs, kind="stable")
    docs, columns = docs[order], [c[order] for c in columns]
    starts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else []
    for start, end in zip(starts, [*starts[1:], len(docs)]):
        yield int(docs[start]), *(c[start:end].tobytes() for c in columns)


def dealt(owners: np.ndarray, values: np.ndarray, groups: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The rows packed by group of documents: group, documents and values."""
    to = owners % groups
    order = np.argsort(to, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
        if len(part):
            yield int(to[part[0]]), owners[part].tobytes(), values[part].tobytes()


def gathered(rows: DataFrame, groups: int, column: str, width: int) -> DataFrame:
    """One row per document from packed rows (to, docs, values): doc_id and ``column``, its 32-bit values, ``width`` for each entry."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.frombuffer(d, np.int64), np.frombuffer(v, np.int32).reshape(-1, width)) for b in batches for d, v in zip(*(b.column(c).to_pylist() for c in ("docs", "values")))]
        if parts:
            found = by_document(*(np.concatenate(c) for c in zip(*parts)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.binary()))], names=["doc_id", column])

    return rows.repartition(groups, "to").mapInArrow(merge, f"doc_id long, {column} binary")


def lowest_document(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row, the smallest document among the rows with the same key."""
    order = multikey_order(keys, docs)
    first = np.append(True, keys[order][1:] != keys[order][:-1])
    out = np.empty_like(docs)
    out[order] = docs[order][np.flatnonzero(first)[np.cumsum(first) - 1]]
    return out


def shared_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """doc_id and places (packed 32-bit integers) of the suffixes whose leading token another document has too."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text"):
            codes = [listed_suffixes((t or "").encode("utf-8", "surrogatepass"), length)[1][::16] for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(codes).view(np.int64))], names=["code"])

    at = [i / buckets for i in range(1, buckets)] or [0.5]
    row = docs.where("pmod(xxhash64(doc_id), 64) = 0").select("text").mapInArrow(sample, "code long").agg(F.percentile_approx("code", at, 10_000)).first()
    splitters = np.array(row[0] or [], np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            places, codes, owners = (np.concatenate(c) for c in zip(*held))
            lowest = lowest_document(codes, owners)
            settled = lowest != owners
            repeated = np.isin(codes, codes[settled])
            rows = [(-1 - g, d, b"", p) for g, d, p in dealt(owners[repeated], places[repeated], buckets)]
            to = np.searchsorted(splitters, codes.view(np.int64))
            order = np.flatnonzero(~settled)
            order = order[np.argsort(to[order], kind="stable")]
            cuts = np.flatnonzero(np.diff(to[order])) + 1
            rows += [(int(to[part[0]]), owners[part].tobytes(), codes[part].tobytes(), places[part].tobytes()) for part in np.split(order, cuts) if len(part)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], names=["bucket", "docs", "codes", "places"])

        for b in pieces(batches, "text"):
            for i, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                places, codes = listed_suffixes((text or "").encode("utf-8", "surrogatepass"), length)
                if len(places):
                    held.append((places, codes, np.full(len(places), i, np.int64)))
                    n += len(places)
            if n > HELD:
                yield flush()
                held, n = [], 0
        if n:
            yield flush()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list] = {}
        found: list[tuple] = []
        for b in batches:
            for bucket, owners, codes, places in zip(*(c.to_pylist() for c in b.columns)):
                if bucket < 0:
                    found.append((-1 - bucket, owners, places))
                else:
                    kept.setdefault(bucket, []).append((np.frombuffer(owners, np.int64), np.frombuffer(codes, np.uint64), np.frombuffer(places, np.int32)))
        for bucket in list(kept):
            owners, codes, places = (np.concatenate(c) for c in zip(*kept.pop(bucket)))
            order = np.argsort(codes)
            same = codes[order][1:] == codes[order][:-1]
            shared = order[np.append(same, False) | np.append(False, same)]
            shared = shared[np.isin(codes[shared], codes[shared][lowest_document(codes[shared], owners[shared]) != owners[shared]])]
            found += dealt(owners[shared], places[shared], buckets)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.binary(), pa.binary()))], names=["to", "docs", "values"])

    sent = docs.select("doc_id", "text").mapInArrow(send, "bucket int, docs binary, codes binary, places binary")
    return gathered(sent.repartition(buckets, "bucket").mapInArrow(compare, PACKED), buckets, "places", 1)


def contexts(data: bytes, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that any passage with its leading token at these places can hold, and how many of them lie before and in the document."""
    half = length // 2
    before = length - half
    raw = np.frombuffer(bytes(before) + data + bytes(before), np.uint8)
    around = raw[places[:, None] + np.arange(length + before)]
    room = np.stack([np.minimum(places, before), np.minimum(len(data) - places - half, before)], axis=1)
    return around, room.astype(np.int16)


def repeated_around(owners: np.ndarray, places: np.ndarray, around: np.ndarray, room: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """doc, start and end of the passages around each place that a smaller document has too; rows without one are left out."""
    half = length // 2
    before = length - half
    factor = np.uint64(0x9E3779B97F4A7C15)
    code = np.zeros(len(owners), np.uint64)
    for i in range(before, before + half):
        code = (code + around[:, i] + np.uint64(1)) * factor
    right = [mix(code)]  # of the leading token and the bytes after it, then more of them
    for i in range(before + half, length + before):
        code = (code + around[:, i] + np.uint64(1)) * factor
        right.append(mix(code))
    first, last = np.full(len(owners), -1, np.int32), np.full(len(owners), length, np.int32)
    left = np.zeros(len(owners), np.uint64)
    for back in range(before + 1):
        if back:
            left = (left + around[:, before - back] + np.uint64(1)) * factor
        rows = np.flatnonzero((room[:, 0] >= back) & (room[:, 1] >= before - back))
        if len(rows):
            key = mix(left[rows] ^ right[before - back][rows])
            rows = rows[lowest_document(key, owners[rows]) < owners[rows]]
            first[rows] = back
            last[rows] = np.minimum(last[rows], back)
    hit = np.flatnonzero(first >= 0)
    return owners[hit], places[hit] - first[hit], places[hit] - last[hit] + length


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """doc_id and spans (packed pairs of 32-bit start and end) of every passage that a document with a smaller doc_id has too.

    ``docs`` has unique doc_id and text.  Spans of one document may overlap
    and repeat.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = saved(shared_suffixes(docs, length), "suffixes")
    ids = broadcast_if_small(shared.select("doc_id"))
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    row = length + length - length // 2

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text", 8 << 20):
            parts = []
            for i, text, listed in zip(*(b.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                places = np.unique(np.frombuffer(listed, np.int32))
                data = text.encode("utf-8", "surrogatepass")
                parts.append((np.full(len(places), i, np.int64), places, *contexts(data, places, length)))
            owners, places, around, room = (np.concatenate(c) for c in zip(*parts))
            token = np.zeros(len(owners), np.uint64)
            for c in range(length - length // 2, length):
                token = (token + around[:, c] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            token = mix(token)
            whole = token.copy()
            for c in range(row):
                whole = (whole + around[:, c] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            whole = mix(whole + room[:, 0].astype(np.uint64) * np.uint64(1 << 16) + room[:, 1].astype(np.uint64))
            settled = (lowest_document(whole, owners) < owners) & (room.sum(axis=1) >= length - length // 2)
            spans = np.stack([places - room[:, 0], places + length // 2 + room[:, 1]], axis=1).astype(np.int32)[settled]
            rows = [(-1 - g, d, s, b"", b"") for g, d, s in dealt(owners[settled], spans, buckets)]
            to = (token % np.uint64(buckets)).astype(np.int32)
            order = np.flatnonzero(~settled)
            order = order[np.argsort(to[order], kind="stable")]
            for part in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                if len(part):
                    rows.append((int(to[part[0]]), owners[part].tobytes(), places[part].tobytes(), around[part].tobytes(), room[part].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))], names=["bucket", "docs", "places", "around", "room"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list] = {}
        found: list[tuple] = []
        for b in batches:
            for bucket, owners, places, around, room in zip(*(c.to_pylist() for c in b.columns)):
                if bucket < 0:
                    found.append((-1 - bucket, owners, places))
                else:
                    kept.setdefault(bucket, []).append((np.frombuffer(owners, np.int64), np.frombuffer(places, np.int32), np.frombuffer(around, np.uint8).reshape(-1, row), np.frombuffer(room, np.int16).reshape(-1, 2)))
        for bucket in list(kept):
            owners, starts, ends = repeated_around(*(np.concatenate(c) for c in zip(*kept.pop(bucket))), length)
            found += dealt(owners, np.stack([starts, ends], axis=1).astype(np.int32), buckets)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.binary(), pa.binary()))], names=["to", "docs", "values"])

    sent = texts.join(shared, "doc_id").mapInArrow(send, "bucket int, docs binary, places binary, around binary, room binary")
    return gathered(sent.repartition(buckets, "bucket").mapInArrow(compare, PACKED), buckets, "spans", 2)


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without the bytes of passages that a document with a smaller doc_id has too.

    Every byte of the UTF-8 text inside a string of ``length`` bytes that also
    starts in a document with a smaller doc_id goes; strings are judged on the
    input, and matches don't cross documents.  doc_id is a unique long; a null
    text counts as empty.  Returns all columns of ``docs`` and n_bytes,
    n_removed, n_spans (maximal removed runs) and kept (binary, the other
    bytes in order); columns of ``docs`` with these names are replaced.

    Exact copies of a smaller document lose all their text if it has
    ``length`` bytes and are found first, by a digest of the text.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    digest = docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as digest").selectExpr("doc_id", "unhex(substr(digest, 1, 32)) as digest")
    digest = saved(digest, "digests")
    first = digest.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = saved(digest.join(first, "digest").where("doc_id > first").select("doc_id"), "copies")
    copies_here = broadcast_if_small(copies)
    spans = saved(repeated_spans(docs.join(copies_here, "doc_id", "left_anti"), length), "spans")
    whole = copies.withColumn("spans", F.lit(np.array([0, np.iinfo(np.int32).max], np.int32).tobytes()))
    spans = spans.union(whole)
    ids = broadcast_if_small(spans.select("doc_id"))
    out = T.StructType([*docs.schema.fields, *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text"):
            rows = []
            for text, found in zip(b.column("text").to_pylist(), b.column("spans").to_pylist()):
                data = (text or "").encode("utf-8", "surrogatepass")
                starts, ends = np.frombuffer(found, np.int32).reshape(-1, 2).T
                order = np.argsort(starts, kind="stable")
                starts, ends = starts[order], np.maximum.accumulate(np.minimum(ends[order], len(data)))
                if len(data) < length:
                    starts, ends = starts[:0], ends[:0]
                new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])) if len(starts) else np.zeros(0, int)
                starts, ends = starts[new], ends[np.append(new[1:], len(ends)) - 1] if len(new) else ends
                kept = b"".join(data[a:z] for a, z in zip([0, *ends.tolist()], [*starts.tolist(), len(data)]))
                rows.append((len(data), len(data) - len(kept), len(starts), kept))
            added = [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.binary()))]
            yield pa.RecordBatch.from_arrays(b.columns[:-1] + added, names=out.names)

    touched = docs.join(ids, "doc_id", "left_semi").join(spans, "doc_id").select(*docs.columns, "spans").mapInArrow(cut, out)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rest = docs.join(ids, "doc_id", "left_anti").select(*docs.columns, F.length(text).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"), text)
    return touched.union(rest)

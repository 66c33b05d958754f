"""Idempotent micro-batch sinks and their readers.

Structured Streaming replays the last uncommitted batch after a restart, with
the same id and the same rows.  Both sinks make that harmless, which together
with the query's checkpoint gives exactly-once results:

* :class:`BatchFolderSink` writes each batch to its own folder, ``batch=<id>``,
  so a replay replaces its own output (an append-only log);
* :class:`MergeSink` merges each batch by key into a stored table.  The commit
  that shows the merged rows also records the batch id, so a replay is skipped.

A merge with the whole table for each batch would write a long stream's rows
over and over.  So a batch is merged with the last few batches only, now and then
with more of them, and :func:`read_merged` merges what is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from shoptrail.sources.store import ROWS, TableStore

TABLE = "merged"
# How many batches, or merges of equally many batches, are merged into one.
MERGED_TOGETHER = 8


class BatchFolderSink:
    """``foreachBatch`` target writing each batch to ``<path>/batch=<id>``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


class MergeSink:
    """``foreachBatch`` target merging each batch into the stored table under ``path``.

    ``combine`` reduces rows to one for each key and must give the same result
    in any order and grouping, such as a minimum.  No state is kept between
    batches.  Every 8th batch is merged with the 7 before it, every 64th with the
    63 before it, and so on: over n batches a row is written about log8(n) times,
    and a reader finds few files.
    """

    def __init__(self, path: str, combine: Callable[[DataFrame], DataFrame]):
        self.path = path
        self.combine = combine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, self.path, parts=1)
        number, together = store.manifest().sequence + 1, 1
        while number % (together * MERGED_TOGETHER) == 0:
            together *= MERGED_TOGETHER
        store.merge(TABLE, batch, self.combine, batch_id, last=together - 1)


def read_merged(spark: SparkSession, path: str, schema: StructType, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table kept by a :class:`MergeSink` with the same ``combine`` (empty when nothing was merged)."""
    store = TableStore(spark, path)
    m = store.manifest()
    if TABLE not in m.tables:
        return spark.createDataFrame([], schema)
    rows = store.read(m, TABLE)
    return rows if all(len(runs) == 1 for runs in m.tables[TABLE][ROWS].values()) else combine(rows)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written to a :class:`BatchFolderSink` (empty when nothing was written)."""
    try:
        df = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(path)
    except Exception as exc:  # a sink that never received a batch has no folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())

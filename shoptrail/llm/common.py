"""Helpers shared by the corpus operators: saved tables, checked broadcasts, bounded batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.plans.scratch import scratch_folder

#: Characters between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, so that a lost executor costs no recomputation."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if a count shows at most ``max_rows`` narrow rows, else left to a shuffled join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def bound_batches(spark: SparkSession, max_bytes: int = 4 << 20) -> None:
    """Let the session send Python workers about ``max_bytes`` at a time.

    Spark's own bound is 64 MB.  An executor holds several copies of a batch
    for each task, which is too much where texts are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``max_bytes`` in each piece (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)

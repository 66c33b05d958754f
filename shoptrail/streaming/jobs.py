"""Continuous cleaning of the logs with Structured Streaming.

The logs are read as streams of appended files.  Validation is stateless.  Each
micro-batch's valid rows are then merged by key into a stored table that keeps
the smallest payload of each event.  No row is dropped for arriving late,
however late, and the streams hold no state: what is known so far is in the
table.

Session-level facts (first view, last view, earliest purchase) are merged over
both logs in the same way, so time to purchase stays current as either log
arrives, in any order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from shoptrail.functions.rules import DEFAULT_RULES, CleaningRules
from shoptrail.operators import cleaning
from shoptrail.schemas import KEY
from shoptrail.streaming.sinks import BatchFolderSink, MergeSink, read_appended, read_merged


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


_VIEW = _struct(("browse_timestamp", TimestampNTZType()), ("page", StringType()))
_PURCHASE = _struct(("transaction_timestamp", TimestampNTZType()), ("transaction", StringType()))
CLEAN_VIEW_SCHEMA = _struct(
    ("user_id", StringType()), ("session_id", StringType()), *[(f.name, f.dataType) for f in _VIEW.fields]
)
CLEAN_PURCHASE_SCHEMA = _struct(
    ("user_id", StringType()), ("session_id", StringType()), *[(f.name, f.dataType) for f in _PURCHASE.fields]
)
QUARANTINE_VIEW_SCHEMA = _struct(
    ("user", StringType()), ("session_id", StringType()), ("timestamp", StringType()), ("page", StringType()),
    ("reason", StringType()),
)
SESSION_STATE_SCHEMA = _struct(
    ("user_id", StringType()), ("session_id", StringType()), ("first_view", _VIEW), ("last_view", _VIEW),
    ("first_purchase", _PURCHASE),
)


def raw_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw log rows from Parquet files appearing under ``path`` (a folder or glob).

    A micro-batch takes up to so many files or bytes; give one limit at most.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


@dataclass
class StreamPaths:
    """Where one continuous job keeps its output and its progress."""

    sink: str
    checkpoint: str


def _start(rows: DataFrame, sink: Callable[[DataFrame, int], None], paths: StreamPaths, name: str, trigger: dict | None) -> StreamingQuery:
    return (
        rows.writeStream.foreachBatch(sink)
        .option("checkpointLocation", paths.checkpoint)
        .queryName(name)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_clean_page_views(
    raw: DataFrame, paths: StreamPaths, rules: CleaningRules = DEFAULT_RULES,
    trigger: dict | None = None, name: str = "clean_page_views",
) -> StreamingQuery:
    """Keep the clean browsing table current: per key, the smallest page seen so far."""
    return _start(cleaning.valid_page_views(raw, rules), MergeSink(paths.sink, cleaning.dedupe_views), paths, name, trigger)


def start_clean_purchases(
    raw: DataFrame, paths: StreamPaths, rules: CleaningRules = DEFAULT_RULES,
    trigger: dict | None = None, name: str = "clean_purchases",
) -> StreamingQuery:
    """Keep the clean purchase set current: per key, A over B whichever came first."""
    return _start(cleaning.valid_purchases(raw, rules), MergeSink(paths.sink, cleaning.dedupe_purchases), paths, name, trigger)


def start_quarantine_page_views(
    raw: DataFrame, paths: StreamPaths, rules: CleaningRules = DEFAULT_RULES,
    trigger: dict | None = None, name: str = "quarantine_page_views",
) -> StreamingQuery:
    """Append every failing raw view, unchanged, with its reason (stateless)."""
    return _start(cleaning.quarantine_page_views(raw, rules), BatchFolderSink(paths.sink), paths, name, trigger)


def merge_session_facts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(
        F.min("first_view").alias("first_view"), F.max("last_view").alias("last_view"), F.min("first_purchase").alias("first_purchase")
    )


def start_session_state(
    raw_views: DataFrame, raw_purchases: DataFrame, paths: StreamPaths,
    rules: CleaningRules = DEFAULT_RULES, trigger: dict | None = None, name: str = "session_state",
) -> StreamingQuery:
    """Per session: first view, last view and earliest purchase, over both logs.

    The smallest (time, page) over all valid rows is exactly the first row of
    the deduplicated table, so single events needn't be kept.
    """
    view, purchase = F.struct("browse_timestamp", "page"), F.struct("transaction_timestamp", "transaction")
    facts = cleaning.valid_page_views(raw_views, rules).select(
        *KEY, view.alias("first_view"), view.alias("last_view"), F.lit(None).cast(_PURCHASE).alias("first_purchase")
    ).unionByName(cleaning.valid_purchases(raw_purchases, rules).select(
        *KEY, F.lit(None).cast(_VIEW).alias("first_view"), F.lit(None).cast(_VIEW).alias("last_view"), purchase.alias("first_purchase")
    ))
    return _start(facts, MergeSink(paths.sink, merge_session_facts), paths, name, trigger)


def read_clean_page_views(spark: SparkSession, sink: str) -> DataFrame:
    return read_merged(spark, sink, CLEAN_VIEW_SCHEMA, cleaning.dedupe_views)


def read_clean_purchases(spark: SparkSession, sink: str) -> DataFrame:
    return read_merged(spark, sink, CLEAN_PURCHASE_SCHEMA, cleaning.dedupe_purchases)


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return read_appended(spark, sink, QUARANTINE_VIEW_SCHEMA)


def read_session_state(spark: SparkSession, sink: str) -> DataFrame:
    return read_merged(spark, sink, SESSION_STATE_SCHEMA, merge_session_facts)

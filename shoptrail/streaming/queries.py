"""Streaming reports as functions of ``(spark, data_folder)``.

Each function runs its continuous jobs over the log files in
``data_folder`` until every file present has been consumed (an
``availableNow`` trigger, in micro-batches of bounded size), then returns the
current result read from the sinks.  In production the same jobs run with a
processing-time trigger and the readers are called whenever a report is
needed.  Sinks and checkpoints live under the session's shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import behaviour, journeys, reports
from shoptrail.plans.scratch import scratch_folder, stored
from shoptrail.schemas import JOURNEY_COLUMNS, KEY, RAW_PAGE_VIEWS, RAW_PURCHASES
from shoptrail.streaming import jobs

# A micro-batch has a fixed cost, so it takes many small files at once.
BYTES_PER_TRIGGER = 256 * 1024 * 1024


def log_glob(folder: str, *names: str) -> str:
    """A glob matching the Parquet files of the named logs in ``folder``."""
    return f"{folder.rstrip('/')}/{{{','.join(names)}}}.parquet"


def _paths(spark: SparkSession, name: str) -> jobs.StreamPaths:
    root = scratch_folder(spark, f"stream-{name}")
    return jobs.StreamPaths(sink=f"{root}/sink", checkpoint=f"{root}/checkpoint")


def _views_stream(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    return jobs.raw_stream(spark, log_glob(folder, *(names or ("page_views",))), RAW_PAGE_VIEWS, max_bytes_per_trigger=BYTES_PER_TRIGGER)


def _purchases_stream(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.raw_stream(spark, log_glob(folder, "purchases"), RAW_PURCHASES, max_bytes_per_trigger=BYTES_PER_TRIGGER)


def _run(query) -> None:
    query.awaitTermination()


def _clean_views(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    paths = _paths(spark, "clean-views")
    _run(jobs.start_clean_page_views(_views_stream(spark, folder, *names), paths))
    return jobs.read_clean_page_views(spark, paths.sink)


def _clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    paths = _paths(spark, "clean-purchases")
    _run(jobs.start_clean_purchases(_purchases_stream(spark, folder), paths))
    return jobs.read_clean_purchases(spark, paths.sink)


def stream_clean_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_views(spark, folder)


def stream_clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_purchases(spark, folder)


def stream_quarantine_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine sink of the streamed views; the clean sink is fed from the same stream."""
    quarantine = _paths(spark, "quarantine-views")
    clean = _paths(spark, "clean-views")
    q1 = jobs.start_quarantine_page_views(_views_stream(spark, folder), quarantine)
    q2 = jobs.start_clean_page_views(_views_stream(spark, folder), clean)
    _run(q1)
    _run(q2)
    return jobs.read_quarantine(spark, quarantine.sink)


def stream_page_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.page_popularity(_clean_views(spark, folder))


def _windowed_views(views: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    """Views per page and window; a ``slide`` must divide the ``duration``.

    Sliding windows are made of whole slides, so views are counted by slide first, and only
    the counts go to every window that they are in.
    """
    step = F.window("browse_timestamp", slide or duration)
    counts = views.groupBy(step.alias("w"), "page").agg(F.count(F.lit(1)).alias("views"))
    if slide:
        counts = counts.select(F.col("w.start").alias("start"), "page", "views")
        counts = counts.groupBy(F.window("start", duration, slide).alias("w"), "page").agg(F.sum("views").alias("views"))
    return counts.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "page",
        "views",
    )


def stream_hourly_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return _windowed_views(_clean_views(spark, folder), "1 hour")


def stream_sliding_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return _windowed_views(_clean_views(spark, folder), "60 minutes", "15 minutes")


def stream_gap_visits(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.sessionize_by_gap(_clean_views(spark, folder))


def stream_merge_late_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """The first and the late deliveries streamed as one log into one browsing table."""
    return _clean_views(spark, folder, "page_views", "late_page_views")


def stream_time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    paths = _paths(spark, "session-state")
    _run(jobs.start_session_state(_views_stream(spark, folder), _purchases_stream(spark, folder), paths))
    state = jobs.read_session_state(spark, paths.sink).where(
        F.col("first_view").isNotNull() & F.col("first_purchase").isNotNull()
    )
    first = state.select(
        *KEY,
        "first_view.browse_timestamp",
        "first_view.page",
        "first_purchase.transaction_timestamp",
        "first_purchase.transaction",
    ).select(*JOURNEY_COLUMNS)
    return journeys.time_to_purchase(first)


def stream_last_touch_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Only views of buying sessions can be a last touch, so the others are left out before any view is put in order."""
    views, purchases = _clean_views(spark, folder), _clean_purchases(spark, folder)
    bought = stored(views.join(purchases.select(*KEY).distinct(), KEY, "left_semi"), "bought-views")
    return journeys.last_touch_before_purchase(bought, purchases)


"""Streaming cleaning over many small files, stopped and restarted, ends where the batch job does."""

import time

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import cleaning, journeys
from shoptrail.plans.catalog import ShopLogs
from shoptrail.plans.scratch import scratch_folder
from shoptrail.schemas import KEY, RAW_PAGE_VIEWS
from shoptrail.streaming import jobs
from shoptrail.streaming import queries as streaming
from shoptrail.streaming.sinks import MergeSink
from tests.helpers import same_rows


@pytest.fixture(scope="module")
def split_views(spark, small):
    """The sample's raw views written as 6 files, with the late delivery as a 7th."""
    logs = ShopLogs(spark, small)
    folder = scratch_folder(spark, "raw-views")
    logs.raw_page_views.repartition(6).write.parquet(folder)
    logs.raw_late_page_views.coalesce(1).write.mode("append").parquet(folder)
    return folder, logs


def test_clean_stream_with_restart(spark, split_views):
    folder, logs = split_views
    root = scratch_folder(spark, "stream")
    paths = jobs.StreamPaths(f"{root}/sink", f"{root}/checkpoint")
    first = jobs.start_clean_page_views(jobs.raw_stream(spark, folder, RAW_PAGE_VIEWS, 1), paths,
                                        trigger={"processingTime": "0 seconds"}, name="t_clean_1")
    # Stop after some batches have run, then resume from the checkpoint.
    deadline = time.time() + 60
    while time.time() < deadline and (first.lastProgress is None or first.lastProgress["batchId"] < 2):
        time.sleep(0.5)
    first.stop()
    second = jobs.start_clean_page_views(jobs.raw_stream(spark, folder, RAW_PAGE_VIEWS, 1), paths, name="t_clean_2")
    second.awaitTermination()
    got = jobs.read_clean_page_views(spark, paths.sink)
    want = cleaning.clean_page_views(logs.raw_page_views.unionByName(logs.raw_late_page_views))
    assert same_rows(got, want)


def test_quarantine_stream_keeps_repeats(spark, split_views):
    folder, logs = split_views
    root = scratch_folder(spark, "stream")
    paths = jobs.StreamPaths(f"{root}/sink", f"{root}/checkpoint")
    jobs.start_quarantine_page_views(jobs.raw_stream(spark, folder, RAW_PAGE_VIEWS, 2), paths).awaitTermination()
    want = cleaning.quarantine_page_views(logs.raw_page_views.unionByName(logs.raw_late_page_views))
    assert same_rows(jobs.read_quarantine(spark, paths.sink), want)


def test_session_state_stream_matches_time_to_purchase(spark, small):
    logs = ShopLogs(spark, small)
    assert same_rows(streaming.stream_time_to_purchase(spark, small), logs.time_to_purchase)


def test_streams_keep_no_state(spark, split_views):
    """What the streams know is in their tables, so no state grows with the events."""
    folder, logs = split_views
    root = scratch_folder(spark, "stream")
    query = jobs.start_clean_page_views(jobs.raw_stream(spark, folder, RAW_PAGE_VIEWS), jobs.StreamPaths(f"{root}/sink", f"{root}/checkpoint"))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []


def test_a_replayed_batch_is_skipped(spark):
    path = scratch_folder(spark, "sink")
    rows = lambda page: spark.createDataFrame([("U1", "S1", page)], "user_id string, session_id string, page string").selectExpr("user_id", "session_id", "timestamp_ntz'2022-06-01' as browse_timestamp", "page")
    sink = MergeSink(path, cleaning.dedupe_views)
    sink(rows("PAGE5"), 0)
    sink(rows("PAGE4"), 1)
    sink(rows("PAGE1"), 1)
    assert [r.page for r in jobs.read_clean_page_views(spark, path).collect()] == ["PAGE4"]


def test_a_long_stream_does_not_rewrite_its_table_for_each_batch(spark):
    path = scratch_folder(spark, "sink")
    sink = MergeSink(path, cleaning.dedupe_views)
    for n in range(17):
        batch = spark.range(2).selectExpr(
            "'U1' as user_id", "'S1' as session_id", f"timestamp_ntz'2022-06-01' + make_dt_interval(0, 0, 0, {n} + id) as browse_timestamp", f"'PAGE{9 - n % 9}' as page"
        )
        sink(batch, n)
    got = {r.browse_timestamp.second: r.page for r in jobs.read_clean_page_views(spark, path).collect()}
    page = lambda n: f"PAGE{9 - n % 9}"
    assert got == {s: min(page(n) for n in (s - 1, s) if 0 <= n < 17) for s in range(18)}
    # Each row once with its batch, and once more when 8 batches are merged.
    assert spark.read.parquet(f"{path}/merged").count() <= 2 * 2 * 17


def test_views_are_counted_before_they_go_to_sliding_windows(spark):
    views = spark.range(5).selectExpr("timestamp_ntz'2022-06-01 00:14:59' + make_dt_interval(0, 0, 0, id) as browse_timestamp", "'PAGE1' as page")
    windows = streaming._windowed_views(views, "60 minutes", "15 minutes")
    got = {(str(r.window_start), str(r.window_end)): r.views for r in windows.collect()}
    assert got == {
        ("2022-05-31 23:15:00", "2022-06-01 00:15:00"): 1, ("2022-05-31 23:30:00", "2022-06-01 00:30:00"): 5, ("2022-05-31 23:45:00", "2022-06-01 00:45:00"): 5,
        ("2022-06-01 00:00:00", "2022-06-01 01:00:00"): 5, ("2022-06-01 00:15:00", "2022-06-01 01:15:00"): 4,
    }
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.rindex("Aggregate")  # the plan's first lines are its last steps


def test_last_touches_are_sought_among_views_of_buying_sessions(spark, small):
    logs = ShopLogs(spark, small)
    got = streaming.stream_last_touch_before_purchase(spark, small)
    files = [f for f in got.inputFiles() if "clean-purchases" not in f]
    assert spark.read.parquet(*files).join(logs.purchases, KEY, "left_anti").count() == 0
    assert same_rows(got, journeys.last_touch_before_purchase(logs.views, logs.purchases))

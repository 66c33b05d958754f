"""Physical plans: no Python evaluation, no Cartesian products, pruned scans, bucketed windows."""

import re

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import behaviour, journeys, quality, reports
from shoptrail.plans import queries
from shoptrail.schemas import USER_TOTAL_JOURNEY

CORE = [
    "clean_page_views", "clean_purchases", "session_journeys", "first_touch", "time_to_purchase", "last_touch",
    "last_touch_before_purchase", "unattributed_purchases", "attributed_purchases", "page_popularity",
    "page_visitors", "page_purchases", "avg_time_to_purchase", "journey_steps", "session_step_stats",
    "purchase_paths", "page_scorecard", "path_matrix", "longest_purchase_paths", "page_transitions",
    "sessionize_by_gap", "common_purchase_paths", "approx_page_popularity", "heavy_hitter_users",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_cartesian(spark, small, name):
    p = plan(getattr(queries, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{name}: {bad}"


def test_scan_reads_only_needed_columns(spark, small):
    p = plan(queries.clean_purchases(spark, small).select("user_id"))
    assert "ReadSchema: struct<user:string,session_id:string,timestamp:string,transaction:string>" in p
    visitors = plan(queries.page_visitors(spark, small))
    assert "ReadSchema: struct<user:string,session_id:string,timestamp:string,page:string>" in visitors


def test_session_windows_are_bucketed(spark, small):
    p = plan(queries.page_transitions(spark, small))
    assert "_seq_bucket" in p
    # No window partitions by the session key alone over view rows: every view-level
    # window also partitions by the time bucket.
    for line in p.splitlines():
        if line.strip().startswith("Window ") and "lead(browse_timestamp" in line:
            assert "_seq_bucket" in line


@pytest.fixture
def shuffled_joins(spark):
    """Joins as they run on tables too large to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def one_hot_session(spark):
    """Made-up views of one session, ten in each of 200 hours, and its two purchases."""
    start = "timestamp_ntz'2022-06-01 00:00:00'"
    views = spark.range(2000).selectExpr(
        "'U1' as user_id", "'S1' as session_id", f"{start} + make_dt_interval(0, 0, 6 * cast(id as int)) as browse_timestamp", "'PAGE1' as page",
    )
    purchases = spark.range(2).selectExpr(
        "'U1' as user_id", "'S1' as session_id", f"{start} + make_dt_interval(20 + cast(id as int)) as transaction_timestamp", "'A' as transaction",
    )
    return views, purchases


def test_steps_of_a_hot_session_stay_spread(spark, shuffled_joins, one_hot_session):
    steps = reports.journey_steps(*one_hot_session)
    rows = steps.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"), F.max("step").alias("last")).collect()
    assert len(rows) > 4
    assert sum(r.n for r in rows) == 4000
    assert max(r.last for r in rows) == 2000


@pytest.mark.parametrize("build", [reports.journey_steps, reports.session_step_stats])
def test_views_are_never_joined_by_session_alone(spark, shuffled_joins, one_hot_session, build):
    """Purchases meet only the list of a session's hours by session; the views are joined by session and hour."""
    lines = plan(build(*one_hot_session)).splitlines()
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin" in line]
    by_session = [i for i in joins if "_seq_bucket" not in lines[i]]
    assert len(joins) > len(by_session)
    for i in by_session:
        assert any(re.search(r"HashAggregate\(keys=\[[^]]*_seq_bucket", line) for line in lines[i + 1:i + 5]), lines[i]


def test_funnel_gathers_views_by_hour(spark, shuffled_joins, one_hot_session):
    """What is gathered by session alone is a list for each hour."""
    lines = plan(behaviour.ordered_page_funnel(spark, one_hot_session[0])).splitlines()
    gathered = [line for line in lines if "Exchange hashpartitioning" in line]
    assert [line.split("hashpartitioning(")[1].split(")")[0].count("#") for line in gathered] == [2, 3]


def test_repeated_keys_are_counted_by_the_whole_key(spark, shuffled_joins, one_hot_session):
    """The journeys of a hot session don't stay where the join by session put them."""
    found = quality.table_violations(journeys.session_journeys(*one_hot_session), USER_TOTAL_JOURNEY)
    assert re.search(r"hashpartitioning\(.*browse_timestamp#\d+, \d+\), REPARTITION_BY_COL", plan(found))
    assert {(r.rule, r.violations) for r in found.collect() if r.violations} == {("primary_key", 2000)}


def test_segments_are_learned_from_stored_features(spark, small):
    """Training reads its input many times, so the views aren't cleaned again for each."""
    assert not any("page_views.parquet" in f for f in queries.session_clusters(spark, small).inputFiles())


def test_contracts_are_checked_on_tables_built_once(spark, small):
    assert not any("page_views.parquet" in f for f in queries.contract_violations(spark, small).inputFiles())


@pytest.mark.parametrize("name", ["page_transitions", "sessionize_by_gap"])
def test_ordered_views_are_cleaned_and_dealt_once(spark, small, name):
    df = getattr(queries, name)(spark, small)
    df.collect()
    assert plan(df).split("== Initial Plan ==")[0].count("FileScan") == 1


def test_purchase_paths_clean_the_views_once(spark, small):
    df = queries.purchase_paths(spark, small)
    df.collect()
    assert len(re.findall(r"FileScan .*page_views\.parquet", plan(df).split("== Initial Plan ==")[0])) == 1

"""Linked accounts, purchase cycles, retention and daily lists on hot users and long chains."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import cleaning, users
from shoptrail.plans import changes, curation, queries
from shoptrail.plans.catalog import ShopLogs

VIEWS = "user_id string, session_id string, browse_timestamp timestamp_ntz, page string"
PURCHASES = "user_id string, session_id string, transaction_timestamp timestamp_ntz, transaction string"
START = dt.datetime(2022, 6, 1)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def crawler(spark):
    """Made-up logs: a user with 20,000 views in two sessions over eight days who buys every tenth hour, and one who only looks."""
    views = spark.range(20000).selectExpr(
        "'U1' as user_id", "concat('S', id % 2) as session_id",
        "timestamp_ntz'2022-06-01 00:00:00' + make_dt_interval(0, 0, 0, 36 * id) as browse_timestamp", "concat('PAGE', 1 + id % 7) as page",
    ).union(spark.createDataFrame([("U2", "S9", at(5), "PAGE2")], VIEWS))
    purchases = spark.range(19).selectExpr(
        "'U1' as user_id", "'S0' as session_id", "timestamp_ntz'2022-06-01 10:00:00' + make_dt_interval(0, 10 * cast(id as int)) as transaction_timestamp", "'A' as transaction",
    )
    return views, purchases


def test_groups_of_a_chain_and_of_a_crowd(spark):
    """A chain of 1,000 users, each sharing a session id with the next, and one session id with 100,000 users."""
    chain = spark.range(999).selectExpr("explode(array(id, id + 1)) as u", "id as s").selectExpr("concat('U1', lpad(u, 6, '0')) as user_id", "concat('SC', s) as session_id")
    crowd = spark.range(100000).selectExpr("concat('U2', lpad(id, 6, '0')) as user_id", "'SHUB' as session_id")
    alone = spark.createDataFrame([("U3", "SX"), ("U3", "SY")], "user_id string, session_id string")
    views = chain.union(crowd).union(crowd).select("*", F.lit(at(0)).alias("browse_timestamp"), F.lit("PAGE1").alias("page"))
    groups = users.linked_user_groups(views, alone).groupBy("group_id", "group_users", "group_sessions").count().collect()
    assert {tuple(r) for r in groups} == {("U1000000", 1000, 999, 1000), ("U2000000", 100000, 1, 100000), ("U3", 1, 2, 1)}


def test_cycles_of_a_hot_user(spark, crawler):
    cycles = users.user_purchase_cycles(*crawler).orderBy("transaction_timestamp").collect()
    assert [(r.views, r.sessions, r.purchases) for r in cycles] == [(1000, 2, 1)] * 19
    assert [r.previous_purchase for r in cycles] == [None] + [r.transaction_timestamp for r in cycles[:-1]]
    assert [r.first_view for r in cycles[1:]] == [r.previous_purchase for r in cycles[1:]]  # a view in the second of a purchase comes after it


def test_cycles_across_sessions_and_in_one_second(spark):
    views = spark.createDataFrame([
        ("U1", "S1", at(10), "PAGE3"), ("U1", "S2", at(10), "PAGE10"), ("U1", "S2", at(20), "PAGE5"), ("U1", "S3", at(20), "PAGE4"),
        ("U1", "S1", at(30), "PAGE1"), ("U1", "S1", at(99), "PAGE9"), ("U2", "S1", at(1), "PAGE1"),
    ], VIEWS)
    purchases = spark.createDataFrame([("U1", "S7", at(30), "A"), ("U1", "S8", at(30), "B"), ("U1", "S1", at(40), "A"), ("U1", "S1", at(41), "A")], PURCHASES)
    got = [tuple(r) for r in users.user_purchase_cycles(views, purchases).orderBy("transaction_timestamp").collect()]
    assert got == [
        ("U1", at(30), 2, None, 4, 3, at(10), "PAGE10", "PAGE4"),
        ("U1", at(40), 1, at(30), 1, 1, at(30), "PAGE1", "PAGE1"),
        ("U1", at(41), 1, at(40), 0, 0, None, None, None),
    ]


def test_views_are_never_gathered_by_user(spark, crawler):
    """Windows and aggregates over views also divide them by hour or by session and cycle."""
    plan = users.user_purchase_cycles(*crawler)._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if " Window " in line and "page" in line:
            assert "_cf_bucket" in line


def test_retention(spark, crawler):
    got = {(str(r.cohort_day), r.days_later): (r.cohort_users, r.active_users, r.rate) for r in users.user_retention(*crawler).collect()}
    assert got == {("2022-06-01", d): (2, 1 + (d == 0), 1.0 if d == 0 else 0.5) for d in range(9)}


def test_daily_lists_hold_every_view_in_order(spark, crawler):
    views, purchases = crawler
    days = users.session_page_sequences_by_day(views, purchases).orderBy("user_id", "session_id", "day").collect()
    assert {(r.session_id, r.purchased) for r in days} == {("S0", True), ("S1", False), ("S9", False)}
    want = [r.page for r in views.where("session_id = 'S1'").orderBy("browse_timestamp").collect()]
    assert [p for r in days if r.session_id == "S1" for p in r.pages] == want
    assert all(r.first_view.date() == r.last_view.date() == r.day for r in days)


def test_old_tables_with_the_changes_are_the_new_tables(spark, small):
    logs = ShopLogs(spark, small)
    feed = queries.curated_table_changes(spark, small)
    both = logs.raw_page_views.union(logs.raw_late_page_views), logs.raw_purchases.union(logs.raw_late_purchases)
    old = changes.one_shape(curation.build_curated_tables(logs.views, logs.purchases), logs.rules)
    new = changes.one_shape(curation.build_curated_tables(cleaning.clean_page_views(both[0]), cleaning.clean_purchases(both[1])), logs.rules)
    side = lambda change: feed.where(F.col("change") == change).drop("change")
    assert side("delete").exceptAll(old).count() == 0
    assert {r[0] for r in feed.select("change").distinct().collect()} == {"insert", "delete"}
    after = old.exceptAll(side("delete")).unionAll(side("insert"))
    assert after.exceptAll(new).count() == new.exceptAll(after).count() == 0

"""Hand-written logs that reach the boundaries of every cleaning and attribution rule.

The ids, times and pages below are made up for the test.  Times are seconds
after 2022-05-30 09:00:00 UTC.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import behaviour, cleaning, journeys, reports
from shoptrail.schemas import RAW_PAGE_VIEWS, RAW_PURCHASES

T0 = 1653901200


def t(offset):
    return None if offset is None else str(T0 + offset)


VIEWS = [
    ("u1", "s1", 0, "page1"),
    ("U1", "S1", 0, "PAGE1"), ("U1", "S1", 60, "page2"), ("U1", "S1", 4560, "Page10"),
    ("U2", "S2", 0, "page2"), ("U2", "S2", 600, "page3"),
    ("U3", "S3", 1000, "page1"),
    ("U4", "S4", 0, "page1"), ("U4", "S4", 86340, "page2"),
    ("U5", "S5", 0, "page3"),
    ("U1", "S6", 200000, "page1"),
    ("U8", "S1", 0, "page1"),
    ("U9", "S9", 0, "page03"),
    ("U10", "S10", 0, "page2"),
    (None, "S11", 0, "page1"),
    ("X11", "S11", 0, "page1"),
    ("U11", "Z11", 0, "page1"),
    ("U11", "S11", None, "page1"), ("U11", "S11", 1, "page0"), ("U11", "S11", 2, "page11"), ("U11", "S11", 3, "home"),
]
PURCHASES = [
    ("u1", "s1", 4650, "a"),
    ("U2", "S2", 300, "B"),
    ("U3", "S3", 1000, "A"),
    ("U4", "S4", 86400, "B"),
    ("U5", "S5", 86399, "A"),
    ("U7", "S7", 50, "A"),
    ("U8", "S1", 20, "b"),
    ("U9", "S9", 30, "C"),
    ("U10", "S10", 120, "A"), ("U10", "S10", 240, "B"),
]


@pytest.fixture(scope="module")
def logs(spark):
    raw_v = spark.createDataFrame([(u, s, t(o), p) for u, s, o, p in VIEWS], RAW_PAGE_VIEWS)
    raw_p = spark.createDataFrame([(u, s, t(o), k) for u, s, o, k in PURCHASES], RAW_PURCHASES)
    views = cleaning.clean_page_views(raw_v).cache()
    purchases = cleaning.clean_purchases(raw_p).cache()
    first = journeys.first_touch(views, purchases)
    return {
        "raw_views": raw_v,
        "raw_purchases": raw_p,
        "views": views,
        "purchases": purchases,
        "first": first,
        "durations": journeys.time_to_purchase(first),
        "last": journeys.last_touch(views, purchases),
    }


def by_session(df, col):
    return {(r.user_id, r.session_id): r[col] for r in df.collect()}


def test_row_counts(logs):
    assert logs["views"].count() == 13
    assert logs["purchases"].count() == 9
    assert journeys.session_journeys(logs["views"], logs["purchases"]).count() == 12
    assert logs["first"].count() == 7


def test_time_to_purchase(logs):
    got = {k: v for k, v in by_session(logs["durations"], "date_diff_min").items()}
    assert got == {("U1", "S1"): 77.5, ("U2", "S2"): 5.0, ("U5", "S5"): 1439.98, ("U8", "S1"): 0.33, ("U10", "S10"): 2.0}
    pages = by_session(logs["durations"], "page")
    assert pages[("U1", "S1")] == "PAGE1"


def test_last_touch_drops_browsing_after_purchase(logs):
    got = by_session(logs["last"], "date_diff_last_page")
    assert got == {("U1", "S1"): 1.5, ("U4", "S4"): 1.0, ("U5", "S5"): 1439.98, ("U8", "S1"): 0.33, ("U10", "S10"): 2.0}
    assert by_session(logs["last"], "page")[("U1", "S1")] == "PAGE10"


def test_last_touch_before_purchase(logs):
    rows = journeys.last_touch_before_purchase(logs["views"], logs["purchases"], bucket_seconds=60).collect()
    got = sorted((r.user_id, r.session_id, r.page) for r in rows)
    assert got == sorted([
        ("U1", "S1", "PAGE10"), ("U2", "S2", "PAGE2"), ("U4", "S4", "PAGE2"), ("U5", "S5", "PAGE3"),
        ("U8", "S1", "PAGE1"), ("U10", "S10", "PAGE2"), ("U10", "S10", "PAGE2"),
    ])


def test_attribution_splits_purchases(logs):
    un = journeys.unattributed_purchases(logs["purchases"], logs["durations"])
    at = journeys.attributed_purchases(logs["purchases"], logs["durations"])
    assert sorted((r.user_id, r.session_id) for r in un.collect()) == [("U3", "S3"), ("U4", "S4"), ("U7", "S7")]
    assert at.count() == 6
    assert un.unionByName(at).exceptAll(logs["purchases"]).count() == 0


def test_purchase_paths(logs):
    paths = reports.purchase_paths(logs["first"], logs["last"], logs["views"])
    got = {(r.user_id, r.sess): (r.start_page, r.end_page, r.diff_time_min, r.steps) for r in paths.collect()}
    assert got == {
        ("U1", "S1"): ("PAGE1", "PAGE10", 77, 3),
        ("U4", "S4"): ("PAGE1", "PAGE2", 1440, 2),
        ("U5", "S5"): ("PAGE3", "PAGE3", 1439, 1),
        ("U8", "S1"): ("PAGE1", "PAGE1", 0, 1),
        ("U10", "S10"): ("PAGE2", "PAGE2", 2, 1),
    }
    ranked = reports.longest_purchase_paths(paths).orderBy("position").collect()
    assert [r.position for r in ranked] == [1, 2, 3, 4, 5]
    assert (ranked[0].user_id, ranked[0].sess) == ("U4", "S4")


def test_avg_time_to_purchase(logs):
    assert reports.avg_time_to_purchase(logs["durations"]).first()[0] == 304.96


def test_avg_time_to_purchase_empty(spark, logs):
    empty = logs["durations"].limit(0)
    assert reports.avg_time_to_purchase(empty).collect()[0][0] is None


def test_scorecard_natural_order(logs):
    rows = reports.page_scorecard(logs["views"], logs["last"]).orderBy("position").collect()
    assert [(r.page_num, r.visited, r.popularity, r.transactions, r.position) for r in rows] == [
        ("PAGE1", 4, 4, 1, 1),
        ("PAGE2", 4, 4, 2, 2),
        ("PAGE03", 1, 1, 0, 3),
        ("PAGE3", 2, 2, 1, 4),
        ("PAGE10", 1, 1, 1, 5),
    ]


def test_journey_gaps(logs):
    steps = reports.journey_steps(logs["views"], logs["purchases"], bucket_seconds=60)
    rows = steps.where((F.col("user_id") == "U1") & (F.col("session_id") == "S1")).orderBy("step").collect()
    assert [r.step for r in rows] == [1, 2, 3]
    assert [r.gap_minute_field for r in rows] == [None, 1, 15]
    assert [r.gap_minutes for r in rows] == [None, 1, 75]
    stats = reports.session_step_stats(logs["views"], logs["purchases"], bucket_seconds=60)
    u1 = stats.where((F.col("user_id") == "U1") & (F.col("session_id") == "S1")).first()
    assert (u1.steps, u1.avg_gap_minute_field, u1.avg_gap_minutes) == (3, 8.0, 38.0)
    u10 = stats.where(F.col("user_id") == "U10").first()
    assert (u10.steps, u10.avg_gap_minutes) == (1, None)


def test_quarantine_reasons(logs):
    rows = cleaning.quarantine_page_views(logs["raw_views"]).collect()
    reasons = sorted(r.reason for r in rows)
    assert reasons == sorted(["null_field", "bad_user", "bad_session", "null_field", "bad_page", "bad_page", "bad_page"])
    bad = cleaning.quarantine_purchases(logs["raw_purchases"]).collect()
    assert [(r.user, r.reason) for r in bad] == [("U9", "bad_kind")]
    summary = {r.log: r for r in cleaning.cleaning_summary(logs["raw_views"], logs["raw_purchases"]).collect()}
    v = summary["page_views"]
    assert v.raw_rows == 21 and v.kept == 13 and v.duplicates == 1
    assert v.raw_rows == v.null_field + v.bad_time + v.bad_user + v.bad_session + v.bad_value + v.duplicates + v.kept


def test_page_pattern_labels(spark):
    accepted = ["PAGE1", "PAGE10", "PAGE03", "PAGE3 ", "PAGE1.5", "PAGE10.9", "PAGE3.", "PAGE2PAGE9", "PAGE2PAGEX"]
    rejected = ["PAGE0", "PAGE11", "PAGE 3", " PAGE3", "PAGE+3", "PAGE3.X", "XPAGE3", "PAGE", "HOME", "PAGE1A",
                "PAGE99999999999"]
    raw = spark.createDataFrame([("U1", "S1", str(T0 + i), p) for i, p in enumerate(accepted + rejected)], RAW_PAGE_VIEWS)
    kept = sorted(r.page for r in cleaning.clean_page_views(raw).collect())
    assert kept == sorted(accepted)


def test_timestamp_parsing(spark):
    # Made-up raw time texts, including the malformed ones a collector sends.
    texts = ["1654012345", "+1654012345", " 1654012345", "1654012345.5", "1654012345.0", "1.6539E9", "abc", "NaN",
             "", None, "99999999999999999999", "-1"]
    raw = spark.createDataFrame([("U1", "S1", x, "PAGE1") for x in texts], RAW_PAGE_VIEWS)
    from shoptrail.sources.raw import type_raw_log
    got = [r.timestamp for r in type_raw_log(raw, "page").collect()]
    assert got == [1654012345, 1654012345, None, None, None, None, None, None, None, None, None, -1]


def test_settings_do_not_change_results(spark, logs):
    before = sorted(tuple(r) for r in logs["durations"].collect())
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        views = cleaning.clean_page_views(logs["raw_views"])
        purchases = cleaning.clean_purchases(logs["raw_purchases"])
        after = sorted(tuple(r) for r in journeys.time_to_purchase(journeys.first_touch(views, purchases)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    assert before == after


def test_bounce_and_funnel(spark, logs):
    bounces = {r.entry_page: (r.sessions, r.bounces) for r in behaviour.bounce_rate_by_entry_page(logs["views"]).collect()}
    assert bounces["PAGE3"] == (1, 1)
    funnel = behaviour.ordered_page_funnel(spark, logs["views"], ["PAGE1", "PAGE2", "PAGE10"]).orderBy("step").collect()
    assert [r.sessions for r in funnel] == [5, 2, 1]


def test_event_time_spacing_helper():
    assert T0 + 86400 == int((datetime(2022, 5, 31, 9) - datetime(1970, 1, 1)) / timedelta(seconds=1))


def test_checks_parse_each_value_once(spark):
    raw = spark.createDataFrame([("u1", "s1", "1654012345", "page1")], RAW_PAGE_VIEWS)
    plan = cleaning.valid_page_views(raw)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("upper(user") == plan.count("upper(page") == plan.count("rlike(timestamp") == 1

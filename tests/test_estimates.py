"""Results that plain SQL can't state: estimates against exact counts, and segments of sessions."""

import pytest
from pyspark.sql import functions as F

from shoptrail.plans import queries
from shoptrail.schemas import KEY


def test_approximate_visitors_are_near_the_exact_count(spark, medium):
    exact = {r.page_num: r.visited for r in queries.page_visitors(spark, medium).collect()}
    rows = queries.approx_page_visitors(spark, medium).collect()
    page, count = rows[0].__fields__[:2]
    assert {r[page] for r in rows} == set(exact)
    for r in rows:
        assert r[count] == pytest.approx(exact[r[page]], rel=0.05, abs=1)


def test_every_session_has_a_segment_and_its_own_facts(spark, small):
    segments = queries.session_clusters(spark, small).cache()
    facts = queries.clean_page_views(spark, small).groupBy(*KEY).agg(
        F.count("*").alias("n"), F.count_distinct("page").alias("pages"),
    )
    joined = segments.join(facts, KEY, "full")
    wrong = joined.where("segment is null or n is null or views <> n or distinct_pages <> pages or segment not between 0 and 5")
    assert wrong.count() == 0
    assert segments.select(*KEY).distinct().count() == segments.count()
    assert segments.select("segment").distinct().count() > 1
    buyers = queries.clean_purchases(spark, small).select(*KEY).distinct()
    assert segments.where("purchased").join(buyers, KEY, "left_anti").count() == 0
    assert segments.where("not purchased").join(buyers, KEY, "left_semi").count() == 0
    segments.unpersist()


def test_propensity_scores_every_session_once(spark, small):
    scored = queries.purchase_propensity(spark, small).cache()
    sessions = queries.clean_page_views(spark, small).select(*KEY).distinct()
    assert scored.count() == sessions.count() == scored.select(*KEY).distinct().count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    means = {r.label: r.mean for r in scored.groupBy("label").agg(F.avg("score").alias("mean")).collect()}
    assert means[1] > means[0]
    scored.unpersist()

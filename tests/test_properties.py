"""Properties of the jobs on the sample logs: partitions, keys, ranks, repeatability."""

from pyspark.sql import functions as F

from shoptrail.operators import approx, journeys, reports
from shoptrail.plans import queries
from shoptrail.plans.catalog import ShopLogs
from tests.helpers import same_rows


def test_attribution_partitions_clean_purchases(spark, small):
    un = queries.unattributed_purchases(spark, small)
    at = queries.attributed_purchases(spark, small)
    clean = queries.clean_purchases(spark, small)
    assert un.join(at, ["user_id", "session_id", "transaction_timestamp"], "inner").count() == 0
    assert same_rows(un.unionByName(at), clean)


def test_one_row_per_session(spark, small):
    for name in ("first_touch", "time_to_purchase", "last_touch", "purchase_paths"):
        df = getattr(queries, name)(spark, small)
        key = ["user_id", "sess"] if name == "purchase_paths" else ["user_id", "session_id"]
        assert df.groupBy(*key).count().where("count > 1").count() == 0, name
    assert queries.purchase_paths(spark, small).count() == queries.last_touch(spark, small).count()


def test_positions_are_gap_free(spark, small):
    ranked = queries.longest_purchase_paths(spark, small)
    n = ranked.count()
    assert sorted(r.position for r in ranked.collect()) == list(range(1, n + 1))
    card = queries.page_scorecard(spark, small)
    assert sorted(r.position for r in card.collect()) == list(range(1, card.count() + 1))


def test_input_order_and_partitioning_do_not_matter(spark, small):
    logs = ShopLogs(spark, small)
    shuffled_v = logs.raw_page_views.repartition(13).orderBy(F.rand(5))
    shuffled_p = logs.raw_purchases.repartition(3).orderBy(F.rand(6))
    from shoptrail.operators import cleaning
    v2 = cleaning.clean_page_views(shuffled_v)
    p2 = cleaning.clean_purchases(shuffled_p)
    assert same_rows(v2, logs.views)
    assert same_rows(journeys.last_touch(v2, p2), logs.last_touch)
    assert reports.avg_time_to_purchase(journeys.time_to_purchase(journeys.first_touch(v2, p2))).first()[0] == \
        reports.avg_time_to_purchase(logs.time_to_purchase).first()[0]


def test_sample_sessions_is_repeatable_and_whole(spark, medium):
    logs = ShopLogs(spark, medium)
    a = approx.sample_sessions(logs.views, 0.1, seed=3)
    b = approx.sample_sessions(logs.views.repartition(7), 0.1, seed=3)
    assert same_rows(a, b)
    chosen = a.select("user_id", "session_id").distinct()
    whole = logs.views.join(chosen, ["user_id", "session_id"], "left_semi")
    assert same_rows(a, whole)
    n = logs.views.select("user_id", "session_id").distinct().count()
    k = chosen.count()
    assert abs(k - 0.1 * n) <= 3 * (n * 0.1 * 0.9) ** 0.5


def test_approx_counts_within_two_percent(spark, medium):
    exact = queries.page_popularity(spark, medium).withColumnRenamed("popularity", "exact")
    est = queries.approx_page_popularity(spark, medium)
    worst = est.join(exact, "page_num").agg(F.max(F.abs(F.col("popularity") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.02
    daily = queries.approx_daily_sessions(spark, medium)
    views = ShopLogs(spark, medium).views
    exact_daily = views.groupBy(F.to_date("browse_timestamp").alias("day")).agg(
        F.count_distinct("user_id", "session_id").alias("s"), F.count_distinct("user_id").alias("u"))
    j = daily.join(exact_daily, "day")
    assert j.count() == exact_daily.count() == daily.count()
    assert j.where((F.abs(F.col("sessions") - F.col("s")) > 0.02 * F.col("s")) |
                   (F.abs(F.col("users") - F.col("u")) > 0.02 * F.col("u"))).count() == 0


def test_quantiles_within_rank_error(spark, medium):
    import math
    values = sorted(r[0] for r in queries.time_to_purchase(spark, medium).select("date_diff_min").collect())
    n = len(values)
    row = queries.approx_time_to_purchase_quantiles(spark, medium).first()
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = max(1, math.ceil(q * n) - math.floor(0.01 * n))
        hi = min(n, math.ceil(q * n) + math.floor(0.01 * n))
        assert values[lo - 1] <= got <= values[hi - 1]
    assert row.p50 <= row.p90 <= row.p99


def test_heavy_hitters_find_the_crawler(spark, medium):
    rows = {r.user_id: r.views for r in queries.heavy_hitter_users(spark, medium).collect()}
    views = ShopLogs(spark, medium).views
    n = views.count()
    counts = {r.user_id: r["count"] for r in views.groupBy("user_id").count().where(f"count > {0.005 * n}").collect()}
    for user, c in counts.items():
        if c > 0.01 * n:
            assert user in rows
    for user in rows:
        assert counts.get(user, 0) >= 0.005 * n


def test_purchase_propensity_quality(spark, medium):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = queries.purchase_propensity(spark, medium)
    sessions = ShopLogs(spark, medium).views.select("user_id", "session_id").distinct().count()
    assert scored.count() == sessions
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.70
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0

"""Browsing behaviour: conversion, sessions, transitions, gaps, funnels and users.

Sessions here are ``(user_id, session_id)`` pairs unless a function says
otherwise.  Per-session facts come from map-side combined aggregates; facts
about consecutive views come from the bucketed sequence helpers, so a hot
session or user is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.expressions import (
    exact_mean,
    first_digits_number,
    ntz_to_seconds,
    seconds_between,
    seconds_to_ntz,
    whole_minutes,
)
from shoptrail.operators.journeys import first_views, last_views
from shoptrail.operators.reports import global_position
from shoptrail.operators.sequence import (
    BUCKET,
    DEFAULT_BUCKET_SECONDS,
    spread_over_buckets,
    with_bucket,
    with_sequence_context,
)
from shoptrail.schemas import KEY


def _buying_sessions(purchases: DataFrame) -> DataFrame:
    return purchases.select(*KEY).distinct()


def conversion_rate_by_page(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per page: sessions viewing it, how many of them bought at any time, and the rate."""
    buyers = _buying_sessions(purchases).withColumn("_bought", F.lit(True))
    sessions_pages = views.select("page", *KEY).distinct()
    flagged = sessions_pages.join(buyers, KEY, "left")
    return flagged.groupBy("page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_bought").isNotNull()).alias("buying_sessions"),
    ).withColumn("rate", F.col("buying_sessions") / F.col("sessions"))


def conversion_by_entry_page(views: DataFrame, durations: DataFrame) -> DataFrame:
    """Per entry page: sessions, those converted within a day, and the rate."""
    entry = first_views(views)
    converted = durations.select(*KEY).withColumn("_conv", F.lit(True))
    return (
        entry.join(converted, KEY, "left")
        .groupBy(F.col("page").alias("entry_page"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("_conv").isNotNull()).alias("converted"),
        )
        .withColumn("rate", F.col("converted") / F.col("sessions"))
    )


def purchase_kind_by_last_page(last: DataFrame) -> DataFrame:
    """Mix of purchase kinds A and B per last-touch page."""
    return last.groupBy("page").agg(
        F.count_if(F.col("transaction") == "A").alias("a_sessions"),
        F.count_if(F.col("transaction") == "B").alias("b_sessions"),
    ).select(
        "page",
        (F.col("a_sessions") + F.col("b_sessions")).alias("sessions"),
        "a_sessions",
        "b_sessions",
    )


def _hundredths(c: str):
    return F.round(F.col(c) * 100).cast("bigint")


def time_to_purchase_by_kind(durations: DataFrame) -> DataFrame:
    """Per purchase kind: sessions and the mean, smallest and largest minutes to purchase."""
    return durations.groupBy("transaction").agg(
        F.count(F.lit(1)).alias("sessions"),
        (exact_mean(F.sum(_hundredths("date_diff_min")), F.count(F.lit(1))) / 100).alias("avg_minutes"),
        F.min("date_diff_min").alias("min_minutes"),
        F.max("date_diff_min").alias("max_minutes"),
    )


def daily_time_to_purchase(durations: DataFrame) -> DataFrame:
    """Per UTC purchase date: buying sessions and their mean minutes to purchase."""
    return durations.groupBy(F.to_date("transaction_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        (exact_mean(F.sum(_hundredths("date_diff_min")), F.count(F.lit(1))) / 100).alias("avg_minutes"),
    )


def daily_page_traffic(views: DataFrame) -> DataFrame:
    """Views, sessions and users per page per UTC date."""
    return views.groupBy(F.to_date("browse_timestamp").alias("day"), "page").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id", "session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
    )


def purchases_by_hour_of_day(spark, purchases: DataFrame) -> DataFrame:
    """Purchases per UTC hour of day (all 24 hours, zeros included), by kind."""
    counts = purchases.groupBy(F.hour("transaction_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("transaction") == "A").alias("a_count"),
        F.count_if(F.col("transaction") == "B").alias("b_count"),
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(counts), "hour", "left").select(
        "hour",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("purchases", "a_count", "b_count")],
    )


def session_summary(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """One line per browsing session: size, span, distinct pages and purchases."""
    per_session = views.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("views"),
        F.min("browse_timestamp").alias("first_view"),
        F.max("browse_timestamp").alias("last_view"),
        F.count_distinct("page").alias("distinct_pages"),
    )
    bought = purchases.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_p"))
    return per_session.join(bought, KEY, "left").select(
        *KEY,
        "views",
        "first_view",
        "last_view",
        seconds_between("first_view", "last_view").alias("duration_seconds"),
        "distinct_pages",
        F.coalesce("_p", F.lit(0)).cast("bigint").alias("purchases"),
    )


def bounce_rate_by_entry_page(views: DataFrame) -> DataFrame:
    """Share of sessions with exactly one view, per entry page."""
    per_session = views.groupBy(*KEY).agg(
        F.min(F.struct("browse_timestamp", "page")).alias("first"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        per_session.groupBy(F.col("first.page").alias("entry_page"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("n") == 1).alias("bounces"))
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


def abandonment_exit_pages(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Exit pages of sessions that never buy."""
    exits = last_views(views).join(_buying_sessions(purchases), KEY, "left_anti")
    return exits.groupBy(F.col("page").alias("exit_page")).agg(F.count(F.lit(1)).alias("sessions"))


def consecutive_views(views: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each view with the next view of its session: ``K, from_page, to_page, dwell_seconds``."""
    ctx = with_sequence_context(
        views, KEY, "browse_timestamp", following=["browse_timestamp", "page"], bucket_seconds=bucket_seconds
    )
    return ctx.where(F.col("next_browse_timestamp").isNotNull()).select(
        *KEY,
        F.col("page").alias("from_page"),
        F.col("next_page").alias("to_page"),
        seconds_between("browse_timestamp", "next_browse_timestamp").alias("dwell_seconds"),
    )


def page_transitions(views: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Counts of consecutive page pairs within sessions, and sessions having each pair."""
    pairs = consecutive_views(views, bucket_seconds)
    return pairs.groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(*KEY).alias("sessions"),
    )


def most_likely_next_page(transitions: DataFrame) -> DataFrame:
    """For each page, the page most often viewed next (ties to the smallest label)."""
    # Most transitions first, then the smallest label: a min over (-transitions, label).
    best = transitions.groupBy("from_page").agg(
        F.min(F.struct((-F.col("transitions")).alias("neg"), F.col("to_page"))).alias("best"),
        F.sum("transitions").alias("_total"),
    )
    return best.select(
        "from_page",
        F.col("best.to_page").alias("next_page"),
        ((-F.col("best.neg")) / F.col("_total")).alias("share"),
    )


def page_dwell_time(views: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per page: views followed by another view, mean and largest seconds until it."""
    pairs = consecutive_views(views, bucket_seconds)
    return pairs.groupBy(F.col("from_page").alias("page")).agg(
        F.count(F.lit(1)).alias("views_with_next"),
        exact_mean(F.sum("dwell_seconds"), F.count(F.lit(1))).alias("avg_dwell_seconds"),
        F.max("dwell_seconds").alias("max_dwell_seconds"),
    )


def long_gap_sessions(
    views: DataFrame, min_gap_seconds: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Sessions with idle gaps of ``min_gap_seconds`` or more between consecutive views."""
    ctx = with_sequence_context(
        views, KEY, "browse_timestamp", previous=["browse_timestamp"], bucket_seconds=bucket_seconds
    )
    gap = seconds_between("prev_browse_timestamp", "browse_timestamp")
    return (
        ctx.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_if(gap >= min_gap_seconds).alias("long_gaps"),
            F.max(gap).alias("_max_gap"),
        )
        .where(F.col("long_gaps") > 0)
        .select(*KEY, "views", "long_gaps", whole_minutes("_max_gap").alias("max_gap_minutes"))
    )


def sessionize_by_gap(
    views: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Visits rebuilt from time alone: a user's views split at gaps of ``gap_seconds`` or more.

    Each hour of a user is split by itself first.  The pieces, a few for each
    hour, are then joined to visits where no such gap lies between them.
    """
    def start(by: Window, begin: str, end: str):
        """``begin`` where a visit starts, which is after a gap or without a row before; else null."""
        previous = F.lag(end).over(by)
        return F.when(previous.isNull() | (seconds_between(previous, begin) >= gap_seconds), F.col(begin))

    hour = Window.partitionBy("user_id", BUCKET).orderBy("browse_timestamp")
    split = with_bucket(views, "browse_timestamp", bucket_seconds).withColumn("_start", start(hour, "browse_timestamp", "browse_timestamp"))
    pieces = split.withColumn("_piece", F.max("_start").over(hour)).groupBy("user_id", BUCKET, "_piece").agg(
        F.max("browse_timestamp").alias("_end"), F.count(F.lit(1)).alias("_views"), F.collect_set("session_id").alias("_sessions")
    )
    user = Window.partitionBy("user_id").orderBy("_piece")
    visits = pieces.withColumn("_start", start(user, "_piece", "_end")).withColumn("visit_start", F.max("_start").over(user))
    # One row for each session of a piece, of which the first has the piece's views.
    return visits.select("user_id", "visit_start", "_end", "_views", F.posexplode_outer("_sessions").alias("_place", "_session")).groupBy("user_id", "visit_start").agg(
        F.max("_end").alias("visit_end"),
        F.sum(F.when(F.coalesce("_place", F.lit(0)) == 0, F.col("_views"))).alias("views"),
        F.count_distinct("_session").alias("session_ids"),
    )


def repeat_purchasers(purchases: DataFrame) -> DataFrame:
    """Users who buy in two or more sessions."""
    return (
        purchases.groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count(F.lit(1)).alias("purchases"),
            F.min("transaction_timestamp").alias("first_purchase"),
            F.max("transaction_timestamp").alias("last_purchase"),
        )
        .where(F.col("sessions") >= 2)
    )


def repeat_purchase_intervals(purchases: DataFrame) -> DataFrame:
    """Per user with two or more purchases: mean, smallest and largest wait between purchases.

    The mean interval is (last - first) / (n - 1), which needs no ordering;
    the extremes need consecutive pairs, taken with the bucketed sequence
    helper over the user's purchases.
    """
    ctx = with_sequence_context(
        purchases, ["user_id"], "transaction_timestamp", previous=["transaction_timestamp"],
        bucket_seconds=86400,
    )
    gap = seconds_between("prev_transaction_timestamp", "transaction_timestamp")
    per_user = ctx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min("transaction_timestamp").alias("_first"),
        F.max("transaction_timestamp").alias("_last"),
        F.min(gap).alias("min_interval_seconds"),
        F.max(gap).alias("max_interval_seconds"),
    )
    return per_user.where(F.col("purchases") >= 2).select(
        "user_id",
        "purchases",
        (seconds_between("_first", "_last") / (F.col("purchases") - 1) / F.lit(3600.0)).alias(
            "avg_interval_hours"
        ),
        "min_interval_seconds",
        "max_interval_seconds",
    )


def user_activity_summary(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """One line per user seen in either log."""
    events = views.select(
        "user_id", "session_id", F.col("browse_timestamp").alias("t"), F.lit(1).alias("v"), F.lit(0).alias("p")
    ).unionByName(
        purchases.select(
            "user_id", "session_id", F.col("transaction_timestamp").alias("t"), F.lit(0).alias("v"), F.lit(1).alias("p")
        )
    )
    return events.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.sum("v").cast("bigint").alias("views"),
        F.sum("p").cast("bigint").alias("purchases"),
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
    )


def purchase_latency_histogram(spark, first: DataFrame) -> DataFrame:
    """First touch rows in five latency buckets, zeros included."""
    d = seconds_between("browse_timestamp", "transaction_timestamp")
    bucket = (
        F.when(d < 0, "negative")
        .when(d == 0, "same_second")
        .when(d < 3600, "under_hour")
        .when(d < 86400, "under_day")
        .otherwise("day_or_more")
    )
    counts = first.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("sessions"))
    names = spark.createDataFrame(
        [(b,) for b in ("negative", "same_second", "under_hour", "under_day", "day_or_more")],
        "bucket string",
    )
    return names.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions")
    )


def high_rate_users(views: DataFrame, max_per_minute: int = 30) -> DataFrame:
    """Users with more than ``max_per_minute`` views in some minute, across sessions."""
    seconds = ntz_to_seconds("browse_timestamp")
    minute = seconds_to_ntz(seconds - F.pmod(seconds, F.lit(60)))
    per_minute = views.groupBy("user_id", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n")
    )
    peaks = (
        per_minute.groupBy("user_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("minute"))).alias("peak"))
        .where(-F.col("peak.neg") > max_per_minute)
        .select("user_id", F.col("peak.minute").alias("peak_minute"), (-F.col("peak.neg")).alias("peak_views"))
    )
    totals = views.join(peaks.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("session_id").alias("sessions")
    )
    return peaks.join(totals, "user_id").select(
        "user_id", F.col("peak_minute").cast("timestamp_ntz"), "peak_views", "views", "sessions"
    )


def shared_session_ids(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Session ids used by two or more users, with their view and purchase rows."""
    events = views.select("session_id", "user_id", F.lit(1).alias("v"), F.lit(0).alias("p")).unionByName(
        purchases.select("session_id", "user_id", F.lit(0).alias("v"), F.lit(1).alias("p"))
    )
    return (
        events.groupBy("session_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.sum("v").cast("bigint").alias("views"),
            F.sum("p").cast("bigint").alias("purchases"),
        )
        .where(F.col("users") >= 2)
    )


def ordered_page_funnel(spark, views: DataFrame, steps: Sequence[str] = ("PAGE1", "PAGE5", "PAGE9")) -> DataFrame:
    """Sessions reaching each step of an ordered page sequence (greedy earliest match).

    Each hour of a session becomes a short list: for every number of steps done
    when the hour begins, how many are done when it ends.  Following these lists
    from hour to hour gives the steps of the session, so no task sees more than
    an hour of a hot session's views.
    """
    labels = F.array(*map(F.lit, steps))
    advance = lambda done, page: F.transform(done, lambda n: n + F.coalesce(F.get(labels, n) == page, F.lit(False)).cast("int"))
    hour = F.date_trunc("hour", F.col("browse_timestamp"))
    hours = views.where(F.col("page").isin(list(steps))).groupBy(*KEY, hour.alias("hour")).agg(
        F.aggregate(F.sort_array(F.collect_list(F.struct("browse_timestamp", "page"))), F.sequence(F.lit(0), F.lit(len(steps))), lambda done, v: advance(done, v["page"])).alias("after")
    )
    reached = hours.groupBy(*KEY).agg(
        F.aggregate(F.sort_array(F.collect_list(F.struct("hour", "after"))), F.lit(0), lambda n, h: F.get(h["after"], n)).alias("done")
    )
    counts = reached.agg(*[F.count_if(F.col("done") >= i).alias(f"s{i}") for i in range(1, len(steps) + 1)])
    rows = [F.struct(F.lit(i).alias("step"), F.lit(label).alias("page"), F.col(f"s{i}").alias("sessions")) for i, label in enumerate(steps, start=1)]
    return counts.select(F.explode(F.array(*rows)).alias("row")).select("row.*")


def page_pair_lift(views: DataFrame, pages: int = 10) -> DataFrame:
    """Pairs of the main pages seen in one session, and how much more often than by chance.

    Labels count by their page number.  A session becomes one bit per page it
    viewed, so views are never paired, and sessions with the same bits are
    counted together before the pairs are read from those counts.  Lift is
    the pair's sessions times all sessions, divided by the product of each
    page's sessions.  Pairs that no session viewed are left out.
    """
    bit = F.expr("shiftleft(1, cast(number as int) - 1)")
    seen = (
        views.select(*KEY, first_digits_number("page").alias("number"))
        .groupBy(*KEY)
        .agg(F.bit_or(bit).alias("seen"))
        .groupBy("seen")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def sessions(*numbers: int):
        mask = sum(1 << (n - 1) for n in numbers)
        return F.coalesce(F.sum(F.when(F.col("seen").bitwiseAND(F.lit(mask)) == mask, F.col("n"))), F.lit(0))

    numbers = range(1, pages + 1)
    pairs = F.array(*[
        F.struct(
            F.lit(f"PAGE{a}").alias("page_a"), F.lit(f"PAGE{b}").alias("page_b"), sessions(a, b).alias("sessions"),
            sessions(a).alias("with_a"), sessions(b).alias("with_b"),
        )
        for a in numbers for b in numbers if a < b
    ])
    return (
        seen.agg(F.sum("n").alias("everyone"), pairs.alias("pairs"))
        .select("everyone", F.inline("pairs"))
        .where(F.col("sessions") > 0)
        .select(
            "page_a", "page_b", "sessions",
            (F.col("sessions").cast("double") * F.col("everyone") / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"),
        )
    )


def common_purchase_paths(
    views: DataFrame, purchases: DataFrame, durations: DataFrame, top: int = 20,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The ``top`` most common page sequences before a purchase within a day.

    Paths are built in two levels: each (session, hour) sorts and joins its
    own pages, then the session joins its hour pieces in order.  No task
    sorts a whole hot session, and the top-k is a distributed take-ordered.
    """
    views = with_bucket(views, "browse_timestamp", bucket_seconds)
    buys = spread_over_buckets(durations.select(*KEY, F.col("transaction_timestamp").alias("_buy")), views, KEY)
    before = views.join(buys, [*KEY, BUCKET]).where(F.col("browse_timestamp") < F.col("_buy"))
    pieces = before.groupBy(*KEY, BUCKET).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("browse_timestamp", "page"))), lambda s: s["page"]),
            ">",
        ).alias("_piece")
    )
    paths = pieces.groupBy(*KEY).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(BUCKET, "_piece"))), lambda s: s["_piece"]),
            ">",
        ).alias("path")
    )
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    best = counted.orderBy(F.col("sessions").desc(), F.col("path").asc()).limit(top)
    return global_position(best, [F.col("sessions").desc(), F.col("path").asc()], "rank").select(
        "rank", "path", "sessions"
    )

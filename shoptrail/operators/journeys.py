"""Session journeys: pairing clean views with clean purchases.

A session is the pair ``(user_id, session_id)`` given by the site.  Every
"first" or "last" row of a session is an aggregate (``min``/``max`` of a
struct led by the time), not a window, so Spark combines map-side and a hot
session costs no more than any other key.  Each side is reduced to one row
per session before it is joined, so nothing fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.expressions import minutes_rounded, seconds_between
from shoptrail.functions.rules import DEFAULT_RULES, CleaningRules
from shoptrail.operators.sequence import DEFAULT_BUCKET_SECONDS, with_carry_forward
from shoptrail.schemas import JOURNEY_COLUMNS, KEY, PURCHASE_COLUMNS


def first_views(views: DataFrame) -> DataFrame:
    """Earliest view of each session: ``K, browse_timestamp, page``."""
    return views.groupBy(*KEY).agg(F.min(F.struct("browse_timestamp", "page")).alias("v")).select(
        *KEY, "v.browse_timestamp", "v.page"
    )


def last_views(views: DataFrame) -> DataFrame:
    """Latest view of each session."""
    return views.groupBy(*KEY).agg(F.max(F.struct("browse_timestamp", "page")).alias("v")).select(
        *KEY, "v.browse_timestamp", "v.page"
    )


def earliest_purchases(purchases: DataFrame) -> DataFrame:
    """Earliest purchase of each session: ``K, transaction_timestamp, transaction``."""
    return purchases.groupBy(*KEY).agg(
        F.min(F.struct("transaction_timestamp", "transaction")).alias("t")
    ).select(*KEY, "t.transaction_timestamp", "t.transaction")


def session_journeys(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every view paired with every purchase of its session (``user_total_journey``).

    A session with v views and p purchases gives v * p rows; this is the
    table's definition.  The join is a plain equi-join on the session key;
    adaptive execution splits a skewed session's partition.
    """
    return views.join(purchases, KEY, "inner").select(*JOURNEY_COLUMNS)


def first_touch(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Entry page of each buying session with its earliest purchase (no duration filter)."""
    return first_views(views).join(earliest_purchases(purchases), KEY, "inner").select(*JOURNEY_COLUMNS)


def _keep_within(df: DataFrame, minutes_col: str, rules: CleaningRules) -> DataFrame:
    m = F.col(minutes_col)
    return df.where((m > 0) & (m < F.lit(rules.max_minutes)))


def time_to_purchase(first: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """First touch plus ``date_diff_min``, kept when strictly between 0 and a day."""
    with_minutes = first.withColumn(
        "date_diff_min",
        minutes_rounded(seconds_between("browse_timestamp", "transaction_timestamp")),
    )
    return _keep_within(with_minutes, "date_diff_min", rules)


def last_touch(views: DataFrame, purchases: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The session's final view (even one after the purchase) with its earliest purchase.

    Browsing after the purchase makes the duration non-positive, which drops
    the whole session, as the stored ``end_transactions`` table does.
    """
    joined = last_views(views).join(earliest_purchases(purchases), KEY, "inner").select(*JOURNEY_COLUMNS)
    with_minutes = joined.withColumn(
        "date_diff_last_page",
        minutes_rounded(seconds_between("browse_timestamp", "transaction_timestamp")),
    )
    return _keep_within(with_minutes, "date_diff_last_page", rules)


def unattributed_purchases(purchases: DataFrame, durations: DataFrame) -> DataFrame:
    """Purchases of sessions absent from ``time_to_purchase`` (``user_transactions``)."""
    return purchases.join(durations.select(*KEY), KEY, "left_anti").select(*PURCHASE_COLUMNS)


def attributed_purchases(purchases: DataFrame, durations: DataFrame) -> DataFrame:
    """Purchases of sessions present in ``time_to_purchase``; the complement of the above."""
    return purchases.join(durations.select(*KEY), KEY, "left_semi").select(*PURCHASE_COLUMNS)


def orphan_purchases(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases of sessions with no clean browsing at all."""
    return purchases.join(views.select(*KEY).distinct(), KEY, "left_anti").select(*PURCHASE_COLUMNS)


def last_touch_before_purchase(
    views: DataFrame,
    purchases: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Backward as-of join: for each purchase, its session's last view strictly before it.

    Views and purchases are unioned into one time-ordered stream per session;
    at equal times the purchase sorts first, so a same-second view does not
    count.  The last view is carried forward to each purchase row with the
    bucketed carry-forward, so there is no fan-out and no single-task session.
    """
    v = views.select(
        *KEY,
        F.col("browse_timestamp").alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct("browse_timestamp", "page").alias("_view"),
        F.lit(None).cast("timestamp_ntz").alias("transaction_timestamp"),
        F.lit(None).cast("string").alias("transaction"),
    )
    p = purchases.select(
        *KEY,
        F.col("transaction_timestamp").alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("struct<browse_timestamp:timestamp_ntz,page:string>").alias("_view"),
        "transaction_timestamp",
        "transaction",
    )
    stream = v.unionByName(p)
    carried = with_carry_forward(stream, KEY, ["_t", "_kind"], "_view", "_last_view", bucket_seconds)
    matched = carried.where((F.col("_kind") == 0) & F.col("_last_view").isNotNull()).select(
        *KEY,
        F.col("_last_view.browse_timestamp").alias("browse_timestamp"),
        F.col("_last_view.page").alias("page"),
        "transaction_timestamp",
        "transaction",
    )
    with_minutes = matched.withColumn(
        "date_diff_last_page",
        minutes_rounded(seconds_between("browse_timestamp", "transaction_timestamp")),
    )
    return _keep_within(with_minutes, "date_diff_last_page", rules)


def multi_purchase_sessions(purchases: DataFrame) -> DataFrame:
    """Sessions with two or more clean purchases."""
    return (
        purchases.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_if(F.col("transaction") == "A").alias("a_count"),
            F.count_if(F.col("transaction") == "B").alias("b_count"),
            F.min("transaction_timestamp").alias("first_purchase"),
            F.max("transaction_timestamp").alias("last_purchase"),
        )
        .where(F.col("purchases") >= 2)
    )

"""The dashboard reports: page metrics, time to purchase and paths to purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.expressions import (
    mean_of_hundredths_half_up,
    natural_page_order,
    seconds_between,
    whole_minutes,
)
from shoptrail.operators.journeys import earliest_purchases
from shoptrail.operators.sequence import (
    BUCKET,
    DEFAULT_BUCKET_SECONDS,
    spread_over_buckets,
    with_bucket,
    with_sequence_context,
)
from shoptrail.plans.scratch import checkpoint_dir
from shoptrail.schemas import JOURNEY_COLUMNS, KEY


def page_popularity(views: DataFrame) -> DataFrame:
    """Distinct ``session_id`` values per page label (two users sharing an id count once)."""
    return views.groupBy(F.col("page").alias("page_num")).agg(
        F.count_distinct("session_id").alias("popularity")
    )


def page_visitors(views: DataFrame) -> DataFrame:
    """Distinct ``user_id`` values per page label."""
    return views.groupBy(F.col("page").alias("page_num")).agg(F.count_distinct("user_id").alias("visited"))


def page_purchases(last: DataFrame) -> DataFrame:
    """Distinct ``session_id`` values per last-touch page."""
    return last.groupBy(F.col("page").alias("page_num")).agg(
        F.count_distinct("session_id").alias("transactions")
    )


def avg_time_to_purchase(durations: DataFrame) -> DataFrame:
    """One row: the mean ``date_diff_min`` over buying sessions, rounded half up to 0.01.

    The mean is taken over integer hundredths, so it is exact and does not
    depend on row order; an empty input gives one null row.
    """
    hundredths = F.round(F.col("date_diff_min") * 100).cast("bigint")
    return durations.agg(
        mean_of_hundredths_half_up(F.sum(hundredths), F.count(F.lit(1))).alias("time_spend_minutes")
    )


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based, gap-free position in ``order`` without one task seeing every row.

    Rows are range-partitioned and sorted on ``order`` once, and saved with
    their partition's number, since a second sort could cut the partitions
    elsewhere.  Each partition then counts its rows, and the running total of those counts (one row per partition,
    so its size is bounded by the partition count) gives every partition its
    offset.  ``order`` must be a total order for the result to be repeatable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    checkpoint_dir(df.sparkSession)
    indexed = sorted_df.withColumn("_pos_part", F.spark_partition_id()).withColumn(
        "_pos_id", F.monotonically_increasing_id()
    ).checkpoint()
    counts = indexed.groupBy("_pos_part").agg(
        F.count(F.lit(1)).alias("_pos_n"), F.min("_pos_id").alias("_pos_base")
    )
    offsets = counts.select(
        "_pos_part",
        "_pos_base",
        F.coalesce(
            F.sum("_pos_n").over(
                Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_pos_offset"),
    )
    joined = indexed.join(F.broadcast(offsets), "_pos_part")
    return joined.select(
        *df.columns,
        (F.col("_pos_offset") + F.col("_pos_id") - F.col("_pos_base") + 1).cast("bigint").alias(name),
    )


def page_scorecard(views: DataFrame, last: DataFrame) -> DataFrame:
    """Visitors, popularity and purchases per page, with its place in natural page order."""
    counts = views.groupBy(F.col("page").alias("page_num")).agg(
        F.count_distinct("user_id").alias("visited"),
        F.count_distinct("session_id").alias("popularity"),
    )
    card = counts.join(page_purchases(last), "page_num", "left").select(
        "page_num",
        "visited",
        "popularity",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
    )
    return global_position(card, natural_page_order("page_num"))


def views_with_gaps(views: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each view with its place in the session and the gap since the previous view."""
    ctx = with_sequence_context(
        views, KEY, "browse_timestamp", previous=["browse_timestamp"], position="step",
        bucket_seconds=bucket_seconds,
    )
    gap = whole_minutes(seconds_between("prev_browse_timestamp", "browse_timestamp"))
    return ctx.select(
        *views.columns,
        "step",
        F.col("prev_browse_timestamp").alias("previous_timestamp"),
        F.pmod(gap, F.lit(60)).cast("bigint").alias("gap_minute_field"),
        gap.alias("gap_minutes"),
    )


def journey_steps(views: DataFrame, purchases: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The journey table with each view's step number and gap since the previous view.

    Steps do not depend on which purchase a journey row carries (each
    purchase numbers the same views), so they are computed once per view on
    the buying sessions and then joined to the purchases.  Both joins are by
    session and hour, so that a hot session stays spread.
    """
    views = with_bucket(views, "browse_timestamp", bucket_seconds)
    bought = spread_over_buckets(purchases, views, KEY)
    stepped = views_with_gaps(views.join(bought, [*KEY, BUCKET], "left_semi"), bucket_seconds)
    return stepped.join(bought, [*KEY, BUCKET]).select(
        *JOURNEY_COLUMNS, "step", "previous_timestamp", "gap_minute_field", "gap_minutes"
    )


def session_step_stats(views: DataFrame, purchases: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per buying session: distinct views and the mean gaps between them (null for one view)."""
    views = with_bucket(views, "browse_timestamp", bucket_seconds)
    buyers = spread_over_buckets(purchases.select(*KEY).distinct(), views, KEY)
    stepped = views_with_gaps(views.join(buyers, [*KEY, BUCKET], "left_semi"), bucket_seconds)
    return stepped.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("steps"),
        (F.sum("gap_minute_field") / F.count("gap_minute_field")).alias("avg_gap_minute_field"),
        (F.sum("gap_minutes") / F.count("gap_minutes")).alias("avg_gap_minutes"),
    )


def purchase_paths(first: DataFrame, last: DataFrame, views: DataFrame) -> DataFrame:
    """Start page, end page, whole minutes and steps for sessions in both touch tables.

    ``end_time`` is the earliest purchase; only the last touch is filtered,
    so the time can reach a day or more.
    """
    # Counting pages, which are never null, needs the columns that both touches need, so all three can share one pass over the views.
    steps = views.groupBy(*KEY).agg(F.count("page").alias("steps"))
    f = first.select(
        *KEY,
        F.col("browse_timestamp").alias("start_time"),
        F.col("transaction_timestamp").alias("end_time"),
        F.col("page").alias("start_page"),
    )
    lt = last.select(*KEY, F.col("page").alias("end_page"))
    return (
        f.join(lt, KEY, "inner")
        .join(steps, KEY, "inner")
        .select(
            "user_id",
            F.col("session_id").alias("sess"),
            "start_time",
            "end_time",
            "start_page",
            "end_page",
            whole_minutes(seconds_between("start_time", "end_time")).alias("diff_time_min"),
            F.col("steps").cast("bigint").alias("steps"),
        )
    )


def longest_purchase_paths(paths: DataFrame) -> DataFrame:
    """Purchase paths ranked from the longest time to purchase down."""
    ranked = global_position(
        paths, [F.col("diff_time_min").desc(), F.col("user_id").asc(), F.col("sess").asc()]
    )
    return ranked.select("position", *paths.columns)


def path_matrix(paths: DataFrame) -> DataFrame:
    """Sessions, mean minutes and mean steps per (start page, end page)."""
    return paths.groupBy("start_page", "end_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum("diff_time_min") / F.count(F.lit(1))).alias("avg_minutes"),
        (F.sum("steps") / F.count(F.lit(1))).alias("avg_steps"),
    )


__all__ = [
    "avg_time_to_purchase",
    "earliest_purchases",
    "global_position",
    "journey_steps",
    "longest_purchase_paths",
    "page_popularity",
    "page_purchases",
    "page_scorecard",
    "page_visitors",
    "path_matrix",
    "purchase_paths",
    "session_step_stats",
    "views_with_gaps",
]

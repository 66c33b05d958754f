"""Estimates for fast dashboards on large logs, with stated error bounds.

Distinct counts use Spark's built-in Apache DataSketches HLL sketches
(``hll_sketch_agg``).  They merge map-side, so a page or a day never gathers
its ids in one place, and they stay small for small groups (exact coupon
lists until a group grows), which matters because page labels are heavily
skewed: ten labels carry nearly all views and hundreds of junk-suffixed
labels carry a handful each.  Quantiles use Spark's Greenwald-Khanna sketch
(``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.schemas import KEY

# log2 of the HLL sketch size: 2^16 buckets give a relative standard error
# of about 0.4%, leaving the 2% bound at five standard errors.  A full
# sketch is 64 KB; small groups stay far smaller.
DEFAULT_LG_K = 16
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
DEFAULT_QUANTILE_ACCURACY = 10_000


def approx_distinct(c, lg_k: int = DEFAULT_LG_K):
    """Estimated number of distinct non-null values of ``c``, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_page_popularity(views: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct ``session_id`` values per page label."""
    return views.groupBy(F.col("page").alias("page_num")).agg(
        approx_distinct(F.col("session_id"), lg_k).alias("popularity")
    )


def approx_page_visitors(views: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct ``user_id`` values per page label."""
    return views.groupBy(F.col("page").alias("page_num")).agg(
        approx_distinct(F.col("user_id"), lg_k).alias("visited")
    )


def approx_daily_sessions(views: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct sessions (user and session id) and users per UTC date.

    A session is sketched through a 64-bit hash of its two ids; collisions
    are negligible next to the sketch's error.
    """
    return views.groupBy(F.to_date("browse_timestamp").alias("day")).agg(
        approx_distinct(F.xxhash64(*KEY), lg_k).alias("sessions"),
        approx_distinct(F.col("user_id"), lg_k).alias("users"),
    )


def approx_time_to_purchase_quantiles(
    durations: DataFrame, accuracy: int = DEFAULT_QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile of ``date_diff_min``; nulls when empty."""
    q = F.percentile_approx("date_diff_min", [0.5, 0.9, 0.99], accuracy)
    return durations.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitter_users(views: DataFrame, share: float = 0.01) -> DataFrame:
    """Users with more than ``share`` of all views, with their view counts.

    Counts are exact per-user aggregates (combined map-side, so a crawler's
    rows never meet in one task); the total is a scalar subquery, not a join.
    """
    total = views.agg(F.count(F.lit(1)).alias("n"))
    per_user = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("views"))
    return per_user.where(F.col("views") > F.lit(share) * total.scalar())


def sample_sessions(views: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All views of a repeatable random sample of whole sessions.

    Each session is kept when a 64-bit hash of (seed, user_id, session_id),
    read as a number in [0, 1), falls below ``fraction``: independent of the
    session's size, of row order and of how the input is split.
    """
    h = F.xxhash64(F.lit(seed), F.col("user_id"), F.col("session_id"))
    unit = (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return views.where(unit < F.lit(fraction))

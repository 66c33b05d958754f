"""Ordered-sequence context (previous row, next row, position) that survives hot keys.

A plain ``Window.partitionBy(session)`` sends every row of a session to one
task.  One crawler session can hold a large share of the whole log, so that
task would carry it alone.  These helpers split each sequence into fixed
time buckets instead:

1. a window over ``(keys, bucket)`` gives the context inside each bucket;
2. a window partitioned by ``keys`` alone carries context across buckets.  It
   holds only each bucket's first and last row, or a one-row summary of it, so
   even a session spanning a month at hourly buckets has at most ~1440 rows there;
3. positions and carried values, which every row of a bucket may need from
   earlier ones, come from the summaries by an equi-join on ``(keys, bucket)``.

Rows that were dealt by ``(keys, bucket)`` before, or by some of these columns,
stay where they are.

The result is exactly what an unbucketed window would give.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.expressions import ntz_to_seconds

DEFAULT_BUCKET_SECONDS = 3600
BUCKET = "_seq_bucket"


def _bucket(ts: str, bucket_seconds: int):
    return F.floor(ntz_to_seconds(ts) / F.lit(bucket_seconds)).cast("bigint")


def with_bucket(df: DataFrame, ts: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``df`` with the time bucket of each row in ``BUCKET``, unless it has that column already."""
    return df if BUCKET in df.columns else df.withColumn(BUCKET, _bucket(ts, bucket_seconds))


def spread_over_buckets(per_key: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row of ``per_key`` once for every bucket in which its key has ``rows``.

    Joined with ``rows`` on the keys and ``BUCKET``, it gives what ``per_key``
    gives on the keys alone, but a hot key is spread over its buckets instead
    of being gathered in one task.
    """
    return rows.select(*keys, BUCKET).distinct().join(per_key, list(keys))


def with_sequence_context(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    position: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add, within each ``keys`` group ordered by ``ts``:

    * ``prev_<c>`` for each ``c`` in ``previous``: the value on the preceding row;
    * ``next_<c>`` for each ``c`` in ``following``: the value on the following row;
    * ``position`` (if given): the 1-based place of the row.

    ``ts`` (a ``TIMESTAMP_NTZ``) should be unique within a group; rows tied on
    it are ordered arbitrarily but consistently.  ``ts`` itself may appear in
    ``previous``/``following``.
    """
    keys, previous, following = list(keys), list(previous), list(following)
    x = with_bucket(df, ts, bucket_seconds)
    w = Window.partitionBy(*keys, BUCKET).orderBy(ts)
    local = [F.lag(ts).over(w).alias("_seq_before"), F.lead(ts).over(w).alias("_seq_after")]
    local += [F.lag(c).over(w).alias(f"prev_{c}") for c in previous] + [F.lead(c).over(w).alias(f"next_{c}") for c in following]
    local += [F.row_number().over(w).alias("_seq_row")] if position else []
    x = x.select("*", *local)

    # Rows inside a bucket are done.  Its first and last row find their other neighbour among the edges of all buckets.
    first, last = F.col("_seq_before").isNull(), F.col("_seq_after").isNull()
    among = Window.partitionBy(*keys).orderBy(BUCKET, ~first)
    edges = x.where(first | last).withColumns(
        {f"prev_{c}": F.when(first, F.lag(c).over(among)).otherwise(F.col(f"prev_{c}")) for c in previous}
        | {f"next_{c}": F.when(last, F.lead(c).over(among)).otherwise(F.col(f"next_{c}")) for c in following}
    )
    out = x.where(~(first | last)).union(edges)
    if position:
        earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        sizes = x.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_seq_n"))
        offsets = sizes.select(*keys, BUCKET, F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_offset"))
        out = out.join(offsets, [*keys, BUCKET], "left").withColumn(position, (F.col("_seq_offset") + F.col("_seq_row")).cast("bigint"))
    return out.select(*df.columns, *(f"prev_{c}" for c in previous), *(f"next_{c}" for c in following), *([position] if position else []))


def with_carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row.

    Rows are ordered by ``order`` within ``keys``; ``order[0]`` must be the
    ``TIMESTAMP_NTZ`` that sets the buckets.
    """
    keys, order = list(keys), list(order)
    ts = order[0]
    b = "_cf_bucket"
    x = df.withColumn(b, _bucket(ts, bucket_seconds))
    w = (
        Window.partitionBy(*keys, b)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    x = x.withColumn("_cf_local", F.last(value, ignorenulls=True).over(w))
    # Last non-null value of each bucket; buckets without one give null.
    summary = x.groupBy(*keys, b).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_cf_last")
    )
    wb = (
        Window.partitionBy(*keys)
        .orderBy(b)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    edges = summary.select(*keys, b, F.last("_cf_last", ignorenulls=True).over(wb).alias("_cf_before"))
    joined = x.join(edges, [*keys, b], "left")
    return joined.select(*df.columns, F.coalesce("_cf_local", "_cf_before").alias(out))

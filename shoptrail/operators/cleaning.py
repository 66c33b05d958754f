"""Normalise, validate and deduplicate the raw logs.

Validation runs before deduplication, so an invalid twin can never knock out
a valid row.  Deduplication is an aggregate on the full event key (user,
session, second) keeping the smallest payload, which makes it repeatable and
lets Spark combine map-side: even a crawler session holding a large share of
the log spreads evenly over the key's hash partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoptrail.functions.expressions import (
    epoch_in_range,
    null_if_empty,
    parse_epoch_seconds,
    seconds_to_ntz,
)
from shoptrail.functions.rules import DEFAULT_RULES, CleaningRules
from shoptrail.operators.sequence import BUCKET, with_bucket
from shoptrail.schemas import KEY

# Reasons a raw row is set aside, in the order they are checked.
REASONS_PAGE_VIEWS = ("null_field", "bad_time", "bad_user", "bad_session", "bad_page")
REASONS_PURCHASES = ("null_field", "bad_time", "bad_user", "bad_session", "bad_kind")


def _epoch(df: DataFrame) -> Column:
    """Epoch seconds from the raw ``timestamp``, whether it is text or already typed."""
    dtype = df.schema["timestamp"].dataType
    if isinstance(dtype, StringType):
        return parse_epoch_seconds("timestamp")
    return F.col("timestamp").cast("bigint")


def _text(df: DataFrame, name: str) -> Column:
    return null_if_empty(name)


def _checked(df: DataFrame, value: str, value_ok, reasons, rules: CleaningRules) -> DataFrame:
    """Raw columns plus upper-cased, typed columns and the first failing check.

    Filters on the checks would repeat upper-casing and parsing wherever a column is
    used; ``inline`` makes Spark work them out once for each row.
    """
    typed = F.struct(
        F.upper(_text(df, "user")).alias("_user_id"),
        F.upper(_text(df, "session_id")).alias("_session_id"),
        _epoch(df).alias("_epoch"),
        F.upper(_text(df, value)).alias("_value"),
    )
    user, session, epoch, payload = (F.col(c) for c in ("_user_id", "_session_id", "_epoch", "_value"))
    reason = (
        F.when(
            user.isNull() | session.isNull() | payload.isNull() | epoch.isNull(),
            F.lit(reasons[0]),
        )
        .when(~epoch_in_range(epoch), F.lit(reasons[1]))
        .when(~user.rlike(rules.user_pattern), F.lit(reasons[2]))
        .when(~session.rlike(rules.session_pattern), F.lit(reasons[3]))
        .when(~value_ok(payload), F.lit(reasons[4]))
    )
    return df.select("*", F.inline(F.array(typed))).select("*", reason.alias("reason"))


def check_page_views(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every raw view with its normalised columns and ``reason`` (null when valid)."""
    return _checked(raw, "page", lambda p: p.rlike(rules.page_pattern), REASONS_PAGE_VIEWS, rules)


def check_purchases(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every raw purchase with its normalised columns and ``reason`` (null when valid)."""
    kinds = list(rules.transaction_kinds)
    return _checked(raw, "transaction", lambda t: t.isin(kinds), REASONS_PURCHASES, rules)


def _valid(checked: DataFrame, ts_name: str, value: str) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        F.col("_user_id").alias("user_id"),
        F.col("_session_id").alias("session_id"),
        seconds_to_ntz("_epoch").alias(ts_name),
        F.col("_value").alias(value),
    )


def valid_page_views(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows passing every check, upper-cased, before one is kept per key."""
    return _valid(check_page_views(raw, rules), "browse_timestamp", "page")


def valid_purchases(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return _valid(check_purchases(raw, rules), "transaction_timestamp", "transaction")


def dedupe_views(valid: DataFrame) -> DataFrame:
    """One row per (user_id, session_id, browse_timestamp): the smallest page."""
    return valid.groupBy("user_id", "session_id", "browse_timestamp").agg(F.min("page").alias("page"))


def dedupe_views_by_hour(valid: DataFrame) -> DataFrame:
    """:func:`dedupe_views` with the hour of each view in ``BUCKET``, and a user's views of an hour together.

    The ordered-sequence operators need views dealt like this, so they don't deal them again.
    """
    dealt = with_bucket(valid, "browse_timestamp").repartition("user_id", BUCKET)
    return dealt.groupBy(*KEY, BUCKET, "browse_timestamp").agg(F.min("page").alias("page"))


def dedupe_purchases(valid: DataFrame) -> DataFrame:
    """One row per (user_id, session_id, transaction_timestamp): the smallest kind."""
    return valid.groupBy("user_id", "session_id", "transaction_timestamp").agg(
        F.min("transaction").alias("transaction")
    )


def clean_page_views(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The curated browsing table (``user_browsing``)."""
    return dedupe_views(valid_page_views(raw, rules))


def clean_purchases(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean purchases: one per user, session and second, kind A or B."""
    return dedupe_purchases(valid_purchases(raw, rules))


def _quarantine(checked: DataFrame, value: str) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "user", "session_id", F.col("timestamp").cast("string").alias("timestamp"), value, "reason"
    )


def quarantine_page_views(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw views failing a check, unchanged, with the first rule they break."""
    return _quarantine(check_page_views(raw, rules), "page")


def quarantine_purchases(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw purchases failing a check, unchanged, with the first rule they break."""
    return _quarantine(check_purchases(raw, rules), "transaction")


def _log_summary(log: str, checked: DataFrame, clean: DataFrame, reasons) -> DataFrame:
    counts = checked.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in reasons],
        F.count_if(F.col("reason").isNull()).alias("_valid"),
    )
    kept = clean.agg(F.count(F.lit(1)).alias("kept"))
    # The clean count is a scalar subquery, evaluated once, not a join.
    with_kept = counts.select("*", kept.scalar().alias("kept"))
    return with_kept.select(
        F.lit(log).alias("log"),
        "raw_rows",
        *[F.col(r).alias(r) for r in reasons[:4]],
        F.col(reasons[4]).alias("bad_value"),
        (F.col("_valid") - F.col("kept")).alias("duplicates"),
        "kept",
    )


def cleaning_summary(
    raw_views: DataFrame, raw_purchases: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """How many raw rows each rule removed, per log; the columns add up to ``raw_rows``."""
    cv = check_page_views(raw_views, rules)
    cp = check_purchases(raw_purchases, rules)
    return _log_summary("page_views", cv, _valid(cv, "browse_timestamp", "page").transform(dedupe_views),
                        REASONS_PAGE_VIEWS).unionByName(
        _log_summary("purchases", cp, _valid(cp, "transaction_timestamp", "transaction").transform(dedupe_purchases),
                     REASONS_PURCHASES)
    )


def view_key_conflicts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """View keys arriving with two or more different pages, and the page kept."""
    return (
        valid_page_views(raw, rules)
        .groupBy("user_id", "session_id", "browse_timestamp")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("page").alias("pages"),
            F.min("page").alias("kept_page"),
        )
        .where(F.col("pages") >= 2)
    )


def page_label_number(label: Column) -> Column:
    """The page number a valid label names: digits after PAGE, up to a dot, space or PAGE."""
    return F.regexp_extract(label, r"^PAGE0*([0-9]+)", 1).try_cast("int")


def page_label_verdicts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every distinct raw page text, how often it occurs, and the label it passes as."""
    counted = raw.where(F.col("page").isNotNull()).groupBy(F.col("page").alias("raw_page")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    upper = F.upper(F.col("raw_page"))
    label = F.when(upper.rlike(rules.page_pattern), upper)
    return counted.select(
        "raw_page",
        "rows",
        label.alias("label"),
        F.when(label.isNotNull(), page_label_number(upper)).alias("page_number"),
    )


def _delivery_overlap(log: str, first_raw: DataFrame, late_raw: DataFrame, value: str, clean, ts: str) -> DataFrame:
    cols = ["user", "session_id", "timestamp", value]
    first_rows = first_raw.select(*cols).distinct()
    cond = [late_raw[c].eqNullSafe(first_rows[c]) for c in cols]
    resent = late_raw.join(first_rows, cond, "left_semi")
    first_clean = clean(first_raw)
    late_clean = clean(late_raw)
    key = ["user_id", "session_id", ts]
    new_keys = late_clean.select(*key).join(first_clean.select(*key), key, "left_anti")
    known = (
        late_clean.select("user_id", "session_id").distinct()
        .join(first_clean.select("user_id", "session_id").distinct(), ["user_id", "session_id"], "left_semi")
    )
    late_rows = late_raw.agg(F.count(F.lit(1)).alias("n"))
    return late_rows.select(
        F.lit(log).alias("log"),
        F.col("n").alias("late_rows"),
        resent.agg(F.count(F.lit(1))).scalar().alias("resent"),
        new_keys.agg(F.count(F.lit(1))).scalar().alias("new_keys"),
        known.agg(F.count(F.lit(1))).scalar().alias("known_sessions"),
    )


def late_delivery_overlap(
    views: DataFrame,
    late_views: DataFrame,
    purchases: DataFrame,
    late_purchases: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """What each late delivery adds: resent rows, new clean keys and known sessions it extends."""
    return _delivery_overlap(
        "page_views", views, late_views, "page", lambda d: clean_page_views(d, rules), "browse_timestamp"
    ).unionByName(
        _delivery_overlap(
            "purchases", purchases, late_purchases, "transaction", lambda d: clean_purchases(d, rules),
            "transaction_timestamp",
        )
    )

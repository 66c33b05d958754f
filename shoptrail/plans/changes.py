"""What a late delivery changes in the six curated tables, as rows gained and lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.rules import DEFAULT_RULES, CleaningRules
from shoptrail.operators import cleaning
from shoptrail.plans.curation import build_curated_tables, split_rejects
from shoptrail.plans.scratch import stored
from shoptrail.schemas import JOURNEY_COLUMNS, KEY

MINUTES = {"time_spend_per_ses": "date_diff_min", "end_transactions": "date_diff_last_page"}


def _before_and_after(first: DataFrame, late: DataFrame, touched: DataFrame, at: str, value: str) -> tuple[DataFrame, DataFrame]:
    """The clean rows of the touched sessions without and with the late delivery, from one pass over both."""
    rows = first.withColumn("early", F.lit(True)).union(late.withColumn("early", F.lit(False))).join(touched, KEY, "left_semi")
    both = stored(rows.groupBy(*KEY, at).agg(F.min(F.when(F.col("early"), F.col(value))).alias("old"), F.min(value).alias("new")), "changes")
    return tuple(both.where(F.col(c).isNotNull()).select(*KEY, at, F.col(c).alias(value)) for c in ("old", "new"))


def one_shape(tables: dict[str, DataFrame], rules: CleaningRules) -> DataFrame:
    """The storable rows of all six tables under one set of columns."""
    parts = []
    for name, df in split_rejects(tables, rules.max_string_length)[0].items():
        minutes = F.col(MINUTES[name]) if name in MINUTES else F.lit(None)
        missing = {"page": "string", "transaction": "string", "browse_timestamp": "timestamp_ntz", "transaction_timestamp": "timestamp_ntz"}
        columns = [F.col(c) if c in df.columns else F.lit(None).cast(missing[c]).alias(c) for c in JOURNEY_COLUMNS]
        parts.append(df.select(F.lit(name).alias("table_name"), *columns, minutes.cast("double").alias("minutes")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def curated_table_changes(
    views: DataFrame, late_views: DataFrame, purchases: DataFrame, late_purchases: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Every row that a stored table loses (``delete``) or gains (``insert``) when the late raw logs are added.

    Every curated row depends on one session only, so the tables are built for
    the sessions of the late rows alone.  Whole rows are then compared by one
    aggregate: a row on both sides cancels out, and a changed row gives a delete
    and an insert.  Rows too long to be stored are on neither side.
    """
    late_views, late_purchases = cleaning.valid_page_views(late_views, rules), cleaning.valid_purchases(late_purchases, rules)
    touched = stored(late_views.select(*KEY).union(late_purchases.select(*KEY)).distinct(), "touched")
    old_views, new_views = _before_and_after(cleaning.valid_page_views(views, rules), late_views, touched, "browse_timestamp", "page")
    old_purchases, new_purchases = _before_and_after(cleaning.valid_purchases(purchases, rules), late_purchases, touched, "transaction_timestamp", "transaction")
    old = one_shape(build_curated_tables(old_views, old_purchases, rules), rules).withColumn("side", F.lit(-1))
    new = one_shape(build_curated_tables(new_views, new_purchases, rules), rules).withColumn("side", F.lit(1))
    rows = ["table_name", *JOURNEY_COLUMNS, "minutes"]
    changed = old.union(new).groupBy(*rows).agg(F.sum("side").alias("side")).where("side != 0")
    change = F.when(F.col("side") > 0, "insert").otherwise("delete").alias("change")
    return changed.select("table_name", change, *JOURNEY_COLUMNS, "minutes")

"""What users do across all of their sessions: linked accounts, purchase cycles, retention.

A crawler can hold a large share of all views under one user id.  Nothing here
gathers a user's rows in one task: views are combined before they are
shuffled, or split by hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.expressions import ntz_to_seconds
from shoptrail.operators.components import connected_components
from shoptrail.operators.sequence import with_carry_forward, with_sequence_context
from shoptrail.plans.scratch import stored
from shoptrail.schemas import KEY


def linked_user_groups(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """The group of every user: all users linked to one another by shared session ids, however indirectly.

    Every user of a session id is linked to the smallest of them, so a session
    id with n users gives n - 1 links.  ``group_id`` is the group's smallest
    user id, and ``group_sessions`` counts the session ids of all its users.
    """
    pairs = stored(views.select(*KEY).union(purchases.select(*KEY)).distinct(), "user-sessions")
    sessions = pairs.groupBy("session_id").agg(F.min("user_id").alias("hub"), F.max("user_id").alias("last"))
    shared = sessions.where("hub < last").select("session_id", "hub")
    links = pairs.join(shared, "session_id").where("user_id > hub").select("user_id", "hub")
    grouped = connected_components(links).toDF("user_id", "group_id")
    users = pairs.select("user_id").distinct().join(grouped, "user_id", "left").withColumn("group_id", F.coalesce("group_id", "user_id"))
    # all users of a session id are in one group, so any of them tells it
    counted = users.join(sessions.groupBy(F.col("hub").alias("user_id")).agg(F.count("*").alias("sessions")), "user_id", "left")
    groups = counted.groupBy("group_id").agg(F.count("*").alias("group_users"), F.sum("sessions").alias("group_sessions"))
    return users.join(groups, "group_id").select("user_id", "group_id", "group_users", "group_sessions")


def user_purchase_cycles(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each purchase second of a user with all that the user viewed since the previous one, in any session.

    A view in the second of a purchase belongs to the next cycle, and views
    after the last purchase to none.  Views are matched with the purchase before
    them hour by hour, then counted by session and cycle, so a crawler's views
    spread over many tasks.
    """
    seconds = purchases.groupBy("user_id", "transaction_timestamp").agg(F.count("*").alias("purchases"))
    cycles = with_sequence_context(seconds, ["user_id"], "transaction_timestamp", previous=["transaction_timestamp"])
    cycles = cycles.withColumnRenamed("prev_transaction_timestamp", "previous_purchase")

    none = lambda kind: F.lit(None).cast(kind)
    events = views.select(
        *KEY, F.col("browse_timestamp").alias("at"), F.lit(1).alias("order"), "page", none("timestamp_ntz").alias("bought"),
    ).union(seconds.select(
        "user_id", none("string"), "transaction_timestamp", F.lit(0), none("string"), "transaction_timestamp",
    ))
    placed = with_carry_forward(events, ["user_id"], ["at", "order"], "bought", "previous_purchase").where("order = 1")
    latest = F.struct((-ntz_to_seconds("at")).alias("back"), "page")  # the smallest page of the last second
    by_session = placed.groupBy(*KEY, "previous_purchase").agg(
        F.count("*").alias("views"), F.min(F.struct("at", "page")).alias("first"), F.min(latest).alias("last"),
    )
    viewed = by_session.groupBy("user_id", "previous_purchase").agg(
        F.sum("views").alias("views"), F.count("*").alias("sessions"), F.min("first").alias("first"), F.min("last").alias("last"),
    ).withColumnRenamed("user_id", "viewer").withColumnRenamed("previous_purchase", "since")
    same = (F.col("user_id") == F.col("viewer")) & F.col("previous_purchase").eqNullSafe(F.col("since"))
    return cycles.join(viewed, same, "left").select(
        "user_id", "transaction_timestamp", "purchases", "previous_purchase",
        F.coalesce("views", F.lit(0)).alias("views"), F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.col("first.at").alias("first_view"), F.col("first.page").alias("first_page"), F.col("last.page").alias("last_page"),
    )


def user_retention(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """For users first active on the same day, how many are active again each number of days later.

    Only the distinct active days of a user are compared, so a user has at most
    one row a day, however many views.
    """
    days = views.select("user_id", F.to_date("browse_timestamp").alias("day")).union(
        purchases.select("user_id", F.to_date("transaction_timestamp"))
    ).distinct()
    since_first = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = since_first.groupBy("cohort_day", F.datediff("day", "cohort_day").cast("bigint").alias("days_later")).agg(F.count("*").alias("active_users"))
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", everyone).select(
        "cohort_day", "days_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("rate"),
    )


def session_page_sequences_by_day(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """The pages of each session and UTC day in the order they were viewed, and whether the session ever buys.

    Lists are sorted hour by hour and then put together, so only a day's
    finished list is ever in one row.
    """
    hour = F.date_trunc("hour", F.col("browse_timestamp")).cast("timestamp_ntz")
    pieces = views.groupBy(*KEY, hour.alias("hour")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("browse_timestamp", "page"))), lambda v: v["page"]).alias("pages"),
        F.min("browse_timestamp").alias("first_view"), F.max("browse_timestamp").alias("last_view"),
    )
    lists = pieces.groupBy(*KEY, F.to_date("hour").alias("day")).agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("hour", "pages"))), lambda v: v["pages"])).alias("pages"),
        F.min("first_view").alias("first_view"), F.max("last_view").alias("last_view"),
    )
    buyers = purchases.select(*KEY).distinct().withColumn("buys", F.lit(True))
    return lists.join(buyers, KEY, "left").select(
        *KEY, "day", "pages", "first_view", "last_view", F.coalesce("buys", F.lit(False)).alias("purchased"),
    )

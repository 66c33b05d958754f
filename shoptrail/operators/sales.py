"""What purchases are worth and which marketing channels brought them.

Basket lines and arrivals come as text, like the other logs, and their keys are
read by the same rules.  Arrivals are matched with purchases by time, in pieces
of an hour, so a busy session or user is never in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.expressions import epoch_in_range, null_if_empty, parse_epoch_seconds, seconds_to_ntz
from shoptrail.functions.rules import DEFAULT_RULES, CleaningRules
from shoptrail.operators.sequence import with_carry_forward, with_sequence_context
from shoptrail.plans.scratch import stored
from shoptrail.schemas import KEY, PURCHASE_COLUMNS

NO_CHANNEL = "(none)"
PRODUCT = r"^P[0-9]+\z"
LARGEST_AMOUNT = 1_000_000


def _keyed(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Rows whose user, session and time pass the checks of the purchase log, with these typed."""
    typed = raw.withColumns({"user_id": F.upper(null_if_empty("user")), "session_id": F.upper(null_if_empty("session_id")), "second": parse_epoch_seconds("timestamp")})
    good = typed.where(epoch_in_range("second") & F.col("user_id").rlike(rules.user_pattern) & F.col("session_id").rlike(rules.session_pattern))
    return good.withColumn("at", seconds_to_ntz("second"))


def basket_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Readable basket lines, each once: key, ``at``, product, quantity and price_cents."""
    amount = lambda c: parse_epoch_seconds(c).alias(c)
    lines = _keyed(raw, rules).select(*KEY, "at", F.upper("product").alias("product"), amount("quantity"), amount("price_cents"))
    sound = [F.col(c).between(1, LARGEST_AMOUNT) for c in ("quantity", "price_cents")]
    return lines.where(F.col("product").rlike(PRODUCT) & sound[0] & sound[1]).distinct()


def arrivals(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One arrival for each session and second: key, ``at``, channel and device, in lower case."""
    named = _keyed(raw, rules).withColumns({c: null_if_empty(F.lower(c)) for c in ("channel", "device")})
    first = F.min(F.struct(F.isnull("channel"), "channel", F.isnull("device"), "device")).alias("a")  # nulls last
    return named.groupBy(*KEY, "at").agg(first).select(*KEY, "at", "a.channel", "a.device")


def priced_purchases(purchases: DataFrame, lines: DataFrame, arrived: DataFrame) -> DataFrame:
    """Every clean purchase with its basket's products, items and value, and its session's latest arrival up to then."""
    by_product = lines.groupBy(*KEY, "at", "product").agg(F.sum("quantity").alias("items"), F.sum(F.col("quantity") * F.col("price_cents")).alias("value_cents"))
    baskets = by_product.groupBy(*KEY, F.col("at").alias("transaction_timestamp")).agg(
        F.count("*").alias("products"), F.sum("items").alias("items"), F.sum("value_cents").alias("value_cents")
    )
    events = arrived.select(*KEY, "at", F.lit(0).alias("order"), F.struct("channel", "device").alias("arrival"), F.lit(None).cast("string").alias("transaction")).union(
        purchases.select(*KEY, "transaction_timestamp", F.lit(1), F.lit(None).cast("struct<channel:string,device:string>"), "transaction")
    )
    brought = with_carry_forward(events, KEY, ["at", "order"], "arrival", "latest").where("order = 1").withColumnRenamed("at", "transaction_timestamp")
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("products", "items", "value_cents")]
    return brought.join(baskets, [*KEY, "transaction_timestamp"], "left").select(*PURCHASE_COLUMNS, *totals, "latest.channel", "latest.device")


def conversion_by_channel(views: DataFrame, priced: DataFrame, arrived: DataFrame) -> DataFrame:
    """Sessions, buyers and sales for each channel and device, by the session's earliest arrival."""
    first = arrived.groupBy(*KEY).agg(F.min(F.struct("at", "channel", "device")).alias("first")).select(*KEY, "first.channel", "first.device")
    bought = priced.groupBy(*KEY).agg(F.count("*").alias("purchases"), F.sum("value_cents").alias("value_cents"), F.count_if(F.col("products") > 0).alias("baskets"))
    sessions = views.select(*KEY).distinct().join(first, KEY, "left").join(bought, KEY, "left")
    named = [F.coalesce(c, F.lit(NO_CHANNEL)).alias(c) for c in ("channel", "device")]
    summed = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("purchases", "value_cents", "baskets")]
    counts = sessions.groupBy(*named).agg(F.count("*").alias("sessions"), F.count("purchases").alias("buying_sessions"), *summed)
    return counts.select(
        "channel", "device", "sessions", "buying_sessions", (F.col("buying_sessions") / F.col("sessions")).alias("rate"), "purchases", "value_cents",
        F.try_divide("value_cents", "baskets").alias("avg_value_cents"),
    )


def channel_attribution(priced: DataFrame, arrived: DataFrame) -> DataFrame:
    """Purchases and their value shared equally among all arrivals of the user since the previous purchase.

    An arrival in the second of a purchase still counts for it.  A user's
    purchases of one second share their arrivals.
    """
    seconds = priced.groupBy("user_id", "transaction_timestamp").agg(F.count("*").alias("purchases"), F.sum("value_cents").alias("value_cents"))
    cycles = with_sequence_context(seconds, ["user_id"], "transaction_timestamp", previous=["transaction_timestamp"])
    named = arrived.select("user_id", "at", F.coalesce("channel", F.lit(NO_CHANNEL)).alias("channel"))
    events = named.select("user_id", "at", F.lit(0).alias("order"), "channel", F.lit(None).cast("timestamp_ntz").alias("bought")).union(
        seconds.select("user_id", "transaction_timestamp", F.lit(1), F.lit(None).cast("string"), "transaction_timestamp")
    )
    placed = with_carry_forward(events, ["user_id"], ["at", "order"], "bought", "since").where("order = 0")
    touches = placed.groupBy(F.col("user_id").alias("visitor"), "since", "channel").agg(F.count("*").alias("touches"))
    touches = touches.withColumn("part", F.col("touches") / F.sum("touches").over(Window.partitionBy("visitor", "since")))
    same = (F.col("user_id") == F.col("visitor")) & F.col("prev_transaction_timestamp").eqNullSafe(F.col("since"))
    part = F.coalesce("part", F.lit(1.0))
    credits = cycles.join(touches, same, "left").groupBy(F.coalesce("channel", F.lit(NO_CHANNEL)).alias("channel")).agg(
        F.sum(F.col("purchases") * part).alias("purchases"), F.sum(F.col("value_cents") * part).alias("value_cents")
    )
    counts = named.groupBy("channel").agg(F.count("*").alias("arrivals"))
    zero = [F.coalesce("arrivals", F.lit(0)).alias("arrivals"), *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("purchases", "value_cents"))]
    return counts.join(credits, "channel", "full").select("channel", *zero)


def products_bought_together(purchases: DataFrame, lines: DataFrame, min_share: str = "0.002", min_baskets: int = 3) -> DataFrame:
    """Sets of two or more products that at least ``min_share`` of all baskets, and ``min_baskets``, hold in full.

    Products below that share can't be in such a set, so baskets shrink to the
    others first: never more than the mean basket size over ``min_share``.
    Lift is the set's share of baskets over what independent products would give.
    """
    key = [*KEY, "transaction_timestamp"]
    items = stored(lines.select(*KEY, F.col("at").alias("transaction_timestamp"), "product").distinct().join(purchases.select(*key), key, "left_semi"), "items")
    everything = items.select(*key).distinct().count()
    least = max(min_baskets, -int(-Decimal(min_share) * everything // 1))
    known = stored(items.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= least), "products")
    baskets = stored(items.join(known.select("product"), "product").groupBy(*key).agg(F.collect_set("product").alias("items")).where("size(items) > 1").select("items"), "baskets")
    rows = baskets.count()
    if rows < least:
        return items.sparkSession.createDataFrame([], "products string, size int, baskets bigint, lift double")
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / rows).fit(baskets).freqItemsets.where(f"size(items) > 1 and freq >= {least}")
    sets = found.select(F.array_join(F.sort_array("items"), ",").alias("products"), F.size("items").alias("size"), F.col("freq").alias("baskets"), F.explode("items").alias("product"))
    shares = F.sort_array(F.collect_list(F.col("n") / F.lit(everything)))
    return sets.join(known, "product").groupBy("products", "size", "baskets").agg(F.aggregate(shares, F.lit(1.0), lambda a, b: a * b).alias("chance")).select(
        "products", "size", "baskets", (F.col("baskets") / F.lit(everything) / F.col("chance")).alias("lift")
    )

"""Upkeep of what the shop has stored: erasing users, and recovering rows set aside for their formatting only.

Stored tables change by a commit that replaces only the parts of the users
concerned.  Landed logs and quarantine folders are plain folders without
commits, so what remains of them is written to a new folder.  Nothing is
removed here: once later runs read the new folders, the old ones, and those that
``TableStore.unlisted`` names, are free for the storage's own clean-up.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.rules import DEFAULT_RULES, CleaningRules
from shoptrail.operators import cleaning
from shoptrail.plans.curation import CONTRACTS, refresh_after_late_batch, too_long
from shoptrail.plans.scratch import stored
from shoptrail.schemas import RAW_PAGE_VIEWS, RAW_PURCHASES
from shoptrail.sources.raw import land_log, read_raw
from shoptrail.sources.store import REJECTS, ROWS, TableStore

LOGS = {"page_views": RAW_PAGE_VIEWS, "purchases": RAW_PURCHASES}


def _is_users(column: str, users: Collection[str]) -> Column:
    """Whether an id, without spaces around it and in upper case, is one of ``users``."""
    return F.coalesce(F.upper(F.trim(column)).isin(list(users)), F.lit(False))


def _erased_and_left(df: DataFrame, hit: Column) -> tuple[int, int]:
    return tuple(df.agg(F.count_if(hit), F.count_if(~hit)).first())


def erase_stored_users(store: TableStore, users: Collection[str], max_length: int = 50) -> dict[str, tuple[int, int]]:
    """Erase users from every stored table and its rejects; rows erased and left, by table.

    The rejects of all tables are counted together.  Without such a row nothing
    is written.
    """
    base = store.manifest()
    ids = store.spark.createDataFrame([(u,) for u in users], "user_id string")
    parts = [r.part for r in ids.select(store.part_of("user_id").alias("part")).distinct().collect()]
    hit, counts, rejects = _is_users("user_id", users), {}, [0, 0]
    for name in base.tables:
        for kind in (ROWS, REJECTS):
            erased = store.read(base, name, kind, parts).where(hit).count()
            left = store.read(base, name, kind).count() - erased
            if kind == ROWS:
                counts[name] = erased, left
            else:
                rejects = [rejects[0] + erased, rejects[1] + left]
    counts["rejects"] = tuple(rejects)
    if any(erased for erased, _ in counts.values()):
        run_id = f"erase-{uuid.uuid4().hex[:12]}"
        schemas = {}
        for name in base.tables:
            kept = store.read(base, name, ROWS, parts).unionByName(store.read(base, name, REJECTS, parts)).where(~hit)
            store.write_run(name, run_id, kept, too_long(CONTRACTS[name], max_length))
            schemas[name] = kept.schema
        store.commit(store.advance(base, run_id, schemas, "merge", parts))
    return counts


def erase_users(spark: SparkSession, users: Collection[str], store_root: str, landed: str, quarantined: str, target: str) -> DataFrame:
    """Erase users wherever the shop keeps their rows, so that no later run brings them back.

    ``landed`` holds both logs as landed CSV folders and ``quarantined`` both
    quarantines as Parquet folders, named ``page_views`` and ``purchases``; what
    is left of them goes to ``target/landed`` and ``target/quarantined``.
    Returns one row per store: rows_erased and rows_left.
    """
    hit, report = _is_users("user", users), []
    for name, schema in LOGS.items():
        rows = read_raw(spark, f"{landed}/{name}", schema, "csv")
        report.append((name, *_erased_and_left(rows, hit)))
        land_log(rows.where(~hit), f"{target}/landed/{name}")
    report += [(name, *counts) for name, counts in erase_stored_users(TableStore(spark, store_root), users).items()]
    for name in LOGS:
        rows = spark.read.parquet(f"{quarantined}/{name}")
        report.append((f"quarantine_{name}", *_erased_and_left(rows, hit)))
        rows.where(~hit).write.parquet(f"{target}/quarantined/{name}")
    return spark.createDataFrame(report, "store string, rows_erased bigint, rows_left bigint")


def repaired(rows: DataFrame, value: str) -> DataFrame:
    """Raw rows without faults of formatting: white space, fractions of a second, milliseconds."""
    plain = rows.withColumns({c: F.regexp_replace(c, r"\p{IsWhite_Space}+", "") for c in ("user", "session_id", "timestamp", value)})
    seconds = F.regexp_replace(F.regexp_replace("timestamp", r"\.[0-9]*\z", ""), r"^([0-9]{10})[0-9]{3}\z", "$1")
    return plain.withColumn("timestamp", seconds)


def recover_quarantined_rows(
    spark: SparkSession, store_root: str, quarantined: str, target: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Bring quarantined rows whose only fault is formatting into the stored tables.

    A repaired row that passes every check is merged like a late delivery.  All
    other rows stay in quarantine as they were, under ``target``.  Returns one
    row per log: rows_quarantined, rows_recovered, rows_left and new_keys, the
    events that the clean tables gain.
    """
    report, late = [], {}
    store = TableStore(spark, store_root)
    for name, check, value, at in (
        ("page_views", cleaning.check_page_views, "page", "browse_timestamp"), ("purchases", cleaning.check_purchases, "transaction", "transaction_timestamp"),
    ):
        columns = ["user", "session_id", "timestamp", value]
        before = spark.read.parquet(f"{quarantined}/{name}").select(F.struct("*").alias("raw"), *columns)
        checked = stored(check(repaired(before, value), rules).select("raw", *columns, F.col("reason").isNull().alias("good")), "repaired")
        checked.where("not good").select("raw.*").write.parquet(f"{target}/{name}")
        late[name] = checked.where("good").select(*columns)
        total, recovered = checked.agg(F.count("*"), F.count_if("good")).first()
        clean = cleaning.clean_page_views if name == "page_views" else cleaning.clean_purchases
        keys = clean(late[name], rules).select("user_id", "session_id", at)
        known = [store.read(store.manifest(), t, kind).select(*keys.columns) for t in TABLES_WITH[name] for kind in (ROWS, REJECTS)]
        for rows in known:
            keys = keys.join(rows, keys.columns, "left_anti")
        report.append((name, total, recovered, total - recovered, keys.count()))
    if any(recovered for _, _, recovered, _, _ in report):
        refresh_after_late_batch(spark, store_root, late["page_views"], late["purchases"], f"recovered|{quarantined}", rules)
    return spark.createDataFrame(report, "log string, rows_quarantined bigint, rows_recovered bigint, rows_left bigint, new_keys bigint")


#: The stored tables that between them hold every clean row of a log.
TABLES_WITH = {"page_views": ["user_browsing"], "purchases": ["user_transactions", "user_total_journey"]}

"""The shop's batch job: clean both logs, build six curated tables, check, publish.

``curate_journey_tables`` is safe to stop at any point and to start again:

* all six tables are built, each once, into intermediate files and checked
  against their contracts before the first write to the store;
* a run's identity is derived from its inputs, its mode and the store's
  current commit, so a restart after a stop is the *same* run and rewrites
  its own folders instead of adding to them;
* nothing becomes visible until the run commits one manifest file, so a
  stop leaves the previous tables intact (see :mod:`shoptrail.sources.store`).

Rows holding a string longer than the stored limit cannot be kept in their
table; they go to the table's rejects instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.rules import DEFAULT_RULES, CleaningRules
from shoptrail.operators import cleaning, journeys
from shoptrail.operators.quality import contract_violations
from shoptrail.plans.scratch import passing_folder, stored
from shoptrail.schemas import KEY, WRITE_CONTRACTS, TableContract
from shoptrail.sources.store import REJECTS, ROWS, TableStore

CONTRACTS = {c.name: c for c in WRITE_CONTRACTS}
TABLE_ORDER = [c.name for c in WRITE_CONTRACTS]


def build_curated_tables(
    views: DataFrame, purchases: DataFrame, rules: CleaningRules = DEFAULT_RULES,
    keep: Callable[[DataFrame], DataFrame] = lambda table: table,
) -> dict[str, DataFrame]:
    """The six curated tables from clean views and clean purchases.

    ``keep`` may store a table; those made from it then read what was stored.
    """
    views = keep(views)
    first = keep(journeys.first_touch(views, purchases))
    durations = keep(journeys.time_to_purchase(first, rules))
    return {
        "user_browsing": views,
        "user_transactions": keep(journeys.unattributed_purchases(purchases, durations)),
        "user_total_journey": keep(journeys.session_journeys(views, purchases)),
        "user_journey_to_buy_visited": first,
        "time_spend_per_ses": durations,
        "end_transactions": keep(journeys.last_touch(views, purchases, rules)),
    }


def build_curated_tables_once(
    store: TableStore, views: DataFrame, purchases: DataFrame, rules: CleaningRules = DEFAULT_RULES, within: str | None = None
) -> dict[str, DataFrame]:
    """The six curated tables in intermediate files, gathered as ``store`` keeps them, for jobs that read them several times."""
    return build_curated_tables(views, stored(purchases, "purchases", within), rules, lambda table: stored(store.gathered(table), "table", within))


def too_long(contract: TableContract, max_length: int):
    cond = F.lit(False)
    for c in contract.string_columns:
        cond = cond | (F.coalesce(F.length(c), F.lit(0)) > max_length)
    return cond


def split_rejects(
    tables: dict[str, DataFrame], max_length: int
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split each table into storable rows and rows with an over-long string."""
    keep, reject = {}, {}
    for name, df in tables.items():
        cond = too_long(CONTRACTS[name], max_length)
        keep[name] = df.where(~cond)
        reject[name] = df.where(cond).withColumn("table_name", F.lit(name))
    return keep, reject


class ContractError(ValueError):
    pass


class KeyConflictError(ValueError):
    pass


def check_contracts(tables: dict[str, DataFrame], max_length: int) -> None:
    """Raise when any table breaks its contract; runs before anything is written."""
    violations = contract_violations(tables, WRITE_CONTRACTS, max_length).where(F.col("violations") > 0)
    bad = violations.collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.rule}({r.column_name})={r.violations}" for r in bad)
        raise ContractError(f"curated tables break their contracts: {detail}")


def check_new_keys(store: TableStore, tables: dict[str, DataFrame], run_id: str) -> None:
    """In append mode: raise when a key to be written is already committed by another run."""
    manifest = store.manifest()
    for name, df in tables.items():
        if name not in manifest.tables:
            continue
        key = list(CONTRACTS[name].key)
        existing = store.read(manifest, name, runs=lambda run: run != run_id).select(*key)
        if df.select(*key).join(existing, key, "left_semi").limit(1).count():
            raise KeyConflictError(f"append would repeat keys already stored in {name}; nothing written")


def run_identity(inputs: str, mode: str, base_sequence: int) -> str:
    """The same inputs, mode and starting commit always give the same run."""
    digest = hashlib.sha256(f"{inputs}|{mode}|{base_sequence}".encode()).hexdigest()
    return digest[:20]


def publish(
    spark: SparkSession,
    views: DataFrame,
    purchases: DataFrame,
    store_root: str,
    mode: str = "overwrite",
    inputs: str = "",
    rules: CleaningRules = DEFAULT_RULES,
    on_table_written: Callable[[str], None] | None = None,
    parts: Collection[int] = (),
) -> DataFrame:
    """Build the six tables from clean logs, check them and write them to a store folder; returns rows written and rejected.

    ``overwrite`` replaces the stored tables, ``append`` adds to them, and
    ``merge`` replaces only the given ``parts``, of which the logs hold the
    rows; the counts are then those of the whole tables.  ``on_table_written``
    is called after each table's files are written (before the commit), for
    progress reporting.
    """
    if mode not in ("overwrite", "append", "merge"):
        raise ValueError("mode must be 'overwrite', 'append' or 'merge'")
    store = TableStore(spark, store_root)
    base = store.manifest()
    run_id = run_identity(inputs, mode, base.sequence)
    max_length = rules.max_string_length
    with passing_folder(spark, "tables") as folder:
        tables = build_curated_tables_once(store, views, purchases, rules, folder)
        keep, _ = split_rejects(tables, max_length)
        check_contracts(keep, max_length)
        if mode == "append":
            check_new_keys(store, keep, run_id)
        for name in TABLE_ORDER:
            store.write_run(name, run_id, tables[name], too_long(CONTRACTS[name], max_length), gather=False)
            if on_table_written:
                on_table_written(name)
        after = store.advance(base, run_id, {name: tables[name].schema for name in TABLE_ORDER}, mode, parts)
        counted = lambda run: mode != "append" or run == run_id
        counts = [(name, *(store.read(after, name, kind, runs=counted).count() for kind in (ROWS, REJECTS))) for name in TABLE_ORDER]
    store.commit(after)
    return spark.createDataFrame(counts, "table_name string, rows_written bigint, rows_rejected bigint")


def curate_journey_tables(
    spark: SparkSession,
    raw_page_views: DataFrame,
    raw_purchases: DataFrame,
    store_root: str,
    mode: str = "overwrite",
    inputs: str = "",
    rules: CleaningRules = DEFAULT_RULES,
    on_table_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Read both raw logs, build, check and write the six curated tables."""
    views, purchases = cleaning.clean_page_views(raw_page_views, rules), cleaning.clean_purchases(raw_purchases, rules)
    return publish(spark, views, purchases, store_root, mode, inputs, rules, on_table_written)


def _full(store: TableStore, name: str, parts: Collection[int] | None = None) -> DataFrame:
    """A stored table, or some of its parts, with its rejected rows added back."""
    return store.load_table(name, parts).unionByName(store.load_rejects(name, parts).drop("table_name"))


def stored_clean_purchases(store: TableStore, parts: Collection[int] | None = None) -> DataFrame:
    """Every clean purchase, recovered from the stored tables.

    Purchases of browsed sessions all appear in the journey table; the rest
    (sessions with no browsing) are unattributed, so they are in
    ``user_transactions``.
    """
    from_journeys = _full(store, "user_total_journey", parts).select(
        *KEY, "transaction_timestamp", "transaction"
    )
    return from_journeys.unionByName(_full(store, "user_transactions", parts)).distinct()


def upsert_clean_views(stored: DataFrame, late_raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean views merged with a late delivery: new keys added, the smaller page kept."""
    late = cleaning.valid_page_views(late_raw, rules)
    return cleaning.dedupe_views(stored.unionByName(late))


def upsert_clean_purchases(stored: DataFrame, late_raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean purchases merged with a late delivery: new keys added, A kept over B."""
    late = cleaning.valid_purchases(late_raw, rules)
    return cleaning.dedupe_purchases(stored.unionByName(late))


def refresh_after_late_batch(
    spark: SparkSession,
    store_root: str,
    late_raw_views: DataFrame,
    late_raw_purchases: DataFrame,
    inputs: str = "",
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Bring all six stored tables up to date with late deliveries.

    Every stored row depends on one session only, and a user's sessions are all
    in one part.  So only the parts that hold users of the late rows are read,
    rebuilt and written; the others keep their files.  The result equals one
    overwrite run over both deliveries together, and a second refresh with the
    same rows changes nothing.
    """
    store = TableStore(spark, store_root)
    users = cleaning.valid_page_views(late_raw_views, rules).select("user_id").union(cleaning.valid_purchases(late_raw_purchases, rules).select("user_id"))
    parts = [r.part for r in users.select(store.part_of("user_id").alias("part")).distinct().collect()]
    views = upsert_clean_views(_full(store, "user_browsing", parts), late_raw_views, rules)
    purchases = upsert_clean_purchases(stored_clean_purchases(store, parts), late_raw_purchases, rules)
    return publish(spark, views, purchases, store_root, "merge", f"refresh|{inputs}", rules, parts=parts)


def _jdbc_table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    try:
        spark.read.jdbc(url, table, properties=properties).schema
        return True
    except Exception:
        return False


def publish_jdbc(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    url: str,
    properties: dict | None = None,
    mode: str = "overwrite",
    max_length: int = 50,
) -> DataFrame:
    """Check and write the six tables to a relational database over JDBC.

    Contracts are checked for all six tables, and in append mode every key is
    checked against the stored rows, before the first write.  Rejected rows
    go to ``<table>_rejects``.  Unlike the file store, a JDBC write commits
    per partition, so a stop in the middle of a table can leave part of it;
    re-run in overwrite mode to repair.
    """
    properties = dict(properties or {})
    keep, reject = split_rejects(tables, max_length)
    check_contracts(keep, max_length)
    if mode == "append":
        for name, df in keep.items():
            if not _jdbc_table_exists(spark, url, name, properties):
                continue
            key = list(CONTRACTS[name].key)
            existing = spark.read.jdbc(url, name, properties=properties).select(*key)
            if df.select(*key).join(existing, key, "left_semi").limit(1).count():
                raise KeyConflictError(f"append would repeat keys already stored in {name}; nothing written")
    counts = []
    for name in TABLE_ORDER:
        keep[name].write.jdbc(url, name, mode=mode, properties=properties)
        reject[name].write.jdbc(url, f"{name}_rejects", mode=mode, properties=properties)
        counts.append(
            (
                name,
                spark.read.jdbc(url, name, properties=properties).count(),
                spark.read.jdbc(url, f"{name}_rejects", properties=properties).count(),
            )
        )
    return spark.createDataFrame(counts, "table_name string, rows_written bigint, rows_rejected bigint")

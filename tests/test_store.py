"""The curated store: overwrite, append, key conflicts, restart after a stop, late refresh, JDBC."""

import pytest
from pyspark.sql import functions as F

from shoptrail.plans import curation, scratch
from shoptrail.plans.catalog import ShopLogs
from shoptrail.plans.scratch import scratch_folder
from shoptrail.sources.store import TableStore
from tests.helpers import same_rows


class Stop(RuntimeError):
    pass


@pytest.fixture(scope="module")
def logs(spark, small):
    return ShopLogs(spark, small)


def expected_tables(logs):
    return curation.build_curated_tables(logs.views, logs.purchases)


def test_overwrite_then_read_back(spark, logs):
    root = scratch_folder(spark, "store")
    counts = {r.table_name: r for r in curation.curate_journey_tables(
        spark, logs.raw_page_views, logs.raw_purchases, root).collect()}
    store = TableStore(spark, root)
    for name, df in expected_tables(logs).items():
        stored = store.load_table(name)
        rejects = store.load_rejects(name).drop("table_name")
        assert same_rows(stored.unionByName(rejects), df), name
        assert counts[name].rows_written + counts[name].rows_rejected == df.count()
        assert stored.where(F.greatest(*[F.length(c) for c in ("user_id", "session_id")]) > 50).count() == 0


def test_append_with_repeated_keys_writes_nothing(spark, logs):
    root = scratch_folder(spark, "store")
    curation.curate_journey_tables(spark, logs.raw_page_views, logs.raw_purchases, root, "append", "x")
    before = TableStore(spark, root).manifest().sequence
    with pytest.raises(curation.KeyConflictError):
        curation.curate_journey_tables(spark, logs.raw_page_views, logs.raw_purchases, root, "append", "x")
    assert TableStore(spark, root).manifest().sequence == before


@pytest.mark.parametrize("mode", ["overwrite", "append"])
@pytest.mark.parametrize("stop_after", [1, 4, 6])
def test_restart_after_stop_equals_one_run(spark, logs, mode, stop_after):
    root = scratch_folder(spark, "store")
    seen = []

    def stop(name):
        seen.append(name)
        if len(seen) == stop_after:
            raise Stop(name)

    with pytest.raises(Stop):
        curation.curate_journey_tables(spark, logs.raw_page_views, logs.raw_purchases, root, mode, "in",
                                       on_table_written=stop)
    assert TableStore(spark, root).tables() == []  # nothing visible after the stop
    curation.curate_journey_tables(spark, logs.raw_page_views, logs.raw_purchases, root, mode, "in")
    store = TableStore(spark, root)
    for name, df in expected_tables(logs).items():
        assert same_rows(store.load_table(name).unionByName(store.load_rejects(name).drop("table_name")), df)


def test_refresh_after_late_batch_equals_combined_run(spark, logs):
    root = scratch_folder(spark, "store")
    curation.curate_journey_tables(spark, logs.raw_page_views, logs.raw_purchases, root)
    curation.refresh_after_late_batch(spark, root, logs.raw_late_page_views, logs.raw_late_purchases, "late")
    both_views = logs.raw_page_views.unionByName(logs.raw_late_page_views)
    both_purchases = logs.raw_purchases.unionByName(logs.raw_late_purchases)
    combined = scratch_folder(spark, "store")
    curation.curate_journey_tables(spark, both_views, both_purchases, combined)
    a, b = TableStore(spark, root), TableStore(spark, combined)
    for name in curation.TABLE_ORDER:
        assert same_rows(a.load_table(name), b.load_table(name)), name
        assert same_rows(a.load_rejects(name), b.load_rejects(name)), name
    # A second refresh with the same rows changes nothing.
    curation.refresh_after_late_batch(spark, root, logs.raw_late_page_views, logs.raw_late_purchases, "late")
    for name in curation.TABLE_ORDER:
        assert same_rows(a.load_table(name), b.load_table(name)), name


def test_refresh_leaves_untouched_parts_alone(spark, logs):
    root = scratch_folder(spark, "store")
    curation.curate_journey_tables(spark, logs.raw_page_views, logs.raw_purchases, root)
    store = TableStore(spark, root)
    before = store.manifest()
    late = logs.raw_page_views.where("user = 'U1'").limit(1).withColumn("timestamp", F.lit("1655000000"))
    curation.refresh_after_late_batch(spark, root, late, logs.raw_purchases.limit(0), "one user")
    after = store.manifest()
    part = str(spark.range(1).select(store.part_of(F.lit("U1"))).first()[0])
    for name in curation.TABLE_ORDER:
        runs = before.tables[name]["rows"], after.tables[name]["rows"]
        assert {p for p in runs[0] if runs[0][p] != runs[1].get(p)} <= {part}
    assert after.tables["user_browsing"]["rows"][part] == [after.run_id]
    assert all(f"part={part}" in f for f in store.unlisted())
    assert any("user_browsing" in f for f in store.unlisted())


def test_merging_a_batch_again_changes_nothing(spark):
    store = TableStore(spark, scratch_folder(spark, "store"), parts=4)
    rows = lambda *r: spark.createDataFrame(r, "user_id string, n int")
    lowest = lambda df: df.groupBy("user_id").agg(F.min("n").alias("n"))
    store.merge("t", rows(("U1", 5), ("U2", 5)), lowest, 0)
    store.merge("t", rows(("U1", 3), ("U3", 9)), lowest, 1)
    first = store.manifest()
    store.merge("t", rows(("U1", 1)), lowest, 1)
    assert store.manifest() == first
    assert sorted(map(tuple, store.load_table("t").collect())) == [("U1", 3), ("U2", 5), ("U3", 9)]


def test_jdbc_publish_with_embedded_database(spark, logs):
    url = "jdbc:derby:memory:shoptrail_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    tables = expected_tables(logs)
    counts = {r.table_name: r for r in curation.publish_jdbc(spark, tables, url, props).collect()}
    for name, df in tables.items():
        assert counts[name].rows_written + counts[name].rows_rejected == df.count()
    with pytest.raises(curation.KeyConflictError):
        curation.publish_jdbc(spark, tables, url, props, mode="append")


def test_tables_are_built_once_before_they_are_checked_and_written(spark, logs, monkeypatch):
    checked = {}
    monkeypatch.setattr(curation, "check_contracts", lambda tables, max_length: checked.update(tables))
    curation.curate_journey_tables(spark, logs.raw_page_views, logs.raw_purchases, scratch_folder(spark, "store"))
    for name in curation.TABLE_ORDER:
        files = checked[name].inputFiles()
        assert files and not any(log in f for f in files for log in ("page_views.parquet", "purchases.parquet")), name


def test_curation_leaves_only_the_store(spark, logs, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "scratch_folder", lambda spark, purpose: str(tmp_path / purpose))
    curation.curate_journey_tables(spark, logs.raw_page_views, logs.raw_purchases, str(tmp_path / "store"))
    assert [p.name for p in tmp_path.iterdir() if p.is_dir()] == ["store"]


def test_stored_files_are_packed_tightly(spark, tmp_path):
    rows = spark.createDataFrame([("U1", "S1")], "user_id string, session_id string")
    assert TableStore(spark, str(tmp_path)).replace("sessions", rows).count() == 1
    assert all(f.name.endswith(".zstd.parquet") for f in tmp_path.rglob("*.parquet"))
    assert all(f.endswith(".zstd.parquet") for f in scratch.stored(rows, "sessions").inputFiles())

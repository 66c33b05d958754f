"""Erasing users and recovering quarantined rows leave what a fresh run on the remaining or repaired logs gives."""

import pytest

from shoptrail.operators import cleaning
from shoptrail.plans import curation, maintenance
from shoptrail.plans.scratch import scratch_folder
from shoptrail.schemas import RAW_PAGE_VIEWS, RAW_PURCHASES
from shoptrail.sources.raw import land_log, read_raw
from shoptrail.sources.store import TableStore
from tests.helpers import same_rows

LONG = "U7" + "x" * 60

# Made-up raw rows: several users, ids in other case or with spaces, and faults of formatting.
VIEWS = [
    ("U1", "S1", "1654012345", "PAGE1"), ("u1", "S1", "1654012350", "page2"), ("U1 ", "S1", "1654012355", "PAGE3"), (" U1", "S1", "1654012360", "PAGE3"),
    ("U10", "S2", "1654012345", "PAGE1"), ("U1X", "S3", "1654012345", "PAGE4"), (LONG, "S4", "1654012345", "PAGE5"), (None, "S5", "1654012345", "PAGE1"),
    ("U10", "S2", "1654012346.5", "PAGE2"), ("U10", "S2", "1654012347000", "PAGE6"), ("U10", "S2", " 1654012348", "　PAGE 7"),
    ("U10", "S2", ".5", "PAGE2"), ("U10", "S2", "1654012345.0", "PAGE9"), ("U10", "S2", "1654012346", "PAGE0"), ("", "", "a,\"b\n", "x"),
]
PURCHASES = [
    ("U1", "S1", "1654012400", "A"), ("U10", "S2", "1654012400", "b"), ("U10", "S2", "1654012300", " A"), ("U10", "S2", "1654012300", "A"), (" u1 ", "S1", "1654012500", "C"), (LONG, "S4", "1654012400", "B"),
]


def stores(spark, views, purchases):
    root = scratch_folder(spark, "shop")
    land_log(views, f"{root}/landed/page_views")
    land_log(purchases, f"{root}/landed/purchases")
    curation.curate_journey_tables(spark, views, purchases, f"{root}/store")
    cleaning.quarantine_page_views(views).write.parquet(f"{root}/quarantined/page_views")
    cleaning.quarantine_purchases(purchases).write.parquet(f"{root}/quarantined/purchases")
    return root


def same_store(spark, one, other):
    a, b = TableStore(spark, one), TableStore(spark, other)
    return all(same_rows(a.load_table(n), b.load_table(n)) and same_rows(a.load_rejects(n), b.load_rejects(n)) for n in curation.TABLE_ORDER)


@pytest.fixture(scope="module")
def logs(spark):
    return spark.createDataFrame(VIEWS, RAW_PAGE_VIEWS), spark.createDataFrame(PURCHASES, RAW_PURCHASES)


def test_erased_users_are_gone_from_every_store(spark, logs):
    root = stores(spark, *logs)
    args = f"{root}/store", f"{root}/landed", f"{root}/quarantined"
    got = {r.store: (r.rows_erased, r.rows_left) for r in maintenance.erase_users(spark, ["U1"], *args, f"{root}/first").collect()}
    assert got["page_views"] == (4, 11)
    assert got["purchases"] == (2, 4)
    assert got["user_browsing"] == (3, 2)
    assert got["quarantine_page_views"] == (1, 8)
    assert got["quarantine_purchases"] == (1, 1)
    assert got["rejects"][0] == 0 < got["rejects"][1]
    assert len(got) == 11
    left = [read_raw(spark, f"{root}/first/landed/{n}", s, "csv") for n, s in maintenance.LOGS.items()]
    curation.curate_journey_tables(spark, *left, f"{root}/again")
    assert same_store(spark, f"{root}/store", f"{root}/again")
    before = TableStore(spark, f"{root}/store").manifest()
    again = maintenance.erase_users(spark, ["U1"], f"{root}/store", f"{root}/first/landed", f"{root}/first/quarantined", f"{root}/second").collect()
    assert {r.rows_erased for r in again} == {0}
    assert {r.store: r.rows_left for r in again} == {s: left for s, (_, left) in got.items()}
    assert TableStore(spark, f"{root}/store").manifest() == before


def test_recovered_rows_join_the_tables(spark, logs):
    root = stores(spark, *logs)
    got = [tuple(r) for r in maintenance.recover_quarantined_rows(spark, f"{root}/store", f"{root}/quarantined", f"{root}/first").collect()]
    # the view at .0 and the purchase with a space are events that the tables have
    assert got == [("page_views", 9, 5, 4, 4), ("purchases", 2, 1, 1, 0)]
    good = [("U1", "S1", "1654012360", "PAGE3"), ("U10", "S2", "1654012346", "PAGE2"), ("U10", "S2", "1654012347", "PAGE6"), ("U10", "S2", "1654012348", "PAGE7"), ("U10", "S2", "1654012345", "PAGE9")]
    curation.curate_journey_tables(spark, logs[0].union(spark.createDataFrame(good, RAW_PAGE_VIEWS)), logs[1], f"{root}/again")
    assert same_store(spark, f"{root}/store", f"{root}/again")
    assert spark.read.parquet(f"{root}/first/page_views").count() == 4
    again = maintenance.recover_quarantined_rows(spark, f"{root}/store", f"{root}/first", f"{root}/second").collect()
    assert [(r.rows_quarantined, r.rows_recovered, r.new_keys) for r in again] == [(4, 0, 0), (1, 0, 0)]

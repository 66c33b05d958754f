"""Landing raw logs as CSV keeps every value exactly, and the typed CSV scan matches the Parquet one."""

from shoptrail.plans.scratch import scratch_folder
from shoptrail.schemas import RAW_PAGE_VIEWS, RAW_PURCHASES
from shoptrail.sources import raw


def test_land_raw_logs_round_trip(spark):
    # Made-up raw rows with the awkward values a collector sends.
    views = spark.createDataFrame(
        [
            (" U1", "S1 ", "1654012345", "PAGE1, with comma"),
            ("U2", "S2", " 1654012345", 'say "hi"'),
            ("U3", "S3", "1.6539E9", "PÁGE2"),
            ("U4", None, "", "　PAGE4"),
            ("U5", "S5", "1654012345", "PAGE5\\x"),
        ],
        RAW_PAGE_VIEWS,
    )
    purchases = spark.createDataFrame([("U1", "S1", "1654012399", " A"), ("U1", "S1", "1654012399", " A")], RAW_PURCHASES)
    lake = scratch_folder(spark, "lake")
    back = raw.land_raw_logs(spark, views, purchases, lake)
    got = sorted((r.log, r.user, r.session_id, r.timestamp, r.value) for r in back.collect())
    want = sorted(
        [("page_views", u, s, None if t == "" else t, p) for u, s, t, p in views.collect()]
        + [("purchases", u, s, t, k) for u, s, t, k in purchases.collect()],
        key=lambda r: tuple(str(x) for x in r),
    )
    assert sorted(got, key=lambda r: tuple(str(x) for x in r)) == want


def test_typed_csv_scan_matches_parquet(spark, small):
    lake = scratch_folder(spark, "lake")
    src = raw.read_raw_page_views(spark, f"{small}/page_views.parquet")
    raw.land_log(src, f"{lake}/page_views")
    from_csv = raw.read_page_views(spark, f"{lake}/page_views", "csv")
    from_parquet = raw.read_page_views(spark, f"{small}/page_views.parquet")
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0

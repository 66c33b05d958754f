"""Values at the edges of the rules, ranks over many partitions, and stores that stop while committing."""

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.expressions import mean_of_hundredths_half_up, parse_epoch_seconds
from shoptrail.functions.rules import DEFAULT_RULES
from shoptrail.operators.behaviour import high_rate_users
from shoptrail.operators.reports import longest_purchase_paths
from shoptrail.plans import queries
from shoptrail.sources import raw, store


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_positions_over_many_partitions(spark, adaptive):
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
        paths = spark.range(120_000).select(
            F.concat(F.lit("U"), F.col("id")).alias("user_id"), F.concat(F.lit("S"), F.col("id")).alias("sess"),
            F.pmod(F.xxhash64("id"), F.lit(1440)).alias("diff_time_min"), F.lit(1).alias("steps"))
        rows = longest_purchase_paths(paths).orderBy("position").collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert [r.position for r in rows] == list(range(1, 120_001))
    keys = [(-r.diff_time_min, r.user_id, r.sess) for r in rows]
    assert keys == sorted(keys)


def test_line_breaks_after_values_are_not_digits_or_labels(spark):
    df = spark.createDataFrame([("1654012345\n",), ("1654012345",)], "t string")
    assert [r[0] for r in df.select(parse_epoch_seconds("t")).collect()] == [None, 1654012345]
    pages = spark.createDataFrame([("PAGE3\u2028",), ("PAGE3",), ("PAGE3 ",)], "p string")
    assert [r[0] for r in pages.select(F.col("p").rlike(DEFAULT_RULES.page_pattern)).collect()] == [False, True, True]


def test_mean_is_exact_for_many_sessions(spark):
    sums = spark.createDataFrame([(2_000_001 * 99 + 1_000_000, 2_000_001), (5, 2), (0, 0)], "total long, n long")
    assert [r[0] for r in sums.select(mean_of_hundredths_half_up(F.col("total"), F.col("n"))).collect()] == [0.99, 0.03, None]


def test_minutes_do_not_follow_the_session_time_zone(spark):
    views = spark.sql("select 'U1' user_id, 'S1' session_id, timestamp_ntz'2022-03-13 02:30:07' browse_timestamp, 'PAGE1' page from range(40)")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert str(high_rate_users(views).first().peak_minute) == "2022-03-13 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_line_breaks_survive_landing(spark, tmp_path):
    views = spark.createDataFrame([("U1", "S1", "1", "PAGE1\nx"), ("U2", 'S"2', "2", "a,b\r\n")], "user string, session_id string, timestamp string, page string")
    buys = spark.createDataFrame([("U1", "S1", "3", "A")], "user string, session_id string, timestamp string, transaction string")
    got = raw.land_raw_logs(spark, views, buys, str(tmp_path / "lake"))
    assert {(r.user, r.value) for r in got.collect()} == {("U1", "PAGE1\nx"), ("U2", "a,b\r\n"), ("U1", "A")}


def test_stop_while_committing_leaves_the_last_commit(spark, tmp_path, monkeypatch):
    tables = store.TableStore(spark, str(tmp_path / "store"))
    tables.replace("t", spark.range(3))
    real = store._fs

    class Stopped(Exception):
        pass

    class HalfWritten:
        """A file that takes some bytes before the process stops."""

        def __init__(self, fs):
            self.fs = fs

        def create(self, path, overwrite):
            out = self.fs.create(path, overwrite)
            out.write(bytearray(b'{"sequence"'))
            out.close()
            raise Stopped

    monkeypatch.setattr(store, "_fs", lambda s, p: (HalfWritten(real(s, p)[0]), real(s, p)[1]) if "_manifest/" in p and "unfinished" in p else real(s, p))
    with pytest.raises(Stopped):
        tables.replace("t", spark.range(5))
    monkeypatch.undo()
    assert tables.load_table("t").count() == 3
    assert tables.replace("t", tables.load_table("t").union(spark.range(1))).count() == 4
    with pytest.raises(Exception, match="exist"):
        store.write_text_exclusive(spark, str(tmp_path / "store/_manifest") + f"/{tables.manifest().sequence:020d}.json", "{}")


def test_late_delivery_is_stored_and_merging_it_again_changes_nothing(spark, small):
    from shoptrail.plans import curation
    from shoptrail.plans.catalog import ShopLogs

    once = queries.upsert_late_page_views(spark, small)
    again = curation.upsert_clean_views(once, ShopLogs(spark, small).raw_late_page_views)
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0

"""The bucketed sequence helpers give exactly what whole-group windows give."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoptrail.operators.sequence import with_carry_forward, with_sequence_context

BASE = datetime(2022, 5, 30)

events = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 20_000), st.sampled_from(["P1", "P2", "P3", None])),
    min_size=1,
    max_size=60,
    unique_by=lambda e: (e[0], e[1]),
)


def frame(spark, rows):
    return spark.createDataFrame(
        [(k, BASE + timedelta(seconds=s), v) for k, s, v in rows], "k string, ts timestamp_ntz, v string"
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, bucket=st.sampled_from([7, 60, 600, 100_000]))
def test_context_matches_plain_window(spark, rows, bucket):
    df = frame(spark, rows)
    got = with_sequence_context(df, ["k"], "ts", previous=["ts", "v"], following=["v"], position="pos",
                                bucket_seconds=bucket)
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select(
        "k", "ts", "v",
        F.lag("ts").over(w).alias("prev_ts"), F.lag("v").over(w).alias("prev_v"),
        F.lead("v").over(w).alias("next_v"), F.row_number().over(w).cast("bigint").alias("pos"),
    )
    cols = ["k", "ts", "v", "prev_ts", "prev_v", "next_v", "pos"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(
        map(tuple, want.select(*cols).collect()), key=str
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, bucket=st.sampled_from([7, 60, 600]))
def test_carry_forward_matches_plain_window(spark, rows, bucket):
    df = frame(spark, rows)
    got = with_carry_forward(df, ["k"], ["ts"], "v", "last_v", bucket_seconds=bucket)
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("last_v", F.last("v", ignorenulls=True).over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)

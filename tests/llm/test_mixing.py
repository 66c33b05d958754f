"""Sources meet their targets, and reruns take the same documents."""

import random

from pyspark.sql import functions as F

from shoptrail.llm.mixing import mix_sources, shuffled, targets


def test_targets_share_the_excess():
    assert targets([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    assert targets([10, 100, 190], [5, 2, 1], 3) == [30.0, 180.0, 90.0]
    assert targets([0, 8], [5, 1], 3) == [0.0, 8.0]
    assert targets([], [], 3) == []


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["b", "a", None, "é", "b", "b"]), "clash") for i in range(3000)] + [(3000, None, "a", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix_sources(docs.repartition(3)).cache()
    assert got.count() == len(rows)
    sums = {r.source: r for r in got.groupBy("source").agg(F.sum("size").alias("size"), F.max("source_size").alias("known"), F.max("target").alias("target"), F.sum(F.expr("size * size(places)")).alias("taken"), F.max(F.size("places")).alias("most")).collect()}
    wanted = targets([sums[s].size for s in ("a", "b", "é", None)], [5, 2, 1, 5], 3)
    for source, target in zip(("a", "b", "é", None), wanted):
        r = sums[source]
        assert r.known == r.size and abs(r.target - target) < 1e-6 and abs(r.taken - target) <= 30 and r.most <= 3
    again = mix_sources(docs.repartition(7))
    assert {(r.doc_id, str(sorted(r.places))) for r in got.collect()} == {(r.doc_id, str(sorted(r.places))) for r in again.collect()}
    assert shuffled(got).count() == got.agg(F.sum(F.size("places"))).first()[0]


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_few_long_documents_come_near_the_target(spark):
    """Where the next document is too long for what is missing, shorter ones take its place."""
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.paretovariate(2) * 20), f"s{i % 12:02}") for i in range(500)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sums = got.groupBy("source").agg(F.sum(F.expr("size * size(places)")).alias("taken"), F.max("target").alias("target")).collect()
    assert len(sums) == 12
    assert all(abs(r.taken / r.target - 1) < 0.05 for r in sums)

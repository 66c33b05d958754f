"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has an edge.

    ``edges`` has two columns of ids, numbers or texts, in either direction;
    repeats and loops are allowed.  Returns ``node`` and ``component``, one row
    for each node whose component is not itself.  Each round points all
    neighbours of a node at the smallest of them, so that paths shorten by
    half and more, until every node points straight at its smallest id.  A
    round is an aggregate and a join, so a node with very many neighbours isn't
    gathered anywhere, and its result is a written table.
    """
    u, v = edges.columns
    links = edges.select(F.greatest(u, v).alias("node"), F.least(u, v).alias("component")).where("node > component").distinct()
    links, before = stored(links, "links"), None
    while True:
        after = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if after == before or not after[0]:
            return links
        before = after
        both = links.union(links.select("component", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component"))
        large = both.join(lowest, "node").where("other > node").select(F.col("other").alias("node"), "component").distinct()
        lowest = large.groupBy("node").agg(F.min("component").alias("lowest"))
        small = large.join(lowest, "node").select(F.explode(F.array(
            F.struct("node", F.col("lowest").alias("component")),
            F.struct(F.col("component").alias("node"), F.col("lowest").alias("component")),
        )).alias("link")).select("link.*").where("node > component").distinct()
        links = stored(small, "links")

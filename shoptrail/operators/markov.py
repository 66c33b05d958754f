"""Page-to-page Markov chains: purchase probability, removal effect and page rank.

The chain's transition counts are aggregated by Spark over the whole log
(consecutive views come from the bucketed sequence helper, so a hot session
is split over many tasks).

All three results need the chain's expected visits, the inverse of I - Q for
its moves Q.  Labels with odd suffixes grow in number with the log, but each is
rare and they seldom follow one another.  So the chain is solved in two blocks,
by the same steps at every size.  Walks among the rare labels die out fast and
are added up as sparse tables in Spark; that leaves an exact chain over the
``core`` most common labels, which is solved on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.behaviour import consecutive_views
from shoptrail.operators.journeys import first_views, last_views
from shoptrail.plans.scratch import stored
from shoptrail.schemas import KEY

START, PURCHASE, EXIT = "start", "purchase", "exit"
CORE = 400
DAMPING = 0.85


def chain_edges(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Transition counts ``(src, dst, n)`` of the session chain.

    Each session is start -> its pages in time order -> purchase (when it has
    any clean purchase) or exit.
    """
    starts = first_views(views).select(F.lit(START).alias("src"), F.col("page").alias("dst"))
    moves = consecutive_views(views).select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"))
    buyers = purchases.select(*KEY).distinct().withColumn("_b", F.lit(True))
    ends = last_views(views).join(buyers, KEY, "left").select(
        F.col("page").alias("src"),
        F.when(F.col("_b").isNotNull(), F.lit(PURCHASE)).otherwise(F.lit(EXIT)).alias("dst"),
    )
    return starts.unionByName(moves).unionByName(ends).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def product(a: DataFrame, b: DataFrame) -> DataFrame:
    """Product of two sparse matrices held as src, dst, w."""
    return a.toDF("src", "by", "w").join(b.toDF("by", "dst", "v"), "by").groupBy("src", "dst").agg(F.sum(F.col("w") * F.col("v")).alias("w"))


def total(*tables: DataFrame) -> DataFrame:
    """Sum of tables of one shape whose last column is the value."""
    out = tables[0]
    for t in tables[1:]:
        out = out.union(t)
    *keys, value = out.columns
    return out.groupBy(*keys).agg(F.sum(value).alias(value))


def inverse(matrix: np.ndarray) -> np.ndarray:
    """Inverse of I - Q for the moves Q of a chain that ends, by Gauss-Jordan steps, which need no pivoting for it.

    ``np.linalg.inv`` runs on several threads from some hundred states on.  These
    can wait for ever in a process that has started Spark, as that forks it.
    """
    out = matrix.copy()
    for k in range(len(out)):
        scale, column = 1 / out[k, k], out[:, k].copy()
        row = out[k] * scale
        out -= column[:, None] * row
        out[k], out[:, k] = row, -column * scale
        out[k, k] = scale
    return out


@dataclass
class Visits:
    """Expected visits N = 1 + Q + Q^2 + ... of a chain, in blocks of common and rare states.

    ``inverse`` is N between the common states ``core``.  ``among`` adds up walks
    that stay among rare states; ``into`` and ``back`` those that enter them from,
    or leave them to, a common state.
    """

    spark: SparkSession
    core: list[str]
    inverse: np.ndarray
    among: DataFrame
    into: DataFrame
    back: DataFrame

    @classmethod
    def of(cls, moves: DataFrame, states: DataFrame, core: int) -> Visits:
        """From moves (src, dst, w), whose weights add up to less than one on some way out of every state, and states (state, n)."""
        spark = moves.sparkSession
        names = [r.state for r in states.orderBy(F.desc("n"), "state").limit(core).collect()]
        common = F.broadcast(spark.createDataFrame([(c,) for c in names], "state string"))
        marked = moves
        for end in ("src", "dst"):
            marked = marked.join(common.select(F.col("state").alias(end), F.lit(True).alias(f"{end}_common")), end, "left")
        marked = stored(marked.select("src", "dst", "w", *(F.coalesce(f"{e}_common", F.lit(False)).alias(f"{e}_common") for e in ("src", "dst"))), "moves")
        block = lambda a, b: marked.where(f"src_common = {a} and dst_common = {b}").select("src", "dst", "w")

        walks = block(False, False)
        among = stored(states.join(common, "state", "left_anti").select(F.col("state").alias("src"), F.col("state").alias("dst"), F.lit(1.0).alias("w")), "walks")
        while (walks.groupBy("src").agg(F.sum("w").alias("w")).agg(F.max("w")).first()[0] or 0.0) > 1e-17:
            among = stored(total(among, product(walks, among)), "walks")  # walks of up to twice as many moves
            walks = stored(product(walks, walks), "walks")
        into, back = stored(product(block(True, False), among), "into"), stored(product(among, block(False, True)), "back")

        index = {c: i for i, c in enumerate(names)}
        matrix = np.eye(len(names))
        for r in total(block(True, True), product(block(True, False), back)).collect():  # at most core * core rows
            matrix[index[r.src], index[r.dst]] -= r.w
        return cls(spark, names, inverse(matrix), among, into, back)

    def _core(self, values: np.ndarray) -> DataFrame:
        return self.spark.createDataFrame(list(zip(self.core, values.tolist())), "state string, value double")

    def apply(self, vector: DataFrame, left: bool = False) -> DataFrame:
        """N times a vector (state, value), or with ``left`` the vector times N; states with a zero may be missing."""
        here, there = ("src", "dst") if left else ("dst", "src")

        def times(table: DataFrame, v: DataFrame) -> DataFrame:
            return table.join(v.withColumnRenamed("state", here), here).select(F.col(there).alias("state"), (F.col("w") * F.col("value")).alias("value"))

        own = vector.join(F.broadcast(self._core(np.zeros(len(self.core))).select("state")), "state")
        sums = {r.state: r.value for r in total(own, times(self.back if left else self.into, vector)).collect()}
        values = np.array([sums.get(c, 0.0) for c in self.core])
        known = self._core(((self.inverse.T if left else self.inverse) * values).sum(axis=1))
        return total(known, times(self.among, vector), times(self.into if left else self.back, known))

    def own(self) -> DataFrame:
        """Expected visits of each state to itself (state, value)."""
        rows = self.spark.createDataFrame(list(zip(self.core, self.inverse.tolist())), "leave string, visits array<double>")
        places = self.spark.createDataFrame([(c, i) for i, c in enumerate(self.core)], "enter string, place int")
        around = self.back.toDF("state", "leave", "out").join(self.into.toDF("enter", "state", "in"), "state")
        around = around.join(F.broadcast(rows), "leave").join(F.broadcast(places), "enter").select("state", F.expr("out * get(visits, place) * in").alias("value"))
        return total(self._core(np.diagonal(self.inverse)), self.among.where("src = dst").select("src", "w"), around)


def _chain(views: DataFrame, purchases: DataFrame, core: int) -> tuple[DataFrame, DataFrame, Visits]:
    """The chain's states, its chances to go straight on to a purchase, and its expected visits."""
    edges = stored(chain_edges(views, purchases), "edges")
    states = edges.groupBy(F.col("src").alias("state")).agg(F.sum("n").alias("n"))
    chances = edges.join(states.withColumnRenamed("state", "src").withColumnRenamed("n", "out"), "src").select("src", "dst", (F.col("n") / F.col("out")).alias("w"))
    buying = chances.where(F.col("dst") == PURCHASE).select(F.col("src").alias("state"), F.col("w").alias("value"))
    return states.select("state"), buying, Visits.of(chances.where(~F.col("dst").isin(PURCHASE, EXIT)), states, core)


def markov_purchase_probability(spark: SparkSession, views: DataFrame, purchases: DataFrame, core: int = CORE) -> DataFrame:
    """Per state (start and every page label): probability a walk from it ends in purchase."""
    states, buying, visits = _chain(views, purchases, core)
    return states.join(visits.apply(buying), "state", "left").select("state", F.coalesce("value", F.lit(0.0)).alias("p_purchase"))


def markov_removal_effect(spark: SparkSession, views: DataFrame, purchases: DataFrame, core: int = CORE) -> DataFrame:
    """Per page label: the relative drop in purchase probability when the page is removed.

    Removing page x (every move into it goes to exit) changes the start's
    purchase probability q to q - h p, where p is the purchase probability from
    x and h the chance to reach x from the start: the visits to x from the start
    over the visits to x from x itself.
    """
    states, buying, visits = _chain(views, purchases, core)
    chance = stored(visits.apply(buying).toDF("state", "p"), "chance")
    reached = visits.apply(spark.createDataFrame([(START, 1.0)], "state string, value double"), left=True).toDF("state", "reached")
    found = states.where(F.col("state") != START).join(chance, "state", "left").join(reached, "state", "left").join(visits.own().toDF("state", "own"), "state")
    start = (chance.where(F.col("state") == START).first() or (None, 0.0))[1]
    drop = F.coalesce(F.col("reached") * F.col("p") / F.col("own"), F.lit(0.0)) / F.lit(start) if start else F.lit(None).cast("double")
    effects = stored(found.select(F.col("state").alias("page"), drop.alias("removal_effect")), "effects")
    everything = effects.agg(F.sum("removal_effect")).first()[0]
    return effects.withColumn("share", F.try_divide("removal_effect", F.lit(everything).cast("double")))


def page_transition_rank(spark: SparkSession, views: DataFrame, transitions: DataFrame, damping: float = DAMPING, core: int = CORE) -> DataFrame:
    """PageRank over page labels, weighted by transition counts, dangling pages spread evenly.

    Jumps to a random page, from anywhere and from dangling pages, reach all
    pages alike.  So the ranks are the expected visits of walks that begin
    anywhere and go on with chance ``damping``, scaled to add up to one.
    """
    moves = stored(transitions.select("from_page", "to_page", "transitions"), "transitions")
    out = moves.groupBy("from_page").agg(F.sum("transitions").alias("out"))
    chances = moves.join(out, "from_page").select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"), (damping * F.col("transitions") / F.col("out")).alias("w"))
    pages = stored(views.groupBy(F.col("page").alias("state")).agg(F.count("*").alias("n")), "pages")
    ranks = stored(Visits.of(chances, pages, core).apply(pages.select("state", F.lit(1.0).alias("value")), left=True), "ranks")
    everything = ranks.agg(F.sum("value")).first()[0] or 1.0
    return ranks.select(F.col("state").alias("page"), (F.col("value") / F.lit(everything)).alias("rank"))

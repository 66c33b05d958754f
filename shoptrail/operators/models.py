"""Learned session models: purchase propensity and behaviour segments.

Features are per-session aggregates of clean views only (never purchases or
ids), computed in one map-side combined aggregate.  Models are Spark ML
estimators, trained distributed; scores are cross-fitted, so a session's
score always comes from a model that never saw its label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.expressions import seconds_between
from shoptrail.operators.cleaning import page_label_number
from shoptrail.plans.scratch import checkpoint_dir, stored
from shoptrail.schemas import KEY

PAGE_NUMBERS = range(1, 11)


def session_features(views: DataFrame) -> DataFrame:
    """One row per session: size, span, pace, page mix, and entry and exit page numbers."""
    number = page_label_number(F.col("page"))
    agg = views.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("page").alias("distinct_pages"),
        F.min("browse_timestamp").alias("_first"),
        F.max("browse_timestamp").alias("_last"),
        F.min(F.struct("browse_timestamp", number.alias("n"))).alias("_entry"),
        F.max(F.struct("browse_timestamp", number.alias("n"))).alias("_exit"),
        F.avg(number).alias("mean_page_number"),
        *[F.count_if(number == k).alias(f"_page{k}") for k in PAGE_NUMBERS],
    )
    span = seconds_between("_first", "_last")
    return agg.select(
        *KEY,
        F.log1p("views").alias("log_views"),
        F.log1p("distinct_pages").alias("log_distinct_pages"),
        F.log1p(span).alias("log_span_seconds"),
        F.log1p(span / F.col("views")).alias("log_seconds_per_view"),
        F.col("mean_page_number"),
        F.col("_entry.n").cast("double").alias("entry_page_number"),
        F.col("_exit.n").cast("double").alias("exit_page_number"),
        *[(F.col(f"_page{k}") / F.col("views")).alias(f"share_page{k}") for k in PAGE_NUMBERS],
        *[(F.col("_exit.n") == k).cast("double").alias(f"exit_page{k}") for k in PAGE_NUMBERS],
    )


FEATURES = (
    ["log_views", "log_distinct_pages", "log_span_seconds", "log_seconds_per_view", "mean_page_number",
     "entry_page_number", "exit_page_number"]
    + [f"share_page{k}" for k in PAGE_NUMBERS]
    + [f"exit_page{k}" for k in PAGE_NUMBERS]
)


def purchase_propensity(views: DataFrame, purchases: DataFrame, folds: int = 3, seed: int = 7) -> DataFrame:
    """Every browsing session with its label and a cross-fitted purchase score.

    Sessions are split into ``folds`` by a hash of their key; each fold is
    scored by a logistic regression trained on the other folds.
    """
    checkpoint_dir(views.sparkSession)
    buyers = purchases.select(*KEY).distinct().withColumn("_bought", F.lit(1))
    data = (
        session_features(views)
        .join(buyers, KEY, "left")
        .withColumn("label", F.coalesce("_bought", F.lit(0)).cast("int"))
        .drop("_bought")
        .withColumn("_fold", F.pmod(F.xxhash64(F.lit(seed), *KEY), F.lit(folds)))
        .na.fill(0.0, subset=FEATURES)
        .checkpoint()
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    scored = None
    for k in range(folds):
        model = pipeline.fit(data.where(F.col("_fold") != k).withColumn("label", F.col("label").cast("double")))
        part = model.transform(data.where(F.col("_fold") == k)).select(
            *KEY, "label", vector_to_array("probability")[1].alias("score")
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored


def session_clusters(views: DataFrame, purchases: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Behaviour segments of browsing sessions (k-means on standardised features).

    Returns each session's ``segment`` with the features that describe it
    and whether it bought, so segments can be profiled by conversion.
    """
    buyers = purchases.select(*KEY).distinct().withColumn("purchased", F.lit(True))
    # Training reads the features many times over.
    data = stored(session_features(views).na.fill(0.0, subset=FEATURES), "features")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(data)
    out = model.transform(data).join(buyers, KEY, "left")
    return out.select(
        *KEY,
        F.col("segment").cast("int").alias("segment"),
        F.round(F.expm1("log_views")).cast("bigint").alias("views"),
        F.round(F.expm1("log_distinct_pages")).cast("bigint").alias("distinct_pages"),
        F.round(F.expm1("log_span_seconds")).cast("bigint").alias("span_seconds"),
        "mean_page_number",
        F.coalesce("purchased", F.lit(False)).alias("purchased"),
    )

"""A training corpus from raw documents: toxic texts out, copies out, repeated passages out, sources mixed, texts encoded.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run``
writes what a stage returns to the cluster's shared folder and reads it for the
next, so a lost executor costs one stage's tasks at most.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import bpe, minhash, mixing, suffixes, toxicity
from shoptrail.llm.common import broadcast_if_small, saved, table
from shoptrail.llm.queries import vocabulary

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Bytes of a repeated passage: fifty short words.  Common phrases and notices are shorter and stay.
PASSAGE = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.3 for toxicity."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return toxicity.score(docs.select(COLUMNS), model).where("toxicity < 0.3").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80% of its runs of five words; texts without words stay."""
    gone = saved(minhash.near_duplicates(docs, words=5).where("not kept").select("doc_id"), "copies")
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages of ``PASSAGE`` bytes that an earlier document has; a character cut in two goes too."""
    cut = suffixes.without_repeats(docs.select(COLUMNS), length=PASSAGE)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.expr("replace(make_valid_utf8(cast(kept as string)), '\ufffd', '')"))
    return cut.withColumn("text", text).withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources at their target weights, in shards in random order; a document can come up to three times."""
    return mixing.shuffled(mixing.mix_sources(docs)).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its token ids, as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs.select(COLUMNS), vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

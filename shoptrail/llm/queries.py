"""The corpus jobs as functions of (spark, folder), each over a whole table of the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import bpe, collocations, language, licenses, minhash, mixing, neighbours, pages, shards, suffixes, topk, toxicity, whitening
from shoptrail.llm.common import table

HELD_OUT = "crc32(cast(coalesce(cast(doc_id as string), '') as binary)) % 4 = 2"


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter's labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(f"not {HELD_OUT}")
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.selectExpr("doc_id", f"{HELD_OUT} as held_out", "toxicity as score", "cast(toxicity >= 0.3 as int) as predicted")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text that they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, vocabulary()).drop("text"), vocabulary())
    return coded.select(
        "doc_id", F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their pairs of adjacent words."""
    return minhash.near_duplicates(table(spark, folder, "documents"), words=2)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 50 bytes of earlier ones, and a digest of the rest."""
    cut = suffixes.without_repeats(table(spark, folder, "documents").select("doc_id", "text"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, to meet each source's target."""
    mixed = mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "text", "source"), weights=(5, 2, 1), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", F.expr("size * size(places) as taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all other vectors."""
    vectors = table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.98."""
    return neighbours.near_duplicate_vectors(table(spark, folder, "embeddings"), threshold=0.98)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in every document, with its span and how much of the notice is there."""
    return licenses.find_licenses(table(spark, folder, "documents").select("doc_id", "text"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as fixed-length token sequences in training order, in blocks of fixed stride."""
    return shards.training_order(table(spark, folder, "documents").select("doc_id", "text"), vocabulary(), end=49407)


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened principal components of every vector, a row each."""
    white = whitening.whiten(table(spark, folder, "embeddings"), k=8)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one")
    rows = white.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "identity_error", each)
    return rows.select("vec_id", F.expr("at + 1").alias("component"), "n", "deviation", "one.whitened", "one.explained", "identity_error")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words come together most often beyond chance."""
    found = collocations.collocations(table(spark, folder, "documents"), longest=3, least=10, best=2000, covered=50)
    return found.withColumn("rank", F.col("rank").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles that never saw the held-out quarter."""
    docs = table(spark, folder, "documents")
    named = language.identify(docs.select("doc_id", "text"), language.learn(docs.where(f"not {HELD_OUT}")))
    return named.selectExpr("doc_id", f"{HELD_OUT} as held_out", "lang_pred", "lang_score as score")

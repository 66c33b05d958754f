"""Each stage of the corpus pipeline on odd rows: nulls, empty and very long texts, repeated rows, clashing columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoptrail.llm.bpe import decode
from shoptrail.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, toxicity string, component string"


def prose(seed, words):
    """Made-up words, different for every seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=draw.randrange(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(999, 80)
    texts = [prose(i, 120) for i in range(40)] + [f"{prose(100 + i, 200)} {shared} {prose(200 + i, 200)}" for i in range(4)]
    texts += [texts[3], texts[3] + " end", None, "", None, "word", prose(300, 150_000)]
    texts += [f"you vile rotten zorg {prose(400 + i, 30)} vile zorg" for i in range(20)]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """Made-up labels for three quarters of the texts."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.where("doc_id % 4 != 0").selectExpr("doc_id", "1 as quality", "int(coalesce(text like '%zorg%', false)) as toxic").write.parquet(f"{path}/labels.parquet")
    return path


def test_filters_keep_clean_documents(spark, docs, folder):
    everything = {r.doc_id for r in docs.collect()}
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert {r.doc_id for r in clean.collect()} == everything - set(range(51, 71))
    single = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert {r.doc_id for r in single.collect()} == everything - {44, 45}
    assert clean.columns == single.columns == corpus_pipeline.COLUMNS


def test_repeated_passages_are_cut_from_later_documents(spark, docs, folder):
    cut = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, folder).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert cut.keys() == before.keys()
    changed = {i for i, r in cut.items() if r.text != before[i]}
    assert changed == {41, 42, 43, 44, 45}
    assert prose(999, 80) in cut[40].text and all(prose(999, 80) not in cut[i].text for i in (41, 42, 43))
    assert all(cut[i].n_chars == len(cut[i].text) for i in changed)


def test_mix_and_encoding(spark, docs, folder):
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == corpus_pipeline.COLUMNS
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    coded = decode(corpus_pipeline.encode(spark, docs, folder), vocabulary()).where("doc_id in (46, 47, 49)").orderBy("doc_id").collect()
    assert [len(r.token_ids) > 0 for r in coded] == [False, False, True]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_no_documents(spark, docs, folder, stage):
    assert stage(spark, docs.limit(0), folder).collect() == []

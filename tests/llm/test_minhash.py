"""Near-duplicate groups against comparing every pair of shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.minhash import links_within, near_duplicates, telling_shingles

BLANKS = " \t\n\x0b\x0c\r"


def shingle_set(text, words):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in BLANKS:
        lower = lower.replace(blank, " ")
    found = [w for w in lower.split(" ") if w]
    n = min(words, len(found))
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set()


def expected(rows, words):
    sets = {i: shingle_set(t, words) for i, t in rows}
    lowest = {i: i for i, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {(i, len(sets[i]), lowest[i], lowest[i] == i) for i in sets}


def made_up_texts():
    """Invented word lists: copies with some words changed, of copies too, a shared passage, and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeÉñ") for _ in range(rng.randint(2, 6)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n\t", "one", "One", "ONE two", "one two", "É é", "x " * 3000]
    for size in (30, 80, 200):
        for _ in range(6):
            base = [word() for _ in range(size)] + (passage if rng.random() < 0.5 else [])
            copy = base
            for _ in range(12):
                copy = list(rng.choice([base, base, copy]))
                for _ in range(rng.randint(0, size // 8)):
                    copy[rng.randrange(len(copy))] = word()
                texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_brute_force(spark, words):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, n_shingles int")
    assert {tuple(r) for r in near_duplicates(docs, words=words).collect()} == expected(rows, words)


def test_large_groups_equal_brute_force(spark, monkeypatch):
    """With small blocks, texts visit only those that hold one of their telling runs."""
    monkeypatch.setattr("shoptrail.llm.minhash.BLOCK", 4)
    rows = made_up_texts()
    assert {tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()} == expected(rows, 2)


def test_texts_with_a_shared_template_do_not_meet(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.llm.minhash.BLOCK", 4)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    template = [word() for _ in range(60)]
    rows = [(i, i, " ".join(template + [word() for _ in range(20)])) for i in range(40)]
    rows.append((40, 40, rows[7][2] + " end"))
    placed = spark.createDataFrame([(i, 0, i) for i, _, _ in rows], "doc_id long, loose long, component long")
    texts = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, text string")
    telling = telling_shingles(placed, texts, 2, 80).groupBy("shingle").agg(F.collect_set("doc_id").alias("ids")).where("size(ids) > 1").collect()
    assert telling and {tuple(sorted(r.ids)) for r in telling} == {(7, 40)}
    assert {tuple(sorted(r)) for r in links_within(placed, texts, 2, 80).collect()} == {(7, 40)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []

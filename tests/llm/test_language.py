"""Language identification: held-out accuracy, the distance against its definition, and odd texts."""

import random
from collections import Counter

import numpy as np
import pytest

from shoptrail.llm.language import identify, learn, letters, nearest, ngrams, ranked
from shoptrail.llm.queries import document_languages

SCHEMA = "text string, lang string, lang_pred string, score int"


@pytest.fixture(scope="module")
def rows():
    """Made-up languages: each draws its syllables from a list of its own, with some shared."""
    draw, out = random.Random(8), []
    for lang, own in (("aa", "ka lo mi ta"), ("bb", "sch ung ein ta"), ("cc", "жа ко ли ta")):
        for _ in range(60):
            words = ("".join(draw.choices(own.split(), k=draw.randrange(1, 4))) for _ in range(draw.randrange(5, 80)))
            out.append((" ".join(words).capitalize() + ".", lang, "clash", 7))
    return out


def test_made_up_languages(spark, rows):
    known = spark.createDataFrame(rows + [(None, "aa", None, 1), ("Kein", None, None, 1), ("12 !", "dd", None, 1)], SCHEMA)
    profiles = learn(known)
    assert profiles.languages == ["aa", "bb", "cc"]
    found = identify(known, profiles).collect()
    assert [r.lang_pred for r in found[:180]] == [r[1] for r in rows]
    assert [(r.lang_pred, r.lang_score) for r in found[180::2]] == [("und", 0.0)] * 2
    assert all(0 < r.lang_score <= 1 for r in found[:180])


def test_distance(spark, rows):
    """Out-of-place distances added up one n-gram at a time."""

    def order(text):
        found = Counter()
        for word in letters(text).split():
            padded = f" {word} "
            found.update(g for n in (1, 2, 3) for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) != " ")
        key = lambda g: sum(ord(c) << 21 * i for i, c in enumerate(g))
        return [key(g) for g in sorted(found, key=lambda g: (-found[g], key(g)))]

    profiles = learn(spark.createDataFrame(rows, SCHEMA), size=40)
    own = {lang: order(" ".join(r[0] for r in rows if r[1] == lang))[:40] for lang in profiles.languages}
    for text in [r[0] for r in rows[::9]] + ["Ta", "жа ein lo, ½ x"]:
        grams = order(text)[:40]
        assert ranked(letters(text), 40).tolist() == grams
        out = {lang: sum(abs(i - p.index(g)) if g in p else 40 for i, g in enumerate(grams)) for lang, p in own.items()}
        lang = min(out, key=lambda k: (out[k], k))
        assert nearest(text, profiles) == (lang, pytest.approx(1 - out[lang] / (40 * len(grams))))


def test_texts_without_letters(spark):
    none = learn(spark.createDataFrame([], SCHEMA))
    texts = spark.createDataFrame([("", "aa", None, 1), ("½ 12_", None, None, 1), ("word", "aa", None, 1)], SCHEMA)
    assert {(r.lang_pred, r.lang_score) for r in identify(texts, none).collect()} == {("und", 0.0)}
    assert identify(spark.createDataFrame([], SCHEMA), learn(texts)).collect() == []
    assert len(np.unique(ngrams("a" * 1_000_000))) == 7


def test_held_out_accuracy(spark, medium):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang").collect()}
    found = document_languages(spark, medium).collect()
    assert len(found) == len(truth)
    held = [r.lang_pred == truth[r.doc_id] for r in found if r.held_out]
    assert sum(held) / len(held) >= 0.98

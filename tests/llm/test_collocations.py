"""Phrases and their scores against counting every phrase of every text in Python."""

import random
import re
from collections import Counter

import pytest

from shoptrail.llm.collocations import collocations, phrase_counts

SCHEMA = "lang string, text string, rank string, doc_id long"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of a few words each, with one phrase in a third of all text, and odd rows."""
    draw = random.Random(3)
    out = []
    for i in range(400):
        words = []
        for _ in range(draw.randrange(60)):
            words.append(draw.choice(["New York City", "of the", "The", "a", "b\x01", "Straße", "É", "x" * 30, f"w{int(draw.expovariate(0.1))}"]))
            words[-1] += draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " "])
        out.append((draw.choice(["en", "en", "de", None, "und", ""]), "".join(words), "clash", i))
    return out + [("en", None, None, 1), ("en", "", None, 1), ("xx", " \n.", None, 1), ("yy", "alone", None, 1)] + [("en", "lorem ipsum dolor sit " * 500, None, 2)] * 3


def counted(rows, longest):
    counts, words = {}, Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    return counts, words


def brute_force(rows, longest=3, least=10, best=2000):
    counts, words = counted(rows, longest)
    out = set()
    for lang, f in counts.items():
        found = []
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= least]
        for p in phrases:
            a = f[p]
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if any(inside(q) and 100 * f[q] >= 50 * a for q in phrases):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:best], 1):
            out.add((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return out


@pytest.mark.parametrize(("longest", "best"), [(3, 2000), (4, 7)])
def test_collocations(spark, rows, longest, best):
    got = [tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA), longest, best=best).collect()]
    assert len(got) > 20
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, longest, best=best)


def test_counts_do_not_depend_on_the_groups(spark, rows):
    """Small groups divide the common prefixes, down to whole phrases."""
    counts, words = counted(rows, 3)
    want = {(lang, " ".join(p), len(p), n) for lang, f in counts.items() for p, n in f.items() if n >= 10}
    want |= {(lang, "", 0, n) for lang, n in words.items() if n}
    for size in (1 << 20, 2000, 100):
        assert {tuple(r) for r in phrase_counts(spark.createDataFrame(rows, SCHEMA), group_bytes=size).collect()} == want


def test_large_counts_are_exact(spark):
    """Squares of counts beyond 64 bits still divide exactly."""
    row = spark.sql("select 1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0))) as s from values (99999999999L, 99999999999L, 100000000000L) as t(a, l, r)").first()
    assert row.s == 1000000 * 99999999999**2 // (99999999999 * 100000000000)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []

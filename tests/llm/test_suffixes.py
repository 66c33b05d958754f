"""Removal of repeated passages against a set of all earlier passages."""

import random

from shoptrail.llm.suffixes import without_repeats


def expected(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        own = {data[p:p + length] for p in range(len(data) - length + 1)}
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = b"\x01" * length
        seen |= own
        runs = sum(1 for p, g in enumerate(gone) if g and (not p or not gone[p - 1]))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcé ñ\n") for _ in range(n))
    passages = [letters(rng.randint(44, 130)) for _ in range(12)] + ["a" * 90, "ab" * 60]
    rows = [(1, None), (2, ""), (3, "short"), (4, "short"), (5, "x" * 49), (6, "x" * 49), (7, "x" * 50), (8, "x" * 400), (9, "x" * 50)]
    for i in range(10, 160):
        parts = [rng.choice([letters(rng.randint(0, 90)), rng.choice(passages)[rng.randint(0, 9):]]) for _ in range(rng.randint(1, 7))]
        rows.append((7 * i, "".join(parts)))
    rows += [(5000 + i, rng.choice(rows)[1]) for i in range(40)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert got == expected(rows, 50)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []

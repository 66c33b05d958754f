"""Top-k search and near-duplicate groups of vectors against comparing every pair."""

import numpy as np
import pytest

from shoptrail.llm.neighbours import near_duplicate_vectors, train
from shoptrail.llm.topk import top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: groups of near and exact copies, and odd rows."""
    rng = np.random.default_rng(4)
    out = []
    for _ in range(40):
        base, label = rng.standard_normal(12), int(rng.integers(3))
        for _ in range(int(rng.integers(1, 25))):
            out.append(((base + rng.normal(0, rng.choice([0, 0.05, 0.15]), 12)).astype(np.float32).tolist(), label))
    out += [(None, 1), ([], 1), ([0.0] * 12, 1), ([float("nan")] + [1.0] * 11, 1), ([float("inf")] + [1.0] * 11, 1), ([None] + [1.0] * 11, 1), ([1.0] * 12, None), ([1.0, 2.0], 1), ([1.0, 2.0], 1)]
    return [(7 * i, v, label, "clash") for i, (v, label) in enumerate(out)]


def test_top_k(spark, rows):
    good = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v, _, _ in rows if v and None not in v and np.isfinite(v).all()}
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in top_k(vectors, vectors.where("vec_id % 5 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {q: sorted(((i, int(v @ good[q])) for i, v in good.items() if i != q and len(v) == len(good[q])), key=lambda p: (-p[1], p[0]))[:5] for q in good if q % 5 == 0}
    assert got == {q: found for q, found in want.items() if found}


def test_near_duplicates(spark, rows):
    good = {i: (np.array(v, np.float64), label) for i, v, label, _ in rows if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    cos = lambda a, b: len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98
    links = [(i, j) for i, (a, x) in good.items() for j, (b, y) in good.items() if i < j and x == y and cos(a, b)]
    lowest, counts = {i: i for i, *_ in rows}, {i: 0 for i, *_ in rows}
    for i, j in links:
        counts[i] += 1
        counts[j] += 1
    for _ in rows:
        for i, j in links:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    got = {tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(i, counts[i], lowest[i], lowest[i] == i) for i in lowest}


def test_cells_visited_are_all_within_reach():
    rng = np.random.default_rng(6)
    x = rng.standard_normal((2000, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    books = train(x, 20, 0.98, 0.999)
    a, b, to_a, to_b = books.cells(x)
    got = set(zip(*(c.tolist() for c in books.visited(to_a, to_b))))
    assert got == set(zip(*(c.tolist() for c in np.nonzero(to_a[:, :, None] + to_b[:, None, :] <= books.reach))))
    assert set(zip(range(2000), a.tolist(), b.tolist())) <= got and len(got) < 2000 * 400 / 2


def test_recall_of_links_just_above_the_threshold(spark):
    """Made-up vectors, each with one neighbour at a cosine between 0.98 and 0.985."""
    rng = np.random.default_rng(8)
    x = rng.standard_normal((4000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.standard_normal(x.shape)
    aside -= (aside * x).sum(axis=1)[:, None] * x
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    cosine = rng.uniform(0.9801, 0.985, (len(x), 1))
    both = np.concatenate([x, cosine * x + np.sqrt(1 - cosine**2) * aside]).astype(np.float32)
    rows = near_duplicate_vectors(spark.createDataFrame([(i, v, 1, "") for i, v in enumerate(both.tolist())], SCHEMA)).collect()
    assert sum(r.component_id == r.vec_id - len(x) for r in rows) >= 0.99 * len(x)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_k(none, none).collect() == near_duplicate_vectors(none).collect() == []


def test_large_components_take_part(spark):
    """Scores are exact up to the whole 64 bits."""
    rows = [(0, [1.0, 2.0]), (1, [1e7, -3.0]), (2, [-1e13, 5.0]), (3, [1e30, 0.0]), (4, [7e14, 1.0])]
    vectors = spark.createDataFrame([(i, v, 1, "") for i, v in rows], SCHEMA.replace("float", "double"))
    good = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows if i != 3}
    fits = lambda s: s if abs(s) < 1 << 63 else None
    for query in (0, 1):
        want = sorted(((sum(a * b for a, b in zip(v, good[query])), i) for i, v in good.items() if i != query), key=lambda x: (-x[0], x[1]))
        got = top_k(vectors, vectors.where(f"vec_id = {query}")).orderBy("rank").collect()
        assert {(r.vec_id, r.score) for r in got} == {(i, fits(s)) for s, i in want}

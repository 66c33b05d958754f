"""Markov chain solutions against brute-force simulation-free checks on a tiny chain."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.operators import behaviour, cleaning, markov
from shoptrail.schemas import RAW_PAGE_VIEWS, RAW_PURCHASES

T0 = 1653901200
# Made-up sessions: paths of page labels, and whether each bought.
SESSIONS = [
    (["PAGE1", "PAGE2"], True),
    (["PAGE1", "PAGE3"], False),
    (["PAGE2"], True),
    (["PAGE1", "PAGE2", "PAGE1"], False),
    (["PAGE3", "PAGE3"], True),
]


@pytest.fixture(scope="module")
def tiny(spark):
    views, buys = [], []
    for i, (pages, bought) in enumerate(SESSIONS):
        for j, p in enumerate(pages):
            views.append((f"U{i + 1}", f"S{i + 1}", str(T0 + 60 * j), p))
        if bought:
            buys.append((f"U{i + 1}", f"S{i + 1}", str(T0 + 1000), "A"))
    v = cleaning.clean_page_views(spark.createDataFrame(views, RAW_PAGE_VIEWS))
    p = cleaning.clean_purchases(spark.createDataFrame(buys, RAW_PURCHASES))
    return v, p


def brute_force(exclude=None):
    counts = {}
    for pages, bought in SESSIONS:
        path = ["start"] + pages + (["purchase"] if bought else ["exit"])
        for a, b in zip(path, path[1:]):
            counts.setdefault(a, {}).setdefault(b, 0)
            counts[a][b] += 1
    states = sorted(counts)
    p = {s: 0.0 for s in states}
    for _ in range(5000):
        nxt = {}
        for s in states:
            total = sum(counts[s].values())
            acc = 0.0
            for b, c in counts[s].items():
                val = 1.0 if b == "purchase" else 0.0 if b in ("exit", exclude) else p[b]
                acc += c / total * val
            nxt[s] = acc
        p = nxt
    return p


@pytest.mark.parametrize("core", [1, 2, 400])
def test_purchase_probability(spark, tiny, core):
    """The same values, whichever states count as common."""
    v, p = tiny
    got = {r.state: r.p_purchase for r in markov.markov_purchase_probability(spark, v, p, core).collect()}
    want = brute_force()
    assert set(got) == set(want)
    for s in want:
        assert got[s] == pytest.approx(want[s], rel=1e-6, abs=1e-12)


@pytest.mark.parametrize("core", [1, 2, 400])
def test_removal_effect(spark, tiny, core):
    v, p = tiny
    got = {r.page: (r.removal_effect, r.share) for r in markov.markov_removal_effect(spark, v, p, core).collect()}
    q = brute_force()["start"]
    effects = {x: 1 - brute_force(exclude=x)["start"] / q for x in ("PAGE1", "PAGE2", "PAGE3")}
    total = sum(effects.values())
    for x, e in effects.items():
        assert got[x][0] == pytest.approx(e, rel=1e-6)
        assert got[x][1] == pytest.approx(e / total, rel=1e-6)


def test_chain_without_purchases(spark, tiny):
    v, p = tiny
    got = markov.markov_removal_effect(spark, v, p.limit(0)).collect()
    assert {(r.removal_effect, r.share) for r in got} == {(None, None)}
    assert markov.markov_removal_effect(spark, v.limit(0), p.limit(0)).collect() == []
    assert markov.page_transition_rank(spark, v.limit(0), behaviour.page_transitions(v.limit(0))).collect() == []


def test_page_rank(spark, tiny):
    v, _ = tiny
    transitions = behaviour.page_transitions(v)
    local = {r.page: r.rank for r in markov.page_transition_rank(spark, v, transitions).collect()}
    dist = {r.page: r.rank for r in markov.page_transition_rank(spark, v, transitions, core=1).collect()}
    assert sum(local.values()) == pytest.approx(1.0)
    for k in local:
        assert dist[k] == pytest.approx(local[k], rel=1e-6)
    # Direct check of the defining equation.
    pages = sorted(local)
    n = len(pages)
    w = np.zeros((n, n))
    for r in transitions.collect():
        w[pages.index(r.from_page), pages.index(r.to_page)] += r.transitions
    r = np.array([local[x] for x in pages])
    out = w.sum(axis=1)
    rhs = np.full(n, 0.15 / n)
    for a in range(n):
        if out[a] > 0:
            rhs += 0.85 * r[a] * w[a] / out[a]
        else:
            rhs += 0.85 * r[a] / n
    assert np.allclose(r, rhs, rtol=1e-9)


def test_inverse_of_a_chain_with_many_common_states(spark):
    # In a process that has started Spark, a solver with several threads can wait for ever at this size.
    moves = np.random.default_rng(1).random((400, 400)) ** 8
    chain = np.eye(400) - 0.99 * moves / moves.sum(axis=1)[:, None]
    assert np.allclose(np.einsum("ij,jk", chain, markov.inverse(chain)), np.eye(400), rtol=0, atol=1e-10)

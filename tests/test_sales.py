"""Basket values, channels and product sets on small made-up logs."""

import datetime as dt
import random
from itertools import combinations

import pytest

from shoptrail.operators import sales
from shoptrail.schemas import RAW_ARRIVALS, RAW_BASKET_LINES

T0 = 1654041600  # 2022-06-01 00:00:00 UTC
PURCHASES = "user_id string, session_id string, transaction_timestamp timestamp_ntz, transaction string"


def at(seconds):
    return dt.datetime(2022, 6, 1) + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def shop(spark):
    purchases = spark.createDataFrame([("U1", "S1", at(100), "A"), ("U1", "S2", at(100), "B"), ("U1", "S1", at(200), "A"), ("U2", "S3", at(50), "A")], PURCHASES)
    lines = spark.createDataFrame([
        ("u1", "s1", str(T0 + 100), "p7", "2", "50"), ("U1", "S1", str(T0 + 100), "P7", "2", "50"), ("U1", "S1", str(T0 + 100), "P7", "1", "50"),
        ("U1", "S1", str(T0 + 100), "P07", "+3", "10"), ("U1", "S1", str(T0 + 100), "GIFT", "1", "1"), ("U1", "S1", str(T0 + 100), "P1", "0", "1"),
        ("U1", "S1", str(T0 + 100), "P1", "1", "1000001"), (None, "S1", str(T0 + 100), "P1", "1", "1"),
    ], RAW_BASKET_LINES)
    arrived = spark.createDataFrame([
        ("U1", "S1", str(T0 + 100), "Ads", "mobile"), ("U1", "S1", str(T0 + 100), None, "desktop"), ("U1", "S2", str(T0 + 10), "search", ""),
        ("U1", "S1", str(T0 + 101), "", None), ("U1", "S9", str(T0 + 500), "email", "tablet"), ("X1", "S9", str(T0), "email", "tablet"),
    ], RAW_ARRIVALS)
    return purchases, sales.basket_lines(lines), sales.arrivals(arrived)


def test_priced_purchases(shop):
    got = {(r.user_id, r.session_id, r.transaction_timestamp): tuple(r)[4:] for r in sales.priced_purchases(*shop).collect()}
    assert got == {
        ("U1", "S1", at(100)): (2, 6, 180, "ads", "mobile"), ("U1", "S2", at(100)): (0, 0, 0, "search", None),
        ("U1", "S1", at(200)): (0, 0, 0, None, None), ("U2", "S3", at(50)): (0, 0, 0, None, None),
    }


def test_credits_add_up_to_all_purchases(shop):
    got = {r.channel: tuple(r)[1:] for r in sales.channel_attribution(sales.priced_purchases(*shop), shop[2]).collect()}
    # the two purchases at 100 share an ad and a search; the one at 200 has the unnamed arrival, and U2 has none
    assert got == {"ads": (1, 1.0, 90.0), "search": (1, 1.0, 90.0), "(none)": (1, 2.0, 0.0), "email": (1, 0.0, 0.0)}


def test_product_sets(spark):
    """Against counting every subset of every basket."""
    draw = random.Random(6)
    baskets = [set(draw.choices([f"P{i}" for i in range(9)] + ["P01"], weights=range(10, 0, -1), k=draw.randrange(1, 7))) | ({"P50", "P51", "P52"} if i % 9 == 0 else set()) for i in range(300)]
    purchases = spark.createDataFrame([("U1", f"S{i}", at(i), "A") for i in range(len(baskets) + 5)], PURCHASES)
    raw = [("U1", f"S{i}", str(T0 + i), p, "1", "5") for i, b in enumerate(baskets) for p in b] + [("U1", "S1", str(T0 + 999), "P1", "1", "5")]
    got = {r.products: (r.size, r.baskets, r.lift) for r in sales.products_bought_together(purchases, sales.basket_lines(spark.createDataFrame(raw, RAW_BASKET_LINES)), "0.04").collect()}
    counts = {}
    for b in baskets:
        for n in range(1, len(b) + 1):
            for c in combinations(sorted(b), n):
                counts[c] = counts.get(c, 0) + 1
    want = {}
    for c, n in counts.items():
        if len(c) > 1 and n >= 12:
            chance = 1.0
            for p in c:
                chance *= counts[(p,)] / 300
            want[",".join(c)] = (len(c), n, pytest.approx(n / 300 / chance))
    assert got == want
    assert sales.products_bought_together(purchases, sales.basket_lines(spark.createDataFrame([], RAW_BASKET_LINES))).collect() == []

"""Small helpers shared by the tests."""

from __future__ import annotations

import decimal

import duckdb


def normalise(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
        return v

    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("page_views", "purchases", "late_page_views", "late_purchases", "arrivals", "basket_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

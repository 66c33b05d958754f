"""Contract checks for the curated tables: required columns, string length, keys.

Per table, one conditional aggregate counts nulls and over-long strings for
every column at once, and one grouped count finds repeated keys.  The
result is ``table_name, rule, column_name, violations``, zeros included.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.schemas import TableContract


def table_violations(df: DataFrame, contract: TableContract, max_length: int = 50) -> DataFrame:
    """Violations of one table against its contract."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n|{c}") for c in contract.columns],
        *[F.count_if(F.length(c) > max_length).alias(f"l|{c}") for c in contract.string_columns],
    )
    stack = [
        (f"'not_null'", c, f"`n|{c}`") for c in contract.columns
    ] + [(f"'max_length'", c, f"`l|{c}`") for c in contract.string_columns]
    expr = "stack({n}, {items}) as (rule, column_name, violations)".format(
        n=len(stack), items=", ".join(f"{r}, '{c}', {v}" for r, c, v in stack)
    )
    per_column = counts.selectExpr(expr)
    # Dealt by the whole key: a join by session would leave a hot session's rows in one task.
    duplicated = (
        df.select(*contract.key)
        .repartition(*contract.key)
        .groupBy(*contract.key)
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(
            F.lit("primary_key").alias("rule"),
            F.lit(",".join(contract.key)).alias("column_name"),
            "violations",
        )
    )
    return (
        per_column.unionByName(duplicated)
        .select(
            F.lit(contract.name).alias("table_name"),
            "rule",
            "column_name",
            F.col("violations").cast("bigint").alias("violations"),
        )
    )


def contract_violations(
    tables: Mapping[str, DataFrame], contracts: Iterable[TableContract], max_length: int = 50
) -> DataFrame:
    """Violations of every table in ``tables`` against its contract, in one DataFrame."""
    out = None
    for contract in contracts:
        part = table_violations(tables[contract.name], contract, max_length)
        out = part if out is None else out.unionByName(part)
    return out

"""The report program: every dashboard dataset, read back from the stored tables.

The dashboard shows page popularity, page visitors, page purchases (also
side by side as a scorecard), the average time to purchase, and the table
of purchase paths ranked by duration.  All of them are computed from the
curated store, so the reports need no access to the raw logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators import reports
from shoptrail.sources.store import TableStore


def dashboard_datasets(store: TableStore) -> dict[str, DataFrame]:
    """The data behind each chart, by chart name."""
    views = store.load_table("user_browsing")
    last = store.load_table("end_transactions")
    first = store.load_table("user_journey_to_buy_visited")
    durations = store.load_table("time_spend_per_ses")
    paths = reports.purchase_paths(first, last, views)
    return {
        "page_popularity": reports.page_popularity(views),
        "page_visitors": reports.page_visitors(views),
        "page_purchases": reports.page_purchases(last),
        "page_scorecard": reports.page_scorecard(views, last),
        "avg_time_to_purchase": reports.avg_time_to_purchase(durations),
        "longest_purchase_paths": reports.longest_purchase_paths(paths),
    }


def dashboard_datasets_long(datasets: dict[str, DataFrame]) -> DataFrame:
    """All datasets in one long table: ``dataset, item, metric, value``.

    ``item`` names the row (a page label, or user and session for a path)
    and every numeric column becomes one ``metric``.
    """
    parts = []
    for name, df in datasets.items():
        numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("long", "integer", "double")]
        if "page_num" in df.columns:
            item = F.col("page_num")
        elif "sess" in df.columns:
            item = F.concat_ws("/", "user_id", "sess")
        else:
            item = F.lit(None).cast("string")
        stacked = df.select(
            F.lit(name).alias("dataset"),
            item.alias("item"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numeric])
            ).alias("m"),
        ).select("dataset", "item", "m.metric", "m.value")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Scans of the raw logs and landing them in the lake.

The logs arrive as text.  They can be read from Parquet or from CSV with a
header row; in both cases the schema is declared, never inferred, and
unreadable values become nulls rather than errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.expressions import null_if_empty, parse_epoch_seconds
from shoptrail.schemas import RAW_PAGE_VIEWS, RAW_PURCHASES

# CSV options that keep every value exactly as written: no trimming, and
# quotes doubled as in RFC 4180.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "multiLine": "true",  # a value may hold line breaks
}
# A file whose values may hold line breaks is read by one task, so files stay small.
LANDED_ROWS_PER_FILE = 2_000_000


def read_raw(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """All-text scan of one raw log with a declared schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    raise ValueError(f"unsupported raw format: {fmt}")


def read_raw_page_views(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, path, RAW_PAGE_VIEWS, fmt)


def read_raw_purchases(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, path, RAW_PURCHASES, fmt)


def type_raw_log(raw: DataFrame, value_column: str) -> DataFrame:
    """Typed view of a raw log: empty texts become null, time becomes epoch seconds."""
    return raw.select(
        null_if_empty("user").alias("user"),
        null_if_empty("session_id").alias("session_id"),
        parse_epoch_seconds("timestamp").alias("timestamp"),
        null_if_empty(value_column).alias(value_column),
    )


def read_page_views(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of the raw page-view log: ``user, session_id, timestamp bigint, page``."""
    return type_raw_log(read_raw_page_views(spark, path, fmt), "page")


def read_purchases(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of the raw purchase log: ``user, session_id, timestamp bigint, transaction``."""
    return type_raw_log(read_raw_purchases(spark, path, fmt), "transaction")


def land_log(raw: DataFrame, lake_folder: str) -> None:
    """Write one raw log unchanged as gzipped CSV files with a header row."""
    (
        raw.write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "multiLine")})
        .option("maxRecordsPerFile", LANDED_ROWS_PER_FILE)
        .option("compression", "gzip")
        .csv(lake_folder)
    )


def land_raw_logs(
    spark: SparkSession,
    page_views: DataFrame,
    purchases: DataFrame,
    lake_root: str,
) -> DataFrame:
    """Land both raw logs under ``lake_root`` and return what reads back.

    Each log gets its own folder.  The returned rows come from the landed
    files: ``log, user, session_id, timestamp, value``, all text.  CSV cannot
    tell a null from an empty string, so both read back as null.
    """
    landed = []
    for name, df, value in (
        ("page_views", page_views, "page"),
        ("purchases", purchases, "transaction"),
    ):
        folder = f"{lake_root.rstrip('/')}/{name}"
        land_log(df.select("user", "session_id", "timestamp", value), folder)
        schema = RAW_PAGE_VIEWS if value == "page" else RAW_PURCHASES
        back = read_raw(spark, folder, schema, "csv")
        landed.append(
            back.select(
                F.lit(name).alias("log"),
                null_if_empty("user").alias("user"),
                null_if_empty("session_id").alias("session_id"),
                null_if_empty("timestamp").alias("timestamp"),
                null_if_empty(value).alias("value"),
            )
        )
    return landed[0].unionByName(landed[1])

"""Input schemas and the contracts of the six curated tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import LongType, StringType, StructField, StructType

KEY = ["user_id", "session_id"]

# Raw logs as delivered: every column is text.
RAW_PAGE_VIEWS = StructType(
    [
        StructField("user", StringType()),
        StructField("session_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("page", StringType()),
    ]
)
RAW_PURCHASES = StructType(
    [
        StructField("user", StringType()),
        StructField("session_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("transaction", StringType()),
    ]
)

RAW_ARRIVALS = StructType([StructField(c, StringType()) for c in ("user", "session_id", "timestamp", "channel", "device")])
RAW_BASKET_LINES = StructType([StructField(c, StringType()) for c in ("user", "session_id", "timestamp", "product", "quantity", "price_cents")])

# Typed scans: the time becomes whole epoch seconds.
PAGE_VIEWS = StructType(
    [
        StructField("user", StringType()),
        StructField("session_id", StringType()),
        StructField("timestamp", LongType()),
        StructField("page", StringType()),
    ]
)
PURCHASES = StructType(
    [
        StructField("user", StringType()),
        StructField("session_id", StringType()),
        StructField("timestamp", LongType()),
        StructField("transaction", StringType()),
    ]
)

VIEW_COLUMNS = ["user_id", "session_id", "browse_timestamp", "page"]
PURCHASE_COLUMNS = ["user_id", "session_id", "transaction_timestamp", "transaction"]
JOURNEY_COLUMNS = [
    "user_id",
    "session_id",
    "browse_timestamp",
    "page",
    "transaction_timestamp",
    "transaction",
]


@dataclass(frozen=True)
class TableContract:
    """A stored table: its columns, which of them are strings, and its key."""

    name: str
    columns: tuple[str, ...]
    string_columns: tuple[str, ...]
    key: tuple[str, ...]


def _journey(name: str, extra: tuple[str, ...] = (), key=("user_id", "session_id", "browse_timestamp")):
    return TableContract(
        name,
        tuple(JOURNEY_COLUMNS) + extra,
        ("user_id", "session_id", "page", "transaction"),
        key,
    )


USER_BROWSING = TableContract(
    "user_browsing",
    tuple(VIEW_COLUMNS),
    ("user_id", "session_id", "page"),
    ("user_id", "session_id", "browse_timestamp"),
)
USER_TRANSACTIONS = TableContract(
    "user_transactions",
    tuple(PURCHASE_COLUMNS),
    ("user_id", "session_id", "transaction"),
    ("user_id", "session_id", "transaction_timestamp"),
)
USER_TOTAL_JOURNEY = _journey("user_total_journey")
USER_JOURNEY_TO_BUY_VISITED = _journey("user_journey_to_buy_visited")
TIME_SPEND_PER_SES = _journey("time_spend_per_ses", ("date_diff_min",))
END_TRANSACTIONS = _journey("end_transactions", ("date_diff_last_page",))

# The keys as the original relational tables declare them.
STORED_CONTRACTS = (
    USER_BROWSING,
    USER_TRANSACTIONS,
    USER_TOTAL_JOURNEY,
    USER_JOURNEY_TO_BUY_VISITED,
    TIME_SPEND_PER_SES,
    END_TRANSACTIONS,
)

# The journey table is written with the purchase time in its key, so sessions
# with several purchases can be stored.
WRITE_CONTRACTS = tuple(
    TableContract(
        c.name,
        c.columns,
        c.string_columns,
        ("user_id", "session_id", "browse_timestamp", "transaction_timestamp"),
    )
    if c.name == "user_total_journey"
    else c
    for c in STORED_CONTRACTS
)

"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.  Times are kept as
``TIMESTAMP_NTZ`` holding UTC wall-clock time, so no result depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 (UTC): the
# range a timestamp column can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# A whole number of epoch seconds as delivered: optional sign, ASCII digits.
EPOCH_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def null_if_empty(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != "", c)


def parse_epoch_seconds(c: str | Column) -> Column:
    """Text to whole epoch seconds: sign and ASCII digits only, fitting 64 bits.

    Anything else (spaces, fractions, exponents, words, overflow) is null
    rather than an error, whatever the ANSI setting.
    """
    c = col(c)
    return F.when(c.rlike(EPOCH_TEXT_PATTERN), c.try_cast("bigint"))


def epoch_in_range(seconds: str | Column) -> Column:
    s = col(seconds)
    return s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def seconds_to_ntz(seconds: str | Column) -> Column:
    """Epoch seconds to UTC wall-clock time without a zone."""
    return F.timestamp_add("SECOND", col(seconds), epoch_ntz())


def ntz_to_seconds(ts: str | Column) -> Column:
    """Inverse of :func:`seconds_to_ntz`; exact and independent of the session zone."""
    return (col(ts) - epoch_ntz()).cast("interval second").cast("bigint")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return (col(end) - col(start)).cast("interval second").cast("bigint")


def minutes_rounded(seconds: str | Column) -> Column:
    """Seconds as minutes, rounded half up to two decimals."""
    return F.round(col(seconds) / F.lit(60.0), 2)


def whole_minutes(seconds: str | Column) -> Column:
    """Seconds as whole minutes, rounded down."""
    return F.floor(col(seconds) / F.lit(60)).cast("bigint")


def first_digits_number(label: str | Column) -> Column:
    """The first run of ASCII digits in a label, as a number (null when none)."""
    digits = F.regexp_extract(col(label), "([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("decimal(38,0)"))


def natural_page_order(label: str = "page_num") -> list[Column]:
    """Sort keys for natural page order: PAGE2 before PAGE10, PAGE03 before PAGE3."""
    return [first_digits_number(label).asc_nulls_last(), F.col(label).asc()]


def exact_mean(total: Column, count: Column) -> Column:
    """Mean as a double from an exact integer or decimal sum."""
    return (total / count).cast("double")


def mean_of_hundredths_half_up(hundredths_sum: Column, n: Column) -> Column:
    """Mean of values held as integer hundredths, rounded half up to two decimals.

    Summing integers makes the result independent of row order; the rounding
    is exact integer arithmetic.
    """
    return F.when(
        n > 0,
        F.call_function(
            "div", (hundredths_sum * 2 + n).cast("decimal(38,0)"), (n * 2).cast("decimal(38,0)")
        ).cast("double")
        / F.lit(100.0),
    )

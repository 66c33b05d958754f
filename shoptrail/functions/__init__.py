"""Column expressions and the cleaning rules."""

from shoptrail.functions.expressions import (
    epoch_in_range,
    minutes_rounded,
    natural_page_order,
    ntz_to_seconds,
    parse_epoch_seconds,
    seconds_between,
    seconds_to_ntz,
    whole_minutes,
)
from shoptrail.functions.rules import DEFAULT_RULES, CleaningRules

__all__ = [
    "DEFAULT_RULES",
    "CleaningRules",
    "epoch_in_range",
    "minutes_rounded",
    "natural_page_order",
    "ntz_to_seconds",
    "parse_epoch_seconds",
    "seconds_between",
    "seconds_to_ntz",
    "whole_minutes",
]

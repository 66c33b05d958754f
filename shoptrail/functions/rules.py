"""The validation rules of the shop's logs, as one frozen, overridable object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningRules:
    """What a valid raw row looks like, after upper-casing.

    Ids need only the right prefix.  A page label is ``PAGE`` and a number
    from 1 to 10, optionally zero-padded, with an optional fraction, trailing
    whitespace and a second ``PAGE...`` part; the label is kept as given, so
    ``PAGE03`` and ``PAGE3`` are different labels.
    """

    user_pattern: str = r"^U[0-9]"
    session_pattern: str = r"^S[0-9]"
    page_pattern: str = r"^PAGE0*(10|[1-9])(\.[0-9]*)?[ \t\n\x0B\f\r]*(PAGE.*)?\z"
    transaction_kinds: tuple[str, ...] = ("A", "B")
    # A purchase counts when it comes more than 0 and less than this many
    # minutes after the view it is measured from.
    max_minutes: float = 1440.0
    # Curated string columns hold at most this many characters.
    max_string_length: int = 50


DEFAULT_RULES = CleaningRules()

"""Where the raw logs live, and the lazily built clean tables derived from them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.rules import DEFAULT_RULES, CleaningRules
from shoptrail.operators import cleaning, journeys, sales
from shoptrail.schemas import RAW_ARRIVALS, RAW_BASKET_LINES
from shoptrail.sources.raw import read_raw, read_raw_page_views, read_raw_purchases


@dataclass
class ShopLogs:
    """The shop's raw logs in one folder: ``page_views``, ``purchases``, their late deliveries, ``arrivals`` and ``basket_lines``.

    Each table is ``<folder>/<name>.<fmt>`` (a file or a folder of files).
    Every derived table is a lazy DataFrame; nothing runs until an action.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    rules: CleaningRules = DEFAULT_RULES

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.fmt}"

    @cached_property
    def raw_page_views(self) -> DataFrame:
        return read_raw_page_views(self.spark, self.path("page_views"), self.fmt)

    @cached_property
    def raw_purchases(self) -> DataFrame:
        return read_raw_purchases(self.spark, self.path("purchases"), self.fmt)

    @cached_property
    def raw_late_page_views(self) -> DataFrame:
        return read_raw_page_views(self.spark, self.path("late_page_views"), self.fmt)

    @cached_property
    def raw_late_purchases(self) -> DataFrame:
        return read_raw_purchases(self.spark, self.path("late_purchases"), self.fmt)

    @cached_property
    def arrivals(self) -> DataFrame:
        """How sessions came to the site, one row for each session and second."""
        return sales.arrivals(read_raw(self.spark, self.path("arrivals"), RAW_ARRIVALS, self.fmt), self.rules)

    @cached_property
    def basket_lines(self) -> DataFrame:
        """What was bought, each readable line once."""
        return sales.basket_lines(read_raw(self.spark, self.path("basket_lines"), RAW_BASKET_LINES, self.fmt), self.rules)

    @cached_property
    def priced_purchases(self) -> DataFrame:
        return sales.priced_purchases(self.purchases, self.basket_lines, self.arrivals)

    @cached_property
    def views(self) -> DataFrame:
        """``clean_page_views`` (the ``user_browsing`` table)."""
        return cleaning.clean_page_views(self.raw_page_views, self.rules)

    @cached_property
    def views_by_hour(self) -> DataFrame:
        """``views`` as the ordered-sequence operators need them, with one more column."""
        return cleaning.dedupe_views_by_hour(cleaning.valid_page_views(self.raw_page_views, self.rules))

    @cached_property
    def purchases(self) -> DataFrame:
        """``clean_purchases``."""
        return cleaning.clean_purchases(self.raw_purchases, self.rules)

    @cached_property
    def first_touch(self) -> DataFrame:
        return journeys.first_touch(self.views, self.purchases)

    @cached_property
    def time_to_purchase(self) -> DataFrame:
        return journeys.time_to_purchase(self.first_touch, self.rules)

    @cached_property
    def last_touch(self) -> DataFrame:
        return journeys.last_touch(self.views, self.purchases, self.rules)

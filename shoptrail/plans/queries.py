"""Every report and dataset as a function of ``(spark, data_folder)``.

Each function reads the raw logs from ``data_folder`` (see
:class:`~shoptrail.plans.catalog.ShopLogs`) and returns a lazy DataFrame.
These are the entry points a scheduler or notebook calls; the operators
they compose live in :mod:`shoptrail.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import approx, behaviour, cleaning, journeys, markov, models, quality, reports, sales, users
from shoptrail.plans import changes, curation, dashboard
from shoptrail.plans.catalog import ShopLogs
from shoptrail.plans.scratch import scratch_folder, stored
from shoptrail.schemas import STORED_CONTRACTS
from shoptrail.sources import raw
from shoptrail.sources.store import TableStore


def _logs(spark: SparkSession, folder: str) -> ShopLogs:
    return ShopLogs(spark, folder)


# Typed scans ---------------------------------------------------------------


def read_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return raw.type_raw_log(_logs(spark, folder).raw_page_views, "page")


def read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return raw.type_raw_log(_logs(spark, folder).raw_purchases, "transaction")


# Cleaning ------------------------------------------------------------------


def clean_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return _logs(spark, folder).views


def clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return _logs(spark, folder).purchases


def quarantine_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected page views with their reason, written to a quarantine folder and read back."""
    return stored(cleaning.quarantine_page_views(_logs(spark, folder).raw_page_views), "quarantine-page-views")


def quarantine_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected purchases with their reason, written to a quarantine folder and read back."""
    return stored(cleaning.quarantine_purchases(_logs(spark, folder).raw_purchases), "quarantine-purchases")


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return cleaning.cleaning_summary(logs.raw_page_views, logs.raw_purchases)


def view_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.view_key_conflicts(_logs(spark, folder).raw_page_views)


def page_label_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.page_label_verdicts(_logs(spark, folder).raw_page_views)


# Journeys ------------------------------------------------------------------


def session_journeys(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return journeys.session_journeys(logs.views, logs.purchases)


def first_touch(spark: SparkSession, folder: str) -> DataFrame:
    return _logs(spark, folder).first_touch


def time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return _logs(spark, folder).time_to_purchase


def last_touch(spark: SparkSession, folder: str) -> DataFrame:
    return _logs(spark, folder).last_touch


def last_touch_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return journeys.last_touch_before_purchase(logs.views, logs.purchases)


def unattributed_purchases(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return journeys.unattributed_purchases(logs.purchases, logs.time_to_purchase)


def attributed_purchases(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return journeys.attributed_purchases(logs.purchases, logs.time_to_purchase)


def orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return journeys.orphan_purchases(logs.views, logs.purchases)


def multi_purchase_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.multi_purchase_sessions(_logs(spark, folder).purchases)


# Dashboard reports -----------------------------------------------------------


def page_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.page_popularity(_logs(spark, folder).views)


def page_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.page_visitors(_logs(spark, folder).views)


def page_pair_lift_top_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the ten main pages are viewed together in a session, and how much more often than by chance."""
    return behaviour.page_pair_lift(_logs(spark, folder).views)


def page_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return reports.page_purchases(_logs(spark, folder).last_touch)


def avg_time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_time_to_purchase(_logs(spark, folder).time_to_purchase)


def journey_steps(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return reports.journey_steps(logs.views, logs.purchases)


def session_step_stats(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return reports.session_step_stats(logs.views, logs.purchases)


def purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return reports.purchase_paths(logs.first_touch, logs.last_touch, logs.views)


def page_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return reports.page_scorecard(logs.views, logs.last_touch)


def path_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.path_matrix(purchase_paths(spark, folder))


def longest_purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    return reports.longest_purchase_paths(purchase_paths(spark, folder))


# Behaviour -----------------------------------------------------------------


def conversion_rate_by_page(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return behaviour.conversion_rate_by_page(logs.views, logs.purchases)


def conversion_by_entry_page(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return behaviour.conversion_by_entry_page(logs.views, logs.time_to_purchase)


def purchase_kind_by_last_page(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.purchase_kind_by_last_page(_logs(spark, folder).last_touch)


def time_to_purchase_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.time_to_purchase_by_kind(_logs(spark, folder).time_to_purchase)


def daily_time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.daily_time_to_purchase(_logs(spark, folder).time_to_purchase)


def daily_page_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.daily_page_traffic(_logs(spark, folder).views)


def purchases_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.purchases_by_hour_of_day(spark, _logs(spark, folder).purchases)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return behaviour.session_summary(logs.views, logs.purchases)


def bounce_rate_by_entry_page(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.bounce_rate_by_entry_page(_logs(spark, folder).views)


def abandonment_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return behaviour.abandonment_exit_pages(logs.views, logs.purchases)


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.page_transitions(_logs(spark, folder).views_by_hour)


def most_likely_next_page(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.most_likely_next_page(page_transitions(spark, folder))


def page_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.page_dwell_time(_logs(spark, folder).views_by_hour)


def long_gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.long_gap_sessions(_logs(spark, folder).views_by_hour)


def sessionize_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.sessionize_by_gap(_logs(spark, folder).views_by_hour)


def repeat_purchasers(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.repeat_purchasers(_logs(spark, folder).purchases)


def repeat_purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.repeat_purchase_intervals(_logs(spark, folder).purchases)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return behaviour.user_activity_summary(logs.views, logs.purchases)


def purchase_latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.purchase_latency_histogram(spark, _logs(spark, folder).first_touch)


def high_rate_users(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.high_rate_users(_logs(spark, folder).views)


def shared_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return behaviour.shared_session_ids(logs.views, logs.purchases)


def ordered_page_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.ordered_page_funnel(spark, _logs(spark, folder).views)


def common_purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    views = logs.views_by_hour
    durations = journeys.time_to_purchase(journeys.first_touch(views, logs.purchases), logs.rules)
    return behaviour.common_purchase_paths(views, logs.purchases, durations)


# Users across sessions -----------------------------------------------------


def linked_user_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that belong together, because they share session ids directly or through others."""
    logs = _logs(spark, folder)
    return users.linked_user_groups(logs.views, logs.purchases)


def user_purchase_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """What led to each purchase: all that the user viewed since the previous one."""
    logs = _logs(spark, folder)
    return users.user_purchase_cycles(logs.views, logs.purchases)


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on a day, the share that is active again on each later day."""
    logs = _logs(spark, folder)
    return users.user_retention(logs.views, logs.purchases)


def session_page_sequences_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's ordered pages by day, the input of path analysis."""
    logs = _logs(spark, folder)
    return users.session_page_sequences_by_day(logs.views, logs.purchases)


# Sales and channels --------------------------------------------------------


def priced_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table: each purchase with its basket's value and how its session came."""
    return _logs(spark, folder).priced_purchases


def conversion_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """How well each channel and device turns sessions into purchases, and what these are worth."""
    logs = _logs(spark, folder)
    return sales.conversion_by_channel(logs.views, logs.priced_purchases, logs.arrivals)


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase shared among the channels that brought the user since the previous one."""
    logs = _logs(spark, folder)
    return sales.channel_attribution(logs.priced_purchases, logs.arrivals)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products that are often in one basket, for bundles and recommendations."""
    logs = _logs(spark, folder)
    return sales.products_bought_together(logs.purchases, logs.basket_lines)


# Estimates -----------------------------------------------------------------


def approx_page_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_page_popularity(_logs(spark, folder).views)


def approx_page_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_page_visitors(_logs(spark, folder).views)


def approx_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_sessions(_logs(spark, folder).views)


def approx_time_to_purchase_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_time_to_purchase_quantiles(_logs(spark, folder).time_to_purchase)


def heavy_hitter_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_users(_logs(spark, folder).views)


def sample_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return approx.sample_sessions(_logs(spark, folder).views)


# Chains and models -----------------------------------------------------------


def markov_purchase_probability(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return markov.markov_purchase_probability(spark, logs.views_by_hour, logs.purchases)


def markov_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return markov.markov_removal_effect(spark, logs.views_by_hour, logs.purchases)


def page_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return markov.page_transition_rank(spark, logs.views, behaviour.page_transitions(logs.views_by_hour))


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return models.purchase_propensity(logs.views, logs.purchases)


def session_clusters(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return models.session_clusters(logs.views, logs.purchases)


# Contracts, landing and the curated store -------------------------------------


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    tables = curation.build_curated_tables_once(TableStore(spark, scratch_folder(spark, "curated")), logs.views, logs.purchases)
    return quality.contract_violations(tables, STORED_CONTRACTS)


def land_raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    lake = scratch_folder(spark, "lake")
    return raw.land_raw_logs(spark, logs.raw_page_views, logs.raw_purchases, lake)


def curate_journey_tables(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    logs = _logs(spark, folder)
    target = store_root or scratch_folder(spark, "curated")
    return curation.curate_journey_tables(
        spark, logs.raw_page_views, logs.raw_purchases, target, "overwrite",
        inputs=f"{logs.path('page_views')}|{logs.path('purchases')}",
    )


def upsert_late_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Store the first delivery's clean views, merge the late ones into the stored table, and return it."""
    logs = _logs(spark, folder)
    store = TableStore(spark, scratch_folder(spark, "browsing"), parts=1)  # always replaced as a whole
    stored = store.replace("user_browsing", logs.views)
    return store.replace("user_browsing", curation.upsert_clean_views(stored, logs.raw_late_page_views))


def upsert_late_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Store the first delivery's clean purchases, merge the late ones into the stored table, and return it."""
    logs = _logs(spark, folder)
    store = TableStore(spark, scratch_folder(spark, "purchases"), parts=1)  # always replaced as a whole
    stored = store.replace("clean_purchases", logs.purchases)
    return store.replace("clean_purchases", curation.upsert_clean_purchases(stored, logs.raw_late_purchases))


def refresh_curated_tables_after_late_batch(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    target = scratch_folder(spark, "curated")
    curate_journey_tables(spark, folder, target).collect()
    return curation.refresh_after_late_batch(
        spark, target, logs.raw_late_page_views, logs.raw_late_purchases,
        inputs=f"{logs.path('late_page_views')}|{logs.path('late_purchases')}",
    )


def curated_table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The late delivery's change feed for copies of the six tables, written to storage and read back."""
    logs = _logs(spark, folder)
    return stored(changes.curated_table_changes(
        logs.raw_page_views, logs.raw_late_page_views, logs.raw_purchases, logs.raw_late_purchases
    ), "table-changes")


def late_delivery_overlap(spark: SparkSession, folder: str) -> DataFrame:
    logs = _logs(spark, folder)
    return cleaning.late_delivery_overlap(
        logs.raw_page_views, logs.raw_late_page_views, logs.raw_purchases, logs.raw_late_purchases
    )


def dashboard_report_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the logs into a store, then build every dashboard dataset from the stored tables."""
    target = scratch_folder(spark, "curated")
    curate_journey_tables(spark, folder, target).collect()
    return dashboard.dashboard_datasets_long(dashboard.dashboard_datasets(TableStore(spark, target)))

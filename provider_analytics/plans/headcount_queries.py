"""Headcount queries: physician lifecycle events in the report states and the
daily headcount over the report window (2017-03-01 to 2017-05-01 by default).

Dates of the rows that feed a headcount are parsed strictly: a malformed date
in such a row fails the job rather than silently shifting a count.  Rows
outside the cohort are never parsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.operators import cohorts, lifecycle
from provider_analytics.plans import tables
from provider_analytics.schema import LIFECYCLE_DATES, REPORT_STATES, WINDOW_END, WINDOW_START


def cohort_events(providers: DataFrame, states=REPORT_STATES, strict: bool = True) -> DataFrame:
    """Lifecycle events of physician rows in ``states`` (all non-null states when None)."""
    rows = cohorts.physicians(providers, columns=["npi", "state", *LIFECYCLE_DATES])
    rows = cohorts.state_filter(rows, states) if states is not None else rows.filter(F.col("state").isNotNull())
    return lifecycle.lifecycle_events(rows, strict=strict)


def _events(spark: SparkSession, tables_dir: str, states=REPORT_STATES) -> DataFrame:
    return cohort_events(tables.providers(spark, tables_dir), states)


def _summary(spark, tables_dir, start, end, states=REPORT_STATES, opening_kinds=None) -> DataFrame:
    return lifecycle.window_summary(_events(spark, tables_dir, states), start, end, opening_kinds)


def lifecycle_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed lifecycle events of physician rows in the report states."""
    return _events(spark, tables_dir)


def events_before(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START) -> DataFrame:
    """Lifecycle events dated before the window start."""
    return lifecycle.events_before(_events(spark, tables_dir), start)


def events_between(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Lifecycle events dated inside the window, both ends included."""
    return lifecycle.events_between(_events(spark, tables_dir), start, end)


def opening_event_counts(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START) -> DataFrame:
    """Per state and kind, the events dated before the window start."""
    return lifecycle.opening_event_counts(_events(spark, tables_dir), start)


def opening_balance(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Per state, the physician headcount at the start of the window."""
    return lifecycle.opening_balance(_summary(spark, tables_dir, start, end))


def daily_event_counts(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Per state, day and kind, the events inside the window."""
    return lifecycle.daily_event_counts(_events(spark, tables_dir), start, end)


def daily_net_change(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Per state and day with events, the net change inside the window."""
    return lifecycle.daily_net_change(_events(spark, tables_dir), start, end)


def date_spine(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """The window's days, as the headcount job lays them out.

    Built on a one-row summary of the registry scan the headcount job runs, so
    it is produced wherever that job runs; the registry's content never
    changes it.
    """
    one_row = tables.providers(spark, tables_dir).agg(F.count(F.lit(1)).alias("_rows"))
    return one_row.select(F.explode(lifecycle.date_spine(start, end)).alias("day"))


def state_day_grid(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Every report state with every window day, carrying its opening balance."""
    return lifecycle.state_day_grid(_summary(spark, tables_dir, start, end), start, end)


def gap_fill_deltas(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Net change per state and window day, 0 where nothing happened."""
    return lifecycle.gap_filled_deltas(_summary(spark, tables_dir, start, end), start)


def pivot_daily(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """One row per state: daily_delta, the window's gap-filled deltas in date order."""
    return _summary(spark, tables_dir, start, end).select("state", "daily_delta")


def daily_physician_headcount(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """End-of-day physician headcount per report state and window day."""
    return lifecycle.daily_headcount(_summary(spark, tables_dir, start, end), start)


def daily_headcount_enumerated_opening(
    spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END
) -> DataFrame:
    """The headcount whose opening balance counts only enumerations before the window."""
    summary = _summary(spark, tables_dir, start, end, opening_kinds=("enumerated",))
    return lifecycle.daily_headcount(summary, start)


def daily_headcount_all_states(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """End-of-day physician headcount for every state value over the window."""
    return lifecycle.daily_headcount(_summary(spark, tables_dir, start, end, states=None), start)


def daily_headcount_series(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """One row per state: daily_headcount, the window's headcounts in date order."""
    return lifecycle.headcount_series(_summary(spark, tables_dir, start, end), start)

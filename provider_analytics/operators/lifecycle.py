"""Physician lifecycle events and the daily headcount they add up to.

Each registry row contributes +1 on its enumeration date, -1 on its
deactivation date and +1 on its reactivation date; a missing date is no event.
The headcount of a state on a day is the sum of its contributions dated on or
before that day.

Plan for a window of ``n`` days: one scan turns rows into events, events are
bucketed into (state, day offset) with everything before the window in one
"opening" bucket, and a map-side partial aggregation reduces each task's
events to at most ``states x (n + 1)`` rows before the only large shuffle.  A
second aggregation gathers each state's at most ``n + 1`` buckets (bounded by
the window, not by the data) into one row with the gap-filled daily series as
an array; running totals are a window sum over those per-state days.  No
calendar join and no window function over events is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provider_analytics.functions.dates import parse_mdy, strict_mdy

# Event kinds: label, date column, contribution to the headcount.
EVENT_KINDS = (
    ("enumerated", "enumeration_date", 1),
    ("deactivated", "deactivation_date", -1),
    ("reactivated", "reactivation_date", 1),
)


def window_days(start: dt.date, end: dt.date) -> int:
    """Number of days from ``start`` to ``end`` inclusive; an end before the start is an error."""
    if end < start:
        raise ValueError(f"window end {end} is before its start {start}")
    return (end - start).days + 1


def lifecycle_events(rows: DataFrame, strict: bool = True) -> DataFrame:
    """One row per present lifecycle date: npi, state, kind, event_date, delta.

    With ``strict`` a malformed date in any of ``rows`` fails the job, so filter
    to the rows that matter first; otherwise it counts as missing.  All three
    kinds come out of one pass over the rows.
    """
    parse = (lambda c: strict_mdy(c, c)) if strict else parse_mdy
    entries = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), parse(col).alias("event_date"), F.lit(delta).alias("delta"))
            for kind, col, delta in EVENT_KINDS
        ]
    )
    return rows.select("npi", "state", F.inline(entries)).filter(F.col("event_date").isNotNull())


def events_before(events: DataFrame, start: dt.date) -> DataFrame:
    """Events dated strictly before ``start``."""
    return events.filter(F.col("event_date") < F.lit(start))


def events_between(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Events inside the window, both ends included."""
    window_days(start, end)
    return events.filter(F.col("event_date").between(F.lit(start), F.lit(end)))


def opening_event_counts(events: DataFrame, start: dt.date) -> DataFrame:
    """Per (state, kind): events dated strictly before ``start``."""
    return events_before(events, start).groupBy("state", "kind").agg(F.count(F.lit(1)).alias("n"))


def daily_event_counts(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per (state, day, kind) inside the window: the number of events."""
    return (
        events_between(events, start, end)
        .groupBy("state", F.col("event_date").alias("day"), "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def daily_net_change(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per (state, day) with an event inside the window: the summed deltas."""
    return (
        events_between(events, start, end)
        .groupBy("state", F.col("event_date").alias("day"))
        .agg(F.sum("delta").cast("long").alias("delta"))
    )


def date_spine(start: dt.date, end: dt.date) -> Column:
    """Array of every day from ``start`` to ``end`` inclusive.

    ``DateType`` has no time zone, so a clock change neither repeats nor drops
    a day.
    """
    window_days(start, end)
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


def window_buckets(
    events: DataFrame,
    start: dt.date,
    end: dt.date,
    opening_kinds: tuple[str, ...] | None = None,
) -> DataFrame:
    """Summed deltas per (state, offset): offset is the window day (0-based),
    null for everything dated before ``start``; events after ``end`` are dropped.

    ``opening_kinds`` restricts which kinds count before the window
    (``("enumerated",)`` counts only enumerations there).  The result has at
    most ``states x (days + 1)`` rows whatever the number of events, which
    also bounds the state of the streaming version of this aggregation.
    """
    window_days(start, end)
    ev = events.filter(F.col("event_date") <= F.lit(end))
    if opening_kinds is not None:
        ev = ev.filter((F.col("event_date") >= F.lit(start)) | F.col("kind").isin(list(opening_kinds)))
    offset = F.when(F.col("event_date") >= F.lit(start), F.datediff(F.col("event_date"), F.lit(start)))
    return (
        ev.select("state", offset.alias("offset"), "delta")
        .groupBy("state", "offset")
        .agg(F.sum("delta").cast("long").alias("delta"))
    )


def summary_from_buckets(buckets: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per state of ``buckets``: opening and the gap-filled daily_delta array.

    A state's window buckets (at most one per day) are sorted by day; each one
    is preceded by a run of zeros for the days since the previous one, and
    the flattened result is padded to the window length, so building the
    array is linear in the window length.
    """
    n = window_days(start, end)
    zero = F.lit(0).cast("long")
    per_state = buckets.groupBy("state").agg(
        F.coalesce(F.sum(F.when(F.col("offset").isNull(), F.col("delta"))), zero).cast("long").alias("opening"),
        F.array_sort(
            F.collect_list(F.when(F.col("offset").isNotNull(), F.struct("offset", "delta")))
        ).alias("_days"),
    )
    days = F.col("_days")

    def gap_before(entry, k):
        previous_end = F.when(k == 0, F.lit(0)).otherwise(F.get(days, k - 1)["offset"] + 1)
        return F.concat(F.array_repeat(zero, entry["offset"] - previous_end), F.array(entry["delta"]))

    filled = F.flatten(F.transform(days, gap_before))
    dense = F.concat(filled, F.array_repeat(zero, F.lit(n) - F.size(filled)))
    return per_state.select("state", "opening", dense.alias("daily_delta"))


def window_summary(
    events: DataFrame,
    start: dt.date,
    end: dt.date,
    opening_kinds: tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per state with an event on or before ``end``.

    Columns: state; opening, the summed deltas dated before ``start`` (0 when
    none); daily_delta, the summed deltas of each window day in date order,
    0 on days without events.
    """
    return summary_from_buckets(window_buckets(events, start, end, opening_kinds), start, end)


def _headcount_long(summary: DataFrame, start: dt.date) -> DataFrame:
    """(state, _i, day, headcount): opening plus the running sum of daily_delta.

    A window running sum over each state's days; the summary is already
    partitioned by state, so the window adds no shuffle, and the cost grows
    linearly with the window length.
    """
    running = Window.partitionBy("state").orderBy("_i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return summary.select("state", "opening", F.posexplode("daily_delta").alias("_i", "delta")).select(
        "state",
        "_i",
        F.date_add(F.lit(start), F.col("_i")).alias("day"),
        (F.col("opening") + F.sum("delta").over(running)).cast("long").alias("headcount"),
    )


def headcount_series(summary: DataFrame, start: dt.date) -> DataFrame:
    """(state, daily_headcount): each state's headcounts in date order.

    Each state gathers one entry per window day.
    """
    entries = _headcount_long(summary, start).groupBy("state").agg(
        F.sort_array(F.collect_list(F.struct("_i", "headcount"))).alias("_entries")
    )
    return entries.select("state", F.transform("_entries", lambda e: e["headcount"]).alias("daily_headcount"))


def _long_form(summary: DataFrame, array_col: str, value: str, start: dt.date, extra: tuple[str, ...] = ()) -> DataFrame:
    return summary.select("state", *extra, F.posexplode(array_col).alias("_i", value)).select(
        "state", F.date_add(F.lit(start), F.col("_i")).alias("day"), *extra, value
    )


def opening_balance(summary: DataFrame) -> DataFrame:
    """(state, opening) from a window summary."""
    return summary.select("state", "opening")


def state_day_grid(summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every state of the summary with every window day, carrying its opening."""
    return summary.select("state", F.explode(date_spine(start, end)).alias("day"), "opening")


def gap_filled_deltas(summary: DataFrame, start: dt.date) -> DataFrame:
    """(state, day, delta) for every window day, 0 where nothing happened."""
    return _long_form(summary, "daily_delta", "delta", start)


def daily_headcount(summary: DataFrame, start: dt.date) -> DataFrame:
    """(state, day, headcount) for every window day."""
    return _headcount_long(summary, start).select("state", "day", "headcount")

"""Relations the queries must keep with each other, checked on the odd tables
(nulls, repeated rows and keys) and on sf0.01, plus brute-force versions of
the headcount built a different way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import row_multiset
from provider_analytics.functions.dates import parse_mdy
from provider_analytics.functions.taxonomy import has_code_prefix_flag
from provider_analytics.plans import classification_queries as classification
from provider_analytics.plans import cohort_queries as cohort
from provider_analytics.plans import headcount_queries as headcount
from provider_analytics.plans import practice_queries as practice
from provider_analytics.plans import registry_queries as registry
from provider_analytics.plans import report
from provider_analytics.plans import tables

WINDOW_START, WINDOW_END = dt.date(2017, 3, 1), dt.date(2017, 5, 1)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_practice_sizes_sum_to_physicians(spark, folder):
    sizes = practice.practice_sizes(spark, folder).agg(F.sum("practice_size")).first()[0]
    assert sizes == cohort.physicians(spark, folder).count()


def test_buckets_sum_to_practices(spark, folder):
    hist = practice.size_histogram(spark, folder)
    per_state = practice.practices_per_state(spark, folder).filter("state IS NOT NULL")
    joined = hist.join(per_state, "state")
    assert joined.filter("sole + small + medium + large != practices").count() == 0
    assert joined.count() == per_state.count()


def test_size_three_frequency_is_the_report_answer(spark, folder):
    freq = {r.practice_size: r.practices for r in practice.practice_size_frequency(spark, folder).collect()}
    assert freq.get(3, 0) == practice.practices_with_3_physicians(spark, folder).first().n
    assert practice.practices_of_size(spark, folder).count() == freq.get(3, 0)


def test_most_psychologists_is_the_top_state(spark, folder):
    rows = [(r.state, r.n) for r in cohort.psychologists_per_state(spark, folder).collect()]
    best = min(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert tuple(cohort.most_psychologists(spark, folder).first()) == best


def test_rank_one_is_the_top_classification(spark, folder):
    top3 = classification.top3_classifications_per_state(spark, folder).filter("rank = 1").select("state", "classification", "n")
    assert row_multiset(top3.collect()) == row_multiset(classification.top_classification_per_state(spark, folder).collect())


def test_all_slots_never_count_less(spark, folder):
    stop = {(r.state, r.classification): r.n for r in classification.classification_counts(spark, folder).collect()}
    every = {(r.state, r.classification): r.n for r in classification.classification_counts_all_slots(spark, folder).collect()}
    assert all(every.get(k, 0) >= n for k, n in stop.items())


def test_gap_fill_plus_opening_is_the_headcount(spark, folder):
    """Window running total over the long grid, against the array-built headcount."""
    deltas = headcount.gap_fill_deltas(spark, folder)
    opening = headcount.opening_balance(spark, folder)
    running = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rebuilt = deltas.join(opening, "state").select(
        "state", "day", (F.col("opening") + F.sum("delta").over(running)).cast("long").alias("headcount")
    )
    assert row_multiset(rebuilt.collect()) == row_multiset(headcount.daily_physician_headcount(spark, folder).collect())


def test_headcount_is_a_direct_as_of_count(spark, folder):
    """Each day's headcount recounted straight from the rows, one day at a time."""
    providers = tables.providers(spark, folder).filter(
        has_code_prefix_flag("20") & F.col("state").isin("FL", "TX", "CA", "NY")
    )
    expected = {}
    for day in (WINDOW_START, dt.date(2017, 3, 12), dt.date(2017, 4, 15), WINDOW_END):
        d = F.lit(day)
        contrib = (
            F.when(parse_mdy("enumeration_date") <= d, 1).otherwise(0)
            - F.when(parse_mdy("deactivation_date") <= d, 1).otherwise(0)
            + F.when(parse_mdy("reactivation_date") <= d, 1).otherwise(0)
        )
        for r in providers.groupBy("state").agg(F.sum(contrib).alias("h")).collect():
            expected[(r.state, day)] = r.h
    got = {(r.state, r.day): r.headcount for r in headcount.daily_physician_headcount(spark, folder).collect()}
    for key, value in expected.items():
        assert got[key] == value, key


def test_pivot_then_unpivot_is_the_grid(spark, folder):
    wide = headcount.pivot_daily(spark, folder)
    long = wide.select("state", F.posexplode("daily_delta").alias("i", "delta")).select(
        "state", F.date_add(F.lit(WINDOW_START), F.col("i")).alias("day"), "delta"
    )
    assert row_multiset(long.collect()) == row_multiset(headcount.gap_fill_deltas(spark, folder).collect())


def test_all_states_headcount_agrees_on_report_states(spark, folder):
    everywhere = headcount.daily_headcount_all_states(spark, folder).filter(F.col("state").isin("FL", "TX", "CA", "NY"))
    assert row_multiset(everywhere.collect()) == row_multiset(headcount.daily_physician_headcount(spark, folder).collect())


def test_deltas_up_to_a_day_give_its_headcount(spark, folder):
    events = headcount.lifecycle_events(spark, folder)
    day = dt.date(2017, 4, 1)
    direct = {r.state: r.h for r in events.filter(F.col("event_date") <= F.lit(day)).groupBy("state").agg(F.sum("delta").alias("h")).collect()}
    got = {r.state: r.headcount for r in headcount.daily_physician_headcount(spark, folder).filter(F.col("day") == F.lit(day)).collect()}
    assert got == direct


def test_match_and_unmatched_cover_the_report(spark, folder):
    matched = {r.npi for r in registry.match_deactivations(spark, folder).select("npi").distinct().collect()}
    unmatched = {r.npi for r in registry.unmatched_deactivations(spark, folder).collect()}
    report = {r.npi for r in tables.deactivations(spark, folder).select("npi").distinct().collect()}
    assert matched.isdisjoint(unmatched) and matched | unmatched == report


def test_latest_records_one_per_npi(spark, folder):
    latest = report.registry_latest_records(spark, folder)
    assert latest.count() == tables.providers(spark, folder).select("npi").distinct().count()


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, folder):
    before = row_multiset(headcount.daily_physician_headcount(spark, folder).collect())
    counts_before = row_multiset(classification.classification_counts(spark, folder).collect())
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert row_multiset(headcount.daily_physician_headcount(spark, folder).collect()) == before
        assert row_multiset(classification.classification_counts(spark, folder).collect()) == counts_before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


def test_long_window_headcount(spark, data_root):
    """A three-year window: one row per state and day, equal to a direct recount."""
    folder = f"{data_root}/sf0.01"
    start, end = dt.date(2014, 1, 1), dt.date(2016, 12, 31)
    result = headcount.daily_physician_headcount(spark, folder, start, end)
    by_key = {(r.state, r.day): r.headcount for r in result.collect()}
    states = {s for s, _ in by_key}
    assert len(by_key) == len(states) * 1096
    providers = tables.providers(spark, folder).filter(
        has_code_prefix_flag("20") & F.col("state").isin("FL", "TX", "CA", "NY")
    )
    for day in (start, dt.date(2015, 6, 30), end):
        d = F.lit(day)
        contrib = (
            F.when(parse_mdy("enumeration_date") <= d, 1).otherwise(0)
            - F.when(parse_mdy("deactivation_date") <= d, 1).otherwise(0)
            + F.when(parse_mdy("reactivation_date") <= d, 1).otherwise(0)
        )
        for r in providers.groupBy("state").agg(F.sum(contrib).alias("h")).collect():
            assert by_key[(r.state, day)] == r.h

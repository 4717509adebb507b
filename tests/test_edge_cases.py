"""Known answers on a hand-built eleven-row registry, and one test per tricky rule.

Provider numbers, addresses and taxonomy codes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from fixtures import EDGE_ROWS, EDGE_TAXONOMY, write_tables
from provider_analytics.plans import classification_queries as classification
from provider_analytics.plans import cohort_queries as cohort
from provider_analytics.plans import headcount_queries as headcount
from provider_analytics.plans import practice_queries as practice

START, END = dt.date(2017, 3, 10), dt.date(2017, 3, 14)
FAILURES = (PySparkException, Py4JJavaError)


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")), EDGE_ROWS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_most_psychologists(spark, edge):
    assert rows(cohort.most_psychologists(spark, edge)) == [("CA", 2)]


def test_practices_with_3_physicians(spark, edge):
    assert rows(practice.practices_with_3_physicians(spark, edge)) == [(1,)]


def test_top_classification_stops_at_first_gap(spark, edge):
    result = {r.state: (r.classification, r.n) for r in classification.top_classification_per_state(spark, edge).collect()}
    assert result == {
        "CA": ("Internal Medicine", 2),
        "NY": ("Family Medicine", 1),
        "TX": ("Internal Medicine", 1),
        "APO, AP": ("Family Medicine", 1),
        None: ("Internal Medicine", 1),
    }


def test_top_classification_reading_all_slots(spark, edge):
    result = {r.state: (r.classification, r.n) for r in classification.top_classification_per_state_all_slots(spark, edge).collect()}
    assert result["CA"] == ("Family Medicine", 3)


def test_size_distribution(spark, edge):
    assert rows(practice.practice_size_distribution(spark, edge)) == [
        ("CA", 1, 1, 0, 0),
        ("NY", 0, 1, 0, 0),
        ("TX", 1, 0, 0, 0),
    ]


def _series(df):
    out = {}
    for r in df.orderBy("state", "day").collect():
        out.setdefault(r.state, []).append(r.headcount)
    return out


def test_daily_headcount_across_clock_change(spark, edge):
    result = _series(headcount.daily_physician_headcount(spark, edge, START, END))
    assert result == {"CA": [2, 2, 3, 3, 3], "NY": [1, 0, 0, 0, 1], "TX": [0, 0, 0, 1, 1]}


def test_daily_headcount_enumerated_opening(spark, edge):
    result = _series(headcount.daily_headcount_enumerated_opening(spark, edge, START, END))
    assert result["CA"] == [3, 3, 4, 4, 4]


def test_date_spine_has_each_day_once(spark, edge):
    days = [r.day for r in headcount.date_spine(spark, edge).collect()]
    assert len(days) == 62 and len(set(days)) == 62
    assert days[0] == dt.date(2017, 3, 1) and days[-1] == dt.date(2017, 5, 1)


def test_window_end_before_start_is_an_error(spark, edge):
    with pytest.raises(ValueError):
        headcount.daily_physician_headcount(spark, edge, END, START)


def test_bucket_edges(spark, tmp_path):
    sizes = [1, 2, 5, 6, 10, 11]
    registry = []
    for size in sizes:
        for i in range(size):
            registry.append((f"{size}-{i}", "FL", f"{size} SITE RD", None, {1: "20A"}, "01/01/2010", None, None))
    folder = write_tables(spark, str(tmp_path), registry)
    assert rows(practice.practice_size_distribution(spark, folder)) == [("FL", 1, 2, 2, 1)]
    buckets = {r.practice_size: r.bucket for r in practice.size_bucket(spark, folder).collect()}
    assert buckets == {1: "sole", 2: "small", 5: "small", 6: "medium", 10: "medium", 11: "large"}


def test_unknown_code_fails_the_job(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [("1", "CA", "1 A ST", None, {1: "20Z"}, None, None, None)])
    with pytest.raises(FAILURES, match="20Z"):
        classification.classification_counts(spark, folder).collect()


def test_unknown_code_after_a_gap_is_not_read(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [("1", "CA", "1 A ST", None, {1: "20A", 3: "20Z"}, None, None, None)])
    assert rows(classification.classification_counts(spark, folder)) == [("CA", "Internal Medicine", 1)]
    assert rows(classification.unknown_taxonomy_codes(spark, folder)) == [("20Z", 1)]


def test_duplicated_code_takes_greatest_classification(spark, tmp_path):
    taxonomy = [*EDGE_TAXONOMY, ("20A", "Adult Medicine"), ("20A", "Internal Medicine")]
    folder = write_tables(spark, str(tmp_path), [("1", "CA", "1 A ST", None, {1: "20A"}, None, None, None)], taxonomy)
    assert rows(classification.classification_counts(spark, folder)) == [("CA", "Internal Medicine", 1)]
    dup = rows(classification.duplicate_taxonomy_codes(spark, folder))
    assert dup == [("20A", 3, 2, "Internal Medicine")]


def test_empty_slot_string_ends_the_codes(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [("1", "CA", "1 A ST", None, {1: "20A", 2: "", 3: "20C"}, None, None, None)])
    assert [r.codes for r in classification.taxonomy_codes(spark, folder).collect()] == [["20A"]]
    assert rows(classification.taxonomy_slot_gaps(spark, folder)) == [("1", 2, 1)]


def test_malformed_date_in_cohort_fails(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [("1", "CA", "1 A ST", None, {1: "20A"}, "02/30/2015", None, None)])
    with pytest.raises(FAILURES, match="02/30/2015"):
        headcount.daily_physician_headcount(spark, folder).collect()


def test_malformed_date_outside_cohort_is_ignored(spark, tmp_path):
    registry = [
        ("1", "CA", "1 A ST", None, {1: "20A"}, "3/1/2017", None, None),
        ("2", "CA", "1 A ST", None, {1: "39A"}, "N/A", None, None),
        ("3", "OH", "1 A ST", None, {1: "20A"}, "12/31/16", None, None),
    ]
    folder = write_tables(spark, str(tmp_path), registry)
    result = _series(headcount.daily_physician_headcount(spark, folder))
    assert result == {"CA": [1] * 62}


def test_repeated_rows_each_count(spark, tmp_path):
    row = ("1", "CA", "1 A ST", None, {1: "103TA"}, None, None, None)
    folder = write_tables(spark, str(tmp_path), [row, row])
    assert rows(cohort.most_psychologists(spark, folder)) == [("CA", 2)]


def test_empty_cohort_gives_no_row(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [("1", "CA", "1 A ST", None, {1: "39A"}, None, None, None)])
    assert rows(cohort.most_psychologists(spark, folder)) == []
    assert rows(practice.practices_with_3_physicians(spark, folder)) == [(0,)]
    assert rows(practice.practice_count(spark, folder)) == [(0,)]


def test_foreign_rows_drop_out_of_domestic_ranking(spark, tmp_path):
    registry = [
        {"npi": "1", "state": "ONTARIO", "line1": "1 A ST", "line2": None, "codes": {1: "20A"}, "enumerated": None,
         "deactivated": None, "reactivated": None, "country_code": "CA"},
        {"npi": "2", "state": "NY", "line1": "1 A ST", "line2": None, "codes": {1: "20C"}, "enumerated": None,
         "deactivated": None, "reactivated": None},
    ]
    folder = write_tables(spark, str(tmp_path), registry)
    assert rows(classification.domestic_top_classification_per_state(spark, folder)) == [("NY", "Family Medicine", 1)]
    assert len(rows(classification.top_classification_per_state(spark, folder))) == 2


def test_state_values_compare_exactly(spark, tmp_path):
    registry = [
        ("1", "CA", "1 A ST", None, {1: "20A"}, None, None, None),
        ("2", "Ca", "1 A ST", None, {1: "20A"}, None, None, None),
        ("3", "FL ", "1 A ST", None, {1: "20A"}, None, None, None),
    ]
    folder = write_tables(spark, str(tmp_path), registry)
    assert rows(cohort.state_filter(spark, folder)) == [("1", "CA")]
    profile = {r.state: r.two_letter for r in cohort.state_value_profile(spark, folder).collect()}
    assert profile == {"CA": True, "Ca": False, "FL ": False}


def test_practice_identity_is_exact(spark, tmp_path):
    registry = [
        ("1", None, None, None, {1: "20A"}, None, None, None),
        ("2", None, None, None, {1: "20C"}, None, None, None),
        ("3", "CA", "1 A ST", None, {1: "20A"}, None, None, None),
        ("4", "CA", "1 A ST ", None, {1: "20A"}, None, None, None),
        ("5", "CA", "1 A ST", "STE 1", {1: "20A"}, None, None, None),
    ]
    folder = write_tables(spark, str(tmp_path), registry)
    sizes = sorted((r.address_line1 or "", r.practice_size) for r in practice.practice_sizes(spark, folder).collect())
    assert sizes == [("", 2), ("1 A ST", 1), ("1 A ST", 1), ("1 A ST ", 1)]
    assert rows(practice.practice_count(spark, folder)) == [(4,)]


def test_null_state_rules(spark, tmp_path):
    registry = [
        ("1", None, "1 A ST", None, {1: "103TA"}, None, None, None),
        ("2", None, "1 A ST", None, {1: "103TA", 2: "20A"}, "01/01/2010", None, None),
        ("3", "CA", "2 B ST", None, {1: "103TA"}, None, None, None),
    ]
    folder = write_tables(spark, str(tmp_path), registry)
    # A null state is a group of its own and can win.
    assert rows(cohort.most_psychologists(spark, folder)) == [(None, 2)]
    # It never reaches the state-filtered reports.
    assert rows(practice.practice_size_distribution(spark, folder)) == []
    assert rows(headcount.daily_physician_headcount(spark, folder)) == []
    assert rows(practice.size_histogram(spark, folder)) == []


def test_ties_go_to_the_smaller_state(spark, tmp_path):
    registry = [
        ("1", "NY", "1 A ST", None, {1: "103TA"}, None, None, None),
        ("2", "CA", "1 A ST", None, {1: "103TA"}, None, None, None),
        ("3", None, "1 A ST", None, {1: "103TA"}, None, None, None),
    ]
    folder = write_tables(spark, str(tmp_path), registry)
    assert rows(cohort.most_psychologists(spark, folder)) == [("CA", 1)]


def test_trailing_line_break_is_not_a_match(spark, tmp_path):
    registry = [
        ("1", "CA\n", "1 A ST", None, {1: "20A"}, "3/1/2017\n", None, None),
        ("2", "CA", "1 A ST", None, {1: "39A"}, None, None, None),
    ]
    folder = write_tables(spark, str(tmp_path), registry)
    shape = {r.state: r.two_letter for r in cohort.state_value_profile(spark, folder).collect()}
    assert shape == {"CA\n": False, "CA": True}
    from provider_analytics.plans import registry_queries as registry_q

    assert [(r.npi, r.field) for r in registry_q.malformed_lifecycle_dates(spark, folder).collect()] == [("1", "enumeration_date")]


def test_unknown_codes_can_be_skipped(spark, tmp_path):
    from provider_analytics.operators import classifications as cls
    from provider_analytics.plans import tables
    from provider_analytics.sources.registry import load_taxonomy

    registry = [
        ("1", "CA", "1 A ST", None, {1: "20A", 2: "20Z"}, None, None, None),
        ("2", "CA", "1 A ST", None, {1: "20Z"}, None, None, None),
    ]
    folder = write_tables(spark, str(tmp_path), registry)
    rows_ = tables.providers(spark, folder)
    lookup = load_taxonomy(tables.taxonomy(spark, folder))
    assert rows(cls.classification_counts(rows_, lookup, on_unknown="skip")) == [("CA", "Internal Medicine", 1)]
    assert rows(cls.distinct_classifications(rows_, lookup, on_unknown="skip")) == [("1", "CA", ["Internal Medicine"])]
    looked_up = rows(cls.classification_lookup(rows_, lookup, on_unknown="skip"))
    assert looked_up == [("1", "CA", 1, "20A", "Internal Medicine"), ("1", "CA", 2, "20Z", None), ("2", "CA", 1, "20Z", None)]
    with pytest.raises(ValueError):
        cls.classification_counts(rows_, lookup, on_unknown="ignore")


def test_domestic_codes_widen_the_domestic_set(spark, tmp_path):
    registry = [
        {"npi": "1", "state": "NY", "line1": "1 A ST", "line2": None, "codes": {1: "20A"}, "enumerated": None,
         "deactivated": None, "reactivated": None, "country_code": "US"},
        {"npi": "2", "state": "NY", "line1": "1 A ST", "line2": None, "codes": {1: "20A"}, "enumerated": None,
         "deactivated": None, "reactivated": None},
    ]
    folder = write_tables(spark, str(tmp_path), registry)
    assert rows(classification.domestic_top_classification_per_state(spark, folder)) == [("NY", "Internal Medicine", 1)]
    widened = classification.domestic_top_classification_per_state(spark, folder, domestic_codes=("US",))
    assert rows(widened) == [("NY", "Internal Medicine", 2)]

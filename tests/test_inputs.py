"""Input handling: the date rule against an independent Python version,
strict dates across the headcount family, and whole queries over CSV tables.

Registry rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fixtures import EDGE_ROWS, EDGE_TAXONOMY, PROVIDER_COLUMNS, provider_row, write_tables
from provider_analytics.functions.dates import is_malformed, parse_mdy
from provider_analytics.plans import cohort_queries as cohort
from provider_analytics.plans import headcount_queries as headcount
from provider_analytics.plans import report
from provider_analytics.schema import RAW_HEADERS

FAILURES = (PySparkException, Py4JJavaError)


def python_date_rule(value):
    """(date or None, malformed) by the registry rule, in plain Python."""
    if value is None or value == "":
        return None, False
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", value)
    if not m:
        return None, True
    month, day, year = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day), False
    except ValueError:
        return None, True


date_like = st.one_of(
    st.none(),
    st.builds(
        lambda m, d, y, sep: f"{m}{sep}{d}{sep}{y}",
        st.integers(0, 13).map(str) | st.integers(0, 13).map(lambda x: f"{x:02d}"),
        st.integers(0, 32).map(str) | st.integers(0, 32).map(lambda x: f"{x:02d}"),
        st.sampled_from(["2016", "2017", "1999", "16", "02017", "2000"]),
        st.sampled_from(["/", "/", "/", "-", " "]),
    ),
    st.text(alphabet="0123456789/- A", max_size=12),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(date_like, min_size=1, max_size=40))
def test_date_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r.d, r.bad) for r in df.select(parse_mdy("v").alias("d"), is_malformed("v").alias("bad")).collect()]
    assert got == [python_date_rule(v) for v in values]


STRICT_FAMILY = [
    headcount.lifecycle_events,
    headcount.events_before,
    headcount.events_between,
    headcount.opening_event_counts,
    headcount.opening_balance,
    headcount.daily_event_counts,
    headcount.daily_net_change,
    headcount.state_day_grid,
    headcount.gap_fill_deltas,
    headcount.pivot_daily,
    headcount.daily_physician_headcount,
    headcount.daily_headcount_enumerated_opening,
    headcount.daily_headcount_all_states,
    report.run_report,
]


@pytest.fixture(scope="module")
def malformed_in_cohort(spark, tmp_path_factory):
    rows = [*EDGE_ROWS, ("50", "TX", "9 Q ST", None, {1: "20A"}, "01/05/2010", "13/01/2012", None)]
    return write_tables(spark, str(tmp_path_factory.mktemp("strict")), rows)


@pytest.mark.parametrize("query", STRICT_FAMILY, ids=lambda q: q.__name__)
def test_malformed_cohort_date_fails(spark, malformed_in_cohort, query):
    with pytest.raises(FAILURES, match="13/01/2012"):
        query(spark, malformed_in_cohort).collect()


def test_queries_over_registry_csv_files(spark, tmp_path):
    """Tables given as the registry's headered CSV files (raw header names)."""
    canonical_to_raw = {v: k for k, v in RAW_HEADERS.items()}
    header = [canonical_to_raw[c] for c in PROVIDER_COLUMNS]

    def quote(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'

    with open(tmp_path / "providers.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(quote(h) for h in header) + "\n")
        for row in EDGE_ROWS:
            fh.write(",".join(quote(v) for v in provider_row(*row)) + "\n")
    with open(tmp_path / "taxonomy.csv", "w", encoding="utf-8") as fh:
        fh.write('"Code","Classification","Definition"\n')
        for code, name in EDGE_TAXONOMY:
            fh.write(f'"{code}","{name}","A made-up definition,\nover two lines"\n')
    with open(tmp_path / "deactivations.csv", "w", encoding="utf-8") as fh:
        fh.write('"NPI","NPI Deactivation Date"\n"2","06/01/2016"\n')
    folder = str(tmp_path)
    assert [tuple(r) for r in cohort.most_psychologists(spark, folder).collect()] == [("CA", 2)]
    from provider_analytics.plans import classification_queries as classification
    from provider_analytics.plans import registry_queries as registry

    top = {r.state: r.classification for r in classification.top_classification_per_state(spark, folder).collect()}
    assert top["CA"] == "Internal Medicine"
    assert [tuple(r) for r in registry.match_deactivations(spark, folder).collect()] == [
        ("2", dt.date(2016, 6, 1), dt.date(2016, 6, 1), "CA")
    ]

"""Approximate queries against exact ones, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import math

import pytest

from provider_analytics.functions.dates import is_malformed, parse_mdy
from provider_analytics.plans import classification_queries as classification
from provider_analytics.plans import cohort_queries as cohort
from provider_analytics.plans import headcount_queries as headcount
from provider_analytics.plans import practice_queries as practice
from provider_analytics.plans import registry_queries as registry


def test_approx_practices_within_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.state: r.practices for r in practice.practices_per_state(spark, folder).collect()}
    approx = {r.state: r.practices for r in practice.approx_practices_per_state(spark, folder).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for s in exact if abs(approx[s] - exact[s]) <= 0.05 * exact[s])
    assert close >= 0.95 * len(exact)
    assert min(approx.values()) >= 1


def test_approx_quantiles_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sizes = {}
    for r in practice.practice_sizes(spark, folder).filter("state IN ('FL','TX','CA','NY')").collect():
        sizes.setdefault(r.state, []).append(r.practice_size)
    result = {r.state: (r.p50, r.p90, r.p99) for r in practice.approx_practice_size_quantiles(spark, folder).collect()}
    assert set(result) == set(sizes)
    for state, values in sizes.items():
        values.sort()
        n = len(values)
        for q, got in zip((0.5, 0.9, 0.99), result[state]):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n or math.isclose(lo, target), (state, q, got)


@pytest.mark.parametrize(
    "value, expected, malformed",
    [
        ("3/1/2017", "2017-03-01", False),
        ("03/01/2017", "2017-03-01", False),
        ("02/29/2016", "2016-02-29", False),
        ("02/30/2015", None, True),
        ("13/01/2012", None, True),
        ("2016-07-04", None, True),
        ("12/31/16", None, True),
        ("N/A", None, True),
        (" ", None, True),
        ("003/1/2017", None, True),
        ("", None, False),
        (None, None, False),
    ],
)
def test_date_rule(spark, value, expected, malformed):
    row = spark.createDataFrame([(value,)], "v string").select(
        parse_mdy("v").cast("string").alias("d"), is_malformed("v").alias("bad")
    ).first()
    assert (row.d, row.bad) == (expected, malformed)


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PLANNED = [
    ("most_psychologists", cohort.most_psychologists),
    ("practice_size_distribution", practice.practice_size_distribution),
    ("top_classification_per_state", classification.top_classification_per_state),
    ("daily_physician_headcount", headcount.daily_physician_headcount),
    ("repeated_npis", registry.repeated_npis),
]


@pytest.mark.parametrize("name, query", PLANNED)
def test_no_python_in_plans(spark, data_root, name, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "SerializeFromObject"):
        assert node not in plan, (name, node)


def test_code_list_join_is_broadcast_when_small(spark, data_root):
    df = classification.top_classification_per_state(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    final_tree = plan.split("== Initial Plan ==")[0]
    assert final_tree.count("Scan parquet") == 2  # the registry and the code list, once each


def test_state_filter_reaches_the_scan(spark, data_root):
    df = practice.practice_size_distribution(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [" in plan and "In(state" in plan and "StringStartsWith(taxonomy_code_1,20)" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = headcount.daily_physician_headcount(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    read_schema = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert "organization_name" not in read_schema and "last_update_date" not in read_schema
    assert "enumeration_date" in read_schema


def test_approximate_practice_count_shuffles_only_sketches(spark, data_root):
    df = practice.approx_practices_per_state(spark, f"{data_root}/sf0.001")
    df.collect()
    exchanges = [line for line in _plan(df).splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert exchanges
    assert all(line.startswith("Arguments: hashpartitioning(state#") for line in exchanges)


def test_practice_aggregation_combines_map_side(spark, data_root):
    plan = _plan(practice.practice_sizes(spark, f"{data_root}/sf0.001"))
    tree = plan.split("== Initial Plan ==")[0] if "== Initial Plan ==" in plan else plan.split("\n\n")[0]
    # A partial aggregate sits below the shuffle on the address.
    below_exchange = tree.split("Exchange")[-1]
    assert "HashAggregate" in below_exchange

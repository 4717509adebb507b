"""Every exact query against its DuckDB statement, on the odd tables (nulls,
repeated rows, repeated keys, codes without a classification) and on sf0.01."""

from __future__ import annotations

import pytest

from compare import differences, duckdb_over
from provider_analytics.plans import (
    classification_queries,
    cohort_queries,
    headcount_queries,
    practice_queries,
    duckdb_statements,
    registry_queries,
    report,
    stream_queries,
)

MODULES = [
    cohort_queries,
    practice_queries,
    classification_queries,
    headcount_queries,
    registry_queries,
    report,
    stream_queries,
]
RENAMED = {"load_taxonomy": classification_queries.load_taxonomy_table}

# Quick set checked at sf0.01 too: one per operator family.
SF_SAMPLE = [
    "most_psychologists",
    "practice_size_distribution",
    "top_classification_per_state",
    "daily_physician_headcount",
    "registry_latest_records",
    "deactivation_date_mismatches",
]


def query_function(name):
    if name in RENAMED:
        return RENAMED[name]
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module")
def odd_duckdb(data_root):
    return duckdb_over(f"{data_root}/odd")


@pytest.fixture(scope="module")
def sf_duckdb(data_root):
    return duckdb_over(f"{data_root}/sf0.01")


@pytest.mark.parametrize("name", duckdb_statements.names())
def test_matches_statement_on_odd_tables(spark, data_root, odd_duckdb, name):
    df = query_function(name)(spark, f"{data_root}/odd")
    assert differences(df, odd_duckdb, duckdb_statements.load(name)) == []

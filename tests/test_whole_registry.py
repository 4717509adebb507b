"""Jobs over whole extracts against plain-Python versions: on stored tables, and on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import plain_registry as plain
from fixtures import PROVIDER_COLUMNS, provider_row
from provider_analytics.functions.states import state_code
from provider_analytics.operators import extracts, networks, practices, registry, validation
from provider_analytics.plans import extract_queries, practice_queries, tables
from provider_analytics.schema import EXTRACT_DATE
from provider_analytics.session import output_path
from provider_analytics.sinks.files import read_latest_snapshot


def rows_of(df):
    """Rows as dicts with the columns in table order."""
    return [r.asDict() for r in df.collect()]


def row_set(df):
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def stored(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    earlier, later = tables.providers(spark, folder), tables.providers_later(spark, folder)
    return folder, earlier.columns, later.columns, rows_of(earlier), rows_of(later)


def test_history(spark, stored):
    folder, _, columns, earlier, later = stored
    found = extract_queries.registry_history(spark, folder)
    assert found.columns == extract_queries.HISTORY_COLUMNS
    expected = plain.history(earlier, later, columns)
    assert found.count() == len(expected)
    written = read_latest_snapshot(spark, output_path(spark, "registry-history"))
    assert row_set(written) == expected
    undated = read_latest_snapshot(spark, output_path(spark, "registry-history-quarantine"))
    assert undated.count() == sum(plain.day(r["last_update_date"]) is None for r in earlier + later)


def test_changes_and_moves(spark, stored):
    folder, earlier_columns, columns, earlier, later = stored
    assert row_set(extract_queries.registry_changes(spark, folder)) == plain.changes(earlier, later, earlier_columns, columns)
    assert row_set(extract_queries.physician_state_moves(spark, folder)) == plain.moves(earlier, later, earlier_columns, columns)


def test_validation(spark, stored):
    folder, _, _, providers, _ = stored
    listed = {r.code for r in tables.taxonomy(spark, folder).collect()}
    broken = [plain.broken_rules(r, listed) for r in providers]
    assert row_set(extract_queries.registry_validation(spark, folder)) == {(rule, sum(rule in b for b in broken)) for rule in validation.RULES}
    written = read_latest_snapshot(spark, output_path(spark, "registry-validation"))
    assert written.where("outcome = 'checked'").count() == sum(not b for b in broken)
    quarantine = written.where("outcome = 'quarantine'").select("npi", "broken_rules").collect()
    assert sorted((r.npi or "", r.broken_rules) for r in quarantine) == sorted((r["npi"] or "", b) for r, b in zip(providers, broken) if b)


def test_validation_writes_without_a_sort(spark, stored, monkeypatch):
    def sorts(*_):
        raise AssertionError("partitionBy sorts all rows of a task")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts)
    assert extract_queries.registry_validation(spark, stored[0]).count() == len(validation.RULES)


def test_state_values(spark, stored):
    folder, _, _, providers, _ = stored
    values = [r["state"] for r in providers]
    assert row_set(extract_queries.state_value_normalization(spark, folder)) == {(v, plain.state_code(v), values.count(v)) for v in set(values)}
    written = read_latest_snapshot(spark, output_path(spark, "registry-state-codes"))
    assert written.count() == len(providers)
    assert "state_code" in written.columns


def test_retention_and_practices(spark, stored):
    folder, _, _, providers, _ = stored
    assert row_set(extract_queries.physician_retention(spark, folder)) == plain.retention(providers, EXTRACT_DATE)
    assert row_set(practice_queries.practice_address_variants(spark, folder)) == plain.address_variants(providers)
    assert row_set(practice_queries.practice_networks(spark, folder)) == plain.networks(providers)


@pytest.mark.parametrize("value, code", [
    ("N.Y.", "NY"), ("new  york", "NY"), ("APO, AP", "AP"), ("DPO AE", "AE"), ("APO", None), ("09180", None), ("", None), (None, None),
    ("district of columbia", "DC"), ("SÃO", None), ("CAé", None), ("FPO CA", None), ("ﬂ", None), ("FL\n", "FL"),
])
def test_state_code(spark, value, code):
    assert spark.createDataFrame([(value,)], "v string").select(state_code(F.col("v"))).first()[0] == code


def frame(spark, rows, extra=()):
    schema = ", ".join(f"{c} string" for c in [*PROVIDER_COLUMNS, *extra])
    return spark.createDataFrame(rows, schema)


def test_networks_follow_long_chains_and_hubs(spark):
    draw = random.Random(7)
    rows = []
    # A chain of 200 practices, each sharing one physician with the next, in mixed order.
    names = [f"{n:04}" for n in draw.sample(range(10000), 201)]
    for i in range(200):
        rows += [(npi, "CA", f"{i} CHAIN", None, {1: "20A"}, None, None, None, "") for npi in names[i : i + 2]]
    # A phone that a third of all rows have, and rows that link nothing.
    rows += [(f"9{i:04}", "NY", f"{i % 90} HUB", None, {1: "20A"}, None, None, None, "5550100" if i % 90 else None) for i in range(300)]
    rows += [("1", None, None, None, {1: "20A"}, None, None, None, "5550100"), (None, "NY", "1 HUB", None, {1: "20A"}, None, None, None, "7")]
    table = frame(spark, [(*provider_row(*r[:-1]), r[-1]) for r in rows], ["practice_phone"])
    found = row_set(networks.practice_networks(table))
    assert found == plain.networks(rows_of(table))
    assert {r[-1] for r in found} == {200, 89, 1}


def test_retention_on_leap_days(spark):
    dates = [("02/29/2008", None, None), ("02/29/2008", "02/28/2009", None), ("02/29/2008", "02/28/2009", "02/29/2012"), ("2/30/2008", None, None), ("01/01/2013", "x", "")]
    table = frame(spark, [provider_row("1", "CA", "1 A ST", None, {1: "20A"}, *d) for d in dates])
    found = row_set(registry.retention(table, dt.date(2013, 2, 28)))
    assert found == plain.retention(rows_of(table), dt.date(2013, 2, 28))
    assert (2008, 4, 3, 2, 2 / 3) in found


def test_long_code_lists_are_joined(spark, monkeypatch):
    table = frame(spark, [provider_row("1", "CA", "1 A ST", None, c, None, None, None) for c in ({1: "20A"}, {1: "20A", 3: "NEW"}, {}, {2: ""})])
    listed = spark.createDataFrame([("20A",), ("20B",), (None,)], "code string")
    judge = lambda: sorted(r.broken_rules for r in validation.with_broken_rules(table, listed).collect())
    short = judge()
    monkeypatch.setattr(validation, "MOST_CODES", 1)
    assert judge() == short == [["npi"], ["npi", "no_code"], ["npi", "no_code"], ["npi", "unknown_code"]]


def test_history_lookup(spark):
    versions = [provider_row("1", state, "1 A ST", None, {}, None, None, None, last_update_date=d) for state, d in (("CA", "1/1/2010"), ("NY", "1/1/2012"), ("TX", "x"))]
    history = extracts.registry_history(frame(spark, versions), frame(spark, versions[:1]))
    on = lambda *day: [r.state for r in extracts.history_as_of(history, dt.date(*day)).collect()]
    assert (on(2009, 12, 31), on(2011, 12, 31), on(2012, 1, 1)) == ([], ["CA"], ["NY"])


def test_empty_registry(spark):
    empty = frame(spark, [], ["practice_phone"])
    assert validation.rule_counts(validation.with_broken_rules(empty, spark.createDataFrame([], "code string"))).count() == 5
    for result in (
        extracts.registry_history(empty, empty), extracts.registry_changes(empty, empty), extracts.physician_state_moves(empty, empty),
        registry.retention(empty, EXTRACT_DATE), practices.address_variants(practices.practice_sizes(empty)), networks.practice_networks(empty),
    ):
        assert result.collect() == []

"""Jobs over current records against plain-Python versions: on stored tables, and on small rows made up for the test."""

from __future__ import annotations

import pytest

import plain_registry as plain
from fixtures import PROVIDER_COLUMNS, provider_row, taxonomy_frame
from provider_analytics.operators import deactivations, directory, extracts, specialties
from provider_analytics.plans import classification_queries, cohort_queries, directory_queries, extract_queries, practice_queries, report, tables
from provider_analytics.schema import EXTRACT_DATE
from provider_analytics.session import output_path
from provider_analytics.sinks.files import read_latest_snapshot


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def row_set(df):
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def stored(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    providers = tables.providers(spark, folder)
    return folder, providers.columns, rows_of(providers), rows_of(tables.taxonomy(spark, folder))


def test_growth(spark, stored):
    folder, columns, providers, _ = stored
    later = tables.providers_later(spark, folder)
    found = row_set(extract_queries.practice_growth(spark, folder))
    assert found == plain.practice_growth(providers, rows_of(later), columns, later.columns)
    assert found


def test_directory(spark, stored):
    folder, columns, providers, taxonomy = stored
    found = directory_queries.provider_directory(spark, folder)
    assert row_set(found) == plain.directory(providers, columns, taxonomy, EXTRACT_DATE)
    assert read_latest_snapshot(spark, output_path(spark, "provider-directory")).count() == found.count() > 0


def test_reconciled(spark, stored):
    folder, columns, providers, _ = stored
    lines = rows_of(tables.deactivations(spark, folder))
    assert row_set(directory_queries.reconciled_registry(spark, folder)) == plain.reconciled(providers, columns, lines)
    written = read_latest_snapshot(spark, output_path(spark, "reconciled-registry"))
    assert set(written.columns) == {*columns, "corrected"}
    known = {r["npi"] for r in providers}
    reasons = ["unknown_npi" if r["npi"] not in known else "invalid_date" for r in lines if r["npi"] not in known or plain.day(r["deactivation_date"]) is None]
    assert sorted(r.reason for r in read_latest_snapshot(spark, output_path(spark, "deactivations-quarantine")).collect()) == sorted(reasons)


def test_licences_and_specialties(spark, stored):
    folder, columns, providers, taxonomy = stored
    assert row_set(directory_queries.shared_licences(spark, folder)) == plain.shared_licences(providers, columns)
    assert row_set(directory_queries.specialty_gaps(spark, folder)) == plain.specialty_gaps(providers, columns, taxonomy, EXTRACT_DATE)
    rounded = lambda rows: {(*r[:-1], round(r[-1], 9)) for r in rows}
    assert rounded(row_set(directory_queries.specialty_pairs(spark, folder))) == rounded(plain.specialty_pairs(providers, taxonomy))


def test_comparison_holds_the_answers(spark, stored):
    folder = stored[0]
    found = extract_queries.report_comparison(spark, folder)
    before = {r[:4] for r in row_set(found) if r[3] is not None}
    sizes = practice_queries.practice_size_distribution(spark, folder).collect()
    assert before == {
        *[("most_psychologists", r.state, None, r.n) for r in cohort_queries.most_psychologists(spark, folder).collect()],
        ("practices_with_3_physicians", None, None, practice_queries.practices_with_3_physicians(spark, folder).first().n),
        *[("top_classification_per_state", r.state, r.classification, r.n) for r in classification_queries.top_classification_per_state(spark, folder).collect()],
        *[("practice_size_distribution", r.state, b, r[b]) for r in sizes for b in ("sole", "small", "medium", "large")],
    }
    assert found.where("after is not null").count() > 0


def frame(spark, rows, extra=()):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*PROVIDER_COLUMNS, *extra]))


def test_licence_spellings(spark):
    # Made-up licences: (number, state, last name, first name) per provider.
    held = [("a-12", "N.Y.", "Roe ", "Al"), ("A12", "New York", "ROE", "AL"), ("b1", "CA", "Roe", None), ("B 1", "ca", "Roe", None), ("--", "CA", "X", "Y"), (None, "CA", "X", "Y"), ("C1", "??", "X", "Y"), ("C1", None, "X", "Y")]
    extra = ["license_number_1", "license_state_1", "license_number_2", "license_state_2", "license_number_3", "license_state_3", "last_name", "first_name"]
    rows = [(*provider_row(str(i), "CA", "1 A ST", None, {}, None, None, None), n, s, n, s, None, None, last, first) for i, (n, s, last, first) in enumerate(held)]
    assert row_set(directory.shared_licences(frame(spark, rows, extra))) == {("NY", "A12", ("0", "1"), True), ("CA", "B1", ("2", "3"), False)}


def test_one_physician_makes_no_pair(spark):
    place = lambda npi, line, *codes: provider_row(npi, "CA", line, None, dict(enumerate(codes, 1)), None, None, None)
    taxonomy = taxonomy_frame(spark, [("20A", "A"), ("20B", "B"), ("20C", "C"), ("20N", None)])
    rows = [place("1", "X", "20A", "20B"), place("2", "X", "20N"), place("1", "Y", "20A", "20B"), place("2", "Y", "20B"), place("3", "Z", "20A", "20C")]
    assert row_set(specialties.specialty_pairs(frame(spark, rows), taxonomy)) == {("A", "B", 1, 2, 2, 0.5)}
    with pytest.raises(Exception, match="not in the code list"):
        specialties.specialty_pairs(frame(spark, [place("1", "X", "20Z")]), taxonomy).collect()


def test_report_applied_twice_changes_nothing(spark):
    dates = [("1/1/2010", None, None), ("1/1/2010", "1/1/2012", "1/1/2013"), ("1/1/2010", "1/1/2012", "1/1/2016"), ("1/1/2010", "1/1/2015", None)]
    rows = [provider_row(str(i), "CA", "1 A ST", None, {1: "20A"}, *d) for i, d in enumerate(dates)]
    lines = spark.createDataFrame([(str(i), d) for i in range(5) for d in ("1/1/2014", "x", "1/1/2014")], "npi string, deactivation_date string")
    once = deactivations.reconciled_records(frame(spark, rows), lines)
    assert [r.corrected for r in once.orderBy("npi").collect()] == [True, True, True, False]
    text = once.selectExpr(*[f"date_format({c}, 'M/d/yyyy') {c}" if c in ("enumeration_date", "deactivation_date", "reactivation_date") else c for c in PROVIDER_COLUMNS])
    again = deactivations.reconciled_records(text, lines)
    assert row_set(again.drop("corrected")) == row_set(once.select(again.drop("corrected").columns))
    assert again.where("corrected").isEmpty()


def test_empty_registry(spark):
    empty, taxonomy = frame(spark, []), taxonomy_frame(spark, [("20A", "A")])
    assert extracts.practice_growth(empty, empty).isEmpty()
    assert specialties.specialty_gaps(empty, taxonomy, EXTRACT_DATE).isEmpty()
    assert specialties.specialty_pairs(empty, taxonomy).isEmpty()
    assert [r[3:] for r in report.compared_figures(empty, empty, taxonomy).collect()] == [(0, 0)]

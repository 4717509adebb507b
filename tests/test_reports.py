"""The batch report job and the CSV round trips."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fixtures import EDGE_ROWS, providers_frame, taxonomy_frame, EDGE_TAXONOMY
from provider_analytics.plans.report import latest_reports, write_reports
from provider_analytics.sinks import reports as rep
from provider_analytics.sources.csv import read_csv_strings, write_csv

FILES = set(rep.REPORT_FILES)


def _listing(folder):
    """Visible files only; a local file system keeps hidden checksum files beside them."""
    return {name for name in os.listdir(folder) if not name.startswith(".")}


def _read(path):
    with open(path, encoding="utf-8") as fh:
        return fh.read().splitlines()


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _latest(spark, out):
    return _local(latest_reports(spark, out))


def test_report_files(spark, workdir):
    out = f"{workdir}/reports"
    counts = {r.report: r.data_rows for r in write_reports(spark, providers_frame(spark, EDGE_ROWS), taxonomy_frame(spark, EDGE_TAXONOMY), out).collect()}
    run = _latest(spark, out)
    assert _listing(run) == FILES | {"_SUCCESS"}
    assert _listing(out) == {os.path.basename(run)}
    assert _read(f"{run}/most_psychologists") == ["(CA,2)"]
    assert _read(f"{run}/practices_with_3_physicians") == ["1"]
    classifications = _read(f"{run}/top_classifications_per_state")
    assert classifications[0] == "state,classification,count"
    assert '"APO, AP",Family Medicine,1' in classifications
    assert len(classifications) == 5  # header and four non-null states
    assert _read(f"{run}/dist.csv") == [
        "state,sole,small,medium,large",
        *sorted(_read(f"{run}/dist.csv")[1:]),
    ]
    daily = _read(f"{run}/practices_over_time.csv")
    header = daily[0].split(",")
    assert header[0] == "state" and header[1] == "2017-03-01" and header[-1] == "2017-05-01" and len(header) == 63
    assert counts == {
        "most_psychologists": 1,
        "practices_with_3_physicians": 1,
        "top_classifications_per_state": 4,
        "dist.csv": 3,
        "practices_over_time.csv": 3,
    }


def test_failed_run_keeps_previous_reports(spark, workdir):
    out = f"{workdir}/reports"
    write_reports(spark, providers_frame(spark, EDGE_ROWS), taxonomy_frame(spark, EDGE_TAXONOMY), out).collect()
    first = _latest(spark, out)
    before = {name: _read(f"{first}/{name}") for name in FILES}
    unknown = [*EDGE_ROWS, ("99", "CA", "1 A ST", None, {1: "20Q"}, None, None, None)]
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_reports(spark, providers_frame(spark, unknown), taxonomy_frame(spark, EDGE_TAXONOMY), out)
    assert _listing(out) == {os.path.basename(first)}
    assert _latest(spark, out) == first
    assert {name: _read(f"{first}/{name}") for name in FILES} == before


def test_rerun_supersedes_reports(spark, workdir):
    out = f"{workdir}/reports"
    write_reports(spark, providers_frame(spark, EDGE_ROWS), taxonomy_frame(spark, EDGE_TAXONOMY), out).collect()
    first = _latest(spark, out)
    extra = [*EDGE_ROWS, ("20", "NY", "7 G ST", None, {1: "103TA"}, None, None, None)] * 2
    write_reports(spark, providers_frame(spark, extra), taxonomy_frame(spark, EDGE_TAXONOMY), out).collect()
    second = _latest(spark, out)
    assert second != first
    assert _read(f"{second}/most_psychologists") == ["(CA,4)"]
    assert _read(f"{first}/most_psychologists") == ["(CA,2)"]


def test_no_psychologist_writes_an_empty_literal(spark, workdir):
    out = f"{workdir}/reports"
    rows = [r for r in EDGE_ROWS if "103TA" not in r[4].values()]
    counts = {r.report: r.data_rows for r in write_reports(spark, providers_frame(spark, rows), taxonomy_frame(spark, EDGE_TAXONOMY), out).collect()}
    assert counts["most_psychologists"] == 0
    assert _read(f"{_latest(spark, out)}/most_psychologists") == []


def test_csv_round_trip_keeps_awkward_text(spark, workdir):
    # Values made up for the test: quotes, commas, spaces, a line break, accents.
    values = [
        ("1", 'SMITH "DOC" CLINIC, LLC', "FL ", "a\\b"),
        ("2", "", " ", "SÃO VERDE"),
        ("3", None, "APO, AP", 'line one\nline two'),
    ]
    df = spark.createDataFrame(values, "npi string, organization_name string, state string, city string")
    write_csv(df.repartition(2), f"{workdir}/csv")
    back = read_csv_strings(spark, f"{workdir}/csv", multi_line=True)
    expected = {(n, o if o != "" else None, s, c) for n, o, s, c in values}
    assert {tuple(r) for r in back.collect()} == expected
    assert back.schema.simpleString() == "struct<npi:string,organization_name:string,state:string,city:string>"


def test_raw_header_csv_is_renamed(spark, workdir):
    # Header names as the registry's monthly file writes them; row values made up.
    path = f"{workdir}/npidata.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"NPI","Provider Business Practice Location Address State Name","Healthcare Provider Taxonomy Code_1"\n')
        fh.write('"1000000001","CA","207Q00000X"\n')
    from provider_analytics.sources.registry import read_providers

    df = read_providers(spark, path)
    assert df.columns == ["npi", "state", "taxonomy_code_1"]
    assert [tuple(r) for r in df.collect()] == [("1000000001", "CA", "207Q00000X")]


def test_report_series_round_trip(spark, workdir):
    series = spark.createDataFrame([("CA", [5, 6, 7]), ("NY", [1, 1, 0])], "state string, daily_headcount array<bigint>")
    import datetime as dt

    path = f"{workdir}/{rep.DAILY_SERIES}"
    rep.write_daily_series(series, path, dt.date(2017, 3, 1), 3)
    assert sorted(tuple(r) for r in rep.read_daily_series(spark, path).collect()) == [("CA", [5, 6, 7]), ("NY", [1, 1, 0])]
    long = {(r.state, r.series): r.value for r in rep.read_report_series(spark, path, rep.DAILY_SERIES).collect()}
    assert long[("CA", "2017-03-03")] == 7 and len(long) == 6


def test_snapshots_supersede_and_failures_leave_no_trace(spark, workdir):
    from pyspark.sql import functions as F

    from provider_analytics.sinks.files import read_latest_snapshot, write_snapshot

    folder = f"{workdir}/current"
    write_snapshot(spark.createDataFrame([("1", "a")], "npi string, v string"), folder)
    write_snapshot(spark.createDataFrame([("2", "b")], "npi string, v string"), folder)
    assert [tuple(r) for r in read_latest_snapshot(spark, folder).collect()] == [("2", "b")]
    failing = spark.createDataFrame([("3",)], "npi string").select("npi", F.raise_error(F.lit("boom")).cast("string").alias("v"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_snapshot(failing, folder)
    assert [tuple(r) for r in read_latest_snapshot(spark, folder).collect()] == [("2", "b")]
    assert len(_listing(folder)) == 2


def test_single_file_writers_never_overwrite(spark, workdir):
    from provider_analytics.sinks.files import write_single_csv, write_single_text

    path = f"{workdir}/report.csv"
    frame = spark.createDataFrame([("CA", 1)], "state string, n bigint")
    write_single_csv(frame, path)
    with pytest.raises(FileExistsError):
        write_single_csv(spark.createDataFrame([("NY", 2)], "state string, n bigint"), path)
    with pytest.raises(FileExistsError):
        write_single_text(spark.createDataFrame([("x",)], "value string"), path)
    assert _read(path) == ["state,n", "CA,1"]
    assert _listing(workdir) == {"report.csv"}


def test_registered_report_job_leaves_a_complete_run(spark, data_root):
    from provider_analytics.plans.report import run_report
    from provider_analytics.session import output_path

    counts = {r.report: r.data_rows for r in run_report(spark, f"{data_root}/sf0.001").collect()}
    run = _local(latest_reports(spark, output_path(spark, "reports")))
    assert _listing(run) == FILES | {"_SUCCESS"}
    assert counts["practices_with_3_physicians"] == 1 and counts["dist.csv"] == 4

"""Reports over states with line breaks or no text, and the files that the report queries write."""

from __future__ import annotations

import pytest

from compare import row_multiset
from provider_analytics.plans import report, stream_queries, tables
from provider_analytics.plans import headcount_queries as headcount
from provider_analytics.operators.classifications import distinct_classifications
from provider_analytics.sinks import files
from provider_analytics.sinks import reports as rep
from provider_analytics.sources.registry import load_taxonomy

# Made-up states: free text may be empty or hold line breaks.
STATES = {"IL": "A\nB", "OH": "X\rY", "PA": ""}


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """The sf0.001 tables with some states replaced; ``A\\nB`` has the most psychologists."""
    path = str(tmp_path_factory.mktemp("states"))
    providers = spark.read.parquet(f"{data_root}/sf0.001/providers.parquet")
    providers.replace({**STATES, "CA": "A\nB", "TX": "A\nB"}, subset=["state"]).write.parquet(f"{path}/providers.parquet")
    for name in ("taxonomy", "deactivations"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return path


def test_values_with_line_breaks_are_one_row(spark, folder):
    lines = {r.report: r.line for r in report.write_literal(spark, folder).collect()}
    assert set(lines) == {rep.MOST_PSYCHOLOGISTS, rep.PRACTICES_WITH_3}
    assert lines[rep.MOST_PSYCHOLOGISTS].startswith("(A\nB,")
    counts = {r.report: r.data_rows for r in report.run_report(spark, folder).collect()}
    written = report.write_classifications(spark, folder).collect()
    assert counts[rep.MOST_PSYCHOLOGISTS] == 1
    assert counts[rep.TOP_CLASSIFICATIONS] == len(written)
    assert {"", "A\nB", "X\rY"} <= {r.state for r in written}


def test_report_queries_write_what_they_return(spark, data_root, workdir):
    folder = f"{data_root}/sf0.01"
    most = report.most_psychologists_report(spark, folder, workdir).first()
    assert rep.read_literal(spark, workdir, rep.MOST_PSYCHOLOGISTS).first().line == f"({most.state},{most.n})"
    three = report.practices_with_3_physicians_report(spark, folder, workdir).first()
    assert rep.read_literal(spark, workdir, rep.PRACTICES_WITH_3).first().line == str(three.n)
    top = report.top_classification_per_state_report(spark, folder, workdir).where("state is not null")
    read = rep.read_counts_csv(spark, f"{workdir}/{rep.TOP_CLASSIFICATIONS}", ["count"])
    assert row_multiset(read.toDF("state", "classification", "n").collect()) == row_multiset(top.select("state", "classification", "n").collect())
    sizes = report.practice_size_distribution_report(spark, folder, workdir)
    assert rep.read_counts_csv(spark, f"{workdir}/{rep.SIZE_DISTRIBUTION}", ["sole"]).count() == sizes.count()
    days = report.daily_physician_headcount_report(spark, folder, workdir)
    wide = {r.state: r.daily_headcount for r in rep.read_daily_series(spark, f"{workdir}/{rep.DAILY_SERIES}").collect()}
    assert [r.headcount for r in days.where("state = 'CA'").orderBy("day").collect()] == wide["CA"]


def test_a_failed_run_leaves_no_complete_set(spark, folder, workdir):
    bad = tables.taxonomy(spark, folder).limit(0)
    with pytest.raises(Exception):
        report.write_reports(spark, tables.providers(spark, folder), bad, workdir)
    with pytest.raises(FileNotFoundError):
        files.latest_snapshot(spark, workdir)


def test_the_written_registry_table_has_every_column(spark, data_root):
    from provider_analytics.session import output_path

    folder = f"{data_root}/sf0.001"
    report.registry_latest_records(spark, folder)
    table = files.read_latest_snapshot(spark, output_path(spark, "registry_latest_records"))
    assert table.columns == tables.providers(spark, folder).columns


def test_csv_tables_are_found_through_the_file_system(spark, data_root, workdir):
    taxonomy = spark.read.parquet(f"{data_root}/sf0.001/taxonomy.parquet")
    files.write_single_csv(taxonomy, f"{workdir}/taxonomy.csv")
    assert tables.table_path(spark, f"file://{workdir}", "taxonomy").endswith(".csv")
    assert tables.taxonomy(spark, f"file://{workdir}").count() == taxonomy.count()


def test_a_stream_goes_on_where_it_stopped(spark, data_root, tmp_path, workdir):
    folder, run = str(tmp_path), f"{workdir}/run"
    providers = spark.read.parquet(f"{data_root}/sf0.001/providers.parquet")
    for name in ("taxonomy", "deactivations"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    providers.where("npi < '15'").write.parquet(f"{folder}/providers.parquet")
    stream_queries.streaming_daily_physician_headcount(spark, folder, run)
    providers.where("npi >= '15'").write.mode("append").parquet(f"{folder}/providers.parquet")
    resumed = stream_queries.streaming_daily_physician_headcount(spark, folder, run)
    assert row_multiset(resumed.collect()) == row_multiset(headcount.daily_physician_headcount(spark, folder).collect())


def test_one_code_list_is_dealt_to_many_tasks(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lookup = load_taxonomy(tables.taxonomy(spark, folder))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = distinct_classifications(tables.providers(spark, folder), lookup)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "salt" in plan.split("SortMergeJoin", 1)[1].split("\n", 1)[0]

"""Streaming jobs: the final result equals the batch query, and a stop and
restart between arriving files neither loses nor repeats a row."""

from __future__ import annotations

import datetime as dt

from compare import row_multiset
from fixtures import EDGE_ROWS, EDGE_TAXONOMY, providers_frame, taxonomy_frame
from provider_analytics.operators import classifications as cls
from provider_analytics.operators import cohorts, lifecycle
from provider_analytics.plans.headcount_queries import cohort_events
from provider_analytics.plans import classification_queries, headcount_queries, stream_queries
from provider_analytics.schema import RAW_HEADERS, TAXONOMY_SLOTS
from provider_analytics.sources.csv import write_csv
from provider_analytics.sources.registry import load_providers, load_taxonomy
from provider_analytics.streaming import registry_streams as rs

START, END = dt.date(2017, 3, 10), dt.date(2017, 3, 14)

# Rows with a malformed date outside the headcount cohort, made up for the test.
EXTRA_ROWS = [
    ("12", "OH", "9 Z ST", None, {1: "39A"}, "N/A", None, None),
    ("13", "CA", "1 A ST", None, {1: "20A"}, "3/11/2017", None, None),
]


def _land(spark, folder, rows, name):
    providers_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/landing/{name}")


def _arrivals(spark, workdir):
    """Lands the rows in three files; returns (landing folder, all rows)."""
    all_rows = EDGE_ROWS + EXTRA_ROWS + EDGE_ROWS[:2]  # the last two repeat earlier rows
    chunks = [all_rows[:5], all_rows[5:10], all_rows[10:]]
    return chunks, all_rows


def _await(started):
    for query in started if isinstance(started, list) else [started]:
        query.awaitTermination()


def _run_in_two_sessions(spark, workdir, start_query):
    """Lands two files, drains, stops; lands the third and drains again."""
    chunks, all_rows = _arrivals(spark, workdir)
    _land(spark, workdir, chunks[0], "part-a")
    _land(spark, workdir, chunks[1], "part-b")
    schema_source = f"{workdir}/landing/part-a"
    _await(start_query(rs.registry_stream(spark, f"{workdir}/landing/*", schema_path=schema_source)))
    _land(spark, workdir, chunks[2], "part-c")
    _await(start_query(rs.registry_stream(spark, f"{workdir}/landing/*", schema_path=schema_source)))
    # A third start with nothing new must not change anything.
    _await(start_query(rs.registry_stream(spark, f"{workdir}/landing/*", schema_path=schema_source)))
    return providers_frame(spark, all_rows)


def test_ingest_survives_restart(spark, workdir):
    table, quarantine, checkpoint = f"{workdir}/registry", f"{workdir}/quarantine", f"{workdir}/checkpoint"
    everything = _run_in_two_sessions(
        spark, workdir, lambda s: rs.start_registry_ingest(s, table, quarantine, checkpoint)
    )
    assert row_multiset(spark.read.parquet(table).collect()) == row_multiset(load_providers(everything).collect())
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.npi, r.enumeration_date, r.malformed_fields) for r in bad] == [("12", "N/A", ["enumeration_date"])]


def test_streaming_headcount_equals_batch(spark, workdir):
    result, checkpoint = f"{workdir}/headcount", f"{workdir}/checkpoint"
    everything = _run_in_two_sessions(
        spark, workdir, lambda s: rs.start_daily_headcount(s, result, checkpoint, START, END)
    )
    batch = lifecycle.daily_headcount(lifecycle.window_summary(cohort_events(everything), START, END), START)
    streamed = rs.read_result(spark, result).select("state", "day", "headcount")
    assert row_multiset(streamed.collect()) == row_multiset(batch.collect())


def test_streaming_classification_counts_equal_batch(spark, workdir):
    result, checkpoint = f"{workdir}/counts", f"{workdir}/checkpoint"
    lookup = load_taxonomy(taxonomy_frame(spark, EDGE_TAXONOMY))
    everything = _run_in_two_sessions(
        spark, workdir, lambda s: rs.start_classification_counts(s, lookup, result, checkpoint)
    )
    batch = cls.classification_counts(cohorts.physicians(everything, columns=["npi", "state", *TAXONOMY_SLOTS]), lookup)
    assert row_multiset(rs.read_result(spark, result).collect()) == row_multiset(batch.collect())


def test_continuous_trigger_keeps_result_current(spark, workdir):
    """A job started without availableNow takes files as they land until stopped."""
    chunks, all_rows = _arrivals(spark, workdir)
    _land(spark, workdir, chunks[0], "part-a")
    schema_source = f"{workdir}/landing/part-a"
    result, checkpoint = f"{workdir}/headcount", f"{workdir}/checkpoint"
    query = rs.start_daily_headcount(
        rs.registry_stream(spark, f"{workdir}/landing/*", schema_path=schema_source, max_files_per_trigger=1),
        result, checkpoint, START, END, available_now=False, trigger_interval="1 second",
    )
    try:
        query.processAllAvailable()
        _land(spark, workdir, chunks[1], "part-b")
        _land(spark, workdir, chunks[2], "part-c")
        query.processAllAvailable()
    finally:
        query.stop()
    everything = providers_frame(spark, all_rows)
    batch = lifecycle.daily_headcount(lifecycle.window_summary(cohort_events(everything), START, END), START)
    assert row_multiset(rs.read_result(spark, result).collect()) == row_multiset(batch.collect())


def test_stream_source_paths(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    table = tmp_path / "providers.parquet"
    table.write_bytes(b"")
    assert rs.stream_source(str(folder)) == str(folder)
    assert rs.stream_source(f"{folder}/*") == f"{folder}/*"
    assert rs.stream_source(str(table)) == f"{tmp_path}/providers.parque[t]"
    assert rs.stream_source("hdfs://namenode/landing/") == "hdfs://namenode/landing"


def test_streams_read_a_folder_of_csv_only(spark, workdir):
    headers = {name: raw for raw, name in RAW_HEADERS.items()}
    # A malformed date outside the headcount cohort, and an empty field, which is no value.
    rows = providers_frame(spark, [*EDGE_ROWS, *EXTRA_ROWS, ("14", "", "7 Q ST", "", {1: "20A", 2: ""}, "03/02/2017", "", None)])
    write_csv(rows.select(*[rows[c].alias(headers[c]) for c in rows.columns]).repartition(3), f"{workdir}/providers.csv")
    write_csv(taxonomy_frame(spark, EDGE_TAXONOMY), f"{workdir}/taxonomy.csv")
    typed = stream_queries.registry_stream_ingest(spark, workdir)
    assert row_multiset(typed.collect()) == row_multiset(load_providers(rows.replace("", None)).select(*typed.columns).collect())
    for streamed, batch in (
        (stream_queries.streaming_daily_physician_headcount, headcount_queries.daily_physician_headcount),
        (stream_queries.streaming_classification_counts, classification_queries.classification_counts),
    ):
        expected = batch(spark, workdir)
        assert row_multiset(streamed(spark, workdir).select(*expected.columns).collect()) == row_multiset(expected.collect())

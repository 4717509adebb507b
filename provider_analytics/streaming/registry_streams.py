"""Structured Streaming jobs over registry files as they arrive.

* :func:`start_registry_ingest` appends every arriving file to a typed
  registry table and lists rows with malformed dates in a quarantine table.
* :func:`start_daily_headcount` keeps the daily physician headcount current.
* :func:`start_classification_counts` keeps physician classification counts
  per state current.

Restart safety: each job has a checkpoint folder holding the files already
taken and the aggregation state, and nothing it wrote earlier is rewritten.
The ingest writes through Spark's file sink, whose log commits each
micro-batch once; files of a batch that failed before its commit are ignored
by readers of the table.  The aggregates write one snapshot per micro-batch,
named by batch id, and readers take the newest complete snapshot, so a
replayed batch adds a copy of the same snapshot instead of a double count.

No watermark is needed: a row counts whatever its dates, and the aggregation
state is bounded by the report's own keys (states x window days, or states x
distinct code lists), not by the number of rows or how late they arrive.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from provider_analytics.operators import classifications as cls
from provider_analytics.operators import cohorts, lifecycle
from provider_analytics.plans.headcount_queries import cohort_events
from provider_analytics.schema import RAW_HEADERS, REPORT_STATES, TAXONOMY_SLOTS, WINDOW_END, WINDOW_START
from provider_analytics.sinks.files import latest_snapshot, remove_own, write_snapshot
from provider_analytics.sources.csv import stream_csv_strings
from provider_analytics.sources.registry import is_csv, load_providers, quarantined_rows


def stream_source(path: str) -> str:
    """A file-stream path: a landing folder as is, or a pattern matching one file.

    The file source watches folders; a single table file is watched through a
    glob that matches exactly its name.
    """
    path = path.rstrip("/")
    if "://" in path or os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    head, name = os.path.split(path)
    return f"{head}/{name[:-1]}[{name[-1]}]"


def registry_stream(
    spark: SparkSession, source: str, schema_path: str | None = None, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Registry rows of the Parquet or CSV files arriving under ``source``.

    The schema comes from ``schema_path`` (default ``source``), a registry
    file or folder read for its footers or header only.  If its name ends in
    ``.csv``, the arriving files are the registry's headered CSV.  ``max_files_per_trigger`` caps
    how many new files one micro-batch takes, so a large backlog is worked
    off in batches of bounded size rather than all at once or one file at a
    time.
    """
    if is_csv(schema_path or source):
        return stream_csv_strings(spark, stream_source(source), schema_path or source, RAW_HEADERS, max_files_per_trigger)
    schema = spark.read.parquet(schema_path or source).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(stream_source(source))
    )


def _start(stream_writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_registry_ingest(
    stream: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_interval: str = "30 seconds",
) -> list[StreamingQuery]:
    """Appends typed registry rows to ``table_path``; rows with a malformed
    date also go, as stored and with the names of the bad fields, to
    ``quarantine_path``.

    Two queries over the same arriving files, each with its own checkpoint
    under ``checkpoint``; read both tables with ``spark.read.parquet``.
    """
    table = (
        load_providers(stream)
        .writeStream.format("parquet")
        .option("path", table_path)
    )
    quarantine = (
        quarantined_rows(stream)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
    )
    return [
        _start(table, f"{checkpoint}/registry", available_now, trigger_interval),
        _start(quarantine, f"{checkpoint}/quarantine", available_now, trigger_interval),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    """Waits for every query to finish (``availableNow`` runs end by themselves)."""
    for query in queries:
        query.awaitTermination()


SNAPSHOTS_KEPT = 3


def _keep_newest(result: DataFrame, result_path: str, batch_id: int, written: list[str]) -> None:
    """Writes a snapshot and removes all but the newest few of those that this run wrote."""
    written.append(write_snapshot(result, result_path, batch_label(batch_id)))
    while len(written) > SNAPSHOTS_KEPT:
        remove_own(result.sparkSession, written.pop(0))


def start_daily_headcount(
    stream: DataFrame,
    result_path: str,
    checkpoint: str,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    states=REPORT_STATES,
    available_now: bool = True,
    trigger_interval: str = "30 seconds",
) -> StreamingQuery:
    """Keeps (state, day, headcount) at ``result_path`` current as rows arrive;
    read it with :func:`read_result`."""
    buckets = lifecycle.window_buckets(cohort_events(stream, states), start, end)

    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        summary = lifecycle.summary_from_buckets(batch, start, end)
        _keep_newest(lifecycle.daily_headcount(summary, start), result_path, batch_id, written)

    writer = buckets.writeStream.outputMode("complete").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, trigger_interval)


def start_classification_counts(
    stream: DataFrame,
    lookup: DataFrame,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_interval: str = "30 seconds",
) -> StreamingQuery:
    """Keeps (state, classification, n) at ``result_path`` current as rows arrive.

    The stream keeps one running count per (state, code list); each
    micro-batch maps those combinations to classifications against the fixed
    code list and rewrites the small result table.
    """
    rows = cohorts.physicians(stream, columns=["state", *TAXONOMY_SLOTS])
    combos = cls.code_combinations(rows)

    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _keep_newest(cls.counts_from_combinations(batch, lookup), result_path, batch_id, written)

    writer = combos.writeStream.outputMode("complete").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, trigger_interval)


def batch_label(batch_id: int) -> str:
    """Snapshot name for a micro-batch; names sort by batch id, and a replay of
    the same batch gets a name of its own beside the first one."""
    return f"batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest complete snapshot of a streaming result table."""
    return spark.read.parquet(latest_snapshot(spark, result_path, prefix="batch"))

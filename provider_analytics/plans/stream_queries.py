"""Streaming jobs run over a tables folder until every file present is taken.

A run folder holds a job's result and checkpoint.  Called again with the same
folder, a job goes on after the last file it took; without one it starts anew
in a folder under the session's checkpoint root.  Each call drains the registry with an
``availableNow`` trigger and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provider_analytics.plans import tables
from provider_analytics.session import scratch_path
from provider_analytics.sources.registry import load_taxonomy
from provider_analytics.streaming import registry_streams as rs


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.registry_stream(spark, tables.table_path(spark, tables_dir, "providers"))


def registry_stream_ingest(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Streams the registry into a typed table (and a quarantine); returns the table."""
    root = run_folder or scratch_path(spark, "registry-ingest")
    queries = rs.start_registry_ingest(_stream(spark, tables_dir), f"{root}/registry", f"{root}/quarantine", f"{root}/_checkpoint")
    rs.await_all(queries)
    return spark.read.parquet(f"{root}/registry")


def streaming_daily_physician_headcount(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Streams the registry through the daily headcount job; returns its result."""
    root = run_folder or scratch_path(spark, "stream-headcount")
    query = rs.start_daily_headcount(_stream(spark, tables_dir), f"{root}/result", f"{root}/_checkpoint")
    query.awaitTermination()
    return rs.read_result(spark, f"{root}/result")


def streaming_classification_counts(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Streams the registry through the classification count job; returns its result."""
    root = run_folder or scratch_path(spark, "stream-classifications")
    lookup = load_taxonomy(tables.taxonomy(spark, tables_dir))
    query = rs.start_classification_counts(_stream(spark, tables_dir), lookup, f"{root}/result", f"{root}/_checkpoint")
    query.awaitTermination()
    return rs.read_result(spark, f"{root}/result")

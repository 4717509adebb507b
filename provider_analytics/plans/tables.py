"""Locating the input tables inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provider_analytics.sinks.files import exists
from provider_analytics.sources.registry import read_deactivations, read_providers, read_taxonomy


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """``{tables_dir}/{name}.parquet``, or ``{name}.csv`` when only that exists, on any file system Spark reads."""
    base = tables_dir.rstrip("/")
    parquet = f"{base}/{name}.parquet"
    csv = f"{base}/{name}.csv"
    if not exists(spark, parquet) and exists(spark, csv):
        return csv
    return parquet


def providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry table of a tables folder."""
    return read_providers(spark, table_path(spark, tables_dir, "providers"))


def providers_later(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A later extract of the registry table, with fewer columns."""
    return read_providers(spark, table_path(spark, tables_dir, "providers_later"))


def taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The taxonomy code list of a tables folder."""
    return read_taxonomy(spark, table_path(spark, tables_dir, "taxonomy"))


def deactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deactivation report of a tables folder."""
    return read_deactivations(spark, table_path(spark, tables_dir, "deactivations"))

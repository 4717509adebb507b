"""Queries over each provider's current record: directory, reconciled dates, licences and specialties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from provider_analytics.operators import cohorts, deactivations, directory, specialties
from provider_analytics.plans import tables
from provider_analytics.schema import ADDRESS_COLUMNS, EXTRACT_DATE, LIFECYCLE_DATES, TAXONOMY_SLOTS
from provider_analytics.session import output_path
from provider_analytics.sinks.files import write_snapshot
from provider_analytics.sources.registry import load_taxonomy


def provider_directory(spark: SparkSession, tables_dir: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Writes the directory of active physicians as a new snapshot and returns it."""
    entries = directory.provider_directory(tables.providers(spark, tables_dir), tables.taxonomy(spark, tables_dir), as_of)
    return spark.read.schema(entries.schema).parquet(write_snapshot(entries, output_path(spark, "provider-directory")))


def reconciled_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the deactivation report to the registry.

    Writes the current records, all columns, with their corrected dates as a new
    snapshot, and the report lines that can't be applied as another.
    """
    providers, report = tables.providers(spark, tables_dir), tables.deactivations(spark, tables_dir)
    write_snapshot(deactivations.inapplicable_lines(providers, report), output_path(spark, "deactivations-quarantine"))
    records = deactivations.reconciled_records(providers, report)
    path = write_snapshot(records, output_path(spark, "reconciled-registry"))
    return spark.read.schema(records.schema).parquet(path).select("npi", "state", *LIFECYCLE_DATES, "corrected")


def shared_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences claimed by several providers: one person registered twice, or a licence used by someone else."""
    return directory.shared_licences(tables.providers(spark, tables_dir))


def specialty_gaps(spark: SparkSession, tables_dir: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Active physicians per postal area and classification, zeros included."""
    return specialties.specialty_gaps(tables.providers(spark, tables_dir), load_taxonomy(tables.taxonomy(spark, tables_dir)), as_of)


def specialty_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifications that practise together, and how much oftener than by chance."""
    physicians = cohorts.physicians(tables.providers(spark, tables_dir), columns=["npi", *ADDRESS_COLUMNS, *TAXONOMY_SLOTS])
    return specialties.specialty_pairs(physicians, load_taxonomy(tables.taxonomy(spark, tables_dir)))

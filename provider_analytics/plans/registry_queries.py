"""Registry loading, data-quality and deactivation-report queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.functions.dates import is_malformed, parse_mdy
from provider_analytics.operators import deactivations as deact
from provider_analytics.operators import registry
from provider_analytics.plans import tables
from provider_analytics.schema import EXTRACT_DATE, LIFECYCLE_DATES
from provider_analytics.session import output_path
from provider_analytics.sinks.files import write_snapshot
from provider_analytics.sources import registry as sources


def load_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report columns with typed dates.

    Malformed date fields, which load as null, are first written as a new
    snapshot of the quarantine list, (npi, field, value), which supersedes the
    previous one.
    """
    providers = tables.providers(spark, tables_dir)
    write_snapshot(sources.registry_quarantine(providers), output_path(spark, "registry-quarantine"))
    return sources.load_providers(providers)


def load_deactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deactivation report with its date typed."""
    return sources.load_deactivations(tables.deactivations(spark, tables_dir))


def parse_lifecycle_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """npi, the three dates (null when missing or malformed) and malformed_fields."""
    providers = tables.providers(spark, tables_dir)
    malformed = sum(is_malformed(c).cast("int") for c in LIFECYCLE_DATES)
    return providers.select(
        "npi",
        *[parse_mdy(c).alias(c) for c in LIFECYCLE_DATES],
        malformed.cast("int").alias("malformed_fields"),
    )


def malformed_lifecycle_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list: (npi, field, value) for every malformed date field."""
    return sources.registry_quarantine(tables.providers(spark, tables_dir))


def active_providers_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Per state, registry rows active on ``as_of``."""
    return registry.active_providers_as_of(tables.providers(spark, tables_dir), as_of)


def monthly_enumerations_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry enumerations per state and calendar month."""
    return registry.monthly_enumerations(tables.providers(spark, tables_dir))


def repeated_npis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider numbers on several rows, with their row and version counts."""
    return registry.repeated_npis(tables.providers(spark, tables_dir))


def match_deactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (report line, registry row) pair with equal provider number."""
    return deact.match_deactivations(tables.deactivations(spark, tables_dir), tables.providers(spark, tables_dir))


def unmatched_deactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report numbers no registry row carries, with their line counts."""
    return deact.unmatched_deactivations(tables.deactivations(spark, tables_dir), tables.providers(spark, tables_dir))


def deactivation_date_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs whose report and registry deactivation dates differ."""
    return deact.deactivation_date_mismatches(tables.deactivations(spark, tables_dir), tables.providers(spark, tables_dir))



"""Queries over the registry as a whole before reports run on it, and over two extracts of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.functions.states import state_code
from provider_analytics.operators import cohorts, extracts, registry, validation
from provider_analytics.plans import tables
from provider_analytics.plans.report import compared_figures
from provider_analytics.schema import EXTRACT_DATE
from provider_analytics.session import output_path
from provider_analytics.sinks.files import write_parts, write_snapshot

HISTORY_COLUMNS = [
    "npi", "valid_from", "valid_to", "address_line1", "address_line2", "city", "state", "postal_code", "country_code",
    "taxonomy_code_1", "enumeration_date", "deactivation_date", "reactivation_date",
]


def _extracts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.providers(spark, tables_dir), tables.providers_later(spark, tables_dir)


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each record's versions, all columns, as a new snapshot of the history and returns its main columns.

    Rows without a valid update date go to a new snapshot of the history's
    quarantine.  :func:`extracts.history_as_of` looks up a day in the history.
    """
    both = _extracts(spark, tables_dir)
    write_snapshot(extracts.undated_versions(*both), output_path(spark, "registry-history-quarantine"))
    path = write_snapshot(extracts.registry_history(*both), output_path(spark, "registry-history"))
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def registry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers added, removed, changed, deactivated or reactivated between the two extracts."""
    return extracts.registry_changes(*_extracts(spark, tables_dir))


def physician_state_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physicians who moved between states from one extract to the next."""
    return extracts.physician_state_moves(*_extracts(spark, tables_dir))


def registry_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many registry rows break each rule.

    Judges all rules and writes a new snapshot in two parts: under
    ``outcome=checked`` the rows that break none, under ``outcome=quarantine``
    the others with their ``broken_rules``.  Only the latter are read again.
    """
    judged = validation.with_broken_rules(tables.providers(spark, tables_dir), tables.taxonomy(spark, tables_dir))
    sound = F.size("broken_rules") == 0
    path = write_parts({"outcome=checked": judged.where(sound), "outcome=quarantine": judged.where(~sound)}, output_path(spark, "registry-validation"))
    return validation.rule_counts(spark.read.schema(judged.schema).parquet(f"{path}/outcome=quarantine"))


def state_value_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state value with its postal code, null if it has none, and its rows.

    Also writes the registry with a ``state_code`` column as a new snapshot, for
    per-state reports.
    """
    providers = tables.providers(spark, tables_dir)
    write_snapshot(providers.withColumn("state_code", state_code(F.col("state"))), output_path(spark, "registry-state-codes"))
    values = providers.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    return values.select("state", state_code(F.col("state")).alias("state_code"), "n")


def physician_retention(spark: SparkSession, tables_dir: str, as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Per enumeration year of physicians, the share still active on each anniversary."""
    return registry.retention(cohorts.physicians(tables.providers(spark, tables_dir)), as_of)


def practice_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practice sites that opened, closed, grew or shrank between the two extracts."""
    return extracts.practice_growth(*_extracts(spark, tables_dir))


def report_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's figures on both extracts side by side."""
    return compared_figures(*_extracts(spark, tables_dir), tables.taxonomy(spark, tables_dir))

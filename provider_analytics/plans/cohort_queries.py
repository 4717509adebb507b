"""Cohort queries over a tables folder: who is a psychologist or physician,
and how they spread over the free-text state field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provider_analytics.operators import cohorts
from provider_analytics.plans import tables
from provider_analytics.schema import REPORT_STATES

# Example prefix for the generic cohort filter: the allopathic and
# osteopathic physician codes.
EXAMPLE_PREFIX = "207"


def taxonomy_prefix_filter(spark: SparkSession, tables_dir: str, prefix: str = EXAMPLE_PREFIX) -> DataFrame:
    """Registry rows holding a taxonomy code that starts with ``prefix``."""
    return cohorts.taxonomy_prefix_filter(tables.providers(spark, tables_dir), prefix)


def psychologists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows holding a psychologist code (prefix 103T), report columns as stored."""
    return cohorts.psychologists(tables.providers(spark, tables_dir))


def physicians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows holding a physician code (prefix 20), report columns as stored."""
    return cohorts.physicians(tables.providers(spark, tables_dir))


def state_filter(spark: SparkSession, tables_dir: str, states=REPORT_STATES) -> DataFrame:
    """npi and state of physician rows in the listed states."""
    phys = cohorts.physicians(tables.providers(spark, tables_dir), columns=["npi", "state"])
    return cohorts.state_filter(phys, states)


def psychologists_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Psychologist rows per state value."""
    return cohorts.count_by_state(cohorts.psychologists(tables.providers(spark, tables_dir), columns=["state"]))


def physicians_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physician rows per state value."""
    return cohorts.count_by_state(cohorts.physicians(tables.providers(spark, tables_dir), columns=["state"]))


def most_psychologists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state with the most psychologist rows: (state, n); no row when none."""
    return cohorts.global_top(psychologists_per_state(spark, tables_dir))


def psychologist_physician_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: psychologist rows, physician rows and rows in both cohorts."""
    return cohorts.psychologist_physician_overlap(tables.providers(spark, tables_dir))


def state_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct state value with its rows, physician rows and two-letter shape."""
    return cohorts.state_value_profile(tables.providers(spark, tables_dir))

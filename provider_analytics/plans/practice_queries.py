"""Practice queries: physicians grouped by exact practice address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provider_analytics.operators import cohorts, networks, practices
from provider_analytics.plans import tables
from provider_analytics.schema import ADDRESS_COLUMNS, REPORT_STATES


def _physician_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.physicians(tables.providers(spark, tables_dir), columns=ADDRESS_COLUMNS)


def sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physician rows per practice address (the shared practice aggregation)."""
    return practices.practice_sizes(_physician_addresses(spark, tables_dir))


def practice_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each physician row's six-field practice key."""
    return practices.practice_address(cohorts.physicians(tables.providers(spark, tables_dir)))


def practice_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every physician practice with its number of physician rows."""
    return sizes(spark, tables_dir)


def practice_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of distinct physician practices."""
    return practices.practice_count(sizes(spark, tables_dir))


def practices_of_size(spark: SparkSession, tables_dir: str, size: int = 3) -> DataFrame:
    """The practices with exactly ``size`` physician rows."""
    return practices.practices_of_size(sizes(spark, tables_dir), size)


def practices_with_3_physicians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: n, the practices (any state or country) with exactly 3 physician rows."""
    return practices.count_of_size(sizes(spark, tables_dir), 3)


def practices_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct practices and physician rows per state value."""
    return practices.practices_per_state(sizes(spark, tables_dir))


def size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sole, small, medium and large practices for every non-null state."""
    return practices.size_histogram(sizes(spark, tables_dir))


def practice_size_distribution(spark: SparkSession, tables_dir: str, states=REPORT_STATES) -> DataFrame:
    """Sole, small, medium and large practices for the report states."""
    return practices.practice_size_distribution(sizes(spark, tables_dir), states)


def size_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each practice with its size bucket."""
    return practices.with_size_bucket(sizes(spark, tables_dir))


def practice_size_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many practices have each exact size."""
    return practices.practice_size_frequency(sizes(spark, tables_dir))


def largest_practices(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` practices with the most physician rows, ranked."""
    return practices.largest_practices(sizes(spark, tables_dir), k)


def approx_practices_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct practices per state value (HyperLogLog)."""
    return practices.approx_practices_per_state(_physician_addresses(spark, tables_dir))


def approx_practice_size_quantiles(spark: SparkSession, tables_dir: str, states=REPORT_STATES) -> DataFrame:
    """Approximate p50, p90 and p99 practice size per report state."""
    # The state test is on a grouping column; it reaches the scan.
    return practices.approx_size_quantiles(sizes(spark, tables_dir), states)


def practice_address_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices that are candidate duplicates of one site, spelled differently."""
    return practices.address_variants(sizes(spark, tables_dir))


def practice_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices grouped by shared phones and shared physicians."""
    physicians = cohorts.physicians(tables.providers(spark, tables_dir), columns=["npi", *ADDRESS_COLUMNS, "practice_phone"])
    return networks.practice_networks(physicians)

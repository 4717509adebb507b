"""Provider cohorts and per-state counts.

A cohort is every registry row holding a taxonomy code with a given prefix in
any of the fifteen slots.  Rows are counted as they are stored: repeated rows
and repeated provider numbers each count, and ``state`` is compared exactly
(``'CA'``, ``'Ca'`` and ``'CALIFORNIA'`` are three values; null is a group).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provider_analytics.functions.taxonomy import has_code_prefix, has_code_prefix_flag
from provider_analytics.schema import (
    ADDRESS_COLUMNS,
    LIFECYCLE_DATES,
    PHYSICIAN_PREFIX,
    PSYCHOLOGIST_PREFIX,
    REPORT_STATES,
    TAXONOMY_SLOTS,
)

COHORT_COLUMNS = ["npi", *ADDRESS_COLUMNS, *TAXONOMY_SLOTS, *LIFECYCLE_DATES]


def taxonomy_prefix_filter(providers: DataFrame, prefix: str, columns: list[str] | None = COHORT_COLUMNS) -> DataFrame:
    """Rows with a taxonomy code starting with ``prefix``; the filter reaches the scan."""
    df = providers.filter(has_code_prefix(prefix))
    return df.select(*columns) if columns is not None else df


def psychologists(providers: DataFrame, columns: list[str] | None = COHORT_COLUMNS) -> DataFrame:
    """Rows with a psychologist code (prefix 103T)."""
    return taxonomy_prefix_filter(providers, PSYCHOLOGIST_PREFIX, columns)


def physicians(providers: DataFrame, columns: list[str] | None = COHORT_COLUMNS) -> DataFrame:
    """Rows with a physician code (prefix 20)."""
    return taxonomy_prefix_filter(providers, PHYSICIAN_PREFIX, columns)


def state_filter(df: DataFrame, states: Iterable[str] = REPORT_STATES) -> DataFrame:
    """Rows whose state equals a listed value exactly; null is never listed."""
    return df.filter(F.col("state").isin(list(states)))


def count_by_state(df: DataFrame, name: str = "n") -> DataFrame:
    """Row count per state value, null a group."""
    return df.groupBy("state").agg(F.count(F.lit(1)).alias(name))


def global_top(counts: DataFrame, key: str = "state", value: str = "n") -> DataFrame:
    """The one row with the largest ``value``; ties go to the smallest key, null last.

    Plans as a per-partition top-1 followed by a final top-1, so no group list
    is gathered anywhere.
    """
    return counts.orderBy(F.col(value).desc(), F.col(key).asc_nulls_last()).limit(1)


def psychologist_physician_overlap(providers: DataFrame) -> DataFrame:
    """Per state: psychologist rows, physician rows and rows in both cohorts."""
    psych = has_code_prefix_flag(PSYCHOLOGIST_PREFIX)
    phys = has_code_prefix_flag(PHYSICIAN_PREFIX)
    return (
        providers.filter(has_code_prefix(PSYCHOLOGIST_PREFIX) | has_code_prefix(PHYSICIAN_PREFIX))
        .select("state", psych.alias("is_psych"), phys.alias("is_phys"))
        .groupBy("state")
        .agg(
            F.count_if("is_psych").alias("psychologists"),
            F.count_if("is_phys").alias("physicians"),
            F.count_if(F.col("is_psych") & F.col("is_phys")).alias("both"),
        )
    )


def state_value_profile(providers: DataFrame) -> DataFrame:
    """Every distinct state value with its row count, physician rows and shape."""
    return (
        providers.select("state", has_code_prefix_flag(PHYSICIAN_PREFIX).alias("is_phys"))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_phys").alias("physicians"))
        .withColumn("two_letter", F.coalesce(F.col("state").rlike(r"^[A-Z]{2}\z"), F.lit(False)))
    )

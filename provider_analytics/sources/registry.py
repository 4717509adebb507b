"""Readers for the registry, the taxonomy code list and the deactivation report.

``read_*`` return the raw table under canonical column names, every column a
string, from Parquet or from the registry's own headered CSV files.
``load_*`` shape them for the reports: typed dates, one classification per
code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.functions.dates import is_malformed, parse_mdy
from provider_analytics.schema import (
    ADDRESS_COLUMNS,
    LIFECYCLE_DATES,
    RAW_DEACTIVATION_HEADERS,
    RAW_HEADERS,
    RAW_TAXONOMY_HEADERS,
    TAXONOMY_SLOTS,
)
from provider_analytics.sources.csv import read_csv_strings


def is_csv(path: str) -> bool:
    """True for a CSV file or a folder of them, by its name."""
    return path.rstrip("/").lower().endswith(".csv")


def read_providers(spark: SparkSession, path: str) -> DataFrame:
    """The registry as stored: Parquet, or the registry CSV with raw headers."""
    if is_csv(path):
        return read_csv_strings(spark, path, rename=RAW_HEADERS)
    return spark.read.parquet(path)


def read_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """The taxonomy code list as stored (definitions may hold line breaks)."""
    if is_csv(path):
        return read_csv_strings(spark, path, multi_line=True, rename=RAW_TAXONOMY_HEADERS)
    return spark.read.parquet(path)


def read_deactivations(spark: SparkSession, path: str) -> DataFrame:
    """The deactivation report as stored."""
    if is_csv(path):
        return read_csv_strings(spark, path, rename=RAW_DEACTIVATION_HEADERS)
    return spark.read.parquet(path)


def load_providers(providers: DataFrame) -> DataFrame:
    """The report columns with the three lifecycle dates typed.

    Text columns are unchanged; a missing or malformed date becomes null (see
    :func:`registry_quarantine` for the malformed ones).
    """
    return providers.select(
        "npi",
        *ADDRESS_COLUMNS,
        *TAXONOMY_SLOTS,
        *[parse_mdy(c).alias(c) for c in LIFECYCLE_DATES],
    )


def registry_quarantine(providers: DataFrame) -> DataFrame:
    """One row per (registry row, lifecycle date field) holding a malformed value.

    Columns: npi, field (the column name), value (as stored).
    """
    fields = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in LIFECYCLE_DATES]
    )
    return (
        providers.select("npi", F.inline(fields))
        .filter(is_malformed(F.col("value")))
        .select("npi", "field", "value")
    )


def quarantined_rows(providers: DataFrame) -> DataFrame:
    """Registry rows, exactly as stored, that hold a malformed lifecycle date.

    Adds ``malformed_fields``: the names of the offending date columns.
    """
    fields = F.filter(
        F.array(*[F.when(is_malformed(c), F.lit(c)) for c in LIFECYCLE_DATES]), lambda f: f.isNotNull()
    )
    return providers.withColumn("malformed_fields", fields).filter(F.size("malformed_fields") > 0)


def load_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """One classification per code: the greatest, null only if all are null.

    Duplicated rows collapse; a code listed with two classifications resolves
    the same way on every run, whatever the row order.
    """
    return taxonomy.groupBy("code").agg(F.max("classification").alias("classification"))


def load_deactivations(deactivations: DataFrame) -> DataFrame:
    """Report lines with the date typed; repeated lines are kept."""
    return deactivations.select("npi", parse_mdy("deactivation_date").alias("deactivation_date"))

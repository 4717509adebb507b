"""Classification queries: which taxonomy classifications physicians hold,
per state, and the health of the code list itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.operators import classifications as cls
from provider_analytics.operators import cohorts
from provider_analytics.plans import tables
from provider_analytics.sources.registry import load_taxonomy
from provider_analytics.schema import TAXONOMY_SLOTS


def _physician_slots(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return cohorts.physicians(tables.providers(spark, tables_dir), columns=["npi", "state", *extra, *TAXONOMY_SLOTS])


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_taxonomy(tables.taxonomy(spark, tables_dir))


def taxonomy_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """npi, state and the codes each physician row holds up to its first empty slot."""
    return cls.taxonomy_codes(_physician_slots(spark, tables_dir))


def explode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code each physician row holds up to its first empty slot."""
    return cls.explode_codes(_physician_slots(spark, tables_dir))


def classification_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code a physician row holds, with its classification; an unlisted code fails."""
    return cls.classification_lookup(_physician_slots(spark, tables_dir), _lookup(spark, tables_dir))


def distinct_classifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each physician row's distinct classifications, sorted."""
    return cls.distinct_classifications(_physician_slots(spark, tables_dir), _lookup(spark, tables_dir))


def classification_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physician rows per (state, classification), each row once per classification."""
    return cls.classification_counts(_physician_slots(spark, tables_dir), _lookup(spark, tables_dir))


def classification_counts_all_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification counts reading every filled slot instead of stopping at the first gap."""
    return cls.classification_counts(_physician_slots(spark, tables_dir), _lookup(spark, tables_dir), stop_at_gap=False)


def top_classification_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most common physician classification of each state, ties to the smaller name."""
    return cls.top_classification_per_state(classification_counts(spark, tables_dir))


def top_classification_per_state_all_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top classification per state, reading every filled slot."""
    return cls.top_classification_per_state(classification_counts_all_slots(spark, tables_dir))


def domestic_top_classification_per_state(spark: SparkSession, tables_dir: str, domestic_codes: tuple[str, ...] = ()) -> DataFrame:
    """Top classification per state over physician rows located inside the country.

    A row is domestic when its country code is null, or one of
    ``domestic_codes`` (for example ``("US",)``) when given.
    """
    domestic = F.col("country_code").isNull()
    if domestic_codes:
        domestic = domestic | F.col("country_code").isin(list(domestic_codes))
    rows = _physician_slots(spark, tables_dir, extra=("country_code",)).filter(domestic)
    return cls.top_classification_per_state(cls.classification_counts(rows, _lookup(spark, tables_dir)))


def top3_classifications_per_state(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each state's three most common physician classifications, ranked."""
    ranked = cls.top_per_group(classification_counts(spark, tables_dir), k)
    return ranked.select("state", F.col("rank").cast("int").alias("rank"), "classification", "n")


def classification_share_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each state's physician rows holding each classification."""
    return cls.classification_share_per_state(_physician_slots(spark, tables_dir), _lookup(spark, tables_dir))


def load_taxonomy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code list as one classification per code."""
    return _lookup(spark, tables_dir)


def unknown_taxonomy_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used in the registry that the code list lacks, with their slot counts."""
    return cls.unknown_taxonomy_codes(tables.providers(spark, tables_dir), _lookup(spark, tables_dir))


def duplicate_taxonomy_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes listed more than once in the code list, and the classification used."""
    return cls.duplicate_taxonomy_codes(tables.taxonomy(spark, tables_dir))


def taxonomy_slot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows with an empty slot before a filled one, and the codes it hides."""
    return cls.taxonomy_slot_gaps(tables.providers(spark, tables_dir))

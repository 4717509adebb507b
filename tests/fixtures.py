"""Small registry tables built by the tests.

Provider numbers, names, addresses and taxonomy codes below are made up for
the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provider_analytics.schema import ADDRESS_COLUMNS, TAXONOMY_SLOTS

PROVIDER_COLUMNS = ["npi", *ADDRESS_COLUMNS, *TAXONOMY_SLOTS, "enumeration_date", "last_update_date", "deactivation_date", "reactivation_date"]

# Edge-case registry: (npi, state, line 1, line 2, {slot: code}, enumerated, deactivated, reactivated)
EDGE_ROWS = [
    ("1", "CA", "1 A ST", None, {1: "20A", 2: "20B"}, "01/05/2010", None, None),
    ("2", "CA", "1 A ST", None, {1: "20C", 2: "39A"}, "01/05/2010", "06/01/2016", None),
    ("3", "CA", "1 A ST", None, {1: "20A", 3: "20C"}, "03/12/2017", None, None),
    ("4", "CA", "1 A ST", "STE 2", {2: "20C"}, "03/10/2017", None, None),
    ("5", "NY", "2 B ST", None, {1: "20C"}, "02/01/2012", "03/11/2017", "03/14/2017"),
    ("6", "NY", "2 B ST", None, {1: "20A", 2: "103TA"}, "03/15/2017", None, None),
    ("7", "TX", "3 C ST", None, {1: "20A"}, "03/13/2017", None, None),
    ("8", "APO, AP", "4 D ST", None, {1: "20C"}, "01/01/2011", None, None),
    ("9", None, None, None, {1: "20A"}, None, None, None),
    ("10", "CA", "5 E ST", None, {1: "103TA"}, "01/01/2011", None, None),
    ("11", "CA", "5 E ST", None, {15: "103TA"}, "01/01/2011", None, None),
]

EDGE_TAXONOMY = [
    ("20A", "Internal Medicine"),
    ("20B", "Internal Medicine"),
    ("20C", "Family Medicine"),
    ("103TA", "Psychologist"),
    ("39A", "Student"),
]


def provider_row(npi, state, line1, line2, codes, enumerated, deactivated, reactivated, **extra):
    values = {
        "npi": npi,
        "address_line1": line1,
        "address_line2": line2,
        "city": "TOWN" if line1 else None,
        "state": state,
        "postal_code": "00001" if line1 else None,
        "country_code": None,
        "enumeration_date": enumerated,
        "last_update_date": enumerated,
        "deactivation_date": deactivated,
        "reactivation_date": reactivated,
    }
    for i in range(1, 16):
        values[f"taxonomy_code_{i}"] = codes.get(i)
    values.update(extra)
    return tuple(values[c] for c in PROVIDER_COLUMNS)


def providers_frame(spark: SparkSession, rows) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in PROVIDER_COLUMNS)
    return spark.createDataFrame([provider_row(*r) if not isinstance(r, dict) else provider_row(**r) for r in rows], schema)


def taxonomy_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "code string, classification string")


def deactivations_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "npi string, deactivation_date string")


def write_tables(spark: SparkSession, folder: str, providers, taxonomy=EDGE_TAXONOMY, deactivations=()) -> str:
    providers_frame(spark, providers).coalesce(1).write.parquet(f"{folder}/providers.parquet")
    taxonomy_frame(spark, list(taxonomy)).coalesce(1).write.parquet(f"{folder}/taxonomy.parquet")
    deactivations_frame(spark, list(deactivations)).coalesce(1).write.parquet(f"{folder}/deactivations.parquet")
    return folder

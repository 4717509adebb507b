"""Reading corpus tables, naming rows and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored once in the session's shared checkpoint folder and read back.

    The stored rows cut the lineage: a lost executor costs a re-read, not the
    work that made them, and values drawn once (row numbers) stay as they are.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_hash(*columns: Column) -> Column:
    """A number for a row's content; with the row's id it names the row even where ids repeat or are null."""
    return F.xxhash64(*columns)


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``_id`` and ``_row``, null ids included."""
    return (left["_row"] == right["_row"]) & left["_id"].eqNullSafe(right["_id"])


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())

"""Headered CSV in and out, every column as text.

Options follow RFC 4180: a field holding a comma, quote or line break is
quoted and inner quotes are doubled (Spark's default escape is a backslash,
which mis-splits ``"a ""b"", c"``).  White space is written and read as is, so
``'FL '`` survives a round trip; an unquoted empty field reads back as null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a CSV file or folder."""
    return spark.read.options(**READ_OPTIONS).csv(path).columns


def read_csv_strings(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    multi_line: bool = False,
    rename: Mapping[str, str] | None = None,
    empty_as_null: bool = True,
) -> DataFrame:
    """Reads a headered CSV with every column as a nullable string.

    The schema is built from the header, so no type inference pass runs.
    ``multi_line`` allows quoted line breaks but makes each file one task;
    leave it off for a single large file without them.  ``rename`` maps raw
    headers to canonical names; ``columns`` then selects by canonical name.
    An empty quoted field is null unless ``empty_as_null`` is off.
    """
    header = read_header(spark, path)
    reader = spark.read.option("multiLine", "true" if multi_line else "false")
    df = _renamed(_text_columns(reader, header, empty_as_null).csv(path), header, rename, empty_as_null)
    return df if columns is None else df.select(*columns)


def stream_csv_strings(
    spark: SparkSession, path: str, header_path: str, rename: Mapping[str, str], max_files_per_trigger: int
) -> DataFrame:
    """:func:`read_csv_strings` over the CSV files arriving under ``path``, all with the header of ``header_path``."""
    header = read_header(spark, header_path)
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    return _renamed(_text_columns(reader, header, empty_as_null=True).csv(path), header, rename, empty_as_null=True)


def _text_columns(reader, header: list[str], empty_as_null: bool):
    """A batch or stream reader of headered CSV with the given columns as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    # What an unquoted empty field is read as; a quoted one is ''.
    return reader.options(**READ_OPTIONS).option("nullValue", "" if empty_as_null else "\0").schema(schema)


def _renamed(df: DataFrame, header: list[str], rename: Mapping[str, str] | None, empty_as_null: bool) -> DataFrame:
    value = lambda c: F.nullif(F.col(f"`{c}`"), F.lit("")) if empty_as_null else F.col(f"`{c}`")
    return df.select(*[value(c).alias((rename or {}).get(c, c)) for c in header])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes ``df`` as a headered CSV folder, one part file per partition."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)

"""The five report files and the readers that turn wide reports back into
labelled long series (the data behind the practice-size bar chart and the
daily headcount line chart)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.sinks.files import write_single_csv, write_single_text
from provider_analytics.sources.csv import read_csv_strings, read_header

MOST_PSYCHOLOGISTS = "most_psychologists"
PRACTICES_WITH_3 = "practices_with_3_physicians"
TOP_CLASSIFICATIONS = "top_classifications_per_state"
SIZE_DISTRIBUTION = "dist.csv"
DAILY_SERIES = "practices_over_time.csv"
REPORT_FILES = (MOST_PSYCHOLOGISTS, PRACTICES_WITH_3, TOP_CLASSIFICATIONS, SIZE_DISTRIBUTION, DAILY_SERIES)


def most_psychologists_line(most: DataFrame) -> DataFrame:
    """(report, line): ``(TX,84)``.  A null state prints as ``null``; no psychologist row means no line."""
    value = F.concat(F.lit("("), F.coalesce(F.col("state"), F.lit("null")), F.lit(","), F.col("n").cast("string"), F.lit(")"))
    return most.select(F.lit(MOST_PSYCHOLOGISTS).alias("report"), value.alias("line"))


def literal_lines(most: DataFrame, count3: DataFrame) -> DataFrame:
    """(report, line) for the two one-value reports: ``(TX,84)`` and ``29``."""
    count_line = count3.select(F.lit(PRACTICES_WITH_3).alias("report"), F.col("n").cast("string").alias("line"))
    return most_psychologists_line(most).unionByName(count_line)


def write_literals(lines: DataFrame, out_dir: str) -> None:
    """Writes each (report, line) row as a one-line file named after its report."""
    for report in (MOST_PSYCHOLOGISTS, PRACTICES_WITH_3):
        write_single_text(lines.filter(F.col("report") == report).select("line"), f"{out_dir}/{report}")


def classification_rows(top: DataFrame) -> DataFrame:
    """The rows of the classification report: non-null states, n as count."""
    return top.filter(F.col("state").isNotNull()).select("state", "classification", F.col("n").alias("count"))


def write_classifications(top: DataFrame, path: str) -> None:
    """Writes the top-classification report (non-null states) as one CSV file."""
    write_single_csv(classification_rows(top), path, order_by=["state"])


def write_size_distribution(dist: DataFrame, path: str) -> None:
    """Writes the size distribution report as one CSV file."""
    write_single_csv(dist.select("state", "sole", "small", "medium", "large"), path, order_by=["state"])


def day_labels(start: dt.date, n: int) -> list[str]:
    """``yyyy-MM-dd`` labels of the ``n`` days from ``start``."""
    return [(start + dt.timedelta(days=i)).isoformat() for i in range(n)]


def wide_daily_series(series: DataFrame, start: dt.date, n: int, array_col: str = "daily_headcount") -> DataFrame:
    """state plus one ``yyyy-MM-dd`` column per window day, from a per-state array."""
    return series.select(
        "state", *[F.col(array_col)[i].alias(label) for i, label in enumerate(day_labels(start, n))]
    )


def write_daily_series(series: DataFrame, path: str, start: dt.date, n: int) -> None:
    """Writes the wide daily report: state, then one column per day."""
    write_single_csv(wide_daily_series(series, start, n), path, order_by=["state"])


def read_literal(spark: SparkSession, out_dir: str, report: str) -> DataFrame:
    """(report, line) of a one-value report file; no row when it is empty.

    The value may hold line breaks, so the file is read whole.
    """
    text = spark.read.text(f"{out_dir}/{report}", wholetext=True).filter(F.col("value") != "")
    return text.select(F.lit(report).alias("report"), F.regexp_replace("value", r"\n\z", "").alias("line"))


def read_counts_csv(spark: SparkSession, path: str, count_columns: list[str]) -> DataFrame:
    """A report CSV with the named columns cast to integers."""
    df = read_csv_strings(spark, path, multi_line=True, empty_as_null=False)
    return df.select(*[F.col(c).cast("long").alias(c) if c in count_columns else F.col(c) for c in df.columns])


def read_daily_series(spark: SparkSession, path: str) -> DataFrame:
    """(state, daily_headcount) from the wide daily report, days in column order."""
    df = read_csv_strings(spark, path, multi_line=True, empty_as_null=False)
    days = [c for c in df.columns if c != "state"]
    return df.select("state", F.array(*[F.col(f"`{d}`").cast("long") for d in days]).alias("daily_headcount"))


def read_report_series(spark: SparkSession, path: str, report: str) -> DataFrame:
    """(report, state, series, value) for every non-state cell of a wide report."""
    columns = read_header(spark, path)
    df = read_csv_strings(spark, path, multi_line=True, empty_as_null=False)
    series = [c for c in columns if c != "state"]
    long = df.unpivot("state", series, "series", "value")
    return long.select(
        F.lit(report).alias("report"), "state", "series", F.col("value").cast("long").alias("value")
    )

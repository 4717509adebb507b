"""Whole-registry views: activity as of a day, enumeration trends, repeated
records and the current record of each provider number."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provider_analytics.functions.dates import parse_mdy
from provider_analytics.functions.rows import packed, unpacked

#: Rows that one task ranks, about; they take some 70 MB.
PART_ROWS = 125_000
#: A number is frequent from this many rows on, and so that at most ``MOST_FREQUENT`` numbers are.
FREQUENT_ROWS, MOST_FREQUENT = 1000, 10_000


def is_active_on(as_of: dt.date) -> Column:
    """True for a row that is active on ``as_of``; never null, and malformed dates count as missing.

    A row is active when enumerated on or before the day and not deactivated
    on or before it without a reactivation on or before it.
    """
    day = F.lit(as_of)
    enumerated = F.coalesce(parse_mdy("enumeration_date") <= day, F.lit(False))
    react = parse_mdy("reactivation_date")
    deactivated = F.coalesce(parse_mdy("deactivation_date") <= day, F.lit(False)) & (react.isNull() | (react > day))
    return enumerated & ~deactivated


def active_providers_as_of(providers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per state, rows active on ``as_of`` (:func:`is_active_on`)."""
    return (
        providers.filter(is_active_on(as_of))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("active"))
    )


def monthly_enumerations(providers: DataFrame) -> DataFrame:
    """Per (state, month): rows enumerated in that month; undated rows are left out."""
    day = parse_mdy("enumeration_date")
    return (
        providers.select("state", F.trunc(day, "month").alias("month"))
        .filter(F.col("month").isNotNull())
        .groupBy("state", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def row_fingerprint(columns: list[str]) -> Column:
    """A 128-bit fingerprint of a row: two 64-bit xxHash values.

    Each hash covers every value and a null flag per column, so a null and an
    empty string differ, as do values moved between columns; the second hash
    reads the columns in the opposite order.  Two different versions of one
    provider number share a fingerprint with probability about 2^-128.
    """
    values = [F.col(c) for c in columns]
    flags = [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*values, *flags).alias("h1"), F.xxhash64(*flags, *reversed(values)).alias("h2"))


def repeated_npis(providers: DataFrame) -> DataFrame:
    """Provider numbers on two or more rows: their rows and distinct versions.

    Rows travel as a 16-byte fingerprint instead of their 70 columns, so the
    shuffle stays narrow however wide the registry is.
    """
    return (
        providers.select("npi", row_fingerprint(providers.columns).alias("fp"))
        .groupBy("npi")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("fp").alias("versions"))
        .filter(F.col("rows") >= 2)
    )


def _first(rows: DataFrame) -> DataFrame:
    """Of each number's rows, as ``_updated`` and ``_row`` tell, the one that :func:`latest_records` picks."""
    w = Window.partitionBy("npi").orderBy(F.col("_updated").desc_nulls_last(), "_row")
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def _latest(providers: DataFrame, *values: Column) -> DataFrame:
    """``npi``, ``values`` and, as ``_row``, the other columns packed, of each number's row that :func:`latest_records` picks.

    A row travels and is sorted as one text, not as its 70 columns, most of
    which are empty.  Rows are sorted only after they have moved, in parts that
    fit in memory however large the registry is.  Numbers with very many rows
    are reduced to one row each before that.
    """
    n_rows = providers.count()
    row = packed([c for c in providers.columns if c != "npi"])
    rows = providers.select("npi", parse_mdy("last_update_date").alias("_updated"), row.alias("_row"), *values)
    counts = providers.groupBy(F.col("npi").alias("_npi")).agg(F.count(F.lit(1)).alias("_n"))
    frequent = F.broadcast(counts.where(F.col("_n") >= max(FREQUENT_ROWS, n_rows // MOST_FREQUENT)).select("_npi"))
    same = F.col("npi").eqNullSafe(F.col("_npi"))
    reduced = rows.join(frequent, same, "left_anti").union(_first(rows.join(frequent, same, "left_semi")))
    parts = n_rows // PART_ROWS
    enough = parts <= int(providers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _first(reduced.repartition("npi") if enough else reduced.repartition(parts, "npi")).drop("_updated")


def latest_records(providers: DataFrame) -> DataFrame:
    """One row per npi: the row with the latest ``last_update_date``.

    A missing or malformed update date sorts lowest; ties go to the row that is
    smallest over all columns in table order (binary order, nulls last), so
    exact repeats collapse and reruns pick the same row.  A number with very many
    rows sends one row per task.  All columns are text.
    """
    at = {c: i for i, c in enumerate(c for c in providers.columns if c != "npi")}
    records = _latest(providers).select("npi", unpacked(F.col("_row")).alias("_values"))
    return records.select(*["npi" if c == "npi" else F.col("_values")[at[c]].alias(c) for c in providers.columns])


def latest_values(providers: DataFrame, *values: Column) -> DataFrame:
    """``npi`` and ``values``, named expressions over a row, of the :func:`latest_records`."""
    return _latest(providers, *values).drop("_row")


def retention(providers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per enumeration year, how many rows were still active one, two and more years later.

    A row counts on each anniversary of its enumeration up to ``as_of``; after
    29 February that is 28 February where need be.  It is ``active`` on a day
    unless deactivated by then without a reactivation by then.  Rows without a
    valid enumeration date are left out; other malformed dates count as missing.
    """
    enumerated, deactivated, reactivated = F.col("enumerated"), F.col("deactivated"), F.col("reactivated")
    # Rows with the same three dates share their fate: count them before they fan out over the years.
    dates = (
        providers.select(
            parse_mdy("enumeration_date").alias("enumerated"), parse_mdy("deactivation_date").alias("deactivated"), parse_mdy("reactivation_date").alias("reactivated")
        )
        .where(enumerated <= F.lit(as_of))
        .groupBy("enumerated", "deactivated", "reactivated")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    span = F.lit(as_of.year) - F.year(enumerated)
    anniversary = F.add_months(enumerated, F.col("years") * 12)
    gone = F.coalesce(deactivated <= anniversary, F.lit(False)) & (reactivated.isNull() | (reactivated > anniversary))
    counts = (
        dates.select("*", F.explode(F.when(span >= 1, F.sequence(F.lit(1), span))).alias("years"))
        .where(anniversary <= F.lit(as_of))
        .groupBy(F.year(enumerated).alias("enumeration_year"), "years")
        .agg(F.sum("rows").alias("physicians"), F.sum(F.when(gone, 0).otherwise(F.col("rows"))).alias("active"))
    )
    return counts.withColumn("retention", F.col("active") / F.col("physicians"))

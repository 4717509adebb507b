"""Practices: physicians grouped by their exact business-location address.

A practice is one distinct combination of the six address fields, compared
exactly with null equal to null, so rows with no address at all form one
practice.  Its size is its number of physician rows.

Every operator here starts from :func:`practice_sizes`, one hash aggregation
keyed on the address.  Partial aggregation runs before the shuffle, so a site
holding a large share of all rows costs one row per map task, not one task
holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provider_analytics.functions.addresses import cleaned_field
from provider_analytics.functions.practices import bucket_test, size_bucket
from provider_analytics.schema import ADDRESS_COLUMNS, REPORT_STATES, SIZE_BUCKETS


def practice_address(physicians: DataFrame) -> DataFrame:
    """Each physician row's practice key, unchanged."""
    return physicians.select("npi", *ADDRESS_COLUMNS)


def practice_sizes(physicians: DataFrame, key: list[str] = ADDRESS_COLUMNS) -> DataFrame:
    """One row per practice: the key fields and ``practice_size``."""
    return physicians.groupBy(*key).agg(F.count(F.lit(1)).alias("practice_size"))


def practices_of_size(sizes: DataFrame, size: int = 3) -> DataFrame:
    """Practices with exactly ``size`` physician rows."""
    return sizes.filter(F.col("practice_size") == F.lit(size))


def practice_count(sizes: DataFrame) -> DataFrame:
    """One row: ``n``, the number of practices."""
    return sizes.agg(F.count(F.lit(1)).alias("n"))


def count_of_size(sizes: DataFrame, size: int = 3) -> DataFrame:
    """One row: ``n``, the number of practices of exactly ``size`` rows (0 if none)."""
    return sizes.agg(F.count_if(F.col("practice_size") == F.lit(size)).alias("n"))


def practices_per_state(sizes: DataFrame) -> DataFrame:
    """Per state value: distinct practices and physician rows."""
    return sizes.groupBy("state").agg(
        F.count(F.lit(1)).alias("practices"),
        F.sum("practice_size").cast("long").alias("physicians"),
    )


def with_size_bucket(sizes: DataFrame, buckets=SIZE_BUCKETS) -> DataFrame:
    """Adds ``bucket``: sole, small, medium or large."""
    return sizes.withColumn("bucket", size_bucket(F.col("practice_size"), buckets))


def size_histogram(sizes: DataFrame, buckets=SIZE_BUCKETS) -> DataFrame:
    """Per non-null state: practice count in each size bucket, 0 when empty."""
    size = F.col("practice_size")
    return (
        sizes.filter(F.col("state").isNotNull())
        .groupBy("state")
        .agg(*[F.count_if(bucket_test(size, low, high)).alias(label) for label, low, high in buckets])
    )


def practice_size_distribution(sizes: DataFrame, states: Iterable[str] = REPORT_STATES, buckets=SIZE_BUCKETS) -> DataFrame:
    """:func:`size_histogram` for the listed states only.

    The state test sits on a grouping column, so the optimizer moves it below
    the practice aggregation and into the scan.
    """
    return size_histogram(sizes.filter(F.col("state").isin(list(states))), buckets)


def practice_size_frequency(sizes: DataFrame) -> DataFrame:
    """How many practices have each exact size."""
    return sizes.groupBy("practice_size").agg(F.count(F.lit(1)).alias("practices"))


def largest_practices(sizes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest practices, ranked 1..k; ties by address, nulls last.

    ``orderBy().limit()`` keeps a top-k per partition before the final merge;
    the rank window then runs over at most ``k`` rows.
    """
    order = [F.col("practice_size").desc(), *[F.col(c).asc_nulls_last() for c in ADDRESS_COLUMNS]]
    top = sizes.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def approx_practices_per_state(physicians: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct practices per state value, with no address shuffle.

    A HyperLogLog++ sketch per state is merged across tasks, so the only
    shuffle carries one sketch per state and task.  The address enters the
    sketch as one 64-bit hash of its fields and a null flag per field, so
    moving a null between fields changes the key.
    """
    key = F.xxhash64(*[F.col(c) for c in ADDRESS_COLUMNS], *[F.col(c).isNull() for c in ADDRESS_COLUMNS])
    return physicians.groupBy("state").agg(F.approx_count_distinct(key, rsd).alias("practices"))


def approx_size_quantiles(sizes: DataFrame, states: Iterable[str] = REPORT_STATES, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 practice size per listed state.

    ``percentile_approx`` keeps a mergeable sketch per state; with
    ``accuracy`` 10,000 the rank error is at most 0.01 % of the practices.
    """
    q = F.percentile_approx("practice_size", [0.5, 0.9, 0.99], accuracy)
    return (
        sizes.filter(F.col("state").isin(list(states)))
        .groupBy("state")
        .agg(q.alias("q"))
        .select(
            "state",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def address_variants(sizes: DataFrame) -> DataFrame:
    """Practices whose addresses differ from another one's only by spelling.

    Each comes as stored, with its ``physicians``, its site (the address without
    spelling differences, as ``site_`` fields) and ``site_practices``, the
    practices of that site.  Sites without any address are left out.
    """
    site = [f"site_{c}" for c in ADDRESS_COLUMNS]
    cleaned = sizes.select(
        *ADDRESS_COLUMNS, F.col("practice_size").alias("physicians"), *[cleaned_field(c).alias(s) for c, s in zip(ADDRESS_COLUMNS, site)]
    ).where(F.coalesce(*site).isNotNull())
    return cleaned.withColumn("site_practices", F.count(F.lit(1)).over(Window.partitionBy(*site))).where("site_practices >= 2")

"""Where physician specialties are missing, and which of them practise together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provider_analytics.functions.taxonomy import codes_until_gap, filled_codes
from provider_analytics.operators.classifications import counts_from_combinations, with_classification
from provider_analytics.operators.registry import is_active_on, latest_values
from provider_analytics.schema import ADDRESS_COLUMNS, PHYSICIAN_PREFIX
from provider_analytics.session import stored

POSTAL_CODE = r"^[0-9]{5}(-?[0-9]{4})?\z"


def specialty_gaps(providers: DataFrame, lookup: DataFrame, as_of: dt.date) -> DataFrame:
    """Active physicians per three-digit postal area and physician classification, 0 where there are none.

    Counts current records in the country that are active on ``as_of``.  An
    area is listed if any provider is there; a classification if a physician
    code of ``lookup`` (code, classification) has it.  A physician code that
    ``lookup`` lacks fails the job.
    """
    domestic = F.coalesce("country_code", F.lit("")).isin("", "US") & F.col("postal_code").rlike(POSTAL_CODE)
    codes = F.array_sort(F.array_distinct(F.filter(filled_codes(), lambda c: c.startswith(PHYSICIAN_PREFIX))))
    area = F.when(is_active_on(as_of) & domestic, F.substring("postal_code", 1, 3)).alias("state")
    current = latest_values(providers.where("npi is not null"), area, codes.alias("codes")).where("state is not null")
    # Few distinct code lists stand for all records of an area.
    held = stored(
        current.groupBy("state", "codes").agg(F.count(F.lit(1)).alias("rows")), "area-codes"
    )
    counts = counts_from_combinations(held, lookup).where("classification is not null")
    listed = lookup.where(F.col("code").startswith(PHYSICIAN_PREFIX)).agg(F.collect_set("classification"))
    none = held.select("state").distinct().select("state", F.explode(listed.scalar()).alias("classification"), F.lit(0).cast("long").alias("n"))
    return counts.union(none).groupBy(F.col("state").alias("area"), "classification").agg(F.sum("n").alias("physicians"))


def specialty_pairs(physicians: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pairs of classifications that different physicians of one practice hold.

    Only practices with two provider numbers or more count.  ``practices`` house
    the pair, ``practices_a`` and ``practices_b`` each one of it, and ``lift``
    tells how much oftener the pair occurs than if they were independent.

    A practice is reduced to one entry per classification, with the smallest and
    the largest number holding it: a pair lacks a second physician only if all
    four are the same.  So a practice's entries grow with the code list, not
    with its physicians.
    """
    rows = physicians.where(F.coalesce(*ADDRESS_COLUMNS).isNotNull()).select("npi", *ADDRESS_COLUMNS, F.explode_outer(codes_until_gap()).alias("code"))
    holders = lambda low, high: (F.min(low).alias("low"), F.max(high).alias("high"))
    by_code = rows.groupBy(*ADDRESS_COLUMNS, "code").agg(*holders("npi", "npi"))
    by_class = with_classification(by_code, lookup).groupBy(*ADDRESS_COLUMNS, "classification").agg(*holders("low", "high"))
    entry = F.when(F.col("classification").isNotNull(), F.struct("classification", "low", "high"))
    practices = stored(
        by_class.groupBy(*ADDRESS_COLUMNS)
        .agg(F.array_sort(F.collect_list(entry)).alias("held"), *holders("low", "high"))
        .where("low < high")
        .select("held"),
        "practice-classifications",
    )
    two_physicians = lambda a, b: (F.least(a["low"], b["low"]) < F.greatest(a["high"], b["high"]))
    later = lambda a, i: F.filter(F.slice("held", i + 2, F.size("held")), lambda b: two_physicians(a, b))
    pairs = F.flatten(F.transform("held", lambda a, i: F.transform(later(a, i), lambda b: F.struct(a["classification"].alias("a"), b["classification"].alias("b")))))
    housed = practices.select(F.inline(pairs)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("practices"))
    single = practices.select(F.explode("held.classification").alias("c")).groupBy("c").agg(F.count(F.lit(1)).alias("n"))
    n = F.lit(practices.count())
    return (
        housed.join(single.toDF("a", "practices_a"), "a")
        .join(single.toDF("b", "practices_b"), "b")
        .select(
            F.col("a").alias("classification_a"), F.col("b").alias("classification_b"), "practices", "practices_a", "practices_b",
            (F.col("practices") * n / (F.col("practices_a") * F.col("practices_b"))).cast("double").alias("lift"),
        )
    )

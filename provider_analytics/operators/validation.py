"""Judges registry rows by several rules in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provider_analytics.functions.dates import is_malformed, parse_mdy
from provider_analytics.functions.taxonomy import filled_codes
from provider_analytics.schema import LIFECYCLE_DATES

RULES = ("npi", "malformed_date", "date_order", "unknown_code", "no_code")

#: Digits that precede a provider number in its checksum.
NPI_PREFIX = "80840"

#: A code list up to this length is compared row by row, a longer one is joined.
MOST_CODES = 10_000


def has_valid_npi() -> Column:
    """True for ten digits whose Luhn checksum, after the prefix, holds; never null."""
    return F.coalesce(F.col("npi").rlike(r"^[0-9]{10}\z") & F.call_function("luhn_check", F.concat(F.lit(NPI_PREFIX), "npi")), F.lit(False))


def _with_unknown_code(providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Adds ``_unknown_code``: whether a row holds a code that the code list lacks."""
    listed = taxonomy.select("code").where("code is not null").distinct()
    codes = [row.code for row in listed.limit(MOST_CODES + 1).collect()]
    if len(codes) <= MOST_CODES:
        return providers.withColumn("_unknown_code", F.exists(filled_codes(), lambda code: ~code.isin(codes)))
    # Far fewer distinct lists of codes than rows: judge those, then mark the rows that hold them.
    rows = providers.withColumn("_codes", filled_codes())
    held = rows.select("_codes").distinct().select("_codes", F.explode("_codes").alias("code"))
    unknown = held.join(listed, "code", "left_anti").select("_codes").distinct().withColumn("_unknown_code", F.lit(True))
    return rows.join(unknown, "_codes", "left").drop("_codes").withColumn("_unknown_code", F.coalesce("_unknown_code", F.lit(False)))


def with_broken_rules(providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``providers`` with ``broken_rules``, the rules that a row breaks, in the order of ``RULES``.

    ``npi``: not ten digits with a right checksum.  ``malformed_date``: a
    lifecycle date is present but no real ``M/d/yyyy`` day.  ``date_order``:
    deactivated before enumerated, or reactivated before deactivated.
    ``unknown_code``: a taxonomy code that the code list lacks.  ``no_code``: no
    taxonomy code at all.
    """
    enumerated, deactivated, reactivated = [parse_mdy(c) for c in LIFECYCLE_DATES]
    malformed = F.lit(False)
    for c in LIFECYCLE_DATES:
        malformed = malformed | is_malformed(c)
    broken = {
        "npi": ~has_valid_npi(),
        "malformed_date": malformed,
        "date_order": (deactivated < enumerated) | (reactivated < deactivated),
        "unknown_code": F.col("_unknown_code"),
        "no_code": F.size(filled_codes()) == 0,
    }
    rules = F.array_compact(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in RULES]))
    return _with_unknown_code(providers, taxonomy).withColumn("broken_rules", rules).drop("_unknown_code")


def rule_counts(judged: DataFrame) -> DataFrame:
    """One row per rule: how many of the rows break it, 0 if none."""
    counts = [F.struct(F.lit(rule).alias("rule"), F.count_if(F.array_contains("broken_rules", rule)).alias("n")) for rule in RULES]
    return judged.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))

"""The deactivation report against the registry, joined on provider number.

The report grows with the registry, so no side carries a broadcast hint:
Spark broadcasts the report only while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides on
``npi`` (only the few columns the join needs), with adaptive execution
splitting a skewed number.  Where only counts are wanted, both sides are
aggregated per key first so a hot number never multiplies into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provider_analytics.functions.dates import parse_mdy
from provider_analytics.operators.registry import latest_records
from provider_analytics.schema import LIFECYCLE_DATES


def _report(deactivations: DataFrame) -> DataFrame:
    return deactivations.select("npi", parse_mdy("deactivation_date").alias("report_date"))


def _registry(providers: DataFrame) -> DataFrame:
    return providers.select("npi", parse_mdy("deactivation_date").alias("registry_date"), "state")


def match_deactivations(deactivations: DataFrame, providers: DataFrame) -> DataFrame:
    """Every (report line, registry row) pair with equal npi.

    The output holds lines x rows pairs per number by definition, so a number
    repeated on both sides multiplies; use :func:`deactivation_date_mismatches`
    or per-key counts when only totals are needed.
    """
    return _report(deactivations).join(_registry(providers), "npi", "inner").select(
        "npi", "report_date", "registry_date", "state"
    )


def unmatched_deactivations(deactivations: DataFrame, providers: DataFrame) -> DataFrame:
    """Report numbers no registry row carries, with their report line count.

    The registry side is reduced to distinct numbers first; that aggregation
    combines map-side, so a number on a large share of registry rows reaches
    the join once per task instead of once per row.
    """
    lines = deactivations.groupBy("npi").agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(providers.select("npi").distinct(), "npi", "left_anti")


def deactivation_date_mismatches(deactivations: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct (npi, report_date, registry_date) among matched pairs whose dates differ.

    ``pairs`` is how many (report line, registry row) pairs give the row; a
    null date differs from any date and two nulls are equal.
    """
    report = _report(deactivations).groupBy("npi", "report_date").agg(F.count(F.lit(1)).alias("_a"))
    registry = (
        _registry(providers).groupBy("npi", "registry_date").agg(F.count(F.lit(1)).alias("_b"))
    )
    return (
        report.join(registry, "npi", "inner")
        .filter(~F.col("report_date").eqNullSafe(F.col("registry_date")))
        .select("npi", "report_date", "registry_date", (F.col("_a") * F.col("_b")).alias("pairs"))
    )


def reconciled_records(providers: DataFrame, deactivations: DataFrame) -> DataFrame:
    """Each provider's current record with its lifecycle dates typed and corrected by the report.

    The latest valid date that the report has for a number replaces an earlier
    or missing ``deactivation_date``, and then a ``reactivation_date`` before it
    becomes null; ``corrected`` tells where that happened.  Applying the report
    again changes no date.  Rows without a number are left out.
    """
    reported = _report(deactivations).groupBy("npi").agg(F.max("report_date").alias("_reported"))
    dated = latest_records(providers.where("npi is not null")).withColumns({c: parse_mdy(c) for c in LIFECYCLE_DATES})
    deactivated, reactivated, day = F.col("deactivation_date"), F.col("reactivation_date"), F.col("_reported")
    corrected = day.isNotNull() & (deactivated.isNull() | (day > deactivated))
    return dated.join(reported, "npi", "left").withColumns({
        "corrected": corrected,
        "deactivation_date": F.when(corrected, day).otherwise(deactivated),
        "reactivation_date": F.when(~(corrected & F.coalesce(reactivated < day, F.lit(False))), reactivated),
    }).drop("_reported")


def inapplicable_lines(providers: DataFrame, deactivations: DataFrame) -> DataFrame:
    """Report lines as stored that can't be applied, with the ``reason``: ``unknown_npi`` or ``invalid_date``."""
    known = providers.select("npi").distinct().withColumn("_known", F.lit(True))
    reason = F.when(F.col("_known").isNull(), "unknown_npi").when(parse_mdy("deactivation_date").isNull(), "invalid_date")
    return deactivations.join(known, "npi", "left").withColumn("reason", reason).drop("_known").where("reason is not null")

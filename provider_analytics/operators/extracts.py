"""Two extracts of one registry: its history, and what changed between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provider_analytics.functions.addresses import cleaned_field
from provider_analytics.functions.dates import parse_mdy
from provider_analytics.functions.states import state_code
from provider_analytics.functions.taxonomy import has_code_prefix_flag
from provider_analytics.operators.registry import latest_records, latest_values
from provider_analytics.schema import ADDRESS_COLUMNS, PHYSICIAN_PREFIX


def undated_versions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows of both extracts without a valid ``last_update_date``, with the ``extract`` they come from."""
    undated = parse_mdy("last_update_date").isNull()
    rows = [df.select(*later.columns, F.lit(name).alias("extract")) for name, df in (("earlier", earlier), ("later", later))]
    return rows[0].where(undated).union(rows[1].where(undated))


def registry_history(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Every dated version of each provider's record, with the days it was valid.

    ``valid_from`` is the version's ``last_update_date``; ``valid_to`` is the
    next version's, exclusive, and null for the newest.  Has the columns of
    ``later``.  Of several rows with one number and date, one from the later
    extract counts, then the smallest over all columns (binary order, nulls
    last).  Rows without a valid date are left out (:func:`undated_versions`).
    """
    columns = later.columns
    rows = earlier.select(*columns, F.lit(1).alias("_extract")).union(later.select(*columns, F.lit(0)))
    version = Window.partitionBy("npi", "valid_from").orderBy("_extract", *[F.col(c).asc_nulls_last() for c in columns])
    versions = (
        rows.withColumn("valid_from", parse_mdy("last_update_date"))
        .where(F.col("valid_from").isNotNull())
        .withColumn("_rank", F.row_number().over(version))
        .where(F.col("_rank") == 1)
    )
    next_version = F.lead("valid_from").over(Window.partitionBy("npi").orderBy("valid_from"))
    return versions.select("npi", "valid_from", next_version.alias("valid_to"), *[c for c in columns if c != "npi"])


def history_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The version of each record that was valid on ``day``."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))


def _inactive(side: str | None = None) -> Column:
    """True for a record, or the one in the struct ``side``, with a valid deactivation date and no valid reactivation date."""
    date = lambda c: parse_mdy(f"{side}.{c}" if side else c)
    return date("deactivation_date").isNotNull() & date("reactivation_date").isNull()


def _current_records(earlier: DataFrame, later: DataFrame, how: str) -> DataFrame:
    """The current records of both extracts side by side, as structs ``was`` and ``now``; null where an extract lacks the npi."""
    side = lambda df, name: latest_records(df.where("npi is not null")).select("npi", F.struct(*later.columns).alias(name))
    return side(earlier, "was").join(side(later, "now"), "npi", how)


def registry_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Providers that were added, removed, changed, deactivated or reactivated between two extracts.

    Compares each number's current record in the columns of ``later``, null and
    '' being equal.  ``changed_columns`` names those that differ, none for added
    and removed providers.  ``state`` is the later record's, or else the earlier
    one's.  Numbers whose records agree are left out, and so are rows without a
    number.
    """
    value = lambda side, c: F.nullif(F.col(f"{side}.{c}"), F.lit(""))
    differs = [F.when(~value("was", c).eqNullSafe(value("now", c)), F.lit(c)) for c in later.columns]
    both = F.col("was").isNotNull() & F.col("now").isNotNull()
    change = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("now").isNull(), "removed")
        .when(~_inactive("was") & _inactive("now"), "deactivated")
        .when(_inactive("was") & ~_inactive("now"), "reactivated")
        .otherwise("changed")
    )
    return (
        _current_records(earlier, later, "full")
        .withColumn("changed_columns", F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>")))
        .where(~both | (F.size("changed_columns") > 0))
        .select("npi", change.alias("change"), "changed_columns", F.when(F.col("now").isNull(), F.col("was.state")).otherwise(F.col("now.state")).alias("state"))
    )


def physician_state_moves(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """How many physicians moved from each state to each other one between two extracts.

    Counts provider numbers whose current records in both extracts hold a
    physician code and name two different states; a respelled state is no move.
    """
    state = F.when(has_code_prefix_flag(PHYSICIAN_PREFIX), state_code(F.col("state")))
    side = lambda df, name: latest_values(df.where("npi is not null"), state.alias(name)).where(F.col(name).isNotNull())
    return side(earlier, "from_state").join(side(later, "to_state"), "npi").where("from_state != to_state").groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("physicians"))


def practice_growth(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Sites that physicians joined or departed from one extract to the next.

    A site is a practice address without differences in spelling, as ``site_``
    fields.  ``before`` and ``after`` count the provider numbers there whose
    current record holds a physician code and isn't deactivated; ``joined`` are
    those there in the later extract only, ``departed`` in the earlier one only.
    Records without any address are at no site.

    Each provider has one record per extract, so one join on the number pairs
    them, and a large site costs one row per task in the count that follows.
    """
    site = [f"site_{c}" for c in ADDRESS_COLUMNS]

    def places(extract: DataFrame, name: str) -> DataFrame:
        place = F.when(has_code_prefix_flag(PHYSICIAN_PREFIX) & ~_inactive(), F.struct(*[cleaned_field(c).alias(s) for c, s in zip(ADDRESS_COLUMNS, site)]))
        located = F.coalesce(*[F.col(name)[s] for s in site]).isNotNull()
        return latest_values(extract.where("npi is not null"), place.alias(name)).where(located)

    was, now, stayed = F.col("was"), F.col("now"), F.col("was").eqNullSafe(F.col("now"))
    presence = lambda place, before, after: F.struct(place.alias("site"), before.cast("long").alias("before"), after.cast("long").alias("after"))
    at = F.array(presence(was, F.lit(1), stayed), F.when(~stayed, presence(now, F.lit(0), F.lit(1))))
    counts = (
        places(earlier, "was").join(places(later, "now"), "npi", "full")
        .select(F.explode(at).alias("at"))
        .where("at.site is not null")
        .groupBy(*[F.col(f"at.site.{s}").alias(s) for s in site])
        .agg(
            F.sum("at.before").alias("before"),
            F.sum("at.after").alias("after"),
            F.count_if(F.col("at.before") == 0).alias("joined"),
            F.count_if(F.col("at.after") == 0).alias("departed"),
        )
        .where("joined > 0 or departed > 0")
    )
    change = (
        F.when(F.col("before") == 0, "opened")
        .when(F.col("after") == 0, "closed")
        .when(F.col("after") > F.col("before"), "grew")
        .when(F.col("after") < F.col("before"), "shrank")
        .otherwise("same_size")
    )
    return counts.withColumn("change", change)

"""Who practises: the directory of active physicians, and licences that several providers claim."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provider_analytics.functions.states import LOWER, UPPER, state_code
from provider_analytics.functions.taxonomy import has_code_prefix_flag, slot_is_empty
from provider_analytics.operators.registry import is_active_on, latest_values
from provider_analytics.schema import ADDRESS_COLUMNS, PHYSICIAN_PREFIX, SLOT_COUNT

NAME_COLUMNS = ["organization_name", "last_name", "first_name", "credential"]
LICENCE_SLOTS = (1, 2, 3)


def main_code() -> Column:
    """The code in the first filled slot that is marked as primary, or else in the first filled slot."""
    slots = range(1, SLOT_COUNT + 1)
    filled = [F.when(~slot_is_empty(F.col(f"taxonomy_code_{i}")), F.col(f"taxonomy_code_{i}")) for i in slots]
    return F.coalesce(*[F.when(F.col(f"primary_taxonomy_switch_{i}") == "Y", code) for i, code in zip(slots, filled)], *filled)


def provider_directory(providers: DataFrame, taxonomy: DataFrame, as_of: dt.date) -> DataFrame:
    """One entry per provider number whose current record is a physician's and active on ``as_of``.

    Holds the name, the main specialty and the practice address.  Of several
    rows of the code list with one code, the greatest classification counts,
    then the greatest specialization.  A main specialty that the list lacks
    fails the job.  Rows without a number are left out.
    """
    listed_here = has_code_prefix_flag(PHYSICIAN_PREFIX) & is_active_on(as_of)
    copied = [F.col(c) for c in (*NAME_COLUMNS, *ADDRESS_COLUMNS, "practice_phone")]
    # Only entries need their values; other records take part in the ranking without them.
    entry = F.when(listed_here, F.struct(main_code().alias("code"), *copied)).alias("entry")
    entries = latest_values(providers.where("npi is not null"), entry).where("entry is not null").select("npi", "entry.*")
    listed = taxonomy.groupBy("code").agg(F.max(F.struct("classification", "specialization")).alias("_listed"))
    unlisted = F.raise_error(F.concat(F.lit("main specialty not in the code list: '"), F.col("code"), F.lit("'")))
    known = lambda c: F.when(F.col("_listed").isNull(), unlisted).otherwise(F.col(f"_listed.{c}")).alias(c)
    return entries.join(listed, "code", "left").select(
        "npi", *NAME_COLUMNS, "code", known("classification"), known("specialization"), *ADDRESS_COLUMNS, "practice_phone"
    )


def shared_licences(providers: DataFrame) -> DataFrame:
    """Licences that the current records of at least two provider numbers hold.

    A licence is a number, of which ASCII letters (in upper case) and digits
    count, with the postal code of its state; without either it is skipped.
    ``npis`` lists the holders in ascending order.  ``same_name`` is true if all
    of them have one last and one first name, apart from the case of A-Z and
    outer spaces, and false if any of these names is missing.
    """
    upper = lambda c: F.translate(c, LOWER, UPPER)
    name = lambda c: F.nullif(F.trim(upper(F.col(c))), F.lit(""))
    both_names = F.when(name("last_name").isNotNull() & name("first_name").isNotNull(), F.struct(name("last_name"), name("first_name")))
    licences = F.array(*[
        F.struct(
            state_code(F.col(f"license_state_{i}")).alias("license_state"),
            upper(F.regexp_replace(f"license_number_{i}", "[^A-Za-z0-9]", "")).alias("license_number"),
        )
        for i in LICENCE_SLOTS
    ])
    usable = F.filter(F.array_distinct(licences), lambda x: x["license_state"].isNotNull() & (x["license_number"] != ""))
    current = latest_values(providers.where("npi is not null"), both_names.alias("name"), usable.alias("licences"))
    return (
        current.select("npi", "name", F.inline("licences"))
        .groupBy("license_state", "license_number")
        .agg(
            F.array_sort(F.collect_set("npi")).alias("npis"),
            ((F.count("name") == F.count(F.lit(1))) & F.coalesce(F.min("name") == F.max("name"), F.lit(False))).alias("same_name"),
        )
        .where(F.size("npis") >= 2)
    )

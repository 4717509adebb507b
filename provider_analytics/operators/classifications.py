"""Taxonomy classifications of physician rows.

Each physician row yields taxonomy codes (slot 1 up to the first empty slot,
or every filled slot), each code maps to one classification through the code
list (the greatest when a code is listed twice), and a row counts once per
distinct classification.  A yielded code the list does not hold fails the job.

Plan: rows are first reduced to (state, code list) combinations with a row
count, a hash aggregation that combines map-side, so a hot state or a hot
code costs one row per task.  Only those combinations are exploded and joined
to the code list, deduplicated per combination (already partitioned on it, so
without a new shuffle) and summed per (state, classification).  The code-list
join carries no broadcast hint: Spark broadcasts it when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by
adaptive execution) and otherwise plans a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provider_analytics.functions.taxonomy import codes_until_gap, filled_codes, slot_is_empty
from provider_analytics.schema import TAXONOMY_SLOTS


def _unknown_code(code: Column) -> Column:
    return F.raise_error(F.concat(F.lit("taxonomy code not in the code list: '"), code, F.lit("'")))


def _known_lookup(lookup: DataFrame) -> DataFrame:
    return lookup.select("code", "classification", F.lit(True).alias("_known"))


UNKNOWN_POLICIES = ("error", "skip")


def _checked_classification(on_unknown: str = "error") -> Column:
    """The joined classification; an unlisted code fails the job, or with
    ``on_unknown="skip"`` is left out of the row's classifications."""
    if on_unknown not in UNKNOWN_POLICIES:
        raise ValueError(f"on_unknown must be one of {UNKNOWN_POLICIES}")
    if on_unknown == "skip":
        return F.col("classification")
    return F.when(F.col("_known").isNull(), _unknown_code(F.col("code"))).otherwise(F.col("classification"))


def _listed(on_unknown: str) -> Column:
    return F.lit(True) if on_unknown == "error" else F.col("_known").isNotNull()


def with_classification(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """``rows`` with the ``classification`` of their ``code``, null where that is null; an unlisted code fails the job."""
    unlisted = F.col("code").isNotNull() & F.col("_known").isNull()
    classification = F.when(unlisted, _unknown_code(F.col("code"))).otherwise(F.col("classification"))
    return rows.join(_known_lookup(lookup), "code", "left").select(*rows.columns, classification.alias("classification"))


def read_codes(stop_at_gap: bool = True) -> Column:
    """The codes a row yields: up to the first empty slot, or every filled slot."""
    return codes_until_gap() if stop_at_gap else filled_codes()


def taxonomy_codes(physicians: DataFrame) -> DataFrame:
    """npi, state and the codes read up to the first empty slot, in slot order."""
    return physicians.select("npi", "state", codes_until_gap().alias("codes"))


def explode_codes(physicians: DataFrame) -> DataFrame:
    """One row per code read up to the first empty slot: npi, state, slot, code."""
    return physicians.select("npi", "state", F.posexplode(codes_until_gap()).alias("pos", "code")).select(
        "npi", "state", (F.col("pos") + 1).cast("int").alias("slot"), "code"
    )


def classification_lookup(physicians: DataFrame, lookup: DataFrame, on_unknown: str = "error") -> DataFrame:
    """Each code read, with its classification: npi, state, slot, code, classification.

    With ``on_unknown="skip"`` an unlisted code keeps its row with a null
    classification.
    """
    joined = explode_codes(physicians).join(_known_lookup(lookup), "code", "left")
    return joined.select("npi", "state", "slot", "code", _checked_classification(on_unknown).alias("classification"))


def code_combinations(rows: DataFrame, stop_at_gap: bool = True) -> DataFrame:
    """(state, codes, rows): how many rows of each state yield each code list."""
    return (
        rows.select("state", read_codes(stop_at_gap).alias("codes"))
        .groupBy("state", "codes")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def counts_from_combinations(combos: DataFrame, lookup: DataFrame, on_unknown: str = "error") -> DataFrame:
    """(state, classification, n) from :func:`code_combinations`."""
    pairs = combos.select("state", "codes", "rows", F.explode(F.array_distinct("codes")).alias("code"))
    classified = (
        pairs.join(_known_lookup(lookup), "code", "left")
        .filter(_listed(on_unknown))
        .select("state", "codes", "rows", _checked_classification(on_unknown).alias("classification"))
    )
    per_combination = classified.groupBy("state", "codes", "classification").agg(F.max("rows").alias("rows"))
    return per_combination.groupBy("state", "classification").agg(F.sum("rows").cast("long").alias("n"))


def classification_counts(
    physicians: DataFrame, lookup: DataFrame, stop_at_gap: bool = True, on_unknown: str = "error"
) -> DataFrame:
    """Physician rows per (state, classification), each row once per classification."""
    return counts_from_combinations(code_combinations(physicians, stop_at_gap), lookup, on_unknown)


def code_list_classifications(code_lists: DataFrame, lookup: DataFrame, on_unknown: str = "error") -> DataFrame:
    """(codes, classifications) for each distinct non-empty code list in ``code_lists``.

    ``classifications`` is sorted ascending with a null classification last.
    Groups hold at most one entry per slot.
    """
    lists = code_lists.select("codes").filter(F.size("codes") > 0).distinct()
    pairs = lists.select("codes", F.explode(F.array_distinct("codes")).alias("code"))
    classified = (
        pairs.join(_known_lookup(lookup), "code", "left")
        .filter(_listed(on_unknown))
        .select("codes", F.struct(_checked_classification(on_unknown).alias("c")).alias("_entry"))
    )
    grouped = classified.groupBy("codes").agg(F.array_distinct(F.collect_list("_entry")).alias("_entries"))
    return grouped.select("codes", F.array_sort(F.transform("_entries", lambda e: e["c"])).alias("classifications"))


def distinct_classifications(physicians: DataFrame, lookup: DataFrame, on_unknown: str = "error", salts: int = 32) -> DataFrame:
    """Rows yielding a code, with their distinct classifications sorted ascending.

    Classifications are worked out once per distinct code list and joined back
    to the rows on the list.  Many physicians share a few lists, so each list's
    rows are dealt to ``salts`` groups by their number, and its classifications
    are repeated for each.
    """
    rows = physicians.select("npi", "state", codes_until_gap().alias("codes")).filter(F.size("codes") > 0)
    classes = code_list_classifications(rows, lookup, on_unknown)
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64("npi", "state"), F.lit(salts)).cast("int"))
    repeated = classes.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, ["codes", "salt"]).select("npi", "state", "classifications")


def top_per_group(counts: DataFrame, k: int = 1, group: str = "state", item: str = "classification", value: str = "n") -> DataFrame:
    """The ``k`` items of largest ``value`` per group, ties to the smaller item.

    ``row_number() <= k`` plans a per-partition limit before the final one, and
    runs over counts that are already aggregated.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(item).asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_classification_per_state(counts: DataFrame) -> DataFrame:
    """(state, classification, n): the top classification of each state."""
    return top_per_group(counts, 1).select("state", "classification", "n")


def classification_share_per_state(physicians: DataFrame, lookup: DataFrame, on_unknown: str = "error") -> DataFrame:
    """n, the state's physician rows, and their ratio, for each (state, classification).

    Both figures come from one set of (state, code list) combinations; the
    join pairs two aggregated frames, one row per state on the right.
    """
    combos = code_combinations(physicians)
    counts = counts_from_combinations(combos, lookup, on_unknown)
    totals = combos.groupBy(F.col("state").alias("_state")).agg(F.sum("rows").cast("long").alias("physicians"))
    joined = counts.join(totals, counts["state"].eqNullSafe(totals["_state"]))
    return joined.select(
        "state",
        "classification",
        "n",
        "physicians",
        (F.col("n") / F.col("physicians")).cast("double").alias("share"),
    )


def unknown_taxonomy_codes(providers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Codes in any registry slot that the code list lacks, with their slot count.

    Codes are counted first (map-side partial counts), so the anti join runs on
    one row per distinct code instead of one per slot.
    """
    codes = F.filter(F.array(*[F.col(s) for s in TAXONOMY_SLOTS]), lambda x: ~slot_is_empty(x))
    uses = providers.select(F.explode(codes).alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("uses"))
    return uses.join(lookup.select("code"), "code", "left_anti")


def duplicate_taxonomy_codes(taxonomy: DataFrame) -> DataFrame:
    """Codes listed more than once: row count, distinct classifications, the one used."""
    return (
        taxonomy.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("classification").alias("classifications"),
            F.max("classification").alias("chosen"),
        )
        .filter(F.col("rows") >= 2)
    )


def taxonomy_slot_gaps(providers: DataFrame) -> DataFrame:
    """Rows with an empty slot before a filled one: npi, first_gap, hidden_codes."""
    slots = F.array(*[F.col(s) for s in TAXONOMY_SLOTS])
    gap = F.array_position(F.transform(slots, slot_is_empty), True).cast("int")
    hidden = F.size(F.filter(slots, lambda x, i: (i >= F.col("first_gap")) & ~slot_is_empty(x))).cast("int")
    return (
        providers.select("npi", gap.alias("first_gap"), *TAXONOMY_SLOTS)
        .select("npi", "first_gap", hidden.alias("hidden_codes"))
        .filter((F.col("first_gap") > 0) & (F.col("hidden_codes") > 0))
    )

"""Column expressions over the fifteen taxonomy slots of a registry row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from provider_analytics.schema import TAXONOMY_SLOTS


def has_code_prefix(prefix: str, slots: Sequence[str] = TAXONOMY_SLOTS) -> Column:
    """True when any slot starts with ``prefix`` (case-sensitive, untrimmed).

    Built as an OR of ``startswith`` tests so the whole predicate is pushed to
    the Parquet reader as ``StringStartsWith`` filters.  The result is null
    (not false) when nothing matches and a slot is null; that is harmless in a
    filter, and :func:`has_code_prefix_flag` gives a two-valued version.
    """
    test = None
    for slot in slots:
        term = F.col(slot).startswith(prefix)
        test = term if test is None else (test | term)
    return test


def has_code_prefix_flag(prefix: str, slots: Sequence[str] = TAXONOMY_SLOTS) -> Column:
    """:func:`has_code_prefix` with null read as false."""
    return F.coalesce(has_code_prefix(prefix, slots), F.lit(False))


def slot_is_empty(c: Column) -> Column:
    """True for a null or ``''`` slot; never null."""
    return c.isNull() | (F.coalesce(c, F.lit("")) == F.lit(""))


def slot_array(slots: Sequence[str] = TAXONOMY_SLOTS) -> Column:
    """The slots as one array column, in slot order."""
    return F.array(*[F.col(s) for s in slots])


def first_empty_slot(slots: Sequence[str] = TAXONOMY_SLOTS) -> Column:
    """1-based number of the first empty slot, 0 when every slot is filled."""
    return F.array_position(F.transform(slot_array(slots), slot_is_empty), True).cast("int")


def codes_until_gap(slots: Sequence[str] = TAXONOMY_SLOTS) -> Column:
    """The codes from slot 1 up to, not including, the first empty slot."""
    gap = F.coalesce(*[F.when(slot_is_empty(F.col(s)), F.lit(i)) for i, s in enumerate(slots)], F.lit(len(slots)))
    return F.slice(slot_array(slots), F.lit(1), gap)


def filled_codes(slots: Sequence[str] = TAXONOMY_SLOTS) -> Column:
    """Every non-empty code in slot order, gaps skipped."""
    return F.filter(slot_array(slots), lambda x: ~slot_is_empty(x))

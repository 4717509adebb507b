"""Registry date fields: ``M/d/yyyy`` text into ``DateType``.

A value is a date when it has a one- or two-digit month and day, a four-digit
year and names a real calendar day.  Null and ``''`` mean "no date"; anything
else (``02/30/2015``, ``12/31/16``, ``2016-07-04``, ``N/A``, a blank) is
malformed.  The parse is a regular-expression guard plus ``try_to_date``, both
JVM-side expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MDY_FORMAT = "M/d/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True for null or the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def parse_mdy(c: Column | str) -> Column:
    """The date, or null when the value is missing or malformed."""
    c = _col(c)
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, MDY_FORMAT))


def is_malformed(c: Column | str) -> Column:
    """True when a value is present but is not a valid date; never null."""
    c = _col(c)
    return F.coalesce(~is_missing(c) & parse_mdy(c).isNull(), F.lit(False))


def strict_mdy(c: Column | str, field: str) -> Column:
    """The date, null when missing; a malformed value fails the query.

    Use it only after the filter that selects the rows whose dates matter:
    the error fires for the rows that reach this expression.
    """
    c = _col(c)
    message = F.concat(F.lit(f"malformed {field}: '"), c, F.lit("'"))
    return F.when(is_malformed(c), F.raise_error(message)).otherwise(parse_mdy(c))

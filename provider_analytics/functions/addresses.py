"""Practice addresses without their differences in spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_LINES = ("address_line1", "address_line2")


def cleaned_field(name: str) -> Column:
    """An address field in upper case with single spaces, or null if that leaves nothing.

    In address lines the word SUITE becomes STE; a postal code of nine digits
    keeps the first five.
    """
    value = F.trim(F.regexp_replace(F.upper(name), " +", " "))
    if name in ADDRESS_LINES:
        value = F.regexp_replace(value, "(?<![^ ])SUITE(?![^ ])", "STE")
    if name == "postal_code":
        value = F.regexp_replace(value, r"^([0-9]{5})-?[0-9]{4}\z", "$1")
    return F.nullif(value, F.lit(""))

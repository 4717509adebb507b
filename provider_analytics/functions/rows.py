"""Whole rows as one text, which moves and sorts with far fewer bytes than many columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All sort before any other character.  Within values, END and VALUE are written as two characters.
END, VALUE, NULL = "\x00", "\x01", "\x02"
ESCAPED = ((VALUE, VALUE + NULL), (END, VALUE + VALUE))


def packed(columns: list[str]) -> Column:
    """The text ``columns`` in one text that sorts as they do one after the other (binary order, nulls last)."""
    def field(value: Column) -> Column:
        for plain, escaped in ESCAPED:
            value = F.replace(value, F.lit(plain), F.lit(escaped))
        return F.coalesce(F.concat(F.lit(VALUE), value), F.lit(NULL))

    return F.concat_ws(END, *[field(F.col(c)) for c in columns])


def unpacked(row: Column) -> Column:
    """The values of a :func:`packed` row, as an array."""
    def value(field: Column) -> Column:
        text = F.substring(field, 2, 2**31 - 1)
        for plain, escaped in reversed(ESCAPED):
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return F.when(field != NULL, text)

    return F.transform(F.split(row, END), value)

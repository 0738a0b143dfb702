"""Words of a text as SQL expressions.

A word is a maximal run of characters other than space and the control
characters tab to carriage return; the same rule as in `wordhash`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once."""
    return F.transform(F.array(value), body)[0]


def word_array(text: Column) -> Column:
    """All words in order; empty for a null text."""

    def inner(parts: Column) -> Column:
        """Without the empty parts before a leading gap and after a trailing one."""
        lead = F.when(parts[0] == "", 1).otherwise(0)
        trail = F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
        return F.slice(parts, lead + 1, F.size(parts) - lead - trail)

    return let(F.split(F.coalesce(text, F.lit("")), GAP), inner)

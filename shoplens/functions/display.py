"""Display texts for comparison reports.

Rounding follows the double's exact binary value, half to even, as Java's
DecimalFormat does; 2.675 gives '2.67'. A NULL input gives a NULL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(value: Column | str, decimals: int) -> Column:
    """Fixed decimals without thousands separators."""
    return F.regexp_replace(F.format_number(_col(value), decimals), ",", "")


def seconds_text(seconds: Column | str) -> Column:
    """'14340.00 sec (≈ 239.0 min)'."""
    s = _col(seconds)
    return F.concat(plain_number(s, 2), F.lit(" sec (≈ "), plain_number(s / 60, 1), F.lit(" min)"))


def count_text(value: Column | str) -> Column:
    """'789,012,345'."""
    return F.format_number(_col(value), 0)


def money_text(amount: Column | str) -> Column:
    """'1,234.50'."""
    return F.format_number(_col(amount), 2)


def ratio_text(ratio: Column | str) -> Column:
    """'1.14x'."""
    return F.concat(plain_number(ratio, 2), F.lit("x"))


def percent_text(pct: Column | str) -> Column:
    """'12.1%' or '-100.0%'."""
    return F.concat(plain_number(pct, 1), F.lit("%"))

"""Strict, JVM-side parsers for the text fields of the event log.

Every helper returns a Column built from Spark's built-in functions, so the
parsing runs inside whole-stage code generation and never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time as sent: exactly YYYY-MM-DDTHH:MM:SS, no zone, no padding.
ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A 64-bit integer written as an optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(text: Column | str) -> Column:
    """Timestamp without zone for text written exactly ``YYYY-MM-DDTHH:MM:SS``.

    Any other spelling, an impossible calendar date, hour 24 or second 60
    gives NULL. No session time zone is involved. The text is read once, as
    Spark may repeat the whole expression wherever its result is used.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_SECONDS), t.try_cast("timestamp_ntz"))


def strict_date(text: Column | str) -> Column:
    """Calendar date of a strictly valid event time, else NULL."""
    return F.to_date(strict_timestamp(text))


def parse_long(text: Column | str) -> Column:
    """64-bit integer from text: sign and digits only, NULL on overflow or junk."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_price(text: Column | str) -> Column:
    """Finite double from decimal text such as ``19.99`` or ``-1.5e2``.

    ``abc``, ``N/A``, ``12,50``, ``$19.99``, ``NaN`` and ``1e400`` give NULL.
    """
    t = _col(text)
    d = t.try_cast("double")
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_TEXT) & finite, d)


def epoch_seconds(ntz: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-free timestamp without a fraction, without any time zone."""
    since = _col(ntz) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return since.cast("interval second").cast("bigint")


def epoch_micros(ntz: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-free timestamp, without any time zone.

    Spark's own timestamp difference converts zone-free values through the
    session time zone, which shifts times in daylight-saving gaps and overlaps;
    this builds the count from the calendar fields instead.
    """
    t = _col(ntz)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    whole = days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return whole * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")

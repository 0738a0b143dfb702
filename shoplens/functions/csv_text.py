"""CSV line tokenizing with Spark's regular expressions.

A landed CSV line is split into fields by one JVM-side regular expression:
fields are comma-separated, a field may be wrapped in double quotes, and a
quote inside a quoted field is doubled. Quoted fields may hold commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header line of a landed event file.
HEADER = "id,user_id,event_type,product_id,category,price,country,event_time"
# Field names bound by position.
FIELDS = ["id", "user_id", "event_type", "product_id", "category", "price", "country", "event_time"]
# One field: a quoted field with doubled inner quotes, or any run of non-commas.
# Possessive repeats keep the stack flat however long a field is.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    text = _col(line)
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def is_header(line: Column | str) -> Column:
    """True for the header, with or without a leading byte order mark."""
    return strip_cr(line).isin(HEADER, BOM + HEADER)


def is_blank(line: Column | str) -> Column:
    return strip_cr(line) == ""


def raw_fields(line: Column | str) -> Column:
    """Array of the raw (still quoted) fields of a line without its carriage return.

    Lines without any double quote, nearly all of them, are split on commas
    directly; only quoted lines go through the field regular expression.
    """
    body = strip_cr(line)
    quoted = F.instr(body, '"') > 0
    return F.when(quoted, F.regexp_extract_all(body, F.lit(FIELD_PATTERN), 1)).otherwise(F.split(body, ",", -1))


def unquote(field: Column) -> Column:
    """Field text: outer quotes removed, doubled quotes made single, empty as NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))

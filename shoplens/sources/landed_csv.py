"""Landed event CSV: typed rows, validation problems and per-file statistics.

Lines are tokenized on the JVM (see :mod:`shoplens.functions.csv_text`) and
bound by position to the fixed eight-column schema; nothing is inferred.
Spark's own CSV reader is not used for typing because it turns ``NaN`` and
``1e400`` into doubles and cannot report which line broke which rule; the
same parser serves the landed-lines table and raw files read as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import csv_text
from shoplens.functions.parse import parse_long, parse_price, strict_timestamp

TYPED_COLUMNS = [
    "id", "user_id", "event_type", "product_id", "category", "price", "country", "event_time",
]


def with_line_kind(lines: DataFrame) -> DataFrame:
    """Adds ``kind``: 'header', 'blank' or 'data'."""
    kind = (
        F.when(csv_text.is_header("line"), "header")
        .when(csv_text.is_blank("line"), "blank")
        .otherwise("data")
    )
    return lines.withColumn("kind", kind)


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their field count, field texts, typed values and first problem.

    Each step is its own projection over columns of the previous one, so a
    line is tokenized once and every field parsed once, whatever uses them.
    """
    data = with_line_kind(lines).where(F.col("kind") == "data")
    raw = data.withColumn("__raw", csv_text.raw_fields("line"))
    texts = raw.select(
        "*",
        F.size("__raw").alias("__fields"),
        *[csv_text.unquote(F.get(F.col("__raw"), i)).alias(f"__t{i}") for i in range(len(TYPED_COLUMNS))],
    )
    t = [F.col(f"__t{i}") for i in range(len(TYPED_COLUMNS))]
    typed = texts.select(
        "*",
        parse_long(t[0]).alias("id"),
        parse_long(t[1]).alias("user_id"),
        t[2].alias("event_type"),
        parse_long(t[3]).alias("product_id"),
        t[4].alias("category"),
        parse_price(t[5]).alias("price"),
        t[6].alias("country"),
        t[7].alias("event_time"),
        strict_timestamp(t[7]).isNull().alias("__bad_time"),
    )

    def broken(text: Column, value: str) -> Column:
        return text.isNotNull() & F.col(value).isNull()

    problem = (
        F.when(F.col("__fields") != len(TYPED_COLUMNS), "field_count")
        .when(F.col("id").isNull(), "bad_id")
        .when(broken(t[1], "user_id") | broken(t[3], "product_id") | broken(t[5], "price"), "bad_number")
        .when(t[7].isNotNull() & F.col("__bad_time"), "bad_time")
    )
    return typed.withColumn("problem", problem)


def typed_events(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One typed row per data line: headers and blank lines are skipped.

    Missing and empty fields are NULL, fields past the eighth are dropped, ids
    that are not 64-bit integers and prices that are not finite decimals are
    NULL, and text keeps its case, spaces and Unicode form.
    """
    return parse_data_lines(lines).select(*keep, *TYPED_COLUMNS)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every data line that breaks the event schema, with the first problem found.

    Problems in order: field_count (not 8 fields), bad_id (empty or not a
    64-bit integer), bad_number (user_id or product_id not a 64-bit integer,
    price not a finite decimal), bad_time (not a real YYYY-MM-DDTHH:MM:SS).
    """
    return (
        parse_data_lines(lines)
        .where(F.col("problem").isNotNull())
        .select("file_name", "line_no", "problem", "line")
    )


def file_stats(lines: DataFrame) -> DataFrame:
    """Per file: all, header, blank, data and bad lines, and whether line 1 is a header.

    Data lines are parsed in one branch and the per-kind counts of all lines
    in another, then both small per-file results are joined.
    """
    kinds = with_line_kind(lines)
    kind = F.col("kind")
    counts = kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "header").alias("header_lines"),
        F.count_if(kind == "blank").alias("blank_lines"),
        F.count_if(kind == "data").alias("data_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, kind == "header")), F.lit(False)).alias("first_header"),
    )
    bad = parse_data_lines(lines).groupBy("file_name").agg(F.count_if(F.col("problem").isNotNull()).alias("bad_lines"))
    return counts.join(bad, "file_name", "left").select(
        "file_name", "lines", "header_lines", "blank_lines", "data_lines",
        F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"), "first_header",
    )


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed events from landed CSV files (a file, folder or glob), read as text lines.

    The result has the fixed schema plus ``file_name``; no schema inference
    takes place and each file is split by Spark across tasks as usual.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )
    return typed_events(lines, keep=("file_name",))

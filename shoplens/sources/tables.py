"""Readers for the stored tables of the event analytics service.

Every reader takes the folder that holds the tables and passes an explicit
schema, so no read infers types and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOP_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

EVENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RUN_FILES_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("body", T.StringType())]
)

SETTING_TYPE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("workload", T.StringType()),
        T.StructField("run_seq", T.LongType()),
        T.StructField("master", T.StringType()),
        T.StructField("wall_clock_sec", T.DoubleType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("input_path", T.StringType()),
        T.StructField("settings", T.ArrayType(SETTING_TYPE)),
    ]
)

SUMMARY_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("group_key", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
    ]
)

SCHEMAS = {
    "shop_events": SHOP_EVENTS_SCHEMA,
    "event_lines": EVENT_LINES_SCHEMA,
    "run_files": RUN_FILES_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "summary_rows": SUMMARY_ROWS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def shop_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_events")


def event_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_lines")


def run_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_files")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")


def summary_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "summary_rows")

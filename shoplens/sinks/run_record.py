"""Nested run records: the row count and both summaries of a run in one JSON document."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.modes import mode_of
from shoplens.sinks.files import write_text_file

# Settings a run records; unset ones are recorded as '<default>'.
RECORDED_SETTINGS = [
    "spark.master",
    "spark.app.name",
    "spark.driver.memory",
    "spark.executor.memory",
    "spark.executor.cores",
    "spark.cores.max",
    "spark.default.parallelism",
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
]
DEFAULT_MARK = "<default>"


def effective_settings(spark: SparkSession) -> dict[str, str]:
    """The recorded settings' effective values in this session, '<default>' where unset."""
    conf = spark.sparkContext.getConf()
    out = {}
    for key in RECORDED_SETTINGS:
        value = spark.conf.get(key, None) or conf.get(key, None)  # what was changed in the session counts
        out[key] = value if value is not None else DEFAULT_MARK
    return out


def pack_record(
    combined: DataFrame, master: str, input_path: str, elapsed_sec: float, settings: dict[str, str]
) -> DataFrame:
    """One-row record from a combined summary (dimension, group_key, measures).

    The arrays hold one element per country and per category, sorted by key
    with NULL first; the collect is bounded by the number of groups, which is
    why high-cardinality summaries are stored as Parquet instead.
    """
    d = F.col("dimension")
    country = F.struct(
        F.col("group_key").alias("country"), "events", "unique_users", "revenue", "avg_price"
    )
    category = F.struct(F.col("group_key").alias("category"), "events", "unique_users", "revenue")
    config = F.create_map(*[x for k, v in sorted(settings.items()) for x in (F.lit(k), F.lit(v))])
    return combined.agg(
        F.coalesce(F.max(F.when(d == "total", F.col("events"))), F.lit(0)).cast("bigint").alias("total_rows"),
        F.sort_array(F.collect_list(F.when(d == "country", country))).alias("by_country"),
        F.sort_array(F.collect_list(F.when(d == "category", category))).alias("by_category"),
    ).select(
        mode_of(F.lit(master)).alias("mode"),
        F.lit(master).alias("master"),
        F.lit(input_path).alias("input"),
        F.lit(round(elapsed_sec, 2)).cast("double").alias("wall_clock_sec"),
        "total_rows",
        config.alias("effective_config"),
        "by_country",
        "by_category",
    )


def _plain(value):
    if hasattr(value, "asDict"):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return value


def write_record(spark: SparkSession, record: DataFrame, results_dir: str, epoch: int | None = None) -> str:
    """Stores the one-row record as indented UTF-8 JSON named ``<mode>_<epoch seconds>.json``.

    NULLs are kept. If another run has taken the second, the next free one is
    used. Returns the written path.
    """
    row = record.first()
    doc = _plain(row)
    text = json.dumps(doc, indent=2, ensure_ascii=False) + "\n"
    second = int(epoch if epoch is not None else time.time())
    while True:
        try:
            return write_text_file(spark, f"{results_dir.rstrip('/')}/{doc['mode']}_{second}.json", text)
        except FileExistsError:
            second += 1

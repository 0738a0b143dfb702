"""Deduplicated event table: the first arrival of every event id, stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.quality import first_arrivals
from shoplens.sinks.files import overwrite_parquet


def write_first_arrivals(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Writes one row per event_id (earliest received_at, least content on ties) and reads it back."""
    overwrite_parquet(first_arrivals(events), path)
    return spark.read.parquet(path)

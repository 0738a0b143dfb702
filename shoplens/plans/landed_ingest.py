"""Batch ingestion of landed CSV lines: typed events plus a quarantine of bad lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sinks.files import overwrite_parquet
from shoplens.sources.landed_csv import TYPED_COLUMNS, parse_data_lines


@dataclass
class IngestOutputs:
    events: DataFrame
    quarantine: DataFrame


def ingest_landed_lines(spark: SparkSession, lines: DataFrame, output_dir: str) -> IngestOutputs:
    """Writes every data line as a typed event to ``events`` and each broken one to ``quarantine``.

    Lines are parsed once; the parsed rows are kept in memory and on disk for
    the two writes (a lost block is recomputed from the lines). Both tables
    are replaced on a rerun.
    """
    out = output_dir.rstrip("/")
    parsed = parse_data_lines(lines).select(
        "file_name", "line_no", *TYPED_COLUMNS, "problem", "line"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        overwrite_parquet(parsed.select("file_name", "line_no", *TYPED_COLUMNS), f"{out}/events")
        overwrite_parquet(
            parsed.where(F.col("problem").isNotNull()).select("file_name", "line_no", "problem", "line"),
            f"{out}/quarantine",
        )
    finally:
        parsed.unpersist()
    return IngestOutputs(spark.read.parquet(f"{out}/events"), spark.read.parquet(f"{out}/quarantine"))

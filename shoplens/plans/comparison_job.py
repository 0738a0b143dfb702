"""The run comparison job over a folder (or table) of stored run records.

Reads every stored record, sets aside files that are not valid JSON records,
lists the newest run per mode, pairs each workload's newest local run with its
newest cluster (else yarn) run, and writes per-key comparison rows for both
summary dimensions plus one summary row per pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import snapshots
from shoplens.plans.summary_job import summarize_landed_lines
from shoplens.sinks.files import overwrite_parquet
from shoplens.sources import run_records


@dataclass
class ComparisonOutputs:
    summary: DataFrame
    comparison: DataFrame
    listing: DataFrame
    rejected: DataFrame


def compare_runs(spark: SparkSession, files: DataFrame, output_dir: str) -> ComparisonOutputs:
    """Writes rejected files, the run listing, per-key comparisons and per-pair summaries.

    Bodies are parsed once into a stored ``records`` table (typed rows plus a
    record flag); every later output reads that table, so JSON is never
    parsed twice and lineage stays short.
    """
    out = output_dir.rstrip("/")
    read = spark.read.parquet
    overwrite_parquet(run_records.parsed_files(files), f"{out}/parsed")
    parsed = read(f"{out}/parsed")
    records = parsed.where("is_record").drop("is_record", "body")
    overwrite_parquet(
        parsed.where(~F.col("is_record")).select("path", "body", run_records.rejection_reason().alias("reason")),
        f"{out}/rejected",
    )
    overwrite_parquet(snapshots.record_listing(records), f"{out}/listing")
    overwrite_parquet(snapshots.comparison_rows(records), f"{out}/comparison")
    overwrite_parquet(snapshots.run_comparison(records, read(f"{out}/comparison")), f"{out}/summary")
    return ComparisonOutputs(
        read(f"{out}/summary"), read(f"{out}/comparison"), read(f"{out}/listing"), read(f"{out}/rejected")
    )


def run_comparison_job(spark: SparkSession, results_dir: str, output_dir: str) -> ComparisonOutputs:
    """Entry point: compare the records stored as files under ``results_dir``."""
    return compare_runs(spark, run_records.read_record_files(spark, results_dir), output_dir)


def compare_modes(
    spark: SparkSession, lines: DataFrame, input_path: str, masters: tuple[str, str], output_dir: str
) -> ComparisonOutputs:
    """Runs the summary job over landed lines once per master, then compares the newest stored records.

    The masters, a local and a cluster one, are recorded as given; both runs use this session.
    """
    out = output_dir.rstrip("/")
    for master in masters:
        summarize_landed_lines(spark, lines, input_path, f"{out}/summaries", f"{out}/results", master)
    return run_comparison_job(spark, f"{out}/results", f"{out}/comparison")

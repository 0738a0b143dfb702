"""Streaming ingestion of landed files: event CSV and run records.

The file stream source records in its checkpoint which files each
micro-batch took, and a batch always takes whole files. Output for a batch is
written to a folder named after its id and replaced on a rerun, so each file
is loaded exactly once and never in part, across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sinks.files import list_names
from shoplens.sinks.versioned import VersionedTable
from shoplens.sources import landed_csv, run_records
from shoplens.streaming.event_streams import _batch_path, batch_limits, run_to_end


def _relative(path_col, root_uri: str):
    prefix = root_uri.rstrip("/") + "/"
    return F.when(path_col.startswith(prefix), F.substring(path_col, len(prefix) + 1, 1 << 30)).otherwise(path_col)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as file metadata reports it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def number_lines(lines: DataFrame) -> DataFrame:
    """Adds 1-based ``line_no`` per file to rows read by the text source, without a sort.

    A file may be split over several tasks. Within a task rows keep file
    order, so the position inside each split comes from
    ``monotonically_increasing_id``; one small aggregate over splits (one row
    per file block) gives every split's first line number.
    """
    pos = F.monotonically_increasing_id()
    tagged = lines.withColumn("__pos", pos)
    splits = tagged.groupBy("file_name", "__block").agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    w = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "__block", "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset")
    )
    return (
        tagged.join(offsets, ["file_name", "__block"])
        .withColumn("line_no", F.col("__offset") + F.col("__pos") - F.col("__first") + 1)
        .drop("__pos", "__block", "__first", "__offset")
    )


def csv_ingest_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                      files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> None:
    """Loads landed CSV files as they arrive into ``events`` and ``quarantine`` tables.

    ``file_name`` is the file's path relative to the landing folder. A line
    ending in a carriage return keeps it in the text source and the parser
    drops it, as for the landed-lines table.
    """
    root_uri = qualified(spark, landing_dir)
    reader = spark.readStream.format("text").option("recursiveFileLookup", True).option("lineSep", "\n")
    stream = reader.options(**batch_limits(files_per_batch, bytes_per_batch)).load(landing_dir).select(
        _relative(F.col("_metadata.file_path"), root_uri).alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("value").alias("line"),
    )
    out = output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).cache()
        try:
            landed_csv.typed_events(lines).write.mode("overwrite").parquet(_batch_path(f"{out}/events", batch_id))
            landed_csv.bad_lines(lines).write.mode("overwrite").parquet(_batch_path(f"{out}/quarantine", batch_id))
        finally:
            lines.unpersist()

    run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_ingested(spark: SparkSession, output_dir: str, part: str = "events") -> DataFrame:
    return spark.read.parquet(f"{output_dir.rstrip('/')}/{part}").drop("batch_id")


LATEST_COLUMNS = ["path", "master", "wall_clock_sec", "total_rows"]


def latest_record_stream(spark: SparkSession, results_dir: str, table_dir: str, checkpoint: str,
                         files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> None:
    """Follows run record files and upserts the newest record per workload and mode.

    Each record file is read whole (a record is one small JSON document). The
    latest-run table is a versioned table whose version is the batch id, so a
    replayed batch rebuilds the same version from the one before it.
    """
    root_uri = qualified(spark, results_dir)
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    stream = reader.options(**batch_limits(files_per_batch, bytes_per_batch)).load(results_dir).select(
        _relative(F.col("_metadata.file_path"), root_uri).alias("path"), F.col("value").alias("body")
    )
    table = VersionedTable(spark, table_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = run_records.records(batch)
        candidates = records.where(F.col("mode").isNotNull()).select(
            run_records.record_workload(records).alias("workload"), "mode", *LATEST_COLUMNS
        )
        previous = table.latest_version(below=batch_id)
        if previous is not None:
            candidates = candidates.unionByName(table.read(version=previous))
        latest = candidates.groupBy("workload", "mode").agg(F.max_by(F.struct(*LATEST_COLUMNS), "path").alias("r"))
        latest = latest.select("workload", "mode", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS])
        applied = table.applied(previous) if previous is not None else []
        table.commit({"data": latest}, applied + [str(batch_id)], batch_id)

    run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_latest_records(spark: SparkSession, table_dir: str) -> DataFrame | None:
    if not list_names(spark, table_dir):
        return None
    return VersionedTable(spark, table_dir).read()

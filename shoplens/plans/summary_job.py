"""The event summary job: row count, country and category summaries, stored.

One scan feeds a single GROUPING SETS aggregate over (country), (category)
and (); its small result is checkpointed to the shared checkpoint folder, and
every output (two Parquet folders, the run record or run-log row) is derived
from that checkpoint instead of rescanning the input. The timed region runs
from the read to the last Parquet write.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.modes import mode_of
from shoplens.functions.money import exact_total, finite, money
from shoplens.sinks.files import list_names, overwrite_parquet
from shoplens.sinks.run_record import effective_settings, pack_record, write_record
from shoplens.sources.landed_csv import read_event_csv, typed_events
from shoplens.sources.tables import RUN_LOG_SCHEMA
from shoplens.storage import checkpoint_root

COMBINED_COLUMNS = ["dimension", "group_key", "events", "unique_users", "revenue", "avg_price"]


def full_summary(events: DataFrame) -> DataFrame:
    """Total, per-country and per-category rows, each with all measures, from one aggregate over one scan.

    Split on grouping_id(), never on a NULL key: a NULL country is a group of
    its own. The total row exists even for an empty input.
    """
    sets = events.groupingSets([["country"], ["category"], []], "country", "category").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("unique_users"),
        exact_total("price").alias("rev"),
        F.count(finite("price")).alias("priced"),
    )
    gid = F.col("gid")
    dimension = F.when(gid == 1, "country").when(gid == 2, "category").otherwise("total")
    key = F.when(gid == 1, F.col("country")).when(gid == 2, F.col("category"))
    revenue = money("rev")
    rows = sets.select(
        dimension.alias("dimension"),
        key.alias("group_key"),
        "events",
        "unique_users",
        revenue.alias("revenue"),
        F.when(gid == 1, F.try_divide(revenue, F.col("priced"))).alias("avg_price"),
    )
    zero_total = events.sparkSession.range(1).select(
        F.lit("total").alias("dimension"),
        F.lit(None).cast("string").alias("group_key"),
        F.lit(0).cast("bigint").alias("events"),
        F.lit(0).cast("bigint").alias("unique_users"),
        F.lit(None).cast("double").alias("revenue"),
        F.lit(None).cast("double").alias("avg_price"),
    )
    keys = ["dimension", "group_key"]
    return (
        rows.unionByName(zero_total)
        .groupBy(*keys)
        .agg(F.sum("events").alias("events"), *[F.max(c).alias(c) for c in ["unique_users", "revenue", "avg_price"]])
    )


def events_only_total(summary: DataFrame) -> DataFrame:
    """The summary with a total row that only counts events."""
    grouped = F.col("dimension") != "total"
    return summary.select(
        "dimension", "group_key", "events",
        *[F.when(grouped, F.col(c)).alias(c) for c in ["unique_users", "revenue", "avg_price"]],
    )


def combined_summary(events: DataFrame) -> DataFrame:
    """The stored summary: the row count, and per country and category all measures."""
    return events_only_total(full_summary(events))


def split_summaries(combined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The by_country and by_category tables, sorted by key with NULL first."""
    d = F.col("dimension")
    by_country = combined.where(d == "country").select(
        F.col("group_key").alias("country"), "events", "unique_users", "revenue", "avg_price"
    ).orderBy(F.asc_nulls_first("country"))
    by_category = combined.where(d == "category").select(
        F.col("group_key").alias("category"), "events", "unique_users", "revenue"
    ).orderBy(F.asc_nulls_first("category"))
    return by_country, by_category


@dataclass
class JobResult:
    full: DataFrame
    total_rows: int
    wall_clock_sec: float
    record_path: str | None = None

    @property
    def combined(self) -> DataFrame:
        return events_only_total(self.full)


def _summarize_and_store(spark: SparkSession, events: DataFrame, output_dir: str) -> tuple[DataFrame, float]:
    checkpoint_root(spark)
    start = time.perf_counter()
    full = full_summary(events).checkpoint(eager=True)
    by_country, by_category = split_summaries(full)
    out = output_dir.rstrip("/")
    overwrite_parquet(by_country, f"{out}/by_country")
    overwrite_parquet(by_category, f"{out}/by_category")
    return full, time.perf_counter() - start


def next_run_seq(spark: SparkSession, run_log_dir: str, workload: str) -> int:
    """One more than the greatest run_seq that the log holds for the workload, from 1."""
    if not list_names(spark, run_log_dir):
        return 1
    runs = spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log_dir).where(F.col("workload") == workload)
    return (runs.agg(F.max("run_seq")).first()[0] or 0) + 1


def typed_log_summary_job(
    spark: SparkSession,
    events: DataFrame,
    input_path: str,
    output_dir: str,
    run_log_dir: str,
    master: str,
    workload: str = "event_summary",
    summary_rows_dir: str | None = None,
) -> JobResult:
    """Summarizes a typed event log, stores both summaries and appends one run-log row.

    The row has the workload and its next run_seq, so the run-log reports can
    list and pair the runs. With ``summary_rows_dir``, the run's country and
    category rows are appended there under its run_id, for reconciliation.
    """
    full, elapsed = _summarize_and_store(spark, events, output_dir)
    total = full.where(F.col("dimension") == "total").first()["events"]
    settings = sorted(effective_settings(spark).items())
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = time.time_ns() // 1000
    run = spark.createDataFrame(
        [(run_id, workload, next_run_seq(spark, run_log_dir, workload), master, round(elapsed, 2), int(total),
          finished, input_path, settings)],
        RUN_LOG_SCHEMA,
    ).withColumn("mode", mode_of("master"))
    if summary_rows_dir is not None:
        rows = full.where(F.col("dimension") != "total").select(F.lit(run_id).alias("run_id"), *COMBINED_COLUMNS)
        rows.write.mode("append").parquet(summary_rows_dir)
    run.write.mode("append").parquet(run_log_dir)
    return JobResult(full, int(total), elapsed)


def event_summary_job(
    spark: SparkSession, events: DataFrame, input_path: str, output_dir: str, results_dir: str, master: str
) -> JobResult:
    """Summarizes typed events from landed CSV, stores both summaries and a JSON run record."""
    full, elapsed = _summarize_and_store(spark, events, output_dir)
    record = pack_record(full, master, input_path, elapsed, effective_settings(spark))
    path = write_record(spark, record, results_dir)
    total = full.where(F.col("dimension") == "total").first()["events"]
    return JobResult(full, int(total), elapsed, path)


def run_event_summary_job(spark: SparkSession, input_path: str, output_dir: str, results_dir: str, master: str) -> JobResult:
    """The job's entry point: read landed CSV files with the fixed schema, then summarize and store."""
    return event_summary_job(spark, read_event_csv(spark, input_path), input_path, output_dir, results_dir, master)


def summarize_landed_lines(
    spark: SparkSession, lines: DataFrame, input_path: str, output_dir: str, results_dir: str, master: str
) -> JobResult:
    """The same job over a table of landed lines (file_name, line_no, line)."""
    return event_summary_job(spark, typed_events(lines), input_path, output_dir, results_dir, master)


COMBINED_SUMMARY_SQL = """
SELECT 'total' AS dimension, NULL AS group_key, count(*) AS events, NULL::BIGINT AS unique_users,
       NULL::DOUBLE AS revenue, NULL::DOUBLE AS avg_price FROM shop_events
UNION ALL
SELECT 'country', country, count(*), count(DISTINCT user_id),
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE),
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) / count(price)
FROM shop_events GROUP BY country
UNION ALL
SELECT 'category', category, count(*), count(DISTINCT user_id),
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE), NULL
FROM shop_events GROUP BY category
"""

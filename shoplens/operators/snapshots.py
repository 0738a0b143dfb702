"""Comparison of nested run records: newest per mode, pairing, key-by-key verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.display import money_text
from shoplens.functions.modes import mode_priority
from shoplens.operators import reconcile as rec
from shoplens.operators.runs import speedup
from shoplens.sources.run_records import record_workload, unnest


def newest_records(records_df: DataFrame) -> DataFrame:
    """Newest record (greatest path in code-point order) per workload and mode field.

    Records without a mode are ignored. One ``max_by`` aggregate, partial per task.
    """
    labelled = records_df.where(F.col("mode").isNotNull()).withColumn("wl", record_workload(records_df))
    payload = F.struct("path", "master", "wall_clock_sec", "total_rows")
    newest = labelled.groupBy(F.col("wl").alias("workload"), "mode").agg(F.max_by(payload, "path").alias("r"))
    return newest.select(
        "workload", "mode", *[F.col(f"r.{c}").alias(c) for c in ["path", "master", "wall_clock_sec", "total_rows"]]
    )


def record_listing(records_df: DataFrame) -> DataFrame:
    """Newest record per mode, numbered per workload: local, cluster, yarn, then others by name."""
    w = Window.partitionBy("workload").orderBy(mode_priority("mode"), F.col("mode"))
    return newest_records(records_df).select(
        "workload", F.row_number().over(w).cast("int").alias("position"), "mode", "path", "master",
        "wall_clock_sec", "total_rows",
    )


def record_pairs(records_df: DataFrame) -> DataFrame:
    """Per workload: newest 'local' record and newest 'cluster' record, else newest 'yarn'."""
    newest = newest_records(records_df)
    rec_struct = F.struct("path", "wall_clock_sec", "total_rows")
    m = F.col("mode")
    per = newest.groupBy("workload").agg(
        F.max(F.when(m == "local", rec_struct)).alias("b"),
        F.max(F.when(m == "cluster", rec_struct)).alias("c"),
        F.max(F.when(m == "yarn", rec_struct)).alias("y"),
    )
    return per.select(
        "workload",
        F.col("b").alias("baseline"),
        F.coalesce("c", "y").alias("candidate"),
        F.when(F.col("c").isNotNull(), "cluster").otherwise("yarn").alias("candidate_mode"),
    ).where(F.col("baseline").isNotNull() & F.col("candidate").isNotNull())


def snapshot_reconcile(records_df: DataFrame) -> DataFrame:
    """Key-by-key comparison of each workload's newest local and cluster (else yarn) records.

    The records are unnested once; one join with the small table of paired
    paths tags each summary row as the baseline or candidate side.
    """
    pairs = record_pairs(records_df)
    sides = F.array(
        F.struct("baseline.path", F.lit(True).alias("is_left")), F.struct("candidate.path", F.lit(False).alias("is_left"))
    )
    paths = pairs.select("workload", F.inline(sides))
    return rec.reconcile(unnest(records_df).join(paths, "path").withColumn("n", F.lit(1)), ["workload"])


def comparison_rows(records_df: DataFrame) -> DataFrame:
    """The rows of :func:`snapshot_reconcile` with both records' paths and revenues as display text."""
    pairs = record_pairs(records_df).select(
        "workload", F.col("baseline.path").alias("baseline_path"), F.col("candidate.path").alias("candidate_path")
    )
    return snapshot_reconcile(records_df).join(pairs, "workload").select(
        "workload", "baseline_path", "candidate_path", "dimension", "group_key",
        F.col("left_events").alias("baseline_events"), F.col("right_events").alias("candidate_events"),
        F.col("left_users").alias("baseline_users"), F.col("right_users").alias("candidate_users"),
        F.col("left_revenue").alias("baseline_revenue"), F.col("right_revenue").alias("candidate_revenue"),
        money_text("left_revenue").alias("baseline_revenue_text"),
        money_text("right_revenue").alias("candidate_revenue_text"),
        "status",
    )


def run_comparison(records_df: DataFrame, compared: DataFrame | None = None) -> DataFrame:
    """Per paired workload: paths, times, ratio, saving, faster side and key verdict counts.

    ``compared`` may pass already computed rows per key with their status.
    """
    pairs = record_pairs(records_df)
    if compared is None:
        compared = snapshot_reconcile(records_df)
    counts = rec.count_statuses(compared, ["workload"])
    b, c = F.col("baseline.wall_clock_sec"), F.col("candidate.wall_clock_sec")
    out = pairs.join(counts, "workload", "left")
    return out.select(
        "workload",
        F.col("baseline.path").alias("baseline_path"),
        F.col("candidate.path").alias("candidate_path"),
        "candidate_mode",
        b.alias("baseline_sec"),
        c.alias("candidate_sec"),
        *speedup(b, c),
        *[F.coalesce(F.col(f"{s}_keys"), F.lit(0)).alias(f"{s}_keys") for s in rec.STATUSES],
    )

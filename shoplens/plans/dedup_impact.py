"""How far repeated deliveries inflate the summaries of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.quality import EVENT_DEDUP_SQL, first_arrivals
from shoplens.plans.summary_job import typed_log_summary_job

WORKLOAD = "dedup_impact"


def dedup_impact_job(spark: SparkSession, events: DataFrame, input_path: str, output_dir: str, master: str) -> DataFrame:
    """Summarizes the log as stored and again with one row per event id, and lines both up.

    Both are logged as runs of one workload with their summary rows, under
    ``run_log`` and ``summary_rows``. A key that only repeats had counts 0
    events and users and no revenue in the clean run.
    """
    out = output_dir.rstrip("/")
    raw, clean = (
        typed_log_summary_job(
            spark, rows, input_path, f"{out}/{name}", f"{out}/run_log", master, WORKLOAD, f"{out}/summary_rows"
        ).full.alias(name)
        for name, rows in (("raw", events), ("clean", first_arrivals(events)))
    )
    same_key = (F.col("raw.dimension") == F.col("clean.dimension")) & F.col("raw.group_key").eqNullSafe(
        F.col("clean.group_key")
    )
    return raw.join(clean, same_key, "left").select(
        "raw.dimension", "raw.group_key",
        F.col("raw.events").alias("raw_events"), F.coalesce("clean.events", F.lit(0)).alias("clean_events"),
        F.col("raw.unique_users").alias("raw_users"), F.coalesce("clean.unique_users", F.lit(0)).alias("clean_users"),
        F.col("raw.revenue").alias("raw_revenue"), F.col("clean.revenue").alias("clean_revenue"),
    )


DEDUP_IMPACT_SQL = """
WITH kept AS (""" + EVENT_DEDUP_SQL + """),
tagged AS (SELECT TRUE AS raw, country, category, user_id, price FROM shop_events
           UNION ALL SELECT FALSE, country, category, user_id, price FROM kept),
keyed AS (SELECT raw, 'total' AS dimension, NULL AS group_key, user_id, price FROM tagged
          UNION ALL SELECT raw, 'country', country, user_id, price FROM tagged
          UNION ALL SELECT raw, 'category', category, user_id, price FROM tagged)
SELECT dimension, group_key,
       count(*) FILTER (WHERE raw) AS raw_events, count(*) FILTER (WHERE NOT raw) AS clean_events,
       count(DISTINCT user_id) FILTER (WHERE raw) AS raw_users,
       count(DISTINCT user_id) FILTER (WHERE NOT raw) AS clean_users,
       CAST(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE raw) AS DOUBLE) AS raw_revenue,
       CAST(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE NOT raw) AS DOUBLE) AS clean_revenue
FROM keyed GROUP BY dimension, group_key
"""

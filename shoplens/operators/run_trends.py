"""How run times develop, and which settings go with faster runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.runs import effective_settings, with_mode


def timed_runs(run_log: DataFrame) -> DataFrame:
    """Runs with a known mode, rows and time, with their seconds per row."""
    timed = with_mode(run_log).where("total_rows > 0 AND wall_clock_sec > 0")
    return timed.withColumn("sec_per_row", F.col("wall_clock_sec") / F.col("total_rows"))


def run_slowdowns(run_log: DataFrame) -> DataFrame:
    """Every run's time per row against the median of the earlier runs of its workload and mode.

    The window runs over the run log, which has one row per run.
    """
    earlier = (
        Window.partitionBy("workload", "mode")
        .orderBy(F.asc_nulls_first("run_seq"), "finished_at", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = timed_runs(run_log).select(
        "run_id", "workload", "mode", F.count("*").over(earlier).alias("earlier_runs"), "sec_per_row",
        F.percentile("sec_per_row", F.lit(0.5)).over(earlier).alias("usual_sec_per_row"),
    )
    return runs.withColumn("slowdown", F.col("sec_per_row") / F.col("usual_sec_per_row"))


def settings_impact(run_log: DataFrame) -> DataFrame:
    """Per mode and value of a setting, how fast its runs are compared with usual ones of their workload.

    A run's relative time is its time per row over the median of its workload
    and mode. Executor settings have no effect on local runs.
    """
    usual = F.median("sec_per_row").over(Window.partitionBy("workload", "mode"))
    relative = timed_runs(run_log).select("run_id", "mode", (F.col("sec_per_row") / usual).alias("relative"))
    values = relative.join(effective_settings(run_log), "run_id").groupBy("mode", "setting_key", F.col("value").alias("setting_value"))
    idle = (F.col("mode") == "local") & F.coalesce(F.col("setting_key").startswith("spark.executor."), F.lit(False))
    return values.agg(F.count("*").alias("runs"), F.median("relative").alias("relative_time")).withColumn("takes_effect", ~idle)


TIMED_RUNS_SQL = """
WITH timed AS (
  SELECT *, wall_clock_sec / total_rows AS sec_per_row,
         CASE WHEN starts_with(master, 'local') THEN 'local' WHEN starts_with(master, 'spark://') THEN 'cluster'
              WHEN master = 'yarn' THEN 'yarn' ELSE 'other' END AS mode
  FROM run_log WHERE master IS NOT NULL AND total_rows > 0 AND wall_clock_sec > 0)
"""

RUN_SLOWDOWNS_SQL = TIMED_RUNS_SQL + """
, compared AS (
  SELECT run_id, workload, mode, sec_per_row, count(*) OVER earlier AS earlier_runs, median(sec_per_row) OVER earlier AS usual
  FROM timed WINDOW earlier AS (PARTITION BY workload, mode ORDER BY run_seq NULLS FIRST, finished_at, run_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT run_id, workload, mode, earlier_runs, sec_per_row, usual AS usual_sec_per_row, sec_per_row / usual AS slowdown FROM compared
"""

SETTINGS_IMPACT_SQL = TIMED_RUNS_SQL + """
, items AS (SELECT run_id, unnest(settings) AS s, unnest(generate_series(1, len(settings))) AS pos FROM run_log),
last_values AS (SELECT run_id, s.key AS key, s.value AS value FROM items
                QUALIFY row_number() OVER (PARTITION BY run_id, s.key ORDER BY pos DESC) = 1),
relative AS (SELECT run_id, mode, sec_per_row / median(sec_per_row) OVER (PARTITION BY workload, mode) AS relative FROM timed)
SELECT mode, key AS setting_key, value AS setting_value, count(*) AS runs, median(relative) AS relative_time,
       NOT (mode = 'local' AND coalesce(starts_with(key, 'spark.executor.'), false)) AS takes_effect
FROM relative JOIN last_values USING (run_id) GROUP BY ALL
"""

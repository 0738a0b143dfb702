"""Run-log analytics: newest run per mode, baseline/candidate pairing, timing.

"Newest" never needs a sort of the whole log: it is a ``max_by`` aggregate
whose ordering key is a struct (run_seq, finished_at, run_id). Struct ordering
puts NULL first, so a NULL run_seq counts as lowest, and the partial aggregate
keeps one row per key map-side, so a workload with a huge history costs no
more shuffle than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import display
from shoplens.functions.modes import mode_of, mode_priority

RUN_COLUMNS = ["run_id", "run_seq", "master", "wall_clock_sec", "total_rows", "finished_at"]


def recency(*cols: str) -> Column:
    """Ordering key for 'newest': greatest run_seq (NULL lowest), then finished_at, then run_id."""
    return F.struct(*(cols or ("run_seq", "finished_at", "run_id")))


def mode_labels(run_log: DataFrame) -> DataFrame:
    """Every run with its master URL and the derived execution mode."""
    return run_log.select("run_id", "master", mode_of("master").alias("mode"))


def with_mode(run_log: DataFrame) -> DataFrame:
    """Runs with a known master, labelled by mode."""
    return run_log.where(F.col("master").isNotNull()).withColumn("mode", mode_of("master"))


def latest_runs(run_log: DataFrame) -> DataFrame:
    """The newest run of every workload and mode; runs without a master are ignored."""
    payload = F.struct(*RUN_COLUMNS)
    newest = with_mode(run_log).groupBy("workload", "mode").agg(F.max_by(payload, recency()).alias("r"))
    return newest.select("workload", "mode", *[F.col(f"r.{c}").alias(c) for c in RUN_COLUMNS])


def run_listing(run_log: DataFrame) -> DataFrame:
    """Newest run per mode, numbered per workload: local, cluster, yarn, then others by name.

    The window runs over the newest-run table, which has one row per
    workload and mode, so each window partition is a handful of rows.
    """
    latest = latest_runs(run_log)
    w = Window.partitionBy("workload").orderBy(mode_priority("mode"), F.col("mode"))
    return latest.select(
        "workload",
        F.row_number().over(w).cast("int").alias("position"),
        "mode", "run_id", "master", "wall_clock_sec", "total_rows",
    )


def run_pairs_detail(run_log: DataFrame) -> DataFrame:
    """Per workload: newest local run and newest cluster run (else newest yarn run).

    A cluster run is preferred even when a yarn run is newer; 'other' runs
    never pair. Workloads lacking either side give no row.
    """
    latest = latest_runs(run_log)
    run = F.struct(*RUN_COLUMNS)
    mode = F.col("mode")
    per_workload = latest.groupBy("workload").agg(
        F.max(F.when(mode == "local", run)).alias("b"),
        F.max(F.when(mode == "cluster", run)).alias("c"),
        F.max(F.when(mode == "yarn", run)).alias("y"),
    )
    return per_workload.select(
        "workload",
        F.col("b").alias("baseline"),
        F.coalesce("c", "y").alias("candidate"),
        F.when(F.col("c").isNotNull(), "cluster").when(F.col("y").isNotNull(), "yarn").alias("candidate_mode"),
    ).where(F.col("baseline").isNotNull() & F.col("candidate").isNotNull())


def run_pairs(run_log: DataFrame) -> DataFrame:
    """Baseline and candidate run ids per workload, with the candidate's mode."""
    return run_pairs_detail(run_log).select(
        "workload",
        F.col("baseline.run_id").alias("baseline_run_id"),
        F.col("candidate.run_id").alias("candidate_run_id"),
        "candidate_mode",
    )


def speedup(baseline_sec: Column, candidate_sec: Column) -> list[Column]:
    """ratio, saved_pct and faster for a baseline time L and candidate time C.

    ratio = L / C (0 when C is 0); saved_pct = (L - C) / L x 100 (0 when L is
    0); faster is 'cluster' when C < L, else 'local'. All NULL if L or C is NULL.
    """
    lv, cv = baseline_sec, candidate_sec
    known = lv.isNotNull() & cv.isNotNull()
    ratio = F.when(known, F.when(cv == 0, F.lit(0.0)).otherwise(lv / cv))
    saved = F.when(known, F.when(lv == 0, F.lit(0.0)).otherwise((lv - cv) / lv * 100))
    faster = F.when(known, F.when(cv < lv, "cluster").otherwise("local"))
    return [ratio.alias("ratio"), saved.alias("saved_pct"), faster.alias("faster")]


def timing_metrics(run_log: DataFrame) -> DataFrame:
    """Per paired workload: both times, their ratio, percent saved and the faster side."""
    pairs = run_pairs_detail(run_log)
    b, c = F.col("baseline.wall_clock_sec"), F.col("candidate.wall_clock_sec")
    return pairs.select("workload", b.alias("baseline_sec"), c.alias("candidate_sec"), *speedup(b, c))


def display_columns(run_log: DataFrame) -> DataFrame:
    """The paired runs' times, row counts, ratio and saving as report texts."""
    pairs = run_pairs_detail(run_log)
    b, c = F.col("baseline.wall_clock_sec"), F.col("candidate.wall_clock_sec")
    ratio, saved, _ = speedup(b, c)
    return pairs.select(
        "workload",
        display.seconds_text(b).alias("baseline_time_text"),
        display.seconds_text(c).alias("candidate_time_text"),
        display.count_text(F.col("baseline.total_rows")).alias("baseline_rows_text"),
        display.count_text(F.col("candidate.total_rows")).alias("candidate_rows_text"),
        display.ratio_text(ratio).alias("ratio_text"),
        display.percent_text(saved).alias("saved_text"),
    )


def run_throughput(run_log: DataFrame) -> DataFrame:
    """Rows read per second for every run, with its mode (NULL when not computable)."""
    secs = F.col("wall_clock_sec")
    rate = F.when(secs > 0, F.col("total_rows") / secs)
    return run_log.select("run_id", "workload", mode_of("master").alias("mode"), rate.alias("rows_per_sec"))


def run_seq_conflicts(run_log: DataFrame) -> DataFrame:
    """Workload and run_seq values claimed by two or more runs, with their sorted run ids."""
    return (
        run_log.where(F.col("run_seq").isNotNull())
        .groupBy("workload", "run_seq")
        .agg(F.count(F.lit(1)).alias("runs"), F.sort_array(F.collect_list("run_id")).alias("run_ids"))
        .where(F.col("runs") >= 2)
    )


def run_settings_table(run_log: DataFrame) -> DataFrame:
    """One row per run and element of its settings list, 1-based position kept."""
    exploded = run_log.select("run_id", F.posexplode("settings").alias("pos", "s"))
    value = F.col("s.value")
    return exploded.select(
        "run_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("s.key").alias("setting_key"),
        value.alias("setting_value"),
        F.when(value.isNotNull(), value == "<default>").alias("is_default"),
    )


def effective_settings(run_log: DataFrame) -> DataFrame:
    """Per run and setting key, the value of the last list element with that key."""
    exploded = run_log.select("run_id", F.posexplode("settings").alias("pos", "s"))
    return exploded.groupBy("run_id", F.col("s.key").alias("setting_key")).agg(
        F.max_by(F.col("s.value"), F.col("pos")).alias("value")
    )


def settings_diff_pairs(run_log: DataFrame) -> DataFrame:
    """Per paired workload, the setting keys whose baseline and candidate values differ."""
    pairs = run_pairs_detail(run_log).select(
        "workload", F.col("baseline.run_id").alias("b_id"), F.col("candidate.run_id").alias("c_id")
    )
    settings = effective_settings(run_log)
    none = F.lit(None).cast("string")
    b = pairs.join(settings, F.col("run_id") == F.col("b_id")).select(
        "workload", "setting_key", F.col("value").alias("bv"), none.alias("cv"), F.lit(True).alias("in_b")
    )
    c = pairs.join(settings, F.col("run_id") == F.col("c_id")).select(
        "workload", "setting_key", none.alias("bv"), F.col("value").alias("cv"), F.lit(False).alias("in_b")
    )
    both = b.unionByName(c).groupBy("workload", "setting_key").agg(
        F.max_by("bv", "in_b").alias("baseline_value"), F.min_by("cv", "in_b").alias("candidate_value")
    )
    return both.where(~F.col("baseline_value").eqNullSafe(F.col("candidate_value")))


def wall_clock_model(run_log: DataFrame) -> DataFrame:
    """Per mode, the least-squares line wall_clock_sec = intercept + slope x total_rows."""
    usable = with_mode(run_log).where(
        F.col("total_rows").isNotNull() & F.col("wall_clock_sec").isNotNull() & (F.col("wall_clock_sec") > 0)
    )
    y, x = F.col("wall_clock_sec"), F.col("total_rows").cast("double")
    fit = usable.groupBy("mode").agg(
        F.count(F.lit(1)).alias("runs"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2_raw"),
        F.var_pop(y).alias("var_y"),
        F.count_distinct(x).alias("xs"),
    )
    fitted = F.col("xs") >= 2
    slope = F.when(fitted, F.col("slope"))
    r2 = F.when(fitted & (F.col("var_y") > 0), F.col("r2_raw"))
    return fit.select("mode", "runs", F.when(fitted, F.col("intercept")).alias("intercept"), slope.alias("slope"), r2.alias("r2"))


# Newest run per workload and mode, and the pairs, in DuckDB SQL for the queries below.
LATEST_AND_PAIRS_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY workload, mode
                                 ORDER BY run_seq DESC NULLS LAST, finished_at DESC, run_id DESC) AS rn
    FROM (SELECT *, CASE WHEN starts_with(master, 'local') THEN 'local'
                         WHEN starts_with(master, 'spark://') THEN 'cluster'
                         WHEN master = 'yarn' THEN 'yarn' ELSE 'other' END AS mode
          FROM run_log WHERE master IS NOT NULL)
  ) WHERE rn = 1
),
pairs AS (
  SELECT b.workload, b.run_id AS baseline_run_id, coalesce(c.run_id, y.run_id) AS candidate_run_id,
         CASE WHEN c.run_id IS NOT NULL THEN 'cluster' ELSE 'yarn' END AS candidate_mode,
         b.wall_clock_sec AS l, coalesce(c.wall_clock_sec, y.wall_clock_sec) AS c,
         b.total_rows AS l_rows, CASE WHEN c.run_id IS NOT NULL THEN c.total_rows ELSE y.total_rows END AS c_rows
  FROM latest b
  LEFT JOIN latest c ON c.workload = b.workload AND c.mode = 'cluster'
  LEFT JOIN latest y ON y.workload = b.workload AND y.mode = 'yarn'
  WHERE b.mode = 'local' AND (c.run_id IS NOT NULL OR y.run_id IS NOT NULL)
)
"""

MODE_LABELS_SQL = """
SELECT run_id, master, CASE WHEN master IS NULL THEN NULL WHEN starts_with(master, 'local') THEN 'local'
                            WHEN starts_with(master, 'spark://') THEN 'cluster'
                            WHEN master = 'yarn' THEN 'yarn' ELSE 'other' END AS mode
FROM run_log
"""

LATEST_RUNS_SQL = "WITH " + LATEST_AND_PAIRS_CTE + """
SELECT workload, mode, run_id, run_seq, master, wall_clock_sec, total_rows, finished_at FROM latest
"""

RUN_LISTING_SQL = "WITH " + LATEST_AND_PAIRS_CTE + """
SELECT workload, CAST(row_number() OVER (PARTITION BY workload ORDER BY
         CASE mode WHEN 'local' THEN 0 WHEN 'cluster' THEN 1 WHEN 'yarn' THEN 2 ELSE 3 END, mode) AS INTEGER)
         AS position, mode, run_id, master, wall_clock_sec, total_rows
FROM latest
"""

RUN_PAIRS_SQL = "WITH " + LATEST_AND_PAIRS_CTE + """
SELECT workload, baseline_run_id, candidate_run_id, candidate_mode FROM pairs
"""

TIMING_METRICS_SQL = "WITH " + LATEST_AND_PAIRS_CTE + """
SELECT workload, l AS baseline_sec, c AS candidate_sec,
       CASE WHEN l IS NULL OR c IS NULL THEN NULL WHEN c = 0 THEN 0.0 ELSE l / c END AS ratio,
       CASE WHEN l IS NULL OR c IS NULL THEN NULL WHEN l = 0 THEN 0.0 ELSE (l - c) / l * 100 END AS saved_pct,
       CASE WHEN l IS NULL OR c IS NULL THEN NULL WHEN c < l THEN 'cluster' ELSE 'local' END AS faster
FROM pairs
"""

RUN_THROUGHPUT_SQL = """
SELECT run_id, workload,
       CASE WHEN master IS NULL THEN NULL WHEN starts_with(master, 'local') THEN 'local'
            WHEN starts_with(master, 'spark://') THEN 'cluster'
            WHEN master = 'yarn' THEN 'yarn' ELSE 'other' END AS mode,
       CASE WHEN wall_clock_sec > 0 THEN total_rows / wall_clock_sec END AS rows_per_sec
FROM run_log
"""

RUN_SEQ_CONFLICTS_SQL = """
SELECT workload, run_seq, count(*) AS runs, list_sort(list(run_id)) AS run_ids
FROM run_log WHERE run_seq IS NOT NULL GROUP BY workload, run_seq HAVING count(*) >= 2
"""

RUN_SETTINGS_TABLE_SQL = """
SELECT run_id, CAST(pos AS INTEGER) AS position, s.key AS setting_key, s.value AS setting_value,
       CASE WHEN s.value IS NULL THEN NULL ELSE s.value = '<default>' END AS is_default
FROM (SELECT run_id, unnest(settings) AS s, unnest(generate_series(1, len(settings))) AS pos
      FROM run_log WHERE settings IS NOT NULL)
"""

SETTINGS_DIFF_PAIRS_SQL = "WITH " + LATEST_AND_PAIRS_CTE + """,
kv AS (
  SELECT run_id, s.key AS k, arg_max(s.value, pos) AS v FROM (
    SELECT run_id, unnest(settings) AS s, unnest(generate_series(1, len(settings))) AS pos
    FROM run_log WHERE settings IS NOT NULL) GROUP BY run_id, s.key
),
b AS (SELECT p.workload, kv.k, kv.v FROM pairs p JOIN kv ON kv.run_id = p.baseline_run_id),
c AS (SELECT p.workload, kv.k, kv.v FROM pairs p JOIN kv ON kv.run_id = p.candidate_run_id)
SELECT coalesce(b.workload, c.workload) AS workload, coalesce(b.k, c.k) AS setting_key,
       b.v AS baseline_value, c.v AS candidate_value
FROM b FULL JOIN c ON b.workload = c.workload AND b.k = c.k
WHERE b.v IS DISTINCT FROM c.v
"""

WALL_CLOCK_MODEL_SQL = """
WITH r AS (
  SELECT CASE WHEN starts_with(master, 'local') THEN 'local' WHEN starts_with(master, 'spark://') THEN 'cluster'
              WHEN master = 'yarn' THEN 'yarn' ELSE 'other' END AS mode,
         CAST(total_rows AS DOUBLE) AS x, wall_clock_sec AS y
  FROM run_log
  WHERE master IS NOT NULL AND total_rows IS NOT NULL AND wall_clock_sec IS NOT NULL AND wall_clock_sec > 0
)
SELECT mode, count(*) AS runs,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM r GROUP BY mode
"""

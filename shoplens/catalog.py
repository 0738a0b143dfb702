"""Named reports over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables
(``shop_events.parquet``, ``event_lines.parquet``, ``run_files.parquet``,
``run_log.parquet``, ``summary_rows.parquet``) and returns a lazy DataFrame.
Reports that store output write it under the session's checkpoint folder
and return what they stored, read back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import approximate, buyers, flows, journeys, levels, paths, quality, reconcile, run_trends, runs, snapshots, summaries
from shoplens.plans import comparison_job, corrections, dedup_impact, dedup_table, event_store, landed_ingest, month_close, summary_job, upserts, user_sketches
from shoplens.sinks import files, run_record, sized_csv
from shoplens.sources import landed_csv, run_records, tables
from shoplens.storage import fresh_dir


# Event log summaries.

def total_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row with the count of every stored row; 0 on an empty table."""
    return summaries.total_rows(tables.shop_events(spark, root))


def country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per exact country text: events, distinct users, revenue, mean price."""
    return summaries.country_summary(tables.shop_events(spark, root))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per exact category text: events, distinct users, revenue."""
    return summaries.category_summary(tables.shop_events(spark, root))


def summary_preview(spark: SparkSession, root: str) -> DataFrame:
    """First n country groups in ascending code-point order, NULL first, ranked."""
    return summaries.summary_preview(tables.shop_events(spark, root))


def event_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per exact event_type: events, distinct users, distinct products, revenue."""
    return summaries.event_type_summary(tables.shop_events(spark, root))


def country_category_sets(spark: SparkSession, root: str) -> DataFrame:
    """Country x category, country, category and total summaries from one scan."""
    return summaries.country_category_sets(tables.shop_events(spark, root))


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product (NULL a key): events, purchases, distinct users, revenues."""
    return summaries.product_summary(tables.shop_events(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The n products with the highest purchase revenue, ties by product id."""
    return summaries.top_products_by_revenue(tables.shop_events(spark, root))


def purchase_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country, over purchase rows only: purchases, buyers, revenue, mean order."""
    return summaries.purchase_revenue_by_country(tables.shop_events(spark, root))


def normalized_country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Country summary after folding spelling variants ('us', ' US') together."""
    return summaries.normalized_country_summary(tables.shop_events(spark, root))


def daily_country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per event day (from a strictly valid event_time, else NULL) and country."""
    return summaries.daily_country_summary(tables.shop_events(spark, root))


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per month and category: events, revenue, and the month's share of the category."""
    return summaries.monthly_category_revenue(tables.shop_events(spark, root))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: events, purchases, spend, distinct products and countries, first and last time."""
    return summaries.user_activity(tables.shop_events(spark, root))


def hot_users(spark: SparkSession, root: str) -> DataFrame:
    """Users holding at least min_share of all rows (NULL users count in the total)."""
    return summaries.hot_users(tables.shop_events(spark, root))


def conversion_funnel_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country: views, clicks, cart adds, purchases and purchases per view."""
    return summaries.conversion_funnel_by_country(tables.shop_events(spark, root))


def category_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per category: distinct viewers, buyers, users who did both, and their share."""
    return summaries.category_conversion(tables.shop_events(spark, root))


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per category and price band of the given width: priced row count."""
    return summaries.price_histogram(tables.shop_events(spark, root))


# What single users do over time.

def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per user and visit (events at most 30 minutes apart): its span, events, products and purchases."""
    return journeys.user_sessions(tables.shop_events(spark, root))


def purchase_last_view(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase: the buyer's last view of the product up to then, and the seconds since."""
    return journeys.purchase_last_view(tables.shop_events(spark, root))


def monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first activity and months since: how many of those users are active then."""
    return journeys.monthly_retention(tables.shop_events(spark, root))


# Event log quality.

def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per column: how many values are NULL and how many fall outside the domain."""
    return quality.event_quality_report(tables.shop_events(spark, root))


def category_key_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stored category spellings that fold to the same trimmed, lower-case key."""
    return quality.category_key_variants(tables.shop_events(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row whose price is outside the catalog range (repeats kept)."""
    return quality.price_outliers(tables.shop_events(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: rows, rows with a valid event time, late rows, longest delay."""
    return quality.late_arrivals(tables.shop_events(spark, root))


def summary_invariants_check(spark: SparkSession, root: str) -> DataFrame:
    """Four consistency checks between the country summary, the category summary and the row count."""
    return quality.summary_invariants_check(tables.shop_events(spark, root))


def event_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered with two or more different contents (arrival time ignored)."""
    return quality.event_id_conflicts(tables.shop_events(spark, root))


# Approximate summaries.

def approx_unique_users_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country: exact events and a HyperLogLog estimate of distinct users."""
    return approximate.approx_unique_users_by_country(tables.shop_events(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per event day (NULL for invalid event times): exact events, estimated distinct users."""
    return approximate.approx_daily_active_users(tables.shop_events(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per category: priced rows and approximate 50th, 90th and 99th percentile of price."""
    return approximate.approx_price_quantiles(tables.shop_events(spark, root))


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    """Products drawing at least ``share`` of all rows, with counts within ``error`` x rows."""
    return approximate.approx_heavy_products(tables.shop_events(spark, root))


def sample_events(spark: SparkSession, root: str) -> DataFrame:
    """Bernoulli sample: each stored row kept independently with probability ``fraction``."""
    return approximate.sample_events(tables.shop_events(spark, root))


# Run log.

def mode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every run with its master URL and the derived execution mode."""
    return runs.mode_labels(tables.run_log(spark, root))


def latest_runs(spark: SparkSession, root: str) -> DataFrame:
    """The newest run of every workload and mode; runs without a master are ignored."""
    return runs.latest_runs(tables.run_log(spark, root))


def run_listing(spark: SparkSession, root: str) -> DataFrame:
    """Newest run per mode, numbered per workload: local, cluster, yarn, then others by name."""
    return runs.run_listing(tables.run_log(spark, root))


def run_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per workload: newest local run (baseline) and newest cluster run, else newest yarn run."""
    return runs.run_pairs(tables.run_log(spark, root))


def timing_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per paired workload: both times, their ratio, percent saved and the faster side."""
    return runs.timing_metrics(tables.run_log(spark, root))


def display_columns(spark: SparkSession, root: str) -> DataFrame:
    """The paired runs' times, row counts, ratio and saving as report texts."""
    return runs.display_columns(tables.run_log(spark, root))


def run_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Rows read per second for every run, with its mode (NULL when not computable)."""
    return runs.run_throughput(tables.run_log(spark, root))


def run_seq_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Workload and run_seq values claimed by two or more runs, with their sorted run ids."""
    return runs.run_seq_conflicts(tables.run_log(spark, root))


def run_settings_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per run and element of its settings list, 1-based position kept."""
    return runs.run_settings_table(tables.run_log(spark, root))


def settings_diff_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per paired workload, the setting keys whose baseline and candidate values differ."""
    return runs.settings_diff_pairs(tables.run_log(spark, root))


def wall_clock_model(spark: SparkSession, root: str) -> DataFrame:
    """Per mode, the least-squares line wall_clock_sec = intercept + slope x total_rows."""
    return runs.wall_clock_model(tables.run_log(spark, root))


# Stored summaries of logged runs.

def latest_workload_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per workload, the stored summary rows of its newest run that has any."""
    return reconcile.latest_workload_summary(tables.run_log(spark, root), tables.summary_rows(spark, root))


def run_pair_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per workload, the stored summaries of its baseline and candidate runs, key by key."""
    return reconcile.run_pair_reconcile(tables.run_log(spark, root), tables.summary_rows(spark, root))


def run_drift_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each summarized run against the previous summarized run of its workload, verdict counts."""
    return reconcile.run_drift_reconcile(tables.run_log(spark, root), tables.summary_rows(spark, root))


def summary_rows_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per run: stored rows, exact repeats, conflicting keys, and per-dimension event totals."""
    return reconcile.summary_rows_validation(tables.summary_rows(spark, root))


def run_rowcount_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per run with country rows: summed country events against the logged row count."""
    return reconcile.run_rowcount_reconcile(tables.run_log(spark, root), tables.summary_rows(spark, root))


# Landed CSV.

def csv_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per data line: headers and blank lines are skipped."""
    return landed_csv.typed_events(tables.event_lines(spark, root))


def csv_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bad landed lines, written to a quarantine table next to the typed events and read back."""
    out = fresh_dir(spark, "landed_ingest")
    return landed_ingest.ingest_landed_lines(spark, tables.event_lines(spark, root), out).quarantine


def csv_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per file: all, header, blank, data and bad lines, and whether line 1 is a header."""
    return landed_csv.file_stats(tables.event_lines(spark, root))


# Run records.

def run_record_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed run records, stored with the set-aside non-record files beside them; records read back."""
    stored = run_records.stored_files(tables.run_files(spark, root), fresh_dir(spark, "run_record_scan"))
    return stored.where("is_record").drop("is_record", "body", "reason")


def run_record_unnest(spark: SparkSession, root: str) -> DataFrame:
    """One row per record, dimension and key; a key repeated in one array keeps its last element."""
    return run_records.unnest(run_records.records(tables.run_files(spark, root)))


def record_listing(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored run record per workload and mode, numbered local, cluster, yarn, then others."""
    return snapshots.record_listing(run_records.records(tables.run_files(spark, root)))


def rejected_run_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored files that are not valid JSON run records, with the reason they were set aside."""
    return run_records.rejected_files(tables.run_files(spark, root))


def snapshot_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Key-by-key comparison of each workload's newest local and cluster (else yarn) records."""
    return snapshots.snapshot_reconcile(run_record_scan(spark, root))


# Reports that store their output.

def event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of every event id, written as a table and read back."""
    return dedup_table.write_first_arrivals(spark, tables.shop_events(spark, root), fresh_dir(spark, "event_dedup"))


def summary_store_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Country summary written to a folder, replacing what it holds, and read back."""
    out = fresh_dir(spark, "country_summary_store")
    files.overwrite_parquet(summaries.country_summary(tables.shop_events(spark, root)), out)
    return spark.read.parquet(out)


def run_record_write(spark: SparkSession, root: str) -> DataFrame:
    """Run record of the event log stored as one indented JSON file, read back."""
    out = fresh_dir(spark, "run_records")
    start = time.perf_counter()
    combined = summary_job.combined_summary(tables.shop_events(spark, root)).checkpoint()
    master = spark.sparkContext.master
    record = run_record.pack_record(
        combined, master, tables.table_path(root, "shop_events"), time.perf_counter() - start,
        run_record.effective_settings(spark),
    )
    path = run_record.write_record(spark, record, out)
    return spark.read.schema(run_records.RECORD_SCHEMA).option("multiLine", True).json(path)


def typed_log_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The summary job on the typed event log; returns the stored total, country and category rows."""
    out = fresh_dir(spark, "typed_log_summary")
    result = summary_job.typed_log_summary_job(
        spark, tables.shop_events(spark, root), tables.table_path(root, "shop_events"),
        f"{out}/summaries", f"{out}/run_log", spark.sparkContext.master,
    )
    return result.combined


def event_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The summary job on landed CSV lines; returns the stored total, country and category rows."""
    out = fresh_dir(spark, "event_summary")
    result = summary_job.summarize_landed_lines(
        spark, tables.event_lines(spark, root), tables.table_path(root, "event_lines"),
        f"{out}/summaries", f"{out}/results", spark.sparkContext.master,
    )
    return result.combined


def run_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and compares stored run records; returns one row per compared workload."""
    return comparison_job.compare_runs(spark, tables.run_files(spark, root), fresh_dir(spark, "run_comparison")).summary


def snapshot_comparison_rows(spark: SparkSession, root: str) -> DataFrame:
    """The comparison job's stored rows per key: both records' paths and measures, and the verdict."""
    files = tables.run_files(spark, root)
    return comparison_job.compare_runs(spark, files, fresh_dir(spark, "comparison_rows")).comparison


def dedup_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of the event log with and without repeated deliveries, side by side."""
    return dedup_impact.dedup_impact_job(
        spark, tables.shop_events(spark, root), tables.table_path(root, "shop_events"),
        fresh_dir(spark, "dedup_impact"), spark.sparkContext.master,
    )


def mode_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    """The landed lines summarized once as a local and once as a cluster run, compared as stored."""
    masters = ("local[*]", "spark://spark-master:7077")
    compared = comparison_job.compare_modes(
        spark, tables.event_lines(spark, root), tables.table_path(root, "event_lines"), masters,
        fresh_dir(spark, "mode_comparison"),
    ).comparison
    sides = {"local": "baseline", "cluster": "candidate"}
    measures = [F.col(f"{side}_{m}").alias(f"{mode}_{m}") for m in ("events", "users", "revenue") for mode, side in sides.items()]
    return compared.select("dimension", "group_key", *measures, "status")


def sized_csv_export(spark: SparkSession, root: str, target_bytes: int = 1 << 20, chunk_rows: int = 1000) -> DataFrame:
    """Event log exported as headered CSV up to a byte target, read back with the event schema."""
    out = fresh_dir(spark, "sized_csv")
    events = tables.shop_events(spark, root)
    sized_csv.write_sized_csv(events, out, target_bytes, chunk_rows)
    return spark.read.schema(tables.SHOP_EVENTS_SCHEMA).options(**sized_csv.CSV_OPTIONS).csv(out)


def daily_summary_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-day, per-country summary merged batch by batch by arrival date."""
    out = fresh_dir(spark, "daily_summary")
    events = tables.shop_events(spark, root)
    upserts.merge_in_batches(spark, out, events, upserts.merge_daily_summary)
    return upserts.read_daily_summary(spark, out)


def user_activity_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-user activity merged batch by batch by arrival date."""
    out = fresh_dir(spark, "user_activity")
    events = tables.shop_events(spark, root)
    upserts.merge_in_batches(spark, out, events, upserts.merge_user_activity)
    return upserts.read_user_activity(spark, out)


# What users do in order and at the same time.

def ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per user and product viewed: how far from view to purchase the user got in order, within a day."""
    return paths.ordered_funnel(tables.shop_events(spark, root))


def peak_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Per country and day: visits, and the most that were open in one second."""
    return paths.peak_visitors(tables.shop_events(spark, root))


def time_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Share of viewers who still haven't bought some days after their first view."""
    return paths.time_to_purchase(tables.shop_events(spark, root))


def corrected_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per event date and category, kept right quarter by quarter as late and corrected events arrive."""
    home = fresh_dir(spark, "corrected-revenue")
    upserts.merge_in_batches(spark, home, tables.shop_events(spark, root), corrections.apply_arrivals, days_per_batch=92)
    return corrections.read_corrected_revenue(spark, home)


def user_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each two months, about how many users were active in each, both and either, from daily summaries."""
    home = fresh_dir(spark, "daily-users")
    user_sketches.add_daily_users(tables.shop_events(spark, root), home)
    pairs = user_sketches.user_overlap(spark.read.parquet(home), F.trunc("day", "month"))
    return pairs.withColumnsRenamed({"first": "first_month", "second": "second_month"})


def next_product_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the ten products that most users view right after it."""
    return flows.next_product_suggestions(tables.shop_events(spark, root))


def product_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by how strongly browsing flows towards them."""
    return flows.product_flow_rank(tables.shop_events(spark, root))


# Price and revenue levels, and trends of runs.

def revenue_by_price_decile(spark: SparkSession, root: str) -> DataFrame:
    """Per category, how much revenue comes from each tenth of its events by price."""
    return levels.revenue_by_price_decile(tables.shop_events(spark, root))


def revenue_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the stretches of days on which daily revenue keeps one level."""
    return levels.revenue_change_points(tables.shop_events(spark, root))


def run_slowdowns(spark: SparkSession, root: str) -> DataFrame:
    """Every run's time per row against the median of earlier runs of its workload and mode."""
    return run_trends.run_slowdowns(tables.run_log(spark, root))


def settings_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per mode and value of a setting, how fast its runs are compared with usual ones."""
    return run_trends.settings_impact(tables.run_log(spark, root))


def buyer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by how recently, how often and for how much they bought."""
    return buyers.buyer_scores(tables.shop_events(spark, root))


def month_close_job(spark: SparkSession, root: str) -> DataFrame:
    """Per month and country: revenue as stored at month end, and what late events and corrections made of it."""
    home = fresh_dir(spark, "month-close")
    month_close.event_history(tables.shop_events(spark, root)).write.parquet(f"{home}/history")
    history = spark.read.parquet(f"{home}/history")
    month_close.close_months(spark, f"{home}/closed", history)
    return month_close.changes_since_close(spark, f"{home}/closed", history)


def clustered_event_store(spark: SparkSession, root: str) -> DataFrame:
    """The landed lines as a clean event store, laid out by month and product, and read back."""
    home = fresh_dir(spark, "event-store")
    event_store.load_lines(spark, home, tables.event_lines(spark, root))
    return event_store.stored_events(spark, home)

"""Plan shape and partition independence of the core jobs."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

from shoplens import catalog
from shoplens.operators import journeys, paths, quality, spread, summaries
from shoplens.plans import comparison_job, summary_job
from shoplens.sinks import run_record
from shoplens.sources import run_records, tables

from helpers import assert_same_rows, spark_rows


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_summary_job_scans_input_once_without_python(spark, data_dir):
    events = tables.shop_events(spark, f"{data_dir}/sf0.01")
    plan = _plan(summary_job.combined_summary(events))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "Expand" in plan
    for python_step in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonRDD"):
        assert python_step not in plan


def test_reconciliation_reads_each_table_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for report in (catalog.run_pair_reconcile, catalog.run_drift_reconcile):
        scans = re.findall(r"^Location: .*/(\w+)\.parquet\]", _plan(report(spark, root)), flags=re.M)
        assert len(scans) == len(set(scans)) and "run_log" in scans


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(summaries.purchase_revenue_by_country(tables.shop_events(spark, f"{data_dir}/sf0.01")))
    assert "ReadSchema: struct<user_id:bigint,event_type:string,price:double,country:string>" in plan
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
    assert "received_at" not in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    events = tables.shop_events(spark, f"{data_dir}/odd")
    one = spark_rows(summaries.country_summary(events.repartition(1)))
    many = spark_rows(summaries.country_summary(events.repartition(13, "event_id")))
    assert sorted(one, key=repr) == sorted(many, key=repr)
    combined_a = spark_rows(summary_job.combined_summary(events.repartition(2)))
    combined_b = spark_rows(summary_job.combined_summary(events.repartition(9, "user_id")))
    assert sorted(combined_a, key=repr) == sorted(combined_b, key=repr)


def test_record_files_round_trip_through_a_results_folder(spark, data_dir):
    work = tempfile.mkdtemp(prefix="shoplens-records-")
    results = f"{work}/results/wl_1"
    events = tables.shop_events(spark, f"{data_dir}/sf0.01")
    combined = summary_job.combined_summary(events).cache()
    for master, epoch, secs in (("local[4]", 100, 10.0), ("spark://h:7077", 200, 5.0), ("yarn", 300, 20.0)):
        record = run_record.pack_record(combined, master, "in", secs, {"spark.sql.shuffle.partitions": "4"})
        run_record.write_record(spark, record, results, epoch=epoch)
    with open(f"{results}/notes.md", "w", encoding="utf-8") as fh:
        fh.write("not a record\n")
    files = run_records.read_record_files(spark, f"{work}")
    assert sorted(r.path for r in files.collect()) == [
        "results/wl_1/cluster_200.json", "results/wl_1/local_100.json", "results/wl_1/notes.md", "results/wl_1/yarn_300.json",
    ]
    out = comparison_job.run_comparison_job(spark, work, f"{work}/out")
    [row] = out.summary.collect()
    assert (row.workload, row.candidate_mode, row.ratio, row.saved_pct, row.faster) == ("wl_1", "cluster", 2.0, 50.0, "cluster")
    assert row.differs_keys == row.left_only_keys == row.right_only_keys == 0 and row.match_keys > 0
    assert [r.reason for r in out.rejected.collect()] == ["not_json_file"]
    assert [r.mode for r in out.listing.orderBy("position").collect()] == ["local", "cluster", "yarn"]
    assert os.path.exists(f"{results}/local_100.json")


def _assert_more_tasks_for_more_rows(spark, root, monkeypatch, report, sql):
    events = tables.shop_events(spark, root)
    monkeypatch.setattr(spread, "ROWS_PER_TASK", events.count() // 7)
    result = report(events)
    tasks = re.findall(r"hashpartitioning\(.*, (\d+)\)", _plan(result))
    assert tasks and set(tasks) <= {"7", "8"}
    assert_same_rows(result, root, sql)


def test_peak_visitors_take_more_tasks_for_more_rows(spark, odd, monkeypatch):
    _assert_more_tasks_for_more_rows(spark, odd, monkeypatch, paths.peak_visitors, paths.PEAK_VISITORS_SQL)


def test_user_activity_takes_more_tasks_for_more_rows(spark, odd, monkeypatch):
    _assert_more_tasks_for_more_rows(spark, odd, monkeypatch, summaries.user_activity, summaries.USER_ACTIVITY_SQL)


def test_visits_count_ids_without_repeating_rows_per_count(spark, odd):
    sessions = journeys.user_sessions(tables.shop_events(spark, odd))
    assert "Expand" not in _plan(sessions)
    assert_same_rows(sessions, odd, journeys.USER_SESSIONS_SQL)


def test_summary_checks_keep_no_users_per_category(spark, odd):
    checks = quality.summary_invariants_check(tables.shop_events(spark, odd))
    keys = re.findall(r"^Keys \[\d+\]: \[(.*)\]", _plan(checks), flags=re.M)
    assert keys and not any("category" in k and "user_id" in k for k in keys)
    assert_same_rows(checks, odd, quality.SUMMARY_INVARIANTS_CHECK_SQL)

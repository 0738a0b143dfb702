"""Stored outputs: summary jobs, run records, comparison, dedup, sized CSV, upserts, generator."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from shoplens import catalog
from shoplens.functions import csv_text
from shoplens.operators import runs, summaries
from shoplens.plans import comparison_job, summary_job, upserts
from shoplens.sinks import run_record
from shoplens.sources import run_records, synthetic, tables
from shoplens.sources.landed_csv import typed_events

from helpers import assert_same_rows, spark_rows


def _work():
    return tempfile.mkdtemp(prefix="shoplens-test-")


def test_typed_log_job_replaces_output_and_appends_run(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    work = _work()
    events = tables.shop_events(spark, root)
    for _ in range(2):
        result = summary_job.typed_log_summary_job(spark, events, "in", f"{work}/out", f"{work}/runs", "local[4]")
    by_country = spark.read.parquet(f"{work}/out/by_country")
    assert_same_rows(by_country, root, summaries.COUNTRY_SUMMARY_SQL)
    assert_same_rows(spark.read.parquet(f"{work}/out/by_category"), root, summaries.CATEGORY_SUMMARY_SQL)
    run_rows = spark.read.parquet(f"{work}/runs").collect()
    assert len(run_rows) == 2 and {r.mode for r in run_rows} == {"local"}
    assert all(r.total_rows == result.total_rows == events.count() for r in run_rows)


def test_job_on_empty_input_gives_zero_total(spark):
    empty = spark.createDataFrame([], tables.SHOP_EVENTS_SCHEMA)
    rows = summary_job.combined_summary(empty).collect()
    assert [(r.dimension, r.group_key, r.events) for r in rows] == [("total", None, 0)]


def test_event_summary_job_on_csv_files(spark):
    # Made-up landed CSV file: quoted comma, bad price, 32-bit overflow, bad time, blank, short and long rows.
    text = "\r\n".join([
        "id,user_id,event_type,product_id,category,price,country,event_time",
        "1,10,view,100,books,10.00,DE,2024-01-01T00:00:00",
        "2,10,purchase,101,books,20.50,DE,2024-02-29T12:00:00",
        "3,11,click,102,toys,,DE,2024-03-01T00:00:00",
        "4,,view,103,toys,5.25,US,2024-03-02T00:00:00",
        '5,10,add_to_cart,104,"home, garden",abc,US,2024-03-03T00:00:00',
        "6,12,view,105,books,1.00,,2024-03-04T00:00:00",
        "7,3000000000,view,106,food,,BR,not-a-time",
        "",
        "8,13,view,107,food",
        "9,13,view,108,food,2.00,US,2024-12-31T00:00:00,extra",
    ]) + "\r\n"
    work = _work()
    os.makedirs(f"{work}/in")
    with open(f"{work}/in/events.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    result = summary_job.run_event_summary_job(spark, f"{work}/in", f"{work}/out", f"{work}/results", "spark://h:7077")
    assert result.total_rows == 9
    country = [tuple(r) for r in spark.read.parquet(f"{work}/out/by_country").collect()]
    assert country == [(None, 2, 2, 1.0, 1.0), ("BR", 1, 1, None, None), ("DE", 3, 2, 30.5, 15.25), ("US", 3, 2, 7.25, 3.625)]
    category = [tuple(r) for r in spark.read.parquet(f"{work}/out/by_category").collect()]
    assert category == [("books", 3, 2, 31.5), ("food", 3, 2, 2.0), ("home, garden", 1, 1, None), ("toys", 2, 1, 5.25)]
    [path] = glob.glob(f"{work}/results/cluster_*.json")
    with open(path, encoding="utf-8") as fh:
        body = fh.read()
    assert body.startswith("{\n  ")
    doc = json.loads(body)
    assert doc["mode"] == "cluster" and doc["total_rows"] == 9 and doc["by_country"][0]["country"] is None
    assert set(doc["effective_config"]) >= {"spark.master", "spark.sql.shuffle.partitions"}
    back = run_records.records(spark.createDataFrame([("results/w/" + os.path.basename(path), body)], "path string, body string"))
    assert back.first().by_category[2].category == "home, garden"


def test_comparison_job_sets_aside_bad_files(spark, data_dir):
    files = tables.run_files(spark, f"{data_dir}/odd")
    out = comparison_job.compare_runs(spark, files, _work())
    n_records = run_records.records(files).count()
    assert out.rejected.count() + n_records == files.count()
    assert out.summary.count() == out.summary.select("workload").distinct().count()
    totals = out.comparison.groupBy("workload").count()
    joined = out.summary.join(totals, "workload")
    for r in joined.collect():
        assert r.match_keys + r.differs_keys + r.left_only_keys + r.right_only_keys == r["count"]


def test_upserts_are_idempotent_and_order_free(spark, data_dir):
    root = f"{data_dir}/odd"
    events = tables.shop_events(spark, root)
    batches = upserts.arrival_batches(events, 40)
    forward, backward = _work(), _work()
    for dates in batches:
        upserts.merge_daily_summary(spark, forward, events.where(F.to_date("received_at").cast("string").isin(dates)))
        upserts.merge_user_activity(spark, forward + "/users", events.where(F.to_date("received_at").cast("string").isin(dates)))
    again = events.where(F.to_date("received_at").cast("string").isin(batches[0]))
    assert upserts.merge_daily_summary(spark, forward, again) is False
    assert upserts.merge_user_activity(spark, forward + "/users", again) is False
    for dates in reversed(batches):
        upserts.merge_daily_summary(spark, backward, events.where(F.to_date("received_at").cast("string").isin(dates)))
    assert_same_rows(upserts.read_daily_summary(spark, forward), root, upserts.DAILY_SUMMARY_UPSERT_SQL)
    assert_same_rows(upserts.read_daily_summary(spark, backward), root, upserts.DAILY_SUMMARY_UPSERT_SQL)
    assert_same_rows(upserts.read_user_activity(spark, forward + "/users"), root, upserts.USER_ACTIVITY_UPSERT_SQL)


def test_generator_is_partition_independent(spark):
    a = synthetic.generate_events(spark, 5000, seed=42, partitions=1)
    b = synthetic.generate_events(spark, 5000, seed=42, partitions=7)
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))
    chunked = synthetic.generate_events(spark, 2500, seed=42).unionByName(synthetic.generate_events(spark, 2500, seed=42, start_id=2501))
    assert sorted(spark_rows(chunked)) == sorted(spark_rows(a))
    stats = a.agg(F.min("price"), F.max("price"), F.min("user_id"), F.max("user_id"),
                  F.min("event_time"), F.max("event_time"), F.count_distinct("country")).first()
    assert 0.01 <= stats[0] and stats[1] <= 1000.0 and 1 <= stats[2] and stats[3] <= 1_000_000
    assert "2024-01-01T00:00:00" <= stats[4] and stats[5] <= "2024-12-31T00:00:00" and stats[6] == 5
    want = duckdb.connect().execute("SELECT ('0x' || substr(md5('42:price:' || 17), 1, 15))::BIGINT % 100000 + 1").fetchall()[0][0]
    assert a.where("id = 17").first().price == want / 100


def test_a_day_merged_in_two_halves_counts_fully(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    events = tables.shop_events(spark, root).where("received_at < '2024-02-01'")
    halves = [events.where("event_id % 2 = 0"), events.where("event_id % 2 <> 0")]
    for merge, read in (
        (upserts.merge_daily_summary, upserts.read_daily_summary),
        (upserts.merge_user_activity, upserts.read_user_activity),
    ):
        out, whole = tempfile.mkdtemp(prefix="halves-"), tempfile.mkdtemp(prefix="whole-")
        assert [merge(spark, out, h) for h in [*halves, *halves]] == [True, True, False, False]
        merge(spark, whole, events)
        assert sorted(map(str, read(spark, out).collect())) == sorted(map(str, read(spark, whole).collect()))


def test_long_quoted_field(spark):
    line = spark.createDataFrame([('1,2,"' + 'a""b,' * 20_000 + '",3',)], "line string")
    fields = line.select(csv_text.raw_fields("line")).first()[0]
    assert [len(f) for f in fields] == [1, 1, 100_002, 1]


def test_two_runs_in_one_second(spark):
    out = tempfile.mkdtemp(prefix="records-")
    rows = [spark.createDataFrame([("local", n)], "mode string, total_rows long") for n in (1, 2)]
    paths = [run_record.write_record(spark, row, out, epoch=100) for row in rows]
    assert [p.rsplit("/", 1)[1] for p in paths] == ["local_100.json", "local_101.json"]


def test_local_and_cluster_runs_of_landed_lines_match(spark, data_dir):
    root = f"{data_dir}/odd"
    got = catalog.mode_comparison_job(spark, root).collect()
    assert {r.status for r in got} == {"match"}
    want = summaries.country_summary(typed_events(tables.event_lines(spark, root))).collect()
    for mode in ("local", "cluster"):
        stored = {r.group_key: (r[f"{mode}_events"], r[f"{mode}_users"], r[f"{mode}_revenue"]) for r in got if r.dimension == "country"}
        assert stored == {r.country: (r.events, r.unique_users, r.revenue) for r in want}


def test_logged_runs_of_a_workload_pair_up(spark, data_dir):
    work = _work()
    events = tables.shop_events(spark, f"{data_dir}/sf0.001")
    for master in ("local[2]", "spark://h:7077", "local[4]"):
        summary_job.typed_log_summary_job(spark, events, "in", f"{work}/out", f"{work}/runs", master, "nightly", f"{work}/rows")
    log = spark.read.schema(tables.RUN_LOG_SCHEMA).parquet(f"{work}/runs")
    assert sorted((r.run_seq, r.master) for r in log.collect()) == [(1, "local[2]"), (2, "spark://h:7077"), (3, "local[4]")]
    [pair] = runs.run_pairs(log).collect()
    ids = {r.run_seq: r.run_id for r in log.collect()}
    assert (pair.workload, pair.baseline_run_id, pair.candidate_run_id) == ("nightly", ids[3], ids[2])
    assert {r.run_id for r in spark.read.parquet(f"{work}/rows").select("run_id").distinct().collect()} == set(ids.values())

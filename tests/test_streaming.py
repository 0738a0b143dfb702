"""Streaming jobs: results after stops and restarts equal the batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.operators import quality, snapshots, summaries
from shoplens.sources import landed_csv, run_records, tables
from shoplens.streaming import browsing, event_streams, landed_streams

from helpers import assert_same_rows, spark_rows


def _work():
    return tempfile.mkdtemp(prefix="shoplens-stream-")


def _land_parts(events, dest, bounds, first=0):
    """Writes the rows of each received_at range as its own file, in order."""
    for i, (lo, hi) in enumerate(bounds, start=first):
        part = events.where((F.col("received_at") >= lo) & (F.col("received_at") < hi))
        part.coalesce(1).write.parquet(f"{dest}/part={i:03d}")


QUARTERS = [(dt.datetime(2000, 1, 1), dt.datetime(2024, 4, 1)), (dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1)),
            (dt.datetime(2024, 7, 1), dt.datetime(2024, 10, 1)), (dt.datetime(2024, 10, 1), dt.datetime(2100, 1, 1))]


def test_country_summary_and_dedup_survive_restart(spark, data_dir):
    root = f"{data_dir}/odd"
    events = tables.shop_events(spark, root)
    land, work = _work(), _work()
    _land_parts(events, land, QUARTERS[:2])
    stream = event_streams.read_event_stream(spark, f"{land}/*", files_per_batch=1)
    event_streams.country_summary_stream(stream, f"{work}/partials", f"{work}/ck_summary")
    event_streams.first_arrival_stream(stream, f"{work}/first", f"{work}/ck_first")
    assert event_streams.compact_country_partials(spark, f"{work}/partials", f"{work}/compacted") == 1
    _land_parts(events, land, QUARTERS[2:], first=2)
    stream = event_streams.read_event_stream(spark, f"{land}/*", files_per_batch=1)
    event_streams.country_summary_stream(stream, f"{work}/partials", f"{work}/ck_summary")
    event_streams.first_arrival_stream(stream, f"{work}/first", f"{work}/ck_first")
    event_streams.country_summary_stream(stream, f"{work}/partials", f"{work}/ck_summary")
    assert_same_rows(event_streams.read_country_summary(spark, f"{work}/partials"), root, summaries.COUNTRY_SUMMARY_SQL)
    summary = event_streams.read_country_summary(spark, f"{work}/partials", f"{work}/compacted")
    assert_same_rows(summary, root, summaries.COUNTRY_SUMMARY_SQL)
    assert event_streams.compact_country_partials(spark, f"{work}/partials", f"{work}/compacted") == 3
    summary = event_streams.read_country_summary(spark, f"{work}/partials", f"{work}/compacted")
    assert_same_rows(summary, root, summaries.COUNTRY_SUMMARY_SQL)
    first = spark.read.parquet(f"{work}/first").drop("batch_id")
    assert_same_rows(first, root, quality.EVENT_DEDUP_SQL)


def test_first_arrival_ties_within_a_batch(spark):
    # Made-up deliveries: id 1 twice at the same instant with different content, id 2 resent later.
    t0, t1 = dt.datetime(2024, 1, 1, 0, 0, 1), dt.datetime(2024, 1, 1, 0, 0, 9)
    rows = [(1, 5, "view", 7, "books", 2.0, "US", "2024-01-01T00:00:00", t0),
            (1, 5, "view", 7, "books", 1.5, "US", "2024-01-01T00:00:00", t0),
            (2, None, "click", 8, None, None, "DE", None, t0),
            (2, 9, "click", 8, "toys", 3.0, "DE", None, t1)]
    land, work = _work(), _work()
    spark.createDataFrame(rows, tables.SHOP_EVENTS_SCHEMA).coalesce(1).write.parquet(f"{land}/a")
    stream = event_streams.read_event_stream(spark, f"{land}/*")
    event_streams.first_arrival_stream(stream, f"{work}/out", f"{work}/ck")
    got = {r.event_id: r for r in spark.read.parquet(f"{work}/out").collect()}
    assert got[1].price == 1.5 and got[2].user_id is None and len(got) == 2


def _closed_hours_expected(events, lateness_sec):
    ts = F.col("__ts")
    timed = events.withColumn("__ts", summaries.strict_timestamp("event_time")).where(ts.isNotNull())
    return timed, timed.agg(F.max("__ts")).first()[0] - dt.timedelta(seconds=lateness_sec)


def test_hourly_counts_in_order_stream(spark, data_dir):
    all_events = tables.shop_events(spark, f"{data_dir}/sf0.01")
    delay = F.timestamp_diff("SECOND", summaries.strict_timestamp("event_time"), F.col("received_at"))
    events = all_events.where(delay.between(0, 60))
    land, work = _work(), _work()
    _land_parts(events, land, QUARTERS)
    stream = event_streams.read_event_stream(spark, f"{land}/*", files_per_batch=1)
    event_streams.hourly_counts_stream(stream, f"{work}/counts", f"{work}/ck")
    got = event_streams.read_hourly_counts(spark, f"{work}/counts")
    timed, watermark = _closed_hours_expected(events, 3600)
    want = timed.groupBy(F.date_trunc("hour", "__ts").cast("timestamp_ntz").alias("hour_start"), "country").agg(
        F.count(F.lit(1)).alias("events"))
    got_rows = {(r.hour_start, r.country): r.events for r in got.collect()}
    want_rows = {(r.hour_start, r.country): r.events for r in want.collect()}
    assert got_rows and all(want_rows[k] == v for k, v in got_rows.items())
    last_closed = max(k[0] for k in got_rows)
    assert all(k in got_rows for k in want_rows if k[0] < last_closed)


def test_quarantine_judges_arrival_whatever_the_files(spark, data_dir):
    events = tables.shop_events(spark, f"{data_dir}/sf0.01")
    late = []
    for bounds in (QUARTERS, [(QUARTERS[0][0], QUARTERS[-1][1])]):
        land, work = _work(), _work()
        _land_parts(events, land, bounds)
        stream = event_streams.read_event_stream(spark, f"{land}/*", files_per_batch=1)
        event_streams.quarantine_stream(stream, f"{work}/out", f"{work}/ck", lateness_sec=3600)
        got = event_streams.read_quarantine(spark, f"{work}/out")
        late.append(sorted(r.event_id for r in got.where("reason = 'late'").collect()))
        counted = event_streams.read_quarantine_counts(spark, f"{work}/out").agg(F.sum("events")).first()[0]
        assert counted + got.count() == events.count()
    rows = events.select("event_id", "received_at", summaries.strict_timestamp("event_time").alias("ts")).collect()
    closed = dt.timedelta(hours=2)
    expected = sorted(r.event_id for r in rows if r.ts and r.received_at >= r.ts.replace(minute=0, second=0) + closed)
    assert late == [expected, expected] and expected


def test_quarantine_keeps_no_copy_of_a_batch_and_closes_hours_exactly(spark, monkeypatch):
    # Made-up events around the instant their hour closes, before and after 1970.
    tick, rows = dt.timedelta(microseconds=1), []
    for year in (1969, 2024):
        closed, sent = dt.datetime(year, 3, 1, 12), f"{year}-03-01T10:59:59"
        rows += [(year, sent, closed - tick), (year + 10_000, sent, closed), (year + 20_000, "yesterday", closed)]
    full = [(i, 1, "view", 1, "books", 1.0, None, sent, at) for i, sent, at in rows]
    land, work = _work(), _work()
    spark.createDataFrame(full, tables.SHOP_EVENTS_SCHEMA).coalesce(1).write.parquet(f"{land}/part=0")

    def refuse(*_):
        raise AssertionError("a whole micro-batch was kept")

    for name in ("cache", "persist"):
        monkeypatch.setattr(type(spark.range(0)), name, refuse)
    stream = event_streams.read_event_stream(spark, f"{land}/*")
    event_streams.quarantine_stream(stream, f"{work}/out", f"{work}/ck", lateness_sec=3600)
    got = {r.event_id: r.reason for r in event_streams.read_quarantine(spark, f"{work}/out").collect()}
    assert got == {11969: "late", 12024: "late", 21969: "no_event_time", 22024: "no_event_time"}
    counts = event_streams.read_quarantine_counts(spark, f"{work}/out").collect()
    assert {(r.hour_start, r.country, r.events) for r in counts} == {(dt.datetime(y, 3, 1, 10), None, 1) for y in (1969, 2024)}


def test_csv_ingest_restart_loads_each_file_once(spark, data_dir):
    lines = pq.read_table(f"{data_dir}/sf0.01/event_lines.parquet").to_pylist()
    by_file = {}
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        by_file.setdefault(r["file_name"], []).append(r["line"])
    land, work = _work(), _work()
    names = sorted(by_file)
    for i, name in enumerate(names):
        if i == len(names) // 2:
            landed_streams.csv_ingest_stream(spark, land, f"{work}/out", f"{work}/ck", files_per_batch=3)
        path = os.path.join(land, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(by_file[name]) + "\n")
    landed_streams.csv_ingest_stream(spark, land, f"{work}/out", f"{work}/ck", files_per_batch=3)
    landed_streams.csv_ingest_stream(spark, land, f"{work}/out", f"{work}/ck", files_per_batch=3)
    got = landed_streams.read_ingested(spark, f"{work}/out")
    want = landed_csv.typed_events(tables.event_lines(spark, f"{data_dir}/sf0.01"))
    assert sorted(spark_rows(got.select(want.columns))) == sorted(spark_rows(want))
    bad = landed_streams.read_ingested(spark, f"{work}/out", "quarantine")
    assert bad.count() == landed_csv.bad_lines(tables.event_lines(spark, f"{data_dir}/sf0.01")).count()


def test_line_numbers_across_splits(spark):
    work = _work()
    with open(f"{work}/big.csv", "w", encoding="utf-8") as fh:
        for i in range(1, 40001):
            fh.write(f"{i},1,view,1,books,1.00,US,2024-01-01T00:00:00\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        lines = spark.read.text(f"{work}/big.csv").select(
            F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("__block"),
            F.col("value").alias("line"))
        assert lines.rdd.getNumPartitions() > 3
        numbered = landed_streams.number_lines(lines)
        bad = numbered.where(F.col("line_no") != F.split("line", ",")[0].cast("bigint")).count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert bad == 0


def test_record_stream_keeps_newest_per_mode(spark, data_dir):
    files = pq.read_table(f"{data_dir}/sf0.01/run_files.parquet").to_pylist()
    land, work = _work(), _work()
    for i, r in enumerate(sorted(files, key=lambda r: r["path"], reverse=True)):
        if i == len(files) // 2:
            landed_streams.latest_record_stream(spark, land, f"{work}/t", f"{work}/ck", files_per_batch=4)
        path = os.path.join(land, r["path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    landed_streams.latest_record_stream(spark, land, f"{work}/t", f"{work}/ck", files_per_batch=4)
    got = landed_streams.read_latest_records(spark, f"{work}/t")
    want = snapshots.newest_records(run_records.records(tables.run_files(spark, f"{data_dir}/sf0.01")))
    assert sorted(spark_rows(got)) == sorted(spark_rows(want.select(got.columns)))


def test_purchases_with_views_survive_restarts(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        root = f"{data_dir}/{folder}"
        events = tables.shop_events(spark, root)
        land, work = _work(), _work()
        for first, bounds in ((0, QUARTERS[:2]), (2, QUARTERS[2:])):
            _land_parts(events, land, bounds, first)
            stream = event_streams.read_event_stream(spark, f"{land}/*", files_per_batch=1)
            browsing.view_to_purchase_stream(stream, f"{work}/out", f"{work}/checkpoint")
        assert_same_rows(browsing.read_view_to_purchase(spark, f"{work}/out"), root, browsing.VIEW_TO_PURCHASE_SQL)


def test_views_just_inside_and_outside_the_hour(spark):
    # Made-up events of one user; the last two arrive too late and before they happen.
    bought = dt.datetime(2024, 1, 1, 12)
    rows = [(7, "purchase", bought, 5), (7, "view", bought, 9), (8, "view", bought - dt.timedelta(hours=1), 9), (8, "view", bought, 9),
            (9, "view", bought - dt.timedelta(hours=1, seconds=1), 9), (9, "view", bought, 14 * 86_400 + 1), (9, "view", bought, -1)]
    log = [(i, 1, kind, product, None, None, None, at.isoformat(), at + dt.timedelta(seconds=late)) for i, (product, kind, at, late) in enumerate(rows)]
    timely = browsing.timely_events(spark.createDataFrame(log, tables.SHOP_EVENTS_SCHEMA))
    assert [tuple(r) for r in browsing.purchases_with_views(timely, None, None).collect()] == [(1, 7, bought, 3, 2, 1)]


def test_small_csv_files_share_a_batch(spark):
    land, work = _work(), _work()
    for i in range(6):
        with open(f"{land}/{i}.csv", "w", encoding="utf-8") as fh:
            fh.write(f"{i},1,view,1,books,1.00,US,2024-01-01T00:00:00\n")
    for limit, batches in ((1 << 20, 1), (100, 3)):
        out = f"{work}/{limit}"
        landed_streams.csv_ingest_stream(spark, land, out, f"{out}-checkpoint", bytes_per_batch=limit)
        assert len([n for n in os.listdir(f"{out}/events") if n.startswith("batch_id=")]) == batches
        got = landed_streams.read_ingested(spark, out).select("file_name", "line_no", "id").collect()
        assert sorted(map(tuple, got)) == [(f"{i}.csv", 1, i) for i in range(6)]


def test_small_records_share_a_batch(spark):
    land, work = _work(), _work()
    for i in range(6):
        os.makedirs(f"{land}/results/w{i % 2}", exist_ok=True)
        with open(f"{land}/results/w{i % 2}/local_{i}.json", "w", encoding="utf-8") as fh:
            fh.write('{"mode": "local", "total_rows": %d}' % i)
    landed_streams.latest_record_stream(spark, land, f"{work}/t", f"{work}/ck", bytes_per_batch=1 << 20)
    assert [n for n in os.listdir(f"{work}/t") if n.endswith(".json") and not n.startswith(".")] == ["v=0.json"]
    got = landed_streams.read_latest_records(spark, f"{work}/t").select("workload", "total_rows").collect()
    assert sorted(map(tuple, got)) == [("w0", 4), ("w1", 5)]


def test_first_arrivals_hold_no_state_between_batches(spark):
    # Made-up deliveries: id 1 and id 2 come again in a later file, and so does id 3.
    at = dt.datetime(2024, 1, 1)
    land, work = _work(), _work()
    for i, ids in enumerate(([1, 2], [1, 2, 3], [3, 4])):
        rows = [(n, i, "view", 7, "books", 2.0, "US", None, at + dt.timedelta(days=i)) for n in ids]
        spark.createDataFrame(rows, tables.SHOP_EVENTS_SCHEMA).coalesce(1).write.parquet(f"{land}/part={i}")
        stream = event_streams.read_event_stream(spark, f"{land}/*", files_per_batch=1)
        event_streams.first_arrival_stream(stream, f"{work}/out", f"{work}/ck")
    got = spark.read.parquet(f"{work}/out").select("event_id", "user_id").collect()
    assert sorted(map(tuple, got)) == [(1, 0), (2, 0), (3, 1), (4, 2)]
    assert not os.path.exists(f"{work}/ck/state")

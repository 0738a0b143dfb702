"""The store of landed events: which line counts, reloads, accounts and lookups."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.plans import event_store
from shoplens.sources import landed_csv, tables

NAMES = ["id", "user_id", "event_type", "product_id", "category", "price", "country", "event_time", "file_name", "line_no"]


def expected(lines) -> dict:
    """The least line of each id among typed rows without a problem."""
    bad = {(r.file_name, r.line_no) for r in landed_csv.bad_lines(lines).collect()}
    best: dict = {}
    for r in landed_csv.typed_events(lines).collect():
        place = r.file_name.encode(), r.line_no
        if (r.file_name, r.line_no) not in bad and (r.id not in best or place < best[r.id][0]):
            time = r.event_time and dt.datetime.fromisoformat(r.event_time)
            best[r.id] = place, (*(r[c] for c in NAMES[:7]), time, r.file_name, r.line_no)
    return {k: row for k, (_, row) in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_holds_each_id_once_however_files_arrive(spark, data_dir, tmp_path, folder):
    lines, home = tables.event_lines(spark, f"{data_dir}/{folder}"), str(tmp_path / "store")
    last = lines.agg(F.max("file_name")).first()[0]
    assert event_store.load_lines(spark, home, lines.where(F.col("file_name") == last))
    assert event_store.load_lines(spark, home, lines)
    assert not event_store.load_lines(spark, home, lines)

    want = expected(lines)
    stored = event_store.stored_events(spark, home)
    assert stored.columns == NAMES
    assert Counter(map(tuple, stored.collect())) == Counter(want.values())

    folder = event_store.VersionedTable(spark, home)
    data = Counter(r.file_name for r in landed_csv.typed_events(lines).collect())
    broken = Counter(map(tuple, landed_csv.bad_lines(lines).collect()))
    assert Counter((r.file_name, r.line_no, r.problem, r.line) for r in folder.read("quarantine").collect()) == broken
    files = {r.file_name: r for r in folder.read("files").collect()}
    assert {k: r.data_lines for k, r in files.items()} == dict(data)
    assert all(r.data_lines == r.loaded + r.repeated + r.broken and r.repeated >= 0 for r in files.values())

    product, month = Counter((r[3], r[7].replace(day=1)) for r in want.values() if r[3] and r[7]).most_common(1)[0][0]
    found = event_store.product_month(spark, home, product, month.date())
    assert Counter(map(tuple, found.collect())) == Counter(
        r for r in want.values() if r[3] == product and r[7] and r[7].replace(day=1).date() == month.date()
    )
    cell = folder.read("events").where((F.col("month") == month.year * 100 + month.month) & (F.col("product_group") == group_of(spark, product)))
    assert len(set(r[0] for r in cell.select("_metadata.file_path").collect())) < len(folder.read("events").inputFiles()) / 10


def group_of(spark, product: int) -> int:
    return spark.range(1).select(event_store._product_group(F.lit(product).cast("long"))).first()[0]


def test_stopped_load_is_replaced(spark, tmp_path):
    header, home = "id,user_id,event_type,product_id,category,price,country,event_time", str(tmp_path / "store")
    rows = [("b.csv", 1, header), ("b.csv", 2, "1,,view,5,toys,2.5,DE,2024-02-01T00:00:00"), ("a.csv", 1, header), ("b.csv", 3, "x")]
    lines = spark.createDataFrame(rows, tables.EVENT_LINES_SCHEMA)
    # what a load leaves that was stopped before it became visible
    lines.write.parquet(f"{home}/v=0/events")
    assert event_store.load_lines(spark, home, lines)
    assert not event_store.load_lines(spark, home, lines)
    assert [r.id for r in event_store.stored_events(spark, home).collect()] == [1]
    files = event_store.VersionedTable(spark, home).read("files").select("file_name", "data_lines", "loaded", "repeated", "broken")
    assert sorted(map(tuple, files.collect())) == [("a.csv", 0, 0, 0, 0), ("b.csv", 2, 1, 0, 1)]

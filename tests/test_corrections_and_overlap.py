"""Corrected revenue after every batch, and overlaps of stored users, against plain Python on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplens.plans import corrections, user_sketches
from shoplens.sources.tables import SHOP_EVENTS_SCHEMA


def events(spark, rows: list[tuple]):
    """Rows (event_id, category, price, event_time, received_at) as an event log."""
    full = [(i, 1, "purchase", 1, category, price, "DE", time, received) for i, category, price, time, received in rows]
    return spark.createDataFrame(full, SHOP_EVENTS_SCHEMA)


def recomputed(rows: list[tuple]) -> dict:
    current: dict = {}
    for row in rows:
        kept = current.get(row[0])
        order = (-row[4].timestamp(), row[1] is not None, row[1] or "", row[2] is not None, row[2] or 0, row[3])
        if kept is None or order < kept[0]:
            current[row[0]] = order, row
    out: dict = {}
    for _, (_, category, price, time, _) in current.values():
        day = dt.date.fromisoformat(time[:10]) if time[:4] == "2024" else None
        count, cents = out.get((day, category), (0, None))
        out[day, category] = count + 1, cents if price is None else (cents or 0) + round(price * 100)
    return {k: (n, None if c is None else c / 100) for k, (n, c) in out.items()}


def test_summary_is_right_after_every_batch(spark, tmp_path):
    rng, first, home = random.Random(2), dt.datetime(2024, 3, 1, 12), str(tmp_path / "summary")
    batches = [
        [
            (rng.randrange(40), rng.choice(["a", "b", None]), rng.choice([1.1, 2.25, None]), rng.choice(["2024-03-01T00:00:00", "2024-03-02T10:00:00", "soon"]),
             first + dt.timedelta(days=batch * 2 + rng.randrange(2), seconds=rng.randrange(3)))
            for _ in range(30)
        ]
        for batch in range(4)
    ]
    seen: list[tuple] = []
    for batch in batches:
        seen += batch
        assert corrections.apply_arrivals(spark, home, events(spark, batch))
        assert not corrections.apply_arrivals(spark, home, events(spark, batch))
        got = {(r.event_date, r.category): (r.events, r.revenue) for r in corrections.read_corrected_revenue(spark, home).collect()}
        assert got == recomputed(seen)
    feed = corrections.read_changes(spark, home)
    assert feed.select("arrived").distinct().count() == 8
    left = feed.agg(F.sum("added_events") - F.sum("withdrawn_events"), F.sum("withdrawn_events")).first()
    assert left[0] == len({r[0] for r in seen}) and left[1] > 0


def test_overlap_of_any_days(spark, tmp_path):
    path, schema = str(tmp_path / "daily"), "user_id long, event_time string"
    days = {"2024-01-01": range(0, 20_000), "2024-01-02": range(10_000, 30_000), "2024-01-03": range(25_000, 26_000)}
    for day, users in days.items():
        rows = spark.range(users.start, users.stop).select(F.col("id").alias("user_id"), F.lit(f"{day}T01:00:00").alias("event_time"))
        user_sketches.add_daily_users(rows, path)
    # made up: a late event of the first day, one without a user and one without a time
    user_sketches.add_daily_users(spark.createDataFrame([(99_999, "2024-01-01T23:00:00"), (None, "2024-01-01T23:00:00"), (1, "?")], schema), path)
    stored = spark.read.parquet(path)
    assert stored.count() == 4
    odd_days = F.when(F.dayofmonth("day") == 2, "second").otherwise("others")
    (row,) = user_sketches.user_overlap(stored, odd_days).collect()
    assert row[:2] == ("others", "second")
    for got, want in zip(row[2:], [21_001, 20_000, 11_000, 30_001], strict=True):
        assert abs(got - want) <= 0.05 * 30_001 + 5
    assert user_sketches.user_overlap(stored.limit(0), odd_days).collect() == []

"""Event times carry no zone: reports give the same rows under any session time zone."""

from __future__ import annotations

import pytest

from shoplens import catalog

from helpers import spark_rows

REPORTS = ["late_arrivals", "daily_country_summary", "user_activity", "event_quality_report",
           "monthly_category_revenue", "approx_daily_active_users", "stream_free_hours"]


def _hours(spark, root):
    from pyspark.sql import functions as F

    from shoplens.functions.parse import strict_timestamp
    from shoplens.sources import tables
    from shoplens.streaming.event_streams import hour_start, instant, wall_clock

    ts = strict_timestamp("event_time")
    return tables.shop_events(spark, root).select(
        hour_start(ts).alias("h"), wall_clock(instant(ts)).alias("round_trip"), ts.alias("ts")
    ).where(F.col("ts").isNotNull())


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_reports_ignore_session_zone(spark, data_dir, zone):
    root = f"{data_dir}/sf0.01"

    def run(name):
        df = _hours(spark, root) if name == "stream_free_hours" else getattr(catalog, name)(spark, root)
        return sorted(spark_rows(df), key=repr)

    base = {name: run(name) for name in REPORTS}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for name in REPORTS:
            assert run(name) == base[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(r[1] == r[2] and r[0].minute == 0 and r[0].second == 0 for r in base["stream_free_hours"])


def test_delay_across_clock_changes(spark):
    import datetime as dt

    from shoplens.operators import quality
    from shoplens.sources.tables import SHOP_EVENTS_SCHEMA

    # Made-up events around the 2024 daylight-saving changes in New York.
    rows = [
        (1, 1, "view", 1, "books", 1.0, "US", "2024-11-03T01:50:00", dt.datetime(2024, 11, 3, 2, 10, 0, 500000)),
        (2, 1, "view", 1, "books", 1.0, "US", "2024-03-10T01:59:59", dt.datetime(2024, 3, 10, 2, 30, 0)),
        (3, 1, "view", 1, "books", 1.0, "US", "2024-03-10T02:30:00", dt.datetime(2024, 3, 10, 2, 29, 59, 900000)),
    ]
    events = spark.createDataFrame(rows, SHOP_EVENTS_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.arrival_date: r.max_delay_sec for r in quality.late_arrivals(events).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {dt.date(2024, 11, 3): 1200, dt.date(2024, 3, 10): 1801}

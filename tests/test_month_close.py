"""Months closed one after another, on rows made up for this test."""

from __future__ import annotations

import datetime as dt

from shoplens.plans import month_close
from shoplens.sources.tables import SHOP_EVENTS_SCHEMA


def test_closed_figures_stay(spark, tmp_path):
    rows = [
        (1, 10.0, "2024-01-05T00:00:00", "2024-01-05"),
        (1, 12.5, "2024-01-05T00:00:00", "2024-02-03"),  # corrected after the close
        (2, 4.0, "2024-01-31T23:59:59", "2024-02-01"),  # arrives at the very close: late
        (3, 7.0, "2024-02-02T00:00:00", "2024-02-02"),
        (3, 7.0, "2024-01-30T00:00:00", "2024-03-02"),  # moves to January, which closed before the event was known: late there
        (4, None, "soon", "2024-01-02"),
    ]
    full = [(i, 1, "purchase", 1, "toys", price, "DE", time, dt.datetime.fromisoformat(received)) for i, price, time, received in rows]
    home = str(tmp_path / "months")

    def history(until: dt.datetime):
        return month_close.event_history(spark.createDataFrame([r for r in full if r[-1] < until], SHOP_EVENTS_SCHEMA))

    assert month_close.changes_since_close(spark, home, history(dt.datetime(2024, 1, 1))).collect() == []
    for end, months in ((dt.datetime(2024, 2, 1), ["2024-01-01"]), (dt.datetime(2024, 3, 1), ["2024-02-01"])):
        assert month_close.close_months(spark, home, history(end), end) == months
        assert month_close.close_months(spark, home, history(end), end) == []
    got = month_close.changes_since_close(spark, home, history(dt.datetime(2025, 1, 1))).orderBy("month").collect()
    assert [tuple(r)[2:] for r in got] == [(1, 10.0, 2, 11.0, 2.5, 3, 23.5), (1, 7.0, 0, 0.0, -7.0, 0, 0.0)]

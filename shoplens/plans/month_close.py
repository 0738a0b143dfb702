"""Monthly revenue as it stood at month end, and what changed it afterwards.

A month closes at the first instant of the next one, with the rows received by
then. Closed figures are stored and never change; later runs only add months.
Each event counts once, by the row received last, in the month and country which
that row names. What came after the close is either late, if the event was not
known at all, or a correction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.money import added, exact_total, money
from shoplens.functions.parse import strict_date
from shoplens.operators.quality import CONTENT_COLUMNS
from shoplens.sinks.versioned import VersionedTable

KEYS = ["month", "country"]


def event_history(events: DataFrame) -> DataFrame:
    """Every event's successive rows: month, country, price, and from when until when the row was the newest.

    known_at is when the event's first row came, replaced_at is null for its last
    row. All rows of an event move once, to one place.
    """
    content = F.min(F.struct(*CONTENT_COLUMNS)).alias("r")
    rows = events.repartition("event_id").groupBy("event_id", "received_at").agg(content)
    event = Window.partitionBy("event_id")
    month = F.trunc(strict_date("r.event_time"), "month")
    return rows.select(
        month.alias("month"), "r.country", "r.price", "received_at",
        F.lead("received_at").over(event.orderBy("received_at")).alias("replaced_at"),
        F.min("received_at").over(event).alias("known_at"),
    ).where("month IS NOT NULL")


def _close() -> Column:
    return F.add_months("month", 1).cast("timestamp_ntz")


def _figures(rows: DataFrame, **sides: Column) -> DataFrame:
    """Per month and country, the events and exact revenue of the rows of each side."""
    figures = []
    for side, belongs in sides.items():
        total = exact_total(F.when(belongs, F.col("price")))
        figures += [F.count_if(belongs).alias(f"{side}_events"), F.coalesce(total, F.lit(0)).cast("decimal(38,12)").alias(f"{side}_revenue")]
    return rows.groupBy(*KEYS).agg(*figures)


def close_months(spark: SparkSession, root: str, history: DataFrame, until: dt.datetime | None = None) -> list[str]:
    """Stores the figures of every month that ended by `until` and isn't closed yet; returns those months.

    Without `until` the log is taken as complete, so all its months close.
    """
    table = VersionedTable(spark, root)
    version, applied = table.latest_version(), table.applied()
    ended = history if until is None else history.where(_close() <= F.lit(until).cast("timestamp_ntz"))
    new = sorted({str(m) for (m,) in ended.select("month").distinct().collect()} - set(applied))
    if not new:
        return []
    known = (F.col("received_at") < _close()) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= _close()))
    figures = _figures(ended.where(F.col("month").cast("string").isin(new) & known), closed=F.lit(True))
    stored = table.read("closed")
    table.commit(
        {"closed": figures if stored is None else stored.unionByName(figures)}, [*applied, *new], 0 if version is None else version + 1
    )
    return new


def changes_since_close(spark: SparkSession, root: str, history: DataFrame) -> DataFrame:
    """Per closed month and country: the figures at its close, those of late events, the final ones, and all other changes."""
    table = VersionedTable(spark, root)
    closed, months = table.read("closed"), table.applied()
    if closed is None:
        closed = _figures(history.where("false"), closed=F.lit(True))
    last = history.where(F.col("replaced_at").isNull() & F.col("month").cast("string").isin(months))
    final = _figures(last, late=F.col("known_at") >= _close(), final=F.lit(True))
    measures = [f"{side}_{m}" for side in ("closed", "late", "final") for m in ("events", "revenue")]
    both = closed.unionByName(final, allowMissingColumns=True).groupBy(*KEYS).agg(
        *(F.coalesce(F.sum(m), F.lit(0)).cast("long" if m.endswith("events") else "decimal(38,12)").alias(m) for m in measures)
    )
    corrections = added(added(F.col("final_revenue"), -F.col("closed_revenue")), -F.col("late_revenue"))
    return both.select(
        *KEYS, "closed_events", money("closed_revenue").alias("closed_revenue"), "late_events", money("late_revenue").alias("late_revenue"),
        money(corrections).alias("corrections"), "final_events", money("final_revenue").alias("final_revenue"),
    )


MONTH_CLOSE_SQL = """
WITH timed AS (
  SELECT *, CAST(date_trunc('month', CASE
      WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END) AS DATE) AS month
  FROM shop_events),
closes AS (
  SELECT DISTINCT month AS closing, month + INTERVAL 1 MONTH AS closes_at FROM timed WHERE month IS NOT NULL
  UNION ALL SELECT NULL, TIMESTAMP '9999-01-01'),
known AS (
  SELECT closing, timed.*, row_number() OVER (PARTITION BY closing, event_id ORDER BY received_at DESC,
    user_id NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST, price NULLS FIRST,
    country NULLS FIRST, event_time NULLS FIRST) AS place
  FROM timed JOIN closes ON received_at < closes_at),
firsts AS (SELECT event_id, min(received_at) AS known_at FROM shop_events GROUP BY event_id),
counted AS (
  SELECT month, country, CAST(coalesce(price, 0) AS DECIMAL(18, 2)) AS price, closing IS NOT NULL AS closed,
         closing IS NULL AND known_at >= month + INTERVAL 1 MONTH AS late
  FROM known JOIN firsts USING (event_id)
  WHERE place = 1 AND month IS NOT NULL AND (closing IS NULL OR closing = month)),
sums AS (
  SELECT month, country, count(*) FILTER (WHERE closed) AS closed_events,
         coalesce(sum(price) FILTER (WHERE closed), 0) AS closed_revenue,
         count(*) FILTER (WHERE late) AS late_events, coalesce(sum(price) FILTER (WHERE late), 0) AS late_revenue,
         count(*) FILTER (WHERE NOT closed) AS final_events,
         coalesce(sum(price) FILTER (WHERE NOT closed), 0) AS final_revenue
  FROM counted GROUP BY month, country)
SELECT month, country, closed_events, CAST(closed_revenue AS DOUBLE) AS closed_revenue, late_events,
       CAST(late_revenue AS DOUBLE) AS late_revenue,
       CAST(final_revenue - closed_revenue - late_revenue AS DOUBLE) AS corrections, final_events,
       CAST(final_revenue AS DOUBLE) AS final_revenue
FROM sums
"""

"""Purchases joined to the views that led to them, while events arrive.

A row counts if it arrives within `LATEST_DAYS` of its event time. So once the
arrivals have passed that time after a purchase, its views are complete and its
row is appended to the output for good. Each micro-batch reads only the stored
batches that can hold events of the purchases it finishes; older ones are never
read again, and nothing is held in memory between batches. Every batch writes folders named after its id
and replaces them on a rerun, so stops and restarts change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.parse import epoch_micros, strict_timestamp
from shoplens.streaming.event_streams import run_to_end

LATEST_DAYS = 14
BEFORE_SEC = 3_600
EVENTS = "user_id long, product_id long, event_type string, at timestamp_ntz, batch_id long"
PURCHASES = "user_id long, product_id long, purchased_at timestamp_ntz, views long, products long, same_product long"


def timely_events(events: DataFrame) -> DataFrame:
    """Views and purchases of known users and products that arrived in time."""
    known = F.col("event_type").isin("view", "purchase") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    latest = F.col("at") + F.make_dt_interval(F.lit(LATEST_DAYS))
    return (
        events.where(known)
        .withColumn("at", strict_timestamp("event_time"))
        .where(F.col("received_at").between(F.col("at"), latest))
        .select("user_id", "product_id", "event_type", "at")
    )


def purchases_with_views(events: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Purchases from start up to, not including, end, with the buyer's views of the hour before each.

    Events meet by user and hour, so a busy user's are dealt to many tasks.
    """

    def moment(at: dt.datetime) -> Column:
        return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")

    read = events
    if start is not None:
        read = read.where(F.col("at") >= moment(start - dt.timedelta(seconds=BEFORE_SEC)))
    if end is not None:
        read = read.where(F.col("at") < moment(end))
    rows = read.select("user_id", "product_id", "event_type", "at").distinct().withColumn("sec", F.floor(epoch_micros("at") / 1_000_000))
    hour = F.floor(F.col("sec") / BEFORE_SEC)
    bought = rows.where(F.col("event_type") == "purchase")
    if start is not None:
        bought = bought.where(F.col("at") >= moment(start))
    bought = bought.select("user_id", "product_id", F.col("at").alias("purchased_at"), F.col("sec").alias("bought_sec"), hour.alias("hour"))
    viewed = rows.where(F.col("event_type") == "view").select(
        F.col("user_id").alias("viewer"), F.col("product_id").alias("viewed"), F.col("sec").alias("viewed_sec"),
        F.explode(F.array(hour, hour + 1)).alias("near"),
    )
    in_time = F.col("viewed_sec").between(F.col("bought_sec") - BEFORE_SEC, F.col("bought_sec"))
    key = ["user_id", "product_id", "purchased_at"]
    per_product = (
        bought.join(viewed, (F.col("user_id") == F.col("viewer")) & (F.col("hour") == F.col("near")) & in_time, "left")
        .groupBy(*key, "viewed")
        .agg(F.count("viewed").alias("n"))
    )
    same = F.coalesce(F.sum(F.when(F.col("viewed") == F.col("product_id"), F.col("n"))), F.lit(0))
    return per_product.groupBy(*key).agg(F.sum("n").alias("views"), F.count("viewed").alias("products"), same.alias("same_product"))


def _finished_until(spark: SparkSession, home: str, batch_id: int) -> dt.datetime | None:
    """The event time before which all events have arrived once this batch has."""
    arrived = _clock(spark, home).where(F.col("batch_id") <= batch_id).agg(F.max("arrived")).first()[0]
    return None if arrived is None else arrived - dt.timedelta(days=LATEST_DAYS)


def _clock(spark: SparkSession, home: str) -> DataFrame:
    """The latest arrival of each batch."""
    return spark.read.schema("arrived timestamp_ntz, batch_id long").parquet(f"{home}/clock")


def _stored_events(spark: SparkSession, home: str, start: dt.datetime | None) -> DataFrame:
    """Stored events without the batches that had all arrived an hour before start."""
    events = spark.read.schema(EVENTS).parquet(f"{home}/events")
    if start is None:
        return events
    earliest = (start - dt.timedelta(seconds=BEFORE_SEC)).isoformat(sep=" ")
    first = _clock(spark, home).where(F.col("arrived") >= F.lit(earliest).cast("timestamp_ntz")).agg(F.min("batch_id")).first()[0]
    return events.where(F.col("batch_id") >= first)


def view_to_purchase_stream(events: DataFrame, home: str, checkpoint: str) -> None:
    """Appends finished purchases with their views; events must come in the order of their arrival."""
    root = home.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timely_events(batch).write.mode("overwrite").parquet(f"{root}/events/batch_id={batch_id}")
        batch.agg(F.max("received_at").alias("arrived")).write.mode("overwrite").parquet(f"{root}/clock/batch_id={batch_id}")
        start, end = _finished_until(spark, root, batch_id - 1), _finished_until(spark, root, batch_id)
        known = _stored_events(spark, root, start).where(F.col("batch_id") <= batch_id)
        purchases_with_views(known, start, end or dt.datetime.min).write.mode("overwrite").parquet(f"{root}/purchases/batch_id={batch_id}")

    run_to_end(events.writeStream.foreachBatch(write_batch), checkpoint)


def read_view_to_purchase(spark: SparkSession, home: str) -> DataFrame:
    """All purchases so far: the finished ones, and the last ones with the views known now."""
    root = home.rstrip("/")
    finished = spark.read.schema(PURCHASES + ", batch_id long").parquet(f"{root}/purchases").drop("batch_id")
    start = _finished_until(spark, root, 1 << 62)
    return finished.unionByName(purchases_with_views(_stored_events(spark, root, start), start, None))


VIEW_TO_PURCHASE_SQL = """
WITH timed AS (
  SELECT DISTINCT user_id, product_id, event_type, ts FROM (
    SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END AS ts FROM shop_events)
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND received_at BETWEEN ts AND ts + INTERVAL 14 DAY)
SELECT p.user_id, p.product_id, p.ts AS purchased_at, count(v.ts) AS views, count(DISTINCT v.product_id) AS products,
       count(v.ts) FILTER (WHERE v.product_id = p.product_id) AS same_product
FROM timed p LEFT JOIN timed v ON v.event_type = 'view' AND v.user_id = p.user_id AND v.ts BETWEEN p.ts - INTERVAL 1 HOUR AND p.ts
WHERE p.event_type = 'purchase' GROUP BY p.user_id, p.product_id, p.ts
"""

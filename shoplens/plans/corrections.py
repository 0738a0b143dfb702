"""A daily revenue summary that stays right when events come late or change.

Every event counts once, by the row received last. Rows are applied by arrival
date. A row that replaces an earlier one withdraws that one's figures and adds
its own, even if the event moves to another day or category. These changes are
kept as a feed, and the summary is what they add up to.

Applying arrivals reads the batch, the narrow table of current rows and the
summary, never earlier raw events. Several dates may be applied at once; the
feed still lists each date's changes. A date that is in already is left out, so
a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.money import TOTAL_TYPE, exact_total, finite, money
from shoplens.functions.parse import epoch_micros, strict_date
from shoplens.sinks.versioned import VersionedTable

KEYS = ["event_date", "category"]
CURRENT_ROW = "event_id long, arrived date, now struct<event_date:date,category:string,price:double>"
#: The columns by which rows received at the same moment are told apart: the least values win.
TIE_ORDER = ["user_id", "event_type", "product_id", "category", "price", "country", "event_time"]


def _changes(replaced: DataFrame) -> DataFrame:
    """Per arrival date and key: events, priced events and revenue that were added and withdrawn."""
    sides = F.array(
        F.struct(F.lit(True).alias("adds"), F.col("now").alias("row")), F.struct(F.lit(False).alias("adds"), F.col("old").alias("row"))
    )
    rows = replaced.where("old IS NULL OR NOT (now <=> old)").select("arrived", F.explode(sides).alias("s"))
    rows = rows.where("s.row IS NOT NULL").select("arrived", "s.adds", "s.row.*")

    def total(adds: bool) -> list[Column]:
        name, price = "added" if adds else "withdrawn", F.when(F.col("adds") == adds, F.col("price"))
        return [
            F.count_if(F.col("adds") == adds).alias(f"{name}_events"),
            F.count(finite(price)).alias(f"{name}_priced"),
            exact_total(price).alias(f"{name}_revenue"),
        ]

    return rows.groupBy("arrived", *KEYS).agg(*total(True), *total(False))


def apply_arrivals(spark: SparkSession, root: str, events: DataFrame) -> bool:
    """Applies the events of whole arrival dates to the summary under ``root``. Returns False if all are in already."""
    table = VersionedTable(spark, root)
    version, applied = table.latest_version(), set(table.applied())
    dated = events.withColumn("arrived", F.to_date("received_at"))
    new = sorted(d for (d,) in dated.select("arrived").distinct().collect() if str(d) not in applied)
    if not new:
        return False
    number = 0 if version is None else version + 1
    latest = F.min(F.struct(F.negative(epoch_micros("received_at")).alias("_newest"), *TIE_ORDER)).alias("r")
    now = F.struct(strict_date("r.event_time").alias("event_date"), F.col("r.category").alias("category"), F.col("r.price").alias("price"))
    rows = dated.where(F.col("arrived").isin(new)).groupBy("event_id", "arrived").agg(latest).select("event_id", "arrived", now.alias("now"))

    # each merge adds its own current rows; the newest of an event's rows counts
    current = f"{table.root}/current"
    known = spark.createDataFrame([], CURRENT_ROW)
    if version is not None:
        stored = spark.read.parquet(current).where(F.col("merge") < number).drop("merge")
        touched = stored.join(rows.select("event_id").distinct(), "event_id", "left_semi")
        known = touched.groupBy("event_id").agg(F.max_by(F.struct("arrived", "now"), "arrived").alias("k")).select("event_id", "k.*")
    in_order = Window.partitionBy("event_id").orderBy("arrived")
    both = rows.withColumn("fresh", F.lit(True)).unionByName(known.withColumn("fresh", F.lit(False)))
    replaced = both.withColumn("old", F.lag("now").over(in_order)).where("fresh")

    newest = F.max_by(F.struct("arrived", "now"), "arrived").alias("k")
    rows.groupBy("event_id").agg(newest).select("event_id", "k.*").write.mode("overwrite").parquet(f"{current}/merge={number}")
    feed_path = f"{table.root}/changes/merge={number}"
    _changes(replaced).write.mode("overwrite").parquet(feed_path)
    feed = spark.read.parquet(feed_path)
    measures = ["events", "priced", "revenue"]
    zero = F.lit(0)
    change = feed.select(
        *KEYS, *((F.coalesce(F.col(f"added_{m}"), zero) - F.coalesce(F.col(f"withdrawn_{m}"), zero)).alias(m) for m in measures)
    )
    summary = table.read("summary")
    whole = change if summary is None else summary.unionByName(change)
    merged = whole.groupBy(*KEYS).agg(*(F.sum(m).alias(m) for m in measures)).where("events > 0")
    merged = merged.withColumn("revenue", F.col("revenue").cast(TOTAL_TYPE))
    table.commit({"summary": merged}, [*applied, *map(str, new)], number)
    return True


def read_corrected_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The summary as it stands: events and revenue per event date and category."""
    revenue = F.when(F.col("priced") > 0, money("revenue")).alias("revenue")
    return VersionedTable(spark, root).read("summary").select(*KEYS, "events", revenue)


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed: what each arrival date added to and withdrew from each event date and category."""
    version = VersionedTable(spark, root).latest_version()
    return spark.read.parquet(f"{root.rstrip('/')}/changes").where(F.col("merge") <= version)


CORRECTED_REVENUE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, user_id NULLS FIRST,
    event_type NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST, price NULLS FIRST, country NULLS FIRST,
    event_time NULLS FIRST) AS place
  FROM shop_events)
SELECT CAST(CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS event_date,
       category, count(*) AS events, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM ranked WHERE place = 1 GROUP BY 1, 2
"""

"""What single users do over time: visits, purchases after views, and return by month.

Only rows with a user and a strictly valid event time count. A bot may hold a
large share of all rows, so no window runs over raw rows: they are first
collapsed to one row per user and span of time, which bounds a user's rows by
the calendar instead of by the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.parse import epoch_micros, epoch_seconds, strict_date, strict_timestamp


def _timed(events: DataFrame) -> DataFrame:
    """The rows with a user and a valid event time, given as ``at``."""
    known = events.where(F.col("user_id").isNotNull()).withColumn("at", strict_timestamp("event_time"))
    return known.where(F.col("at").isNotNull())


def user_sessions(events: DataFrame, gap_sec: int = 1800) -> DataFrame:
    """Per user and visit: first and last event time, distinct events, products and purchases.

    A visit ends where the next event comes more than ``gap_sec`` later. Events
    in the same slot of ``gap_sec`` always share a visit, so slots are chained
    into visits, and each row finds its visit by user and slot. Events and
    products become rows of their own, one per visit and id, so that all three
    distinct counts are plain counts after a single grouping.
    """
    bought = F.col("event_type") == "purchase"
    rows = _timed(events).select(
        "user_id", "at", "event_id", "product_id", F.coalesce(bought, F.lit(False)).alias("bought"),
        F.floor(epoch_seconds("at") / gap_sec).alias("slot"),
    )
    by_slot = Window.partitionBy("user_id").orderBy("slot")
    slots = rows.groupBy("user_id", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    pause = epoch_seconds("first") - epoch_seconds("before")
    visits = (
        slots.withColumn("before", F.lag("last").over(by_slot))
        .withColumn("start", F.when(F.col("before").isNull() | (pause > gap_sec), F.col("first")))
        .select("user_id", "slot", F.last("start", ignorenulls=True).over(by_slot).alias("session_start"))
    )

    def item(is_event: bool, number: str, purchase: Column) -> Column:
        return F.struct(F.lit(is_event).alias("is_event"), F.col(number).alias("number"), purchase.alias("purchase"))

    items = F.array(item(True, "event_id", F.col("bought")), item(False, "product_id", F.lit(False)))
    known = F.col("number").isNotNull()
    return (
        rows.join(visits, ["user_id", "slot"])
        .select("user_id", "session_start", "at", F.inline(items))
        .groupBy("user_id", "session_start", "is_event", "number")
        .agg(F.max("at").alias("last"), F.max("purchase").alias("purchase"))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.count_if(F.col("is_event") & known).alias("events"),
            F.count_if(~F.col("is_event") & known).alias("products"),
            F.count_if(F.col("purchase") & known).alias("purchases"),
        )
    )


def purchase_last_view(events: DataFrame) -> DataFrame:
    """Per user, product and second of purchase: the user's last view of the product up to then.

    Rows are collapsed to one per user, product and second before the window.
    """
    def happened(event_type: str) -> Column:
        return F.max(F.when(F.col("event_type") == event_type, F.col("at")))

    moments = (
        _timed(events)
        .where(F.col("product_id").isNotNull() & F.col("event_type").isin("purchase", "view"))
        .groupBy("user_id", "product_id", "at")
        .agg(happened("purchase").alias("purchased_at"), happened("view").alias("viewed"))
    )
    so_far = Window.partitionBy("user_id", "product_id").orderBy("at")
    seconds = (epoch_micros("purchased_at") - epoch_micros("viewed_at")) / 1_000_000
    return (
        moments.withColumn("viewed_at", F.last("viewed", ignorenulls=True).over(so_far))
        .where(F.col("purchased_at").isNotNull())
        .select("user_id", "product_id", "purchased_at", "viewed_at", seconds.cast("bigint").alias("seconds"))
    )


def monthly_retention(events: DataFrame) -> DataFrame:
    """Per month of first activity and months since: users of that cohort active then, and their share."""
    month = F.trunc(strict_date("event_time"), "month")
    active = (
        events.where(F.col("user_id").isNotNull())
        .select("user_id", month.alias("month"))
        .where(F.col("month").isNotNull())
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # Every user of a cohort is active in its first month.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", cohort_users.alias("cohort_users"), "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
    )


TIMED_SQL = """
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM shop_events WHERE user_id IS NOT NULL)
"""

USER_SESSIONS_SQL = TIMED_SQL + """
, marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM timed WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
       count(DISTINCT product_id) AS products,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""

PURCHASE_LAST_VIEW_SQL = TIMED_SQL + """
, bought AS (SELECT DISTINCT user_id, product_id, ts FROM timed
             WHERE event_type = 'purchase' AND product_id IS NOT NULL AND ts IS NOT NULL)
SELECT b.user_id, b.product_id, b.ts AS purchased_at, max(v.ts) AS viewed_at,
       date_diff('second', max(v.ts), b.ts) AS seconds
FROM bought b LEFT JOIN timed v
  ON v.user_id = b.user_id AND v.product_id = b.product_id AND v.event_type = 'view' AND v.ts <= b.ts
GROUP BY b.user_id, b.product_id, b.ts
"""

MONTHLY_RETENTION_SQL = TIMED_SQL + """
, months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM timed WHERE ts IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM months JOIN firsts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_users
"""

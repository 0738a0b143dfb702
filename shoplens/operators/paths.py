"""Ordered steps, visits open at once and time until a purchase.

Only rows with a user and a strictly valid event time count. One user may hold a
large share of all rows, so rows are first collapsed to one per second, and
windows run over groups whose size the length of a day bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.parse import epoch_seconds, strict_timestamp
from shoplens.operators.spread import tasks_for

STEPS = ("view", "click", "add_to_cart", "purchase")
DAY_SEC = 86_400


def _moment(seconds: Column) -> Column:
    """The zone-free timestamp of such a number of seconds."""
    interval = F.make_dt_interval(secs=seconds)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + interval


def timed_users(events: DataFrame, *columns: str) -> DataFrame:
    """The given columns of all rows with a user and a valid event time, which becomes ``sec``."""
    known = events.where(F.col("user_id").isNotNull()).select(*columns, epoch_seconds(strict_timestamp("event_time")).alias("sec"))
    return known.where(F.col("sec").isNotNull())


def ordered_funnel(events: DataFrame, steps: tuple[str, ...] = STEPS, within_sec: int = DAY_SEC) -> DataFrame:
    """Per user and product with a first step: how many steps were taken in order and in time.

    A path starts at a first step and takes each next one later than the one
    before, all within ``within_sec`` of the start. ``steps`` is the longest
    path's length, ``started_at`` its earliest start, and ``reached_at`` when it
    can first be complete. Paths are followed backwards: each event learns when
    the steps after its own are reached at the earliest. Events are dealt out by
    the span their path starts in, with those of the next span, so the largest
    group holds two spans of one user and product.
    """
    number = F.array_position(F.array(*map(F.lit, steps)), F.col("event_type")).cast("int")
    rows = (
        timed_users(events.where(F.col("event_type").isin(*steps) & F.col("product_id").isNotNull()), "user_id", "product_id", "event_type")
        .select("user_id", "product_id", number.alias("step"), "sec")
        .distinct()
    )
    span = F.floor(F.col("sec") / within_sec)
    spans = F.when(F.col("step") == 1, F.array(span)).otherwise(F.array(span - 1, span))
    keys = ["user_id", "product_id", "span"]
    later = Window.partitionBy(*keys).orderBy(F.desc("sec")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("span", F.explode(spans)).withColumn("reached", F.array().cast("array<long>"))
    for step in range(len(steps) - 1, 0, -1):
        # seconds of the earliest next step, followed by those of the steps after it
        following = F.min(F.when(F.col("step") == step + 1, F.struct("sec", "reached"))).over(later)
        onward = F.concat(F.array(F.col("next.sec")), F.col("next.reached"))
        rows = rows.withColumn("next", following).withColumn(
            "reached", F.when((F.col("step") == step) & F.col("next").isNotNull(), onward).otherwise(F.col("reached"))
        )
    in_time = F.filter("reached", lambda at: at <= F.col("sec") + within_sec)
    path = F.struct(
        F.negative(F.size(in_time)).alias("fewer"), F.col("sec").alias("start"), F.coalesce(F.try_element_at(in_time, F.lit(-1)), "sec").alias("end")
    )
    best = rows.where("step = 1").groupBy("user_id", "product_id").agg(F.min(path).alias("best"))
    return best.select(
        "user_id", "product_id", (1 - F.col("best.fewer")).alias("steps"),
        _moment(F.col("best.start")).alias("started_at"), _moment(F.col("best.end")).alias("reached_at"),
    )


def peak_visitors(events: DataFrame, gap_sec: int = 1_800) -> DataFrame:
    """Per exact country and day with an open visit: all visits, the most open in one second, and the first such second.

    A visit goes on while a user's next event in the country comes at most
    ``gap_sec`` later, and is open in its first and last second too. One across
    midnight counts on each of its days. Visits become one entry and one exit,
    summed by second, so a day has at most 86,400 rows to add up. Most users
    come rarely, so there are nearly as many visits as events: rows are dealt
    to as many tasks as the log needs before each grouping.
    """
    tasks = tasks_for(events)
    user = ["country", "user_id"]
    # events in the same slot always share a visit
    moments = timed_users(events, *user).withColumn("slot", F.floor(F.col("sec") / gap_sec)).repartition(tasks, *user, "slot")
    slots = moments.groupBy(*user, "slot").agg(F.min("sec").alias("first"), F.max("sec").alias("last")).repartition(tasks, *user)
    by_time = Window.partitionBy(*user).orderBy("slot")
    before = F.lag("last").over(by_time)
    begins = F.when(before.isNull() | (F.col("first") - before > gap_sec), F.col("first"))
    visits = (
        slots.withColumn("begins", begins)
        .withColumn("visit", F.last("begins", ignorenulls=True).over(by_time))
        .groupBy(*user, "visit")
        .agg(F.max("last").alias("end"))
    )
    days = visits.select("country", "visit", "end", F.explode(F.sequence(F.floor(F.col("visit") / DAY_SEC), F.floor(F.col("end") / DAY_SEC))).alias("day"))
    opens = F.struct(F.greatest("visit", F.col("day") * DAY_SEC).alias("sec"), F.lit(1).alias("change"))
    closes = F.struct((F.col("end") + 1).alias("sec"), F.lit(-1).alias("change"))
    changes = (
        days.select("country", "day", F.inline(F.array(opens, closes)))
        .where(F.col("sec") < (F.col("day") + 1) * DAY_SEC)
        .repartition(tasks, "country", "day", "sec")
        .groupBy("country", "day", "sec")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("opened"))
        .repartition(tasks, "country", "day")
    )
    so_far = Window.partitionBy("country", "day").orderBy("sec")
    peak = F.max(F.struct("open", F.negative("sec").alias("sec"))).alias("peak")
    return (
        changes.withColumn("open", F.sum("change").over(so_far))
        .groupBy("country", "day")
        .agg(F.sum("opened").alias("visits"), peak)
        .select(
            "country", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"), "visits",
            F.col("peak.open").alias("peak_visits"), _moment(-F.col("peak.sec")).alias("peak_at"),
        )
    )


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Per number of whole days since a user's first view: who bought then, and the share still waiting.

    Viewers who haven't bought count up to the last event of the whole log and
    then leave the share as it is (a product-limit estimate).
    """
    rows = timed_users(events, "user_id", "event_type")
    end = rows.agg(F.max("sec").alias("end"))
    viewed = F.min(F.when(F.col("event_type") == "view", F.col("sec"))).over(Window.partitionBy("user_id"))
    # a row per user, kind and second, so that the window holds no more of a busy user
    kinds = rows.where(F.col("event_type").isin("view", "purchase")).distinct()
    viewers = (
        kinds.withColumn("start", viewed)
        .where(F.col("start").isNotNull())
        .groupBy("user_id", "start")
        .agg(F.min(F.when((F.col("event_type") == "purchase") & (F.col("sec") >= F.col("start")), F.col("sec"))).alias("buys"))
    )
    until = F.coalesce("buys", end.scalar())
    counts = viewers.groupBy(F.floor((until - F.col("start")) / DAY_SEC).cast("int").alias("days")).agg(
        F.count("buys").alias("bought"), F.count_if(F.col("buys").isNull()).alias("censored")
    )
    # one row a day, however many users there are
    later = Window.orderBy(F.desc("days"))
    at_risk = F.sum(F.col("bought") + F.col("censored")).over(later)
    share = (1 - F.col("bought") / F.col("at_risk")).alias("share")
    earlier = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = F.aggregate(F.collect_list(share).over(earlier), F.lit(1.0), lambda product, part: product * part)
    return counts.withColumn("at_risk", at_risk).select("days", "at_risk", "bought", "censored", kept.alias("still_waiting"))


TIMED_SQL = """
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM shop_events WHERE user_id IS NOT NULL)
"""

ORDERED_FUNNEL_SQL = TIMED_SQL + """
, steps AS (SELECT DISTINCT user_id, product_id, event_type, ts FROM timed WHERE ts IS NOT NULL AND product_id IS NOT NULL),
viewed AS (SELECT user_id, product_id, ts AS t1 FROM steps WHERE event_type = 'view'),
clicked AS (
  SELECT v.*, min(s.ts) AS t2 FROM viewed v LEFT JOIN steps s ON s.user_id = v.user_id AND s.product_id = v.product_id
    AND s.event_type = 'click' AND s.ts > t1 AND s.ts <= t1 + INTERVAL 1 DAY GROUP BY ALL),
carted AS (
  SELECT v.*, min(s.ts) AS t3 FROM clicked v LEFT JOIN steps s ON s.user_id = v.user_id AND s.product_id = v.product_id
    AND s.event_type = 'add_to_cart' AND s.ts > t2 AND s.ts <= t1 + INTERVAL 1 DAY GROUP BY ALL),
bought AS (
  SELECT v.*, min(s.ts) AS t4 FROM carted v LEFT JOIN steps s ON s.user_id = v.user_id AND s.product_id = v.product_id
    AND s.event_type = 'purchase' AND s.ts > t3 AND s.ts <= t1 + INTERVAL 1 DAY GROUP BY ALL),
paths AS (
  SELECT *, 1 + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT + (t4 IS NOT NULL)::INT AS steps,
         row_number() OVER (PARTITION BY user_id, product_id
                            ORDER BY t4 IS NULL, t3 IS NULL, t2 IS NULL, t1) AS place
  FROM bought)
SELECT user_id, product_id, steps, t1 AS started_at, coalesce(t4, t3, t2, t1) AS reached_at FROM paths WHERE place = 1
"""

PEAK_VISITORS_SQL = TIMED_SQL + """
, marked AS (
  SELECT country, user_id, ts, CASE WHEN lag(ts) OVER w >= ts - INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM timed WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY country, user_id ORDER BY ts)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY country, user_id ORDER BY ts) AS visit FROM marked),
visits AS (SELECT country, user_id, min(ts) AS a, max(ts) AS b FROM numbered GROUP BY country, user_id, visit),
days AS (
  SELECT country, CAST(d AS DATE) AS day, greatest(a, d) AS a, b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS d FROM visits)),
open_then AS (
  SELECT x.country, x.day, x.a, count(*) AS open
  FROM (SELECT DISTINCT country, day, a FROM days) x
  JOIN days y ON x.country IS NOT DISTINCT FROM y.country AND x.day = y.day AND y.a <= x.a AND y.b >= x.a
  GROUP BY x.country, x.day, x.a),
peaks AS (SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY open DESC, a) AS place FROM open_then)
SELECT p.country, p.day, (SELECT count(*) FROM days d WHERE d.country IS NOT DISTINCT FROM p.country AND d.day = p.day) AS visits,
       p.open AS peak_visits, p.a AS peak_at
FROM peaks p WHERE place = 1
"""

TIME_TO_PURCHASE_SQL = TIMED_SQL + """
, starts AS (SELECT user_id, min(ts) AS start FROM timed WHERE event_type = 'view' AND ts IS NOT NULL GROUP BY user_id),
viewers AS (
  SELECT s.user_id, start, min(t.ts) AS buys
  FROM starts s LEFT JOIN timed t ON t.user_id = s.user_id AND t.event_type = 'purchase' AND t.ts >= start
  GROUP BY s.user_id, start),
counts AS (
  SELECT CAST(floor(epoch(coalesce(buys, (SELECT max(ts) FROM timed)) - start) / 86400) AS INTEGER) AS days,
         count(buys) AS bought, count(*) - count(buys) AS censored
  FROM viewers GROUP BY 1),
risks AS (SELECT *, CAST(sum(bought + censored) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk FROM counts)
SELECT r.days, r.at_risk, r.bought, r.censored,
       (SELECT product(1 - e.bought / e.at_risk) FROM risks e WHERE e.days <= r.days) AS still_waiting
FROM risks r
"""

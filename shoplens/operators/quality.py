"""Data quality checks over the event log: domains, outliers, lateness, dedup.

Each check is one pass: conditional counts in a single aggregate, or a filter
that Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import exact_total
from shoplens.functions.parse import epoch_micros, strict_timestamp

# Documented domains of the event log.
EVENT_TYPES = ["view", "click", "add_to_cart", "purchase"]
CATEGORIES = ["electronics", "books", "clothing", "home", "sport", "beauty", "toys", "auto", "food", "garden"]
COUNTRIES = ["RU", "US", "DE", "CN", "BR"]
PRODUCT_RANGE = (1, 100_000)
PRICE_RANGE = (0.01, 1000.00)
EVENT_TIME_RANGE = ("2024-01-01T00:00:00", "2024-12-31T00:00:00")

# Columns of an event row that make up its content, in tie-break order.
CONTENT_COLUMNS = ["user_id", "event_type", "product_id", "category", "price", "country", "event_time"]


def event_quality_report(events: DataFrame) -> DataFrame:
    """Per column: how many values are NULL and how many fall outside the domain.

    All fourteen counts come from one global aggregate, then `stack` turns the
    single row into one row per column.
    """
    c = F.col
    ts = strict_timestamp("event_time")
    lo_ts, hi_ts = (F.to_timestamp_ntz(F.lit(t.replace("T", " "))) for t in EVENT_TIME_RANGE)
    invalid = {
        "user_id": c("user_id") < 1,
        "event_type": ~c("event_type").isin(EVENT_TYPES),
        "product_id": (c("product_id") < PRODUCT_RANGE[0]) | (c("product_id") > PRODUCT_RANGE[1]),
        "category": ~c("category").isin(CATEGORIES),
        "price": (c("price") < PRICE_RANGE[0]) | (c("price") > PRICE_RANGE[1]) | F.isnan(c("price")),
        "country": ~c("country").isin(COUNTRIES),
        "event_time": ts.isNull() | (ts < lo_ts) | (ts > hi_ts),
    }
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for name, bad in invalid.items():
        aggs.append(F.count_if(c(name).isNull()).alias(f"{name}__nulls"))
        aggs.append(F.count_if(c(name).isNotNull() & bad).alias(f"{name}__invalid"))
    wide = events.agg(*aggs)
    stack_args = ", ".join(f"'{n}', `{n}__nulls`, `{n}__invalid`" for n in invalid)
    return wide.selectExpr(
        f"stack({len(invalid)}, {stack_args}) AS (column_name, nulls, invalid)", "row_count"
    ).select("column_name", "row_count", "nulls", "invalid")


def folded_category(category: Column | str) -> Column:
    """Category text with surrounding white space removed and letters lower-cased."""
    c = F.col(category) if isinstance(category, str) else category
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def category_key_variants(events: DataFrame) -> DataFrame:
    """Stored category spellings that fold to the same trimmed, lower-case key.

    One row per folded key and stored spelling, for keys with two or more
    spellings: the spelling's events, the key's events and its spelling count.
    Two aggregates over the events (per spelling, then per key over spellings)
    and no collected lists, so a key with many spellings costs nothing extra.
    """
    per_spelling = (
        events.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("folded_key", folded_category("category"))
    )
    per_key = per_spelling.groupBy("folded_key").agg(
        F.sum("events").alias("key_events"), F.count(F.lit(1)).alias("spellings")
    )
    return (
        per_spelling.join(per_key.where(F.col("spellings") >= 2), "folded_key")
        .select("folded_key", "category", "events", "key_events", "spellings")
    )


def price_outliers(events: DataFrame) -> DataFrame:
    """Every stored row whose price is outside the catalog range (repeats kept)."""
    p = F.col("price")
    return events.where((p < PRICE_RANGE[0]) | (p > PRICE_RANGE[1])).select(
        "event_id", "received_at", "event_type", "category", "price"
    )


def late_arrivals(events: DataFrame, late_after_sec: int = 3600) -> DataFrame:
    """Per arrival day: rows, rows with a valid event time, late rows, longest delay.

    The delay is in whole seconds, fraction dropped toward zero, counted on the
    zone-free clock so daylight-saving changes of the session zone play no part.
    """
    delay = (epoch_micros("received_at") - epoch_micros("__ts")) / 1_000_000
    delay = F.when(delay >= 0, F.floor(delay)).otherwise(F.ceil(delay)).cast("bigint")
    return (
        events.select("received_at", strict_timestamp("event_time").alias("__ts"))
        .select(F.to_date("received_at").alias("arrival_date"), delay.alias("delay"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("delay").alias("timed"),
            F.count_if(F.col("delay") > late_after_sec).alias("late"),
            F.max("delay").alias("max_delay_sec"),
        )
    )


def summary_invariants_check(events: DataFrame) -> DataFrame:
    """Four consistency checks between the country summary, the category summary and the row count.

    One GROUPING SETS aggregate over (country), (category) and () gives events
    and revenues. Users are counted beside it, from the distinct pairs of country
    and user: in the same aggregate, every user would also be kept per category.
    """
    sets = events.groupingSets([["country"], ["category"], []], "country", "category").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("events"),
        exact_total("price").alias("rev"),
    )
    known = events.where(F.col("user_id").isNotNull())
    per_country = known.select("country", "user_id").distinct().groupBy("country").agg(F.count(F.lit(1)).alias("users"))
    most = per_country.agg(F.max("users").alias("users"))
    everyone = known.select("user_id").distinct().agg(F.count(F.lit(1)).alias("users"))
    gid = F.col("gid")
    checks = sets.agg(
        F.coalesce(F.sum(F.when(gid == 1, F.col("events"))), F.lit(0)).alias("country_events"),
        F.coalesce(F.sum(F.when(gid == 2, F.col("events"))), F.lit(0)).alias("category_events"),
        F.coalesce(F.max(F.when(gid == 3, F.col("events"))), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(gid == 1, F.col("rev"))), F.lit(0)).alias("country_rev"),
        F.coalesce(F.sum(F.when(gid == 2, F.col("rev"))), F.lit(0)).alias("category_rev"),
        F.coalesce(F.first(most.scalar()), F.lit(0)).alias("max_country_users"),
        F.first(everyone.scalar()).alias("all_users"),
    )
    rows = checks.selectExpr(
        "stack(4,"
        " 'country_events', CAST(country_events AS DOUBLE), CAST(total AS DOUBLE), country_events = total,"
        " 'category_events', CAST(category_events AS DOUBLE), CAST(total AS DOUBLE), category_events = total,"
        " 'revenue', CAST(country_rev AS DOUBLE), CAST(category_rev AS DOUBLE), country_rev = category_rev,"
        " 'users', CAST(max_country_users AS DOUBLE), CAST(all_users AS DOUBLE), max_country_users <= all_users"
        ") AS (check_name, left_value, right_value, passed)"
    )
    return rows


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event_id: the earliest arrival, ties broken by least content.

    A single aggregate of min(struct(received_at, content...)) per id. Struct
    ordering compares fields left to right with NULLs first and strings by code
    point, which is exactly the tie-break wanted, and the partial aggregate
    collapses repeats map-side before the shuffle on event_id.
    """
    best = F.min(F.struct("received_at", *CONTENT_COLUMNS)).alias("best")
    return events.groupBy("event_id").agg(best).select(
        "event_id", *[F.col(f"best.{c}").alias(c) for c in CONTENT_COLUMNS], F.col("best.received_at").alias("received_at")
    )


def event_id_conflicts(events: DataFrame) -> DataFrame:
    """Event ids delivered with two or more different contents (arrival time ignored)."""
    return (
        events.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*CONTENT_COLUMNS)).alias("versions"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .where(F.col("versions") >= 2)
    )


EVENT_QUALITY_REPORT_SQL = """
WITH t AS (SELECT *, CASE WHEN regexp_full_match(event_time,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END AS ts FROM shop_events)
SELECT 'user_id' AS column_name, count(*) AS row_count, count(*) - count(user_id) AS nulls,
       count(*) FILTER (WHERE user_id < 1) AS invalid FROM t
UNION ALL SELECT 'event_type', count(*), count(*) - count(event_type),
       count(*) FILTER (WHERE event_type NOT IN ('view','click','add_to_cart','purchase')) FROM t
UNION ALL SELECT 'product_id', count(*), count(*) - count(product_id),
       count(*) FILTER (WHERE product_id < 1 OR product_id > 100000) FROM t
UNION ALL SELECT 'category', count(*), count(*) - count(category),
       count(*) FILTER (WHERE category NOT IN ('electronics','books','clothing','home','sport','beauty',
                                                'toys','auto','food','garden')) FROM t
UNION ALL SELECT 'price', count(*), count(*) - count(price),
       count(*) FILTER (WHERE price < 0.01 OR price > 1000.00) FROM t
UNION ALL SELECT 'country', count(*), count(*) - count(country),
       count(*) FILTER (WHERE country NOT IN ('RU','US','DE','CN','BR')) FROM t
UNION ALL SELECT 'event_time', count(*), count(*) - count(event_time),
       count(*) FILTER (WHERE event_time IS NOT NULL AND (ts IS NULL OR ts < TIMESTAMP '2024-01-01 00:00:00'
                                                         OR ts > TIMESTAMP '2024-12-31 00:00:00')) FROM t
"""

CATEGORY_KEY_VARIANTS_SQL = """
WITH s AS (SELECT category, count(*) AS events,
                  lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS folded_key
           FROM shop_events WHERE category IS NOT NULL GROUP BY category),
k AS (SELECT folded_key, sum(events) AS key_events, count(*) AS spellings FROM s GROUP BY folded_key)
SELECT s.folded_key, s.category, s.events, CAST(k.key_events AS BIGINT) AS key_events, k.spellings
FROM s JOIN k USING (folded_key) WHERE k.spellings >= 2
"""

PRICE_OUTLIERS_SQL = """
SELECT event_id, received_at, event_type, category, price FROM shop_events
WHERE price < 0.01 OR price > 1000.00
"""

LATE_ARRIVALS_SQL = """
WITH t AS (
  SELECT CAST(received_at AS DATE) AS arrival_date,
         CAST(trunc((epoch_us(received_at) - epoch_us(
           CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END)) / 1000000) AS BIGINT) AS delay
  FROM shop_events)
SELECT arrival_date, count(*) AS events, count(delay) AS timed,
       count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay_sec
FROM t GROUP BY arrival_date
"""

SUMMARY_INVARIANTS_CHECK_SQL = """
WITH c AS (SELECT country, count(*) AS events, count(DISTINCT user_id) AS users,
                  sum(CAST(price AS DECIMAL(18,2))) AS rev FROM shop_events GROUP BY country),
     k AS (SELECT category, count(*) AS events, sum(CAST(price AS DECIMAL(18,2))) AS rev
           FROM shop_events GROUP BY category),
     t AS (SELECT count(*) AS total, count(DISTINCT user_id) AS users FROM shop_events)
SELECT 'country_events' AS check_name, CAST(coalesce((SELECT sum(events) FROM c), 0) AS DOUBLE) AS left_value,
       CAST((SELECT total FROM t) AS DOUBLE) AS right_value,
       coalesce((SELECT sum(events) FROM c), 0) = (SELECT total FROM t) AS passed
UNION ALL SELECT 'category_events', CAST(coalesce((SELECT sum(events) FROM k), 0) AS DOUBLE),
       CAST((SELECT total FROM t) AS DOUBLE), coalesce((SELECT sum(events) FROM k), 0) = (SELECT total FROM t)
UNION ALL SELECT 'revenue', CAST(coalesce((SELECT sum(rev) FROM c), 0) AS DOUBLE),
       CAST(coalesce((SELECT sum(rev) FROM k), 0) AS DOUBLE),
       coalesce((SELECT sum(rev) FROM c), 0) = coalesce((SELECT sum(rev) FROM k), 0)
UNION ALL SELECT 'users', CAST(coalesce((SELECT max(users) FROM c), 0) AS DOUBLE),
       CAST((SELECT users FROM t) AS DOUBLE), coalesce((SELECT max(users) FROM c), 0) <= (SELECT users FROM t)
"""

EVENT_DEDUP_SQL = """
SELECT event_id, user_id, event_type, product_id, category, price, country, event_time, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at,
        user_id NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST,
        category NULLS FIRST, price NULLS FIRST, country NULLS FIRST, event_time NULLS FIRST) AS rn
      FROM shop_events) WHERE rn = 1
"""

EVENT_ID_CONFLICTS_SQL = """
SELECT event_id, count(*) AS row_count,
       count(DISTINCT (user_id, event_type, product_id, category, price, country, event_time)) AS versions,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM shop_events GROUP BY event_id
HAVING count(DISTINCT (user_id, event_type, product_id, category, price, country, event_time)) >= 2
"""

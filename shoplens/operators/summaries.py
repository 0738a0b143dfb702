"""Grouped summaries of the event log.

All summaries are single aggregations that Catalyst plans as a partial
(map-side) hash aggregate, one shuffle on the grouping keys, and a final
aggregate. Exact distinct users are planned by Spark as a dedup on
(key, user_id) first, so a bot account holding a large share of all rows is
collapsed map-side and never lands whole in one task. Keys are compared as
exact text: case, spaces and Unicode form separate keys, NULL is its own key.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import exact_mean, exact_sum, exact_total, money
from shoplens.functions.parse import strict_date, strict_timestamp
from shoplens.operators.spread import tasks_for


def events_count() -> Column:
    return F.count(F.lit(1)).alias("events")


def unique_users() -> Column:
    return F.count_distinct("user_id").alias("unique_users")


def revenue() -> Column:
    return exact_sum("price").alias("revenue")


def avg_price() -> Column:
    return exact_mean("price").alias("avg_price")


def summarize(events: DataFrame, key: str | Column, with_avg: bool) -> DataFrame:
    """events, unique_users, revenue (and avg_price) per value of one key."""
    measures = [events_count(), unique_users(), revenue()]
    if with_avg:
        measures.append(avg_price())
    return events.groupBy(key).agg(*measures)


def country_summary(events: DataFrame) -> DataFrame:
    """Per exact country text: events, distinct users, revenue, mean price."""
    return summarize(events, "country", with_avg=True)


def category_summary(events: DataFrame) -> DataFrame:
    """Per exact category text: events, distinct users, revenue."""
    return summarize(events, "category", with_avg=False)


def total_rows(events: DataFrame) -> DataFrame:
    """One row with the count of every stored row; 0 on an empty table."""
    return events.agg(F.count(F.lit(1)).alias("total_rows"))


def summary_preview(events: DataFrame, n: int = 20) -> DataFrame:
    """First n country groups in ascending code-point order, NULL first, ranked.

    The limit is planned as TakeOrderedAndProject over the small summary, so
    only n rows per partition travel to the final task.
    """
    top = country_summary(events).orderBy(F.asc_nulls_first("country")).limit(n)
    w = Window.orderBy(F.asc_nulls_first("country"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "country", "events", "unique_users", "revenue", "avg_price",
    )


def event_type_summary(events: DataFrame) -> DataFrame:
    """Per exact event_type: events, distinct users, distinct products, revenue."""
    return events.groupBy("event_type").agg(
        events_count(),
        unique_users(),
        F.count_distinct("product_id").alias("unique_products"),
        revenue(),
    )


def country_category_sets(events: DataFrame) -> DataFrame:
    """Country x category, country, category and total summaries from one scan.

    One CUBE aggregate: Spark expands each row once per grouping set before the
    partial aggregate. The total level is guaranteed even on an empty table by
    folding in a zero row, which costs one small shuffle of the summary rows.
    """
    cubed = events.cube("country", "category").agg(
        F.grouping_id().alias("gid"), events_count(), unique_users(), exact_total("price").alias("rev")
    )
    level = (
        F.when(F.col("gid") == 0, "country_category")
        .when(F.col("gid") == 1, "country")
        .when(F.col("gid") == 2, "category")
        .otherwise("total")
    )
    rows = cubed.select(level.alias("level"), "country", "category", "events", "unique_users", "rev")
    zero_total = events.sparkSession.range(1).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("category"),
        F.lit(0).cast("bigint").alias("events"),
        F.lit(0).cast("bigint").alias("unique_users"),
        F.lit(None).cast("bigint").alias("rev"),
    )
    return (
        rows.unionByName(zero_total)
        .groupBy("level", "country", "category")
        .agg(
            F.sum("events").alias("events"),
            F.sum("unique_users").alias("unique_users"),
            money(F.sum("rev")).alias("revenue"),
        )
    )


def product_summary(events: DataFrame) -> DataFrame:
    """Per product (NULL a key): events, purchases, distinct users, revenues."""
    is_purchase = F.col("event_type") == "purchase"
    return events.groupBy("product_id").agg(
        events_count(),
        F.count_if(is_purchase).alias("purchases"),
        unique_users(),
        revenue(),
        money(exact_total(F.when(is_purchase, F.col("price")))).alias("purchase_revenue"),
    )


def top_products_by_revenue(events: DataFrame, n: int = 100) -> DataFrame:
    """The n products with the highest purchase revenue, ties by product id.

    Ranking uses the exact sum, so equal revenues tie exactly.
    """
    per_product = (
        events.where(
            (F.col("event_type") == "purchase") & F.col("product_id").isNotNull() & F.col("price").isNotNull()
        )
        .groupBy("product_id")
        .agg(exact_total("price").alias("rev"), F.count(F.lit(1)).alias("purchases"))
    )
    order = [F.desc("rev"), F.asc("product_id")]
    top = per_product.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        money("rev").alias("revenue"),
        "purchases",
    )


def purchase_revenue_by_country(events: DataFrame) -> DataFrame:
    """Per country, over purchase rows only: purchases, buyers, revenue, mean order.

    The filter on event_type is pushed into the Parquet scan.
    """
    return (
        events.where(F.col("event_type") == "purchase")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            revenue(),
            exact_mean("price").alias("avg_order"),
        )
    )


def normalized_country(country: Column | str) -> Column:
    """Country code with surrounding white space removed, upper-cased, empty as NULL."""
    c = F.col(country) if isinstance(country, str) else country
    return F.nullif(F.upper(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit(""))


def normalized_country_summary(events: DataFrame) -> DataFrame:
    """Country summary after folding spelling variants ('us', ' US') together."""
    return summarize(events, normalized_country("country").alias("country"), with_avg=True)


def daily_country_summary(events: DataFrame) -> DataFrame:
    """Per event day (from a strictly valid event_time, else NULL) and country."""
    return events.groupBy(strict_date("event_time").alias("event_date"), "country").agg(
        events_count(), unique_users(), revenue()
    )


def monthly_category_revenue(events: DataFrame) -> DataFrame:
    """Per month and category: events, revenue, and the month's share of the category.

    The share divides by a window total over the already aggregated rows, whose
    count per category is bounded by the number of months.
    """
    month = F.when(strict_timestamp("event_time").isNotNull(), F.substring("event_time", 1, 7))
    monthly = events.groupBy(month.alias("month"), "category").agg(
        events_count(), exact_total("price").alias("rev")
    )
    cat_total = F.sum("rev").over(Window.partitionBy("category"))
    share = F.when(cat_total != 0, money("rev") / money(cat_total))
    return monthly.select(
        "month", "category", "events", money("rev").alias("revenue"), share.alias("share")
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Per user: events, purchases, spend, distinct products and countries, first and last time.

    Rows are first reduced to one per user, product and country, which bounds
    those of a busy user. Instead of two distinct counts, which would repeat
    every row, the first row of each product and country is counted. Rows are
    dealt to as many tasks as the log needs, as most of them stay.
    """
    tasks = tasks_for(events)
    is_purchase = F.col("event_type") == "purchase"
    ts = strict_timestamp("event_time")
    seen = (
        events.where(F.col("user_id").isNotNull())
        .select("user_id", "product_id", "country", "event_type", "price", "event_time")
        .repartition(tasks, "user_id", "product_id", "country")
        .groupBy("user_id", "product_id", "country")
        .agg(
            events_count(),
            F.count_if(is_purchase).alias("purchases"),
            exact_total(F.when(is_purchase, F.col("price"))).alias("rev"),
            F.min(ts).alias("first_event"),
            F.max(ts).alias("last_event"),
        )
    )

    def is_first(key: str, then: str) -> Column:
        place = F.row_number().over(Window.partitionBy("user_id", key).orderBy(then))
        return F.col(key).isNotNull() & (place == 1)

    marked = (
        seen.repartition(tasks, "user_id")
        .withColumn("new_product", is_first("product_id", "country"))
        .withColumn("new_country", is_first("country", "product_id"))
    )
    return marked.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        money(F.sum("rev")).alias("spend"),
        F.count_if("new_product").alias("products"),
        F.count_if("new_country").alias("countries"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def hot_users(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least min_share of all rows (NULL users count in the total).

    The total is a scalar subquery, so the plan stays one lazy DataFrame.
    """
    total = events.select(F.count(F.lit(1))).scalar()
    per_user = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(events_count())
    least = F.lit(Decimal(str(min_share))) * total  # exact, so a user right at the share counts
    return per_user.where(F.col("events") >= least).select(
        "user_id", "events", (F.col("events") / total).alias("share")
    )


def conversion_funnel_by_country(events: DataFrame) -> DataFrame:
    """Per country: views, clicks, cart adds, purchases and purchases per view."""
    et = F.col("event_type")
    out = events.groupBy("country").agg(
        F.count_if(et == "view").alias("views"),
        F.count_if(et == "click").alias("clicks"),
        F.count_if(et == "add_to_cart").alias("cart_adds"),
        F.count_if(et == "purchase").alias("purchases"),
    )
    return out.withColumn("purchase_per_view", F.try_divide(F.col("purchases"), F.col("views")).cast("double"))


def category_conversion(events: DataFrame) -> DataFrame:
    """Per category: distinct viewers, buyers, users who did both, and their share.

    First reduces to one row per (category, user) with two flags, then counts
    flags per category: two shuffles, each of pre-aggregated rows.
    """
    et = F.col("event_type")
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("category", "user_id")
        .agg(F.max(et == "view").alias("viewed"), F.max(et == "purchase").alias("bought"))
    )
    out = per_user.groupBy("category").agg(
        F.count_if(F.col("viewed")).alias("viewers"),
        F.count_if(F.col("bought")).alias("buyers"),
        F.count_if(F.col("viewed") & F.col("bought")).alias("converted"),
    )
    return out.withColumn("conversion", F.try_divide(F.col("converted"), F.col("viewers")).cast("double"))


def price_histogram(events: DataFrame, width: float = 50.0) -> DataFrame:
    """Per category and price band of the given width: priced row count."""
    bin_start = (F.floor(F.col("price") / width) * width).cast("double")
    return (
        events.where(F.col("price").isNotNull())
        .groupBy("category", bin_start.alias("bin_start"))
        .agg(events_count())
    )


COUNTRY_SUMMARY_SQL = """
SELECT country, count(*) AS events, count(DISTINCT user_id) AS unique_users,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) / count(price) AS avg_price
FROM shop_events GROUP BY country
"""

CATEGORY_SUMMARY_SQL = """
SELECT category, count(*) AS events, count(DISTINCT user_id) AS unique_users,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM shop_events GROUP BY category
"""

TOTAL_ROWS_SQL = "SELECT count(*) AS total_rows FROM shop_events"

SUMMARY_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST) AS INTEGER) AS rank, *
FROM (""" + COUNTRY_SUMMARY_SQL + """) s
ORDER BY country NULLS FIRST LIMIT 20
"""

EVENT_TYPE_SUMMARY_SQL = """
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT product_id) AS unique_products,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM shop_events GROUP BY event_type
"""

COUNTRY_CATEGORY_SETS_SQL = """
WITH g AS (
  SELECT CASE grouping(country, category) WHEN 0 THEN 'country_category' WHEN 1 THEN 'country'
              WHEN 2 THEN 'category' ELSE 'total' END AS level,
         country, category, count(*) AS events, count(DISTINCT user_id) AS unique_users,
         CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM shop_events GROUP BY CUBE (country, category)
)
SELECT * FROM g
UNION ALL
SELECT 'total', NULL, NULL, 0, 0, NULL WHERE NOT EXISTS (SELECT 1 FROM g WHERE level = 'total')
"""

PRODUCT_SUMMARY_SQL = """
SELECT product_id, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) AS unique_users,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
         AS purchase_revenue
FROM shop_events GROUP BY product_id
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rev DESC, product_id) AS INTEGER) AS rank,
       product_id, CAST(rev AS DOUBLE) AS revenue, purchases
FROM (SELECT product_id, sum(CAST(price AS DECIMAL(18,2))) AS rev, count(*) AS purchases
      FROM shop_events
      WHERE event_type = 'purchase' AND product_id IS NOT NULL AND price IS NOT NULL
      GROUP BY product_id)
ORDER BY rev DESC, product_id LIMIT 100
"""

PURCHASE_REVENUE_BY_COUNTRY_SQL = """
SELECT country, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) / count(price) AS avg_order
FROM shop_events WHERE event_type = 'purchase' GROUP BY country
"""

NORMALIZED_COUNTRY_SUMMARY_SQL = """
SELECT nullif(upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')), '') AS country,
       count(*) AS events, count(DISTINCT user_id) AS unique_users,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) / count(price) AS avg_price
FROM shop_events GROUP BY 1
"""

# Strictly valid event time as a timestamp, else NULL (DuckDB).
STRICT_TS_SQL = (
    "CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END"
)

DAILY_COUNTRY_SUMMARY_SQL = f"""
SELECT CAST({STRICT_TS_SQL} AS DATE) AS event_date, country, count(*) AS events,
       count(DISTINCT user_id) AS unique_users,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM shop_events GROUP BY 1, 2
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH m AS (
  SELECT CASE WHEN {STRICT_TS_SQL} IS NOT NULL THEN substr(event_time, 1, 7) END AS month,
         category, count(*) AS events, sum(CAST(price AS DECIMAL(18,2))) AS rev
  FROM shop_events GROUP BY 1, 2
)
SELECT month, category, events, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN sum(rev) OVER (PARTITION BY category) <> 0
            THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY category) AS DOUBLE) END AS share
FROM m
"""

USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase') AS DOUBLE) AS spend,
       count(DISTINCT product_id) AS products, count(DISTINCT country) AS countries,
       min({STRICT_TS_SQL}) AS first_event, max({STRICT_TS_SQL}) AS last_event
FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

HOT_USERS_SQL = """
SELECT user_id, count(*) AS events, count(*) / (SELECT count(*) FROM shop_events) AS share
FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(*) * 100 >= (SELECT count(*) FROM shop_events)
"""

CONVERSION_FUNNEL_BY_COUNTRY_SQL = """
SELECT country,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0
            THEN count(*) FILTER (WHERE event_type = 'purchase')
                 / count(*) FILTER (WHERE event_type = 'view') END AS purchase_per_view
FROM shop_events GROUP BY country
"""

CATEGORY_CONVERSION_SQL = """
WITH u AS (
  SELECT category, user_id, bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'purchase') AS bought
  FROM shop_events WHERE user_id IS NOT NULL GROUP BY category, user_id
)
SELECT category, count(*) FILTER (WHERE viewed) AS viewers, count(*) FILTER (WHERE bought) AS buyers,
       count(*) FILTER (WHERE viewed AND bought) AS converted,
       CASE WHEN count(*) FILTER (WHERE viewed) > 0
            THEN count(*) FILTER (WHERE viewed AND bought) / count(*) FILTER (WHERE viewed) END AS conversion
FROM u GROUP BY category
"""

PRICE_HISTOGRAM_SQL = """
SELECT category, CAST(floor(price / 50) * 50 AS DOUBLE) AS bin_start, count(*) AS events
FROM shop_events WHERE price IS NOT NULL GROUP BY 1, 2
"""

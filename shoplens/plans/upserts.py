"""Incremental summary tables merged batch by batch, by arrival date.

Both tables live in a :class:`VersionedTable`. A merge folds a batch of rows
into the stored state with one keyed full outer join, and commits a new version
whose manifest lists the absorbed batches. A batch is known by the id that the
caller gives it, or else by its rows. Repeating a batch therefore leaves the
table unchanged, a date may arrive in any number of batches, and the final table
does not depend on their order.

Distinct users are not additive, so the per-day summary also keeps the
distinct (event_date, country, user_id) members. They are stored append-only:
each merge writes only the members new to their key, into its own folder
partitioned by event month, so no merge rewrites earlier members, and the
lookup of earlier members reads only the event months the batch touches.
Money is kept as exact decimals between merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.money import added, exact_total, money
from shoplens.functions.parse import strict_date
from shoplens.sinks.versioned import VersionedTable
from shoplens.storage import fresh_dir

DAY_KEYS = ["event_date", "country"]


def _arrival_date() -> Column:
    return F.to_date("received_at").cast("string")


def _batch_id(batch: DataFrame) -> str:
    """Names a batch by its rows: their number and the sum of their hashes, whatever their order."""
    total = F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)"))
    rows, hashed = batch.agg(F.count(F.lit(1)), total).first()
    return f"{rows}:{hashed}"


def _event_month() -> Column:
    return F.substring(F.col("event_date").cast("string"), 1, 7)


def _null_safe_on(keys: list[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def merge_daily_summary(spark: SparkSession, root: str, rows: DataFrame, batch_id: str | None = None) -> bool:
    """Merges event rows into the per-day, per-country summary. Returns False if the batch is in it already."""
    table = VersionedTable(spark, root)
    applied, batch_id = table.applied(), batch_id or _batch_id(rows)
    if batch_id in applied:
        return False
    rows = rows.withColumn("event_date", strict_date("event_time"))
    delta = rows.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("events"), exact_total("price").alias("rev")
    )
    batch_members = rows.where(F.col("user_id").isNotNull()).select(*DAY_KEYS, "user_id").distinct()
    version = table.latest_version()
    next_version = 0 if version is None else version + 1
    members_root = f"{table.root}/members"
    summary = table.read("summary")
    if summary is None:
        new_members = batch_members
        summary = spark.createDataFrame([], "event_date date, country string, events bigint, unique_users bigint, rev decimal(38,12)")
    else:
        touched = [r[0] for r in delta.select(_event_month()).distinct().collect()]
        earlier = spark.read.parquet(members_root).where(F.col("merge") < next_version)
        month_filter = F.col("event_month").isin([m for m in touched if m is not None])
        if None in touched:
            month_filter = month_filter | F.col("event_month").isNull()
        earlier = earlier.where(month_filter).select(*DAY_KEYS, "user_id")
        cond = _null_safe_on([*DAY_KEYS, "user_id"], "b", "m")
        new_members = batch_members.alias("b").join(earlier.alias("m"), cond, "left_anti")
    new_members = new_members.cache()
    try:
        new_members.withColumn("event_month", _event_month()).write.mode("overwrite").partitionBy(
            "event_month"
        ).parquet(f"{members_root}/merge={next_version}")
        added_users = new_members.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("new_users"))
        d = delta.alias("d").join(added_users.alias("u"), _null_safe_on(DAY_KEYS, "d", "u"), "left").select(
            "d.*", F.coalesce(F.col("u.new_users"), F.lit(0)).alias("new_users")
        )
        merged = summary.alias("s").join(d.alias("d"), _null_safe_on(DAY_KEYS, "s", "d"), "full").select(
            *[F.coalesce(F.col(f"s.{k}"), F.col(f"d.{k}")).alias(k) for k in DAY_KEYS],
            (F.coalesce(F.col("s.events"), F.lit(0)) + F.coalesce(F.col("d.events"), F.lit(0))).alias("events"),
            (F.coalesce(F.col("s.unique_users"), F.lit(0)) + F.coalesce(F.col("d.new_users"), F.lit(0))).alias("unique_users"),
            added(F.col("s.rev"), F.col("d.rev")).alias("rev"),
        )
        table.commit({"summary": merged}, [*applied, batch_id], next_version)
    finally:
        new_members.unpersist()
    return True


def read_daily_summary(spark: SparkSession, root: str) -> DataFrame | None:
    s = VersionedTable(spark, root).read("summary")
    if s is None:
        return None
    return s.select(*DAY_KEYS, "events", "unique_users", money("rev").alias("revenue"))


def merge_user_activity(spark: SparkSession, root: str, rows: DataFrame, batch_id: str | None = None) -> bool:
    """Merges event rows into the per-user activity table. Returns False if the batch is in it already."""
    table = VersionedTable(spark, root)
    applied, batch_id = table.applied(), batch_id or _batch_id(rows)
    if batch_id in applied:
        return False
    is_purchase = F.col("event_type") == "purchase"
    delta = (
        rows.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_purchase).alias("purchases"),
            exact_total(F.when(is_purchase, F.col("price"))).alias("spend"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    version = table.latest_version()
    current = table.read()
    if current is None:
        merged = delta
    else:
        c, d = F.col, F.col
        merged = current.alias("s").join(delta.alias("d"), "user_id", "full").select(
            "user_id",
            (F.coalesce(c("s.events"), F.lit(0)) + F.coalesce(d("d.events"), F.lit(0))).alias("events"),
            (F.coalesce(c("s.purchases"), F.lit(0)) + F.coalesce(d("d.purchases"), F.lit(0))).alias("purchases"),
            added(c("s.spend"), d("d.spend")).alias("spend"),
            F.least(c("s.first_seen"), d("d.first_seen")).alias("first_seen"),
            F.greatest(c("s.last_seen"), d("d.last_seen")).alias("last_seen"),
        )
    next_version = 0 if version is None else version + 1
    table.commit({"data": merged}, [*applied, batch_id], next_version)
    return True


def read_user_activity(spark: SparkSession, root: str) -> DataFrame | None:
    s = VersionedTable(spark, root).read()
    if s is None:
        return None
    return s.select("user_id", "events", "purchases", money("spend").alias("spend"), "first_seen", "last_seen")


def arrival_batches(events: DataFrame, dates_per_batch: int) -> list[list[str]]:
    """Arrival dates in order, grouped into batches of consecutive dates.

    Only the distinct dates (one per day) reach the driver.
    """
    dates = sorted(r[0] for r in events.select(_arrival_date()).distinct().collect() if r[0] is not None)
    return [dates[i : i + dates_per_batch] for i in range(0, len(dates), dates_per_batch)]


def merge_in_batches(spark: SparkSession, root: str, events: DataFrame, merge, days_per_batch: int = 31) -> None:
    """Feeds the events to ``merge`` batch by batch, in arrival-date order.

    The events are split by arrival date once, so each merge reads only its own.
    """
    day = F.datediff(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))
    split = fresh_dir(spark, "arrivals")
    events.withColumn("arrival_batch", F.floor(day / days_per_batch)).write.partitionBy("arrival_batch").parquet(split)
    stored = spark.read.parquet(split)
    for (number,) in sorted(stored.select("arrival_batch").distinct().collect()):
        merge(spark, root, stored.where(F.col("arrival_batch") == number).drop("arrival_batch"))


DAILY_SUMMARY_UPSERT_SQL = """
SELECT CAST(CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS event_date,
       country, count(*) AS events, count(DISTINCT user_id) AS unique_users,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM shop_events GROUP BY 1, 2
"""

USER_ACTIVITY_UPSERT_SQL = """
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(CAST(price AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase') AS DOUBLE) AS spend,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

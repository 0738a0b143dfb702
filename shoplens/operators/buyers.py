"""Which buyers to address: how recently, how often and for how much each one bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import exact_total, money
from shoplens.functions.parse import epoch_micros, strict_timestamp
from shoplens.operators.quality import CONTENT_COLUMNS
from shoplens.storage import fresh_dir

#: Score columns and the measure that each one ranks.
SCORES = {"recency": "last_purchase", "frequency": "purchases", "amount": "spend"}
#: Slices that a measure's values are dealt into, so that no task sorts all of them.
SLICES = 100


def latest_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: the one received last, of several at that moment the one with the least content."""
    latest = F.min(F.struct(F.negative(epoch_micros("received_at")).alias("_newest"), *CONTENT_COLUMNS)).alias("r")
    return events.groupBy("event_id").agg(latest).select("event_id", *(f"r.{c}" for c in CONTENT_COLUMNS))


def buyers(events: DataFrame) -> DataFrame:
    """Per user with a purchase: last_purchase, purchases and spend, each event counted once."""
    bought = latest_deliveries(events).where("event_type = 'purchase' AND user_id IS NOT NULL")
    return (
        bought.withColumn("at", strict_timestamp("event_time"))
        .where("at IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.max("at").alias("last_purchase"),
            F.count("*").alias("purchases"),
            F.coalesce(money(exact_total("price")), F.lit(0.0)).alias("spend"),
        )
    )


def score_limits(values: DataFrame, scores: int) -> dict[str, list[float]]:
    """For rows (measure, value), the values that a row must exceed for each score above 1.

    A row exceeds the m-th smallest of n values exactly when at least m are lower,
    so `scores` - 1 exact ranks of each measure are all that scoring needs. Equal
    values are counted first. Approximate quantiles deal the counts into slices of
    like size, which are ranked side by side.
    """
    steps = [i / SLICES for i in range(1, SLICES)]
    cuts = dict(values.groupBy("measure").agg(F.percentile_approx("value", steps, 10 * SLICES)).collect())
    if not cuts:
        return {}

    def slice_of(measure: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts[measure])), lambda cut: cut < F.col("value")))

    place = F.coalesce(*(F.when(F.col("measure") == m, slice_of(m)) for m in cuts))
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("n")).withColumn("slice", place)
    measure = Window.partitionBy("measure")
    slices = counts.groupBy("measure", "slice").agg(F.sum("n").alias("slice_n")).select(
        "measure", "slice", (F.sum("slice_n").over(measure.orderBy("slice")) - F.col("slice_n")).alias("before"),
        F.sum("slice_n").over(measure).alias("total"),
    )
    up_to = F.sum("n").over(Window.partitionBy("measure", "slice").orderBy("value"))
    ranked = counts.withColumn("up_to", up_to).join(slices, ["measure", "slice"]).withColumn("last", F.col("before") + F.col("up_to"))
    wanted = F.explode(F.sequence(F.lit(1), F.lit(scores - 1))).alias("step")
    found = ranked.select("*", wanted).withColumn("rank", F.expr(f"(step * total + {scores - 1}) div {scores}"))
    limits: dict[str, list[float]] = {m: [] for m in cuts}
    for row in found.where("rank <= last AND rank > last - n").select("measure", "value").collect():
        limits[row.measure].append(row.value)
    return limits


def buyer_scores(events: DataFrame, scores: int = 5) -> DataFrame:
    """Every buyer's last purchase, number of purchases and spend, each with a score from 1 to `scores`.

    A score is 1 plus the whole part of `scores` times the share of buyers with a
    lower value, so equal values score alike. Buyers are stored once, as their
    limits are found before they are scored.
    """
    spark = events.sparkSession
    home = fresh_dir(spark, "buyers")
    buyers(events).write.parquet(home)
    stored = spark.read.parquet(home)

    def number(measure: str) -> Column:
        return (epoch_micros(measure) / 1_000_000 if measure == "last_purchase" else F.col(measure)).cast("double")

    pairs = F.array(*(F.struct(F.lit(m).alias("measure"), number(m).alias("value")) for m in SCORES.values()))
    limits = score_limits(stored.select(F.inline(pairs)), scores)

    def score(measure: str) -> Column:
        above = [(number(measure) > limit).cast("int") for limit in limits.get(measure, [])]
        return sum(above, F.lit(1))

    return stored.select("*", *(score(m).alias(name) for name, m in SCORES.items()))


BUYER_SCORES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, user_id NULLS FIRST,
    event_type NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST, price NULLS FIRST, country NULLS FIRST,
    event_time NULLS FIRST) AS place
  FROM shop_events),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM ranked WHERE place = 1 AND event_type = 'purchase' AND user_id IS NOT NULL),
buyers AS (
  SELECT user_id, max(ts) AS last_purchase, count(*) AS purchases,
         CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS spend
  FROM timed WHERE ts IS NOT NULL GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS amount
FROM buyers
"""

"""How many users any periods have in common, from small stored summaries of single days.

A day's summary is a theta sketch of its users: a sample by hash, of bounded
size, that can be united and intersected with others. Summaries are only ever
added. Events that come later for a day add another summary of it, and the two
count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.parse import strict_date

#: Binary logarithm of the users that a summary samples: 64 KiB, and an error of about 1.1 % of all users compared.
SAMPLE_LOG = 13


def add_daily_users(events: DataFrame, path: str) -> None:
    """Adds a summary (day, users) of each day in these events to the stored ones."""
    known = events.where(F.col("user_id").isNotNull()).select("user_id", strict_date("event_time").alias("day"))
    daily = known.where(F.col("day").isNotNull()).groupBy("day").agg(F.theta_sketch_agg("user_id", SAMPLE_LOG).alias("users"))
    daily.write.mode("append").parquet(path)


def user_overlap(daily: DataFrame, period: Column) -> DataFrame:
    """For each two periods of stored days: estimated users in the first, the second, both and either.

    ``period`` gives the period of a day; days without one are left out.
    """
    periods = daily.groupBy(period.alias("period")).agg(F.theta_union_agg("users", SAMPLE_LOG).alias("users")).where("period IS NOT NULL")
    # one small row a period, however many events there are
    every = periods.agg(F.sort_array(F.collect_list(F.struct("period", "users"))).alias("p"))
    firsts = every.select("p", F.posexplode("p").alias("place", "a"))
    pairs = firsts.select("a", F.explode(F.slice("p", F.col("place") + 2, F.size("p"))).alias("b"))
    a, b, log = F.col("a.users"), F.col("b.users"), SAMPLE_LOG
    return pairs.select(
        F.col("a.period").alias("first"),
        F.col("b.period").alias("second"),
        F.theta_sketch_estimate(a).alias("first_users"),
        F.theta_sketch_estimate(b).alias("second_users"),
        F.theta_sketch_estimate(F.theta_intersection(a, b)).alias("shared_users"),
        F.theta_sketch_estimate(F.theta_union(a, b, log)).alias("all_users"),
    )

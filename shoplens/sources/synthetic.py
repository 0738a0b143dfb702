"""Reproducible synthetic event log over the documented domains.

Every value is a hash of (seed, column, id), so a row depends only on its id:
the same rows come out under any partitioning, any number of executors and
any chunking of the id range, and generation is fully parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Generated domains: users 1..1,000,000; products 1..100,000; prices 0.01..1000.00;
# event times 2024-01-01T00:00:00 plus 0 to 31,536,000 seconds.
CATEGORIES = ["electronics", "books", "clothing", "home", "sport", "beauty", "toys", "auto", "food", "garden"]
COUNTRIES = ["RU", "US", "DE", "CN", "BR"]
EVENT_TYPES = ["view", "click", "add_to_cart", "purchase"]
USERS = 1_000_000
PRODUCTS = 100_000
PRICE_CENTS = 100_000
SECONDS_IN_RANGE = 31_536_000


def draw(seed: int, tag: str, id_col: Column) -> Column:
    """A non-negative 60-bit integer from md5 of 'seed:tag:id'."""
    text = F.concat(F.lit(f"{seed}:{tag}:"), id_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def pick(seed: int, tag: str, id_col: Column, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(draw(seed, tag, id_col), F.lit(len(values))) + 1).cast("int"))


def generate_events(spark: SparkSession, rows: int, seed: int = 42, start_id: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """``rows`` events with ids start_id .. start_id + rows - 1, in the CSV event schema."""
    ids = spark.range(start_id, start_id + rows, numPartitions=partitions)
    i = F.col("id")
    start = F.make_timestamp_ntz(F.lit(2024), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    when = F.timestamp_add("SECOND", F.pmod(draw(seed, "event_time", i), F.lit(SECONDS_IN_RANGE + 1)), start)
    return ids.select(
        i.alias("id"),
        (F.pmod(draw(seed, "user_id", i), F.lit(USERS)) + 1).alias("user_id"),
        pick(seed, "event_type", i, EVENT_TYPES).alias("event_type"),
        (F.pmod(draw(seed, "product_id", i), F.lit(PRODUCTS)) + 1).alias("product_id"),
        pick(seed, "category", i, CATEGORIES).alias("category"),
        ((F.pmod(draw(seed, "price", i), F.lit(PRICE_CENTS)) + 1) / 100).cast("double").alias("price"),
        pick(seed, "country", i, COUNTRIES).alias("country"),
        F.replace(when.cast("string"), F.lit(" "), F.lit("T")).alias("event_time"),
    )

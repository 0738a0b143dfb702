"""Approximate summaries that trade exactness for bounded memory.

Distinct counts use Spark's HyperLogLog++ aggregate, quantiles its
Greenwald-Khanna based ``percentile_approx``, and heavy hitters a mergeable
Misra-Gries summary computed per partition and merged by one small shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.parse import strict_date

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_unique_users_by_country(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per country: exact events and a HyperLogLog estimate of distinct users."""
    return events.groupBy("country").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"),
    )


def approx_daily_active_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per event day (NULL for invalid event times): exact events, estimated distinct users."""
    return events.groupBy(strict_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"),
    )


def approx_price_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: priced rows and approximate 50th, 90th and 99th percentile of price."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        events.where(F.col("price").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("prices"), q.alias("q"))
        .select("category", "prices", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary of a key column, as a mapInPandas function.

    Keeps at most ``counters`` keys. When more are held, the (counters+1)-th
    largest count is subtracted from all and non-positive keys dropped. Each
    count underestimates the truth by at most rows / (counters + 1), and the
    sums of such summaries over partitions keep that bound for the whole table.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["key"].dropna().astype("int64").value_counts()
            held = held.add(counts, fill_value=0).astype("int64")
            if len(held) > counters:
                cut = held.nlargest(counters + 1).iloc[-1]
                held = held[held > cut] - cut
        yield pd.DataFrame({"key": held.index.astype("int64"), "count": held.values.astype("int64")})

    return summarize


def approx_heavy_products(events: DataFrame, share: float = 0.005, error: float = 0.001) -> DataFrame:
    """Products drawing at least ``share`` of all rows, with counts within ``error`` x rows.

    Each partition keeps ceil(1 / error) counters, so memory per task is fixed
    whatever the data size, and only that many rows per partition are shuffled.
    Estimates are at most error x N below the truth, so keeping estimates of at
    least (share - error) x N lists every product at or above ``share`` and
    none below it by more than the error.
    """
    counters = int(round(1 / error))
    summaries = events.select(F.col("product_id").alias("key")).mapInPandas(
        _misra_gries(counters), "key long, count long"
    )
    merged = summaries.groupBy("key").agg(F.sum("count").alias("est"))
    total = events.select(F.count(F.lit(1))).scalar()
    return merged.where(F.col("est") >= (share - error) * total).select(
        F.col("key").alias("product_id"), F.col("est").alias("events_estimate")
    )


def sample_events(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each stored row kept independently with probability ``fraction``.

    A row's draw is a hash of the seed, its file's name and its place in the
    file, so the sample doesn't depend on how Spark splits the files.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 30))
    return events.where(draw < fraction * (1 << 30))

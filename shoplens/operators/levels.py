"""Revenue by price level, and the days on which a revenue level shifts."""

from __future__ import annotations

import math
from bisect import insort
from datetime import timedelta
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import exact_total, finite, money
from shoplens.functions.parse import strict_date

#: Amounts as whole numbers of this part of a currency unit, so that sums and ties are exact.
UNIT = 10**12


def revenue_by_price_decile(events: DataFrame, parts: int = 10) -> DataFrame:
    """Per category and tenth of its priced events, cheapest first: events, price limits, revenue and its share.

    Prices are counted first, and ranked by running totals over whole currency
    units, then within each unit. So no task sorts the events of a category, and
    a price that lies on a limit is split by its count. A price of 10**12 or
    more raises an error.
    """
    priced = events.select("category", finite("price").alias("price")).where("price IS NOT NULL")
    counts = priced.groupBy("category", "price").agg(F.count("*").alias("n")).withColumn("unit", F.floor("price"))
    units = counts.groupBy(F.col("category").alias("c"), F.col("unit").alias("u")).agg(F.sum("n").alias("unit_n"))
    category = Window.partitionBy("c")
    units = units.select(
        "c", "u", (F.sum("unit_n").over(category.orderBy("u")) - F.col("unit_n")).alias("start"), F.sum("unit_n").over(category).alias("total")
    )
    inside = F.sum("n").over(Window.partitionBy("category", "unit").orderBy("price")) - F.col("n")
    ranked = (
        counts.withColumn("inside", inside)
        .join(units, F.col("category").eqNullSafe(F.col("c")) & (F.col("unit") == F.col("u")))
        .withColumn("before", F.col("start") + F.col("inside"))
    )
    # rank r is in part ceil(parts * r / total); a part ends at rank floor(total * part / parts)
    first = F.expr(f"int(({parts} * (before + 1) + total - 1) div total)")
    last = F.expr(f"int(({parts} * (before + n) + total - 1) div total)")
    split = ranked.withColumn("decile", F.explode(F.sequence(first, last)))
    taken = F.expr(f"least(before + n, total * decile div {parts}) - greatest(before, total * (decile - 1) div {parts})")
    amount = F.col("price").cast("decimal(24,12)") * F.col("taken").cast("decimal(13,0)")
    sums = split.withColumn("taken", taken).where("taken > 0").groupBy("category", "decile").agg(
        F.sum("taken").alias("events"), F.min("price").alias("lowest"), F.max("price").alias("highest"), F.sum(amount).alias("sum")
    )
    whole = F.sum("sum").over(Window.partitionBy("category"))
    share = F.when(whole != 0, money("sum") / money(whole))
    return sums.select("category", "decile", "events", "lowest", "highest", money("sum").alias("revenue"), share.alias("revenue_share"))


def segments(values: list[int], shortest: int, penalty: int) -> list[tuple[int, int]]:
    """The split into runs of at least `shortest` values with the least total distance from their medians.

    Each run costs `penalty` more. Among equal totals fewer runs win, then earlier
    starts. Runs are (start, end) pairs. The best split from each start on is
    found from the back; a run stops growing when it alone costs more than that.
    """
    size = len(values)
    best: dict[int, tuple[int, int, int]] = {size: (0, 0, size)}
    for start in range(size - shortest, -1, -1):
        ordered: list[int] = []
        spread, choice = 0, None
        for end in range(start + 1, size + 1):
            value = values[end - 1]
            if ordered:
                low, high = ordered[(len(ordered) - 1) // 2], ordered[len(ordered) // 2]
                spread += max(low - value, value - high, 0)
            insort(ordered, value)
            if choice and spread + penalty > choice[0]:
                break
            if end - start >= shortest and end in best:
                total, runs, _ = best[end]
                option = (total + spread + penalty, runs + 1, end)
                choice = min(choice or option, option)
        best[start] = choice
    found, at = [], 0
    while at < size:
        found.append((at, best[at][2]))
        at = best[at][2]
    return found


def _country_segments(shortest: int):
    def split(days: pd.DataFrame) -> pd.DataFrame:
        sums = {d: int(r * UNIT) for d, r in zip(days["day"], days["revenue"], strict=True)}
        first, size = min(sums), (max(sums) - min(sums)).days + 1
        series = [sums.get(first + timedelta(days=k), 0) for k in range(size)]
        change = median(abs(b - a) for a, b in zip(series, series[1:])) if size > 1 else None
        if size < 2 * shortest or not change:
            runs = [(0, size)]
        else:
            runs = segments(series, shortest, round(2 * math.log(size) * change))
        rows = [
            (days["country"].iloc[0], first + timedelta(days=a), first + timedelta(days=b - 1), b - a, median(series[a:b]) / UNIT)
            for a, b in runs
        ]
        out = pd.DataFrame(rows, columns=["country", "first_day", "last_day", "days", "median_revenue"])
        return out.assign(daily_change=None if change is None else change / UNIT)

    return split


def revenue_change_points(events: DataFrame, shortest: int = 7) -> DataFrame:
    """Per exact country, the stretches of days on which its daily revenue keeps one level.

    Spark sums the events of each day; a country's days, few enough for one
    task, are then split so that they lie closest to their stretch's median.
    Another stretch must pay for itself: it costs 2 * ln(days) times the usual
    change from one day to the next.
    """
    daily = (
        events.select("country", "price", strict_date("event_time").alias("day"))
        .where("day IS NOT NULL")
        .groupBy("country", "day")
        .agg(F.coalesce(exact_total("price"), F.lit(0).cast("decimal(38,12)")).alias("revenue"))
    )
    schema = "country string, first_day date, last_day date, days int, median_revenue double, daily_change double"
    return daily.groupBy("country").applyInPandas(_country_segments(shortest), schema)


REVENUE_BY_PRICE_DECILE_SQL = """
WITH ranked AS (
  SELECT category, price, row_number() OVER (PARTITION BY category ORDER BY price) AS r,
         count(*) OVER (PARTITION BY category) AS n
  FROM shop_events WHERE price IS NOT NULL),
parts AS (SELECT category, price, CAST((10 * r + n - 1) // n AS INTEGER) AS decile FROM ranked),
sums AS (
  SELECT category, decile, count(*) AS events, min(price) AS lowest, max(price) AS highest,
         sum(CAST(price AS DECIMAL(24, 6))) AS revenue
  FROM parts GROUP BY category, decile)
SELECT category, decile, events, lowest, highest, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE), 0) AS revenue_share
FROM sums
"""

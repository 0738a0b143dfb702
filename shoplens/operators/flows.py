"""Where users go next: moves from one viewed product to another.

A user's views are ordered by time, then product; repeated rows are one view.
Neighbours are found within each day first. The first and last view of each day
then link the days, so one task never holds more than a day of one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.paths import DAY_SEC, TIMED_SQL, timed_users
from shoplens.storage import checkpoint_root

#: Steps of the rank's solution between two checks of how far it still moves.
STEPS_A_ROUND = 5
MAX_ROUNDS = 60


def next_views(events: DataFrame) -> DataFrame:
    """One row per view: user_id, product_id and the next product the user views.

    next_product_id is null after a user's last view and where the next view is
    of the same product.
    """
    viewed = events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    views = timed_users(viewed, "user_id", "product_id").distinct().withColumn("day", F.floor(F.col("sec") / DAY_SEC))
    in_day = Window.partitionBy("user_id", "day").orderBy("sec", "product_id")
    linked = views.withColumn("next", F.lead("product_id").over(in_day)).withColumn("first", F.lag("sec").over(in_day).isNull())
    ends = linked.where(F.col("next").isNull() | F.col("first"))
    over_days = F.lead("product_id").over(Window.partitionBy("user_id").orderBy("sec", "product_id"))
    last = ends.withColumn("over", over_days).where(F.col("next").isNull()).select("user_id", "product_id", F.col("over").alias("next"))
    every = linked.where(F.col("next").isNotNull()).select("user_id", "product_id", "next").unionByName(last)
    return every.select("user_id", "product_id", F.when(F.col("next") != F.col("product_id"), F.col("next")).alias("next_product_id"))


def next_product_suggestions(events: DataFrame, places: int = 10) -> DataFrame:
    """Per product, the products that most users go on to view right after it.

    Moves are counted per user first, so a busy user's many moves are one row.
    """
    by_user = next_views(events).where("next_product_id IS NOT NULL").groupBy("product_id", "next_product_id", "user_id").count()
    pairs = by_user.groupBy("product_id", "next_product_id").agg(F.count("*").alias("users"), F.sum("count").alias("moves"))
    best = Window.partitionBy("product_id").orderBy(F.desc("users"), F.desc("moves"), "next_product_id")
    return pairs.select("product_id", F.row_number().over(best).alias("place"), "next_product_id", "users", "moves").where(F.col("place") <= places)


def product_flow_rank(events: DataFrame, damping: float = 0.85, tolerance: float = 4e-4) -> DataFrame:
    """Products ranked by how strongly browsing flows towards them.

    A product's rank is an equal share of 1 - damping, plus damping times what
    flows in from others, and from products that nobody leaves, in equal parts.
    Both equal parts only scale the solution of y = 1 + damping * inflow(y), so
    that is solved by repetition and scaled to a total of 1. The repetition ends
    when no value moves by more than `tolerance`; as every value is at least 1
    and all later moves shrink with `damping`, none is then off by a larger part.
    """
    checkpoint_root(events.sparkSession)
    edges = next_views(events).groupBy("product_id", "next_product_id").agg(F.count("*").alias("moves")).checkpoint()
    moved = edges.where("next_product_id IS NOT NULL")
    out = edges.groupBy("product_id").agg(F.coalesce(F.sum(F.when(F.col("next_product_id").isNotNull(), F.col("moves"))), F.lit(0)).alias("moves_out"))
    into = moved.groupBy(F.col("next_product_id").alias("product_id")).agg(F.sum("moves").alias("moves_in"))
    products = out.join(into, "product_id", "left").fillna(0, ["moves_in"]).checkpoint()
    shares = moved.join(products, "product_id").select("product_id", "next_product_id", (F.col("moves") / F.col("moves_out")).alias("share")).checkpoint()
    leads_on = (F.col("moves_out") > 0).alias("leads_on")
    state = products.select("product_id", leads_on, F.lit(1.0).alias("y"), F.lit(float("inf")).alias("change"))
    for _ in range(MAX_ROUNDS):
        size, total, flowing, change = state.agg(
            F.count("*"), F.sum("y"), F.coalesce(F.sum(F.when(F.col("leads_on"), F.col("y"))), F.lit(0.0)), F.max("change")
        ).first()
        if change is None or change <= tolerance:
            ranked = state.select("product_id", (F.col("y") / F.lit(total)).alias("flow_rank"))
            return products.join(ranked, "product_id").select("product_id", "moves_in", "moves_out", "flow_rank")
        # all values at once are brought to where their total stays as it is, which saves most steps
        state = state.withColumn("y", F.col("y") * (size / (total - damping * flowing)))
        for _ in range(STEPS_A_ROUND):
            inflow = (
                shares.join(state, "product_id")
                .groupBy(F.col("next_product_id").alias("product_id"))
                .agg(F.sum(F.col("y") * F.col("share")).alias("inflow"))
            )
            renewed = 1 + damping * F.coalesce("inflow", F.lit(0.0))
            state = state.join(inflow, "product_id", "left").select(
                "product_id", "leads_on", renewed.alias("y"), F.abs(renewed - F.col("y")).alias("change")
            )
        state = state.checkpoint()
    raise RuntimeError(f"ranks still move after {MAX_ROUNDS * STEPS_A_ROUND} steps")


NEXT_PRODUCT_SUGGESTIONS_SQL = TIMED_SQL + """
, views AS (SELECT DISTINCT user_id, product_id, ts FROM timed
            WHERE ts IS NOT NULL AND product_id IS NOT NULL AND event_type = 'view'),
steps AS (SELECT user_id, product_id, lead(product_id) OVER (PARTITION BY user_id ORDER BY ts, product_id) AS next FROM views),
pairs AS (SELECT product_id, next, count(DISTINCT user_id) AS users, count(*) AS moves
          FROM steps WHERE next <> product_id GROUP BY product_id, next)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY users DESC, moves DESC, next) AS INTEGER) AS place,
       next AS next_product_id, users, moves
FROM pairs QUALIFY place <= 10
"""

"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

from shoplens.operators import approximate, summaries
from shoplens.sources import tables
from pyspark.sql import functions as F


def test_distinct_estimates_within_bound(spark, data_dir):
    ev = tables.shop_events(spark, f"{data_dir}/odd")
    exact = {r.country: r.unique_users for r in summaries.country_summary(ev).collect()}
    for r in approximate.approx_unique_users_by_country(ev).collect():
        d = exact[r.country]
        assert abs(r.users_estimate - d) <= 0.05 * d + 5
        assert (r.users_estimate == 0) == (d == 0)


def test_daily_active_users_within_bound(spark, data_dir):
    ev = tables.shop_events(spark, f"{data_dir}/sf0.01")
    exact = {r.event_date: r for r in ev.groupBy(
        summaries.strict_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("d")).collect()}
    got = approximate.approx_daily_active_users(ev).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.event_date]
        assert r.events == e.events and abs(r.users_estimate - e.d) <= 0.05 * e.d + 5


def test_quantiles_rank_bounds(spark, data_dir):
    ev = tables.shop_events(spark, f"{data_dir}/sf0.01")
    prices = {}
    for r in ev.where("price IS NOT NULL").select("category", "price").collect():
        prices.setdefault(r.category, []).append(r.price)
    for r in approximate.approx_price_quantiles(ev).collect():
        xs = prices[r.category]
        n = len(xs)
        assert r.prices == n and r.p50 <= r.p90 <= r.p99
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in xs
            assert sum(p < x for p in xs) <= (q + 0.01) * n
            assert sum(p <= x for p in xs) >= (q - 0.01) * n


def test_heavy_products_bounds(spark, data_dir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        ev = tables.shop_events(spark, f"{data_dir}/sf0.01").repartition(7)
        n = ev.count()
        exact = {r.product_id: r["count"] for r in ev.where("product_id IS NOT NULL").groupBy("product_id").count().collect()}
        got = {r.product_id: r.events_estimate for r in approximate.approx_heavy_products(ev).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for p, c in exact.items():
        if c >= 0.005 * n:
            assert p in got
        if c < 0.004 * n:
            assert p not in got
    for p, est in got.items():
        assert exact[p] - 0.001 * n <= est <= exact[p] + 0.001 * n


def test_heavy_products_tiny_counters(spark):
    # Made-up ids: one hot key among many cold ones, with few counters per partition.
    rows = [(1,)] * 400 + [(i,) for i in range(2, 602)]
    ev = spark.createDataFrame(rows, "product_id long").repartition(3)
    got = {r.product_id: r.events_estimate for r in approximate.approx_heavy_products(ev, share=0.2, error=0.1).collect()}
    assert set(got) == {1} and 400 - 100 <= got[1] <= 400


def test_sample_is_reproducible_and_near_fraction(spark, data_dir):
    ev = tables.shop_events(spark, f"{data_dir}/sf0.1")
    a = approximate.sample_events(ev, 0.05, seed=7)
    b = approximate.sample_events(ev, 0.05, seed=7)
    n, k = ev.count(), a.count()
    assert abs(k - 0.05 * n) <= 0.05 * 0.05 * n
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.exceptAll(ev).count() == 0

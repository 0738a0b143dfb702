"""Flow ranks against a dense solution, and revenue levels against every possible split, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from shoplens.operators import flows, levels
from shoplens.sources import tables


def test_flow_rank_equals_a_dense_solution(spark):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    views = [(rng.randrange(12), min(rng.randrange(9), rng.randrange(9)), start + dt.timedelta(hours=rng.randrange(200))) for _ in range(150)]
    views += [(99, 50, start), (98, 0, start), (98, 51, start + dt.timedelta(days=3)), (98, 51, start + dt.timedelta(days=3))]
    log = [(i, u, "view", p, None, None, None, at.isoformat(), at) for i, (u, p, at) in enumerate(views)]
    got = {r.product_id: r for r in flows.product_flow_rank(spark.createDataFrame(log, tables.SHOP_EVENTS_SCHEMA)).collect()}

    products = sorted({p for _, p, _ in views})
    moves = np.zeros((len(products), len(products)))
    for user in {u for u, _, _ in views}:
        path = [p for _, p in sorted({(at, p) for u, p, at in views if u == user})]
        for a, b in zip(path, path[1:]):
            moves[products.index(b), products.index(a)] += a != b
    out, size = moves.sum(axis=0), len(products)
    flow = np.where(out > 0, moves / np.maximum(out, 1), 1 / size)
    want = np.linalg.solve(np.eye(size) - 0.85 * flow, np.full(size, 0.15 / size))
    assert [got[p].flow_rank for p in products] == pytest.approx(list(want), rel=1e-3)
    assert [got[p].moves_in for p in products] == list(moves.sum(axis=1)) and [got[p].moves_out for p in products] == list(out)
    assert flows.product_flow_rank(spark.createDataFrame([], tables.SHOP_EVENTS_SCHEMA)).count() == 0


def every_split(size: int, shortest: int):
    for cuts in range(size // shortest):
        for chosen in combinations(range(shortest, size - shortest + 1), cuts):
            ends = [0, *chosen, size]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                yield list(zip(ends, ends[1:]))


def test_segments_are_the_best_of_all():
    rng = random.Random(6)
    for _ in range(150):
        values = [rng.randrange(4) + 6 * (k > 8) for k in range(rng.randrange(6, 16))]
        penalty = rng.randrange(12)

        def cost(split):
            spread = sum(abs(v - median(values[a:b])) for a, b in split for v in values[a:b])
            return spread + penalty * len(split), len(split), [a for a, _ in split]

        assert levels.segments(values, 3, penalty) == min(every_split(len(values), 3), key=cost)


def test_planted_revenue_shifts_are_found(spark):
    rng, first = random.Random(8), dt.date(2024, 1, 1)
    log = []
    for country, shifts in (("DE", (40, 75)), (None, ())):
        for day in range(100):
            level = 100.0 + 80 * sum(day >= s for s in shifts) + rng.randrange(10) + 500 * (day == 20)
            at = f"{first + dt.timedelta(days=day)}T10:00:00"
            log += [(len(log), 1, "purchase", 1, None, level / 4, country, at, dt.datetime(2024, 6, 1))] * 4
    log.append((0, 1, "view", 1, None, None, "FR", "2024-01-01T00:00:00", dt.datetime(2024, 6, 1)))
    rows = levels.revenue_change_points(spark.createDataFrame(log, tables.SHOP_EVENTS_SCHEMA)).collect()
    starts = {c: sorted((r.first_day - first).days for r in rows if r.country == c) for c in ("DE", None, "FR")}
    assert starts == {"DE": [0, 40, 75], None: [0], "FR": [0]}
    assert all(r.days == (r.last_day - r.first_day).days + 1 for r in rows)
    single = next(r for r in rows if r.country == "FR")
    assert (single.median_revenue, single.daily_change) == (0.0, None) and math.isfinite(rows[0].median_revenue)

"""Scalar helpers: strict parsing, modes, display texts, timing and reconciliation rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from shoplens.functions import display
from shoplens.functions.modes import mode_of
from shoplens.functions.money import exact_mean, exact_sum, within_cent
from shoplens.functions.parse import parse_long, parse_price, strict_timestamp
from shoplens.operators import runs


def _one_col(spark, values, schema, fn):
    df = spark.createDataFrame([(v,) for v in values], f"v {schema}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strict_timestamp(spark):
    texts = [
        "2024-02-29T12:00:00", "2023-02-29T12:00:00", "2024-01-01T24:00:00", "2024-01-01T00:00:60",
        "2024-01-01 00:00:00", " 2024-06-01T08:00:00", "1970-01-01T00:00:00Z", "", None, "2024-1-01T00:00:00",
    ]
    got = _one_col(spark, texts, "string", strict_timestamp)
    assert got[0] == dt.datetime(2024, 2, 29, 12, 0, 0)
    assert got[1:] == [None] * 9


def test_parse_long_and_price(spark):
    ints = ["12", "+7", "-3", " 12", "1.0", "99999999999999999999", "3000000000", "", None, "0x10"]
    assert _one_col(spark, ints, "string", parse_long) == [12, 7, -3, None, None, None, 3000000000, None, None, None]
    prices = ["19.99", "-1.5e2", ".5", "5.", "abc", "N/A", "12,50", "$19.99", "NaN", "1e400", "Infinity", "", None]
    assert _one_col(spark, prices, "string", parse_price) == [19.99, -150.0, 0.5, 5.0] + [None] * 9


def test_mode_labels(spark):
    masters = ["local[*]", "local[2]", "spark://h:7077", "yarn", "LOCAL[4]", " yarn", "yarn-cluster",
               "Spark://h", "mesos://m", "k8s://x", None]
    assert _one_col(spark, masters, "string", mode_of) == [
        "local", "local", "cluster", "yarn", "other", "other", "other", "other", "other", "other", None
    ]


def test_display_texts(spark):
    row = spark.createDataFrame([(14340.0, 789012345, 1.1381, 12.1234, 2.675, -100.0)],
                                "s double, n bigint, r double, p double, h double, neg double").select(
        display.seconds_text("s"), display.count_text("n"), display.ratio_text("r"),
        display.percent_text("p"), display.ratio_text("h"), display.percent_text("neg"),
        display.seconds_text(F.lit(None).cast("double")),
    ).first()
    assert tuple(row) == ("14340.00 sec (≈ 239.0 min)", "789,012,345", "1.14x", "12.1%", "2.67x", "-100.0%", None)


def test_timing_cases(spark):
    # Made-up run log: the five stored runs of one workload, and variants.
    def log(rows):
        return spark.createDataFrame(
            [("w", i, seq, m, t, 100, dt.datetime(2024, 1, 1), "in", None) for i, (seq, m, t) in enumerate(rows)],
            "workload string, run_id bigint, run_seq bigint, master string, wall_clock_sec double, "
            "total_rows bigint, finished_at timestamp_ntz, input_path string, "
            "settings array<struct<key:string,value:string>>",
        )

    def metrics(rows):
        got = runs.timing_metrics(log(rows)).collect()
        return [(r.ratio, r.saved_pct, r.faster) for r in got]

    all_five = [(1, "local[*]", 8.0), (3, "local[2]", 10.0), (2, "spark://h:7077", 5.0), (4, "yarn", 20.0), (5, "k8s://h", 1.0)]
    assert metrics(all_five) == [(2.0, 50.0, "cluster")]
    assert metrics([(1, "local[2]", 5.0), (2, "yarn", 10.0)]) == [(0.5, -100.0, "local")]
    assert metrics([(1, "local[2]", 7.0), (2, "yarn", 7.0)]) == [(1.0, 0.0, "local")]
    assert metrics([(1, "local[2]", 7.0), (2, "spark://x", 0.0)]) == [(0.0, 100.0, "cluster")]
    assert metrics([(1, "local[2]", 0.0), (2, "spark://x", 3.0)]) == [(0.0, 0.0, "local")]
    assert metrics([(1, "spark://x", 3.0)]) == []
    assert metrics([(1, "local[2]", None), (2, "spark://x", 3.0)]) == [(None, None, None)]


def test_within_cent_uses_written_values(spark):
    df = spark.createDataFrame([(10.0, 10.01), (100.0, 100.01), (1.0, 1.0099), (None, None), (1.0, None)], "a double, b double")
    assert [r[0] for r in df.select(within_cent("a", "b")).collect()] == [False, False, True, True, False]


def test_money_sums_are_exact(spark):
    def total(*prices):
        return spark.createDataFrame([(float(p),) for p in prices], "p double").repartition(3).select(exact_sum("p")).first()[0]

    assert total(*[0.004] * 1_000) == 4.0
    assert total(1e17, 0.25, -0.1, 3) == 100000000000000003.15
    assert total(*[0.1] * 30, 1e13, -1e13, 0.001) == 3.001
    assert total("nan", "inf") is None and total("nan", 2) == 2.0
    with pytest.raises(ArithmeticException):
        total(1e30)
    means = spark.createDataFrame([(0.005,), (None,), (float("nan"),), (0.01,)], "p double").select(exact_mean("p"))
    assert means.first()[0] == 0.0075

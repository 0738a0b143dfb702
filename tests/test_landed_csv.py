"""Landed CSV parsing against Python's csv module, line by line."""

from __future__ import annotations

import csv
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shoplens import catalog
from shoplens.sources import landed_csv

HEADER = "id,user_id,event_type,product_id,category,price,country,event_time"
INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _long(s):
    if s is None or not INT_RE.match(s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def _price(s):
    if s is None or not DEC_RE.match(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def _valid_time(s):
    import datetime as dt

    if not TS_RE.match(s):
        return False
    try:
        dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S")
        return True
    except ValueError:
        return False


def _kind(line):
    body = line[:-1] if line.endswith("\r") else line
    if body.lstrip("﻿") == HEADER and (body == HEADER or body == "﻿" + HEADER):
        return "header", body
    return ("blank", body) if body == "" else ("data", body)


def _expected(lines):
    typed, bad = [], []
    for fn, no, line in lines:
        kind, body = _kind(line)
        if kind != "data":
            continue
        raw = next(csv.reader([body]))
        f = [x if x != "" else None for x in raw] + [None] * 8
        typed.append((fn, no, _long(f[0]), _long(f[1]), f[2], _long(f[3]), f[4], _price(f[5]), f[6], f[7]))
        if len(raw) != 8:
            problem = "field_count"
        elif f[0] is None or _long(f[0]) is None:
            problem = "bad_id"
        elif (f[1] is not None and _long(f[1]) is None) or (f[3] is not None and _long(f[3]) is None) or (
            f[5] is not None and _price(f[5]) is None
        ):
            problem = "bad_number"
        elif f[7] is not None and not _valid_time(f[7]):
            problem = "bad_time"
        else:
            problem = None
        if problem:
            bad.append((fn, no, problem, line))
    return typed, bad


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def lines(folder):
    t = pq.read_table(f"{folder}/event_lines.parquet").to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in t]


def test_typed_scan_matches_python_csv(spark, folder, lines):
    want, _ = _expected(lines)
    got = [tuple(r) for r in catalog.csv_typed_scan(spark, folder).collect()]
    assert Counter(got) == Counter(want)


def test_bad_lines_match_python_csv(spark, folder, lines):
    _, want = _expected(lines)
    got = [tuple(r) for r in catalog.csv_bad_lines(spark, folder).collect()]
    assert Counter(got) == Counter(want)
    assert {p for _, _, p, _ in want} >= {"field_count", "bad_number"}


def test_file_stats_add_up(spark, folder, lines):
    _, bad = _expected(lines)
    stats = {r.file_name: r for r in catalog.csv_file_stats(spark, folder).collect()}
    per_file = Counter(fn for fn, _, _ in lines)
    assert {k: v.lines for k, v in stats.items()} == dict(per_file)
    assert sum(r.bad_lines for r in stats.values()) == len(bad)
    for r in stats.values():
        assert r.data_lines == r.lines - r.header_lines - r.blank_lines


def test_odd_rows_built_here(spark):
    # Made-up landed lines for the test: quoting, BOM, CR, short and long rows.
    rows = [
        ("f.csv", 1, "﻿" + HEADER),
        ("f.csv", 2, '1,10,view,100,"home, garden",10.00,DE,2024-01-01T00:00:00\r'),
        ("f.csv", 3, '2,,view,101,"say ""cheese""",abc,US,2024-02-30T00:00:00'),
        ("f.csv", 4, ""),
        ("f.csv", 5, "3,3000000000,view,102,food"),
        ("f.csv", 6, "4,99999999999999999999,view,103,food,1e400,BR,2024-12-31T00:00:00,extra"),
        ("f.csv", 7, HEADER),
        ("f.csv", 8, "x,1,view,1,books,NaN,RU,2024-01-01T00:00:00"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    typed = {r.line_no: r for r in landed_csv.typed_events(df).collect()}
    assert sorted(typed) == [2, 3, 5, 6, 8]
    assert typed[2].category == "home, garden" and typed[2].price == 10.0
    assert typed[3].category == 'say "cheese"' and typed[3].price is None and typed[3].user_id is None
    assert typed[5].user_id == 3000000000 and typed[5].price is None and typed[5].event_time is None
    assert typed[6].user_id is None and typed[6].price is None and typed[6].event_time == "2024-12-31T00:00:00"
    assert typed[8].id is None and typed[8].price is None
    problems = {r.line_no: r.problem for r in landed_csv.bad_lines(df).collect()}
    assert problems == {3: "bad_number", 5: "field_count", 6: "field_count", 8: "bad_id"}
    stats = landed_csv.file_stats(df).collect()[0]
    assert (stats.lines, stats.header_lines, stats.blank_lines, stats.data_lines, stats.bad_lines) == (8, 2, 1, 5, 4)
    assert stats.first_header is True


def test_ingest_writes_events_and_quarantine(spark, folder):
    import tempfile

    from shoplens.plans.landed_ingest import ingest_landed_lines
    from shoplens.sources import tables

    lines_df = tables.event_lines(spark, folder)
    out = ingest_landed_lines(spark, lines_df, tempfile.mkdtemp(prefix="shoplens-ingest-"))
    assert out.events.count() == landed_csv.typed_events(lines_df).count()
    assert out.quarantine.count() == landed_csv.bad_lines(lines_df).count() > 0
    assert out.quarantine.join(out.events, ["file_name", "line_no"], "left_anti").count() == 0

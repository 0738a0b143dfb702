"""Run record parsing, unnesting and comparison against plain-Python versions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shoplens import catalog
from shoplens.sources import run_records


def _records(data_dir):
    out = []
    for r in pq.read_table(f"{data_dir}/sf0.01/run_files.parquet").to_pylist():
        if not r["path"].endswith(".json"):
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            out.append((r["path"], doc))
    return out


@pytest.fixture(scope="module")
def records(data_dir):
    return _records(data_dir)


def test_scan_keeps_every_record(spark, data_dir, records):
    got = {r.path: r for r in catalog.run_record_scan(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == {p for p, _ in records}
    for path, doc in records:
        row = got[path]
        assert row.mode == doc.get("mode") and row.master == doc.get("master")
        assert row.total_rows == doc.get("total_rows") and row.workload == doc.get("workload")
        assert (row.effective_config or None) == (doc.get("effective_config") or None)
        assert [e.country for e in row.by_country or []] == [e.get("country") for e in doc.get("by_country") or []]


def _unnest(records):
    out = {}
    for path, doc in records:
        for dim, key in (("country", "country"), ("category", "category")):
            for e in doc.get(f"by_{dim}") or []:
                out[(path, dim, e.get(key))] = (
                    e.get("events"), e.get("unique_users"), e.get("revenue"),
                    e.get("avg_price") if dim == "country" else None,
                )
    return out


def test_unnest_last_duplicate_wins(spark, data_dir, records):
    want = _unnest(records)
    got = {
        (r.path, r.dimension, r.group_key): (r.events, r.unique_users, r.revenue, r.avg_price)
        for r in catalog.run_record_unnest(spark, f"{data_dir}/sf0.01").collect()
    }
    assert got == want


def _compare(records):
    newest = {}
    for path, doc in records:
        if doc.get("mode") is None:
            continue
        wl = doc.get("workload") or path.split("/")[1]
        k = (wl, doc["mode"])
        if k not in newest or path > newest[k][0]:
            newest[k] = (path, doc)
    flat = _unnest(records)
    out = {}
    for wl in {w for w, _ in newest}:
        left = newest.get((wl, "local"))
        right = newest.get((wl, "cluster")) or newest.get((wl, "yarn"))
        if not left or not right:
            continue
        sides = [defaultdict(dict), defaultdict(dict)]
        for i, (path, _) in enumerate((left, right)):
            for (p, dim, key), v in flat.items():
                if p == path:
                    sides[i][(dim, key)] = v
        for k in set(sides[0]) | set(sides[1]):
            lv, rv = sides[0].get(k), sides[1].get(k)
            if rv is None:
                s = "left_only"
            elif lv is None:
                s = "right_only"
            else:
                rev_ok = (lv[2] is None and rv[2] is None) or (
                    lv[2] is not None and rv[2] is not None
                    and abs(Decimal(repr(lv[2])) - Decimal(repr(rv[2]))) < Decimal("0.01")
                )
                s = "match" if lv[0] == rv[0] and lv[1] == rv[1] and rev_ok else "differs"
            out[(wl, *k)] = s
    return out


def test_snapshot_reconcile_matches_python(spark, data_dir, records):
    want = _compare(records)
    got = {
        (r.workload, r.dimension, r.group_key): r.status
        for r in catalog.snapshot_reconcile(spark, f"{data_dir}/sf0.01").collect()
    }
    assert got == want
    assert Counter(want.values())["match"] > 0


def test_listing_and_rejected_files(spark, data_dir, records):
    root = f"{data_dir}/odd"
    rejected = catalog.rejected_run_files(spark, root).collect()
    total = pq.read_metadata(f"{root}/run_files.parquet").num_rows
    good = catalog.run_record_scan(spark, root).count()
    assert len(rejected) + good == total
    assert {r.reason for r in rejected} <= {"not_json_file", "invalid_body"}
    listing = catalog.record_listing(spark, f"{data_dir}/sf0.01").collect()
    by_wl = defaultdict(list)
    for r in listing:
        by_wl[r.workload].append((r.position, r.mode))
    order = {"local": 0, "cluster": 1, "yarn": 2}
    for rows in by_wl.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        keys = [(order.get(m, 3), m) for _, m in rows]
        assert keys == sorted(keys)


def test_only_a_single_object_is_a_record(spark):
    # Made-up bodies: one object, then damaged or joined ones.
    bodies = ['{"mode": "local"}', ' {"mode": "yarn"}\n', '{"mode": "local"} trailing', '{"mode": "local"}{"mode": "yarn"}',
              '{"mode": "local"}, {"mode": "yarn"}', '{"mode": "local"}] x', '{"mode": "local"}} x', '{"mode": "local"}, "a": 1',
              '[{"mode": "local"}]', '"text"', "", '{"mode": "lo', None]
    files = spark.createDataFrame([(f"results/w/{i:02d}.json", b) for i, b in enumerate(bodies)], "path string, body string")
    assert sorted((r.path[-7:-5], r.mode) for r in run_records.records(files).collect()) == [("00", "local"), ("01", "yarn")]
    assert run_records.rejected_files(files).count() == len(bodies) - 2


def test_repeated_field_names(spark):
    # Made-up bodies of one object each; the last two are damaged.
    item = '{"country": "DE", "events": 1, "events": 2, "revenue": 1.5}'
    bodies = ['{"mode": "local", "mode": "yarn", "total_rows": 7, "run_seq": 3}',
              '{"mode": "local", "effective_config": {"a": "1", "b": "2", "a": "3"}, "by_country": [' + item + "]}",
              '{"mode": "local", "mode": "yarn"} trailing', "{'mode': 'local', 'mode': 'yarn'}"]
    files = spark.createDataFrame([(f"{i}.json", b) for i, b in enumerate(bodies)], "path string, body string")
    first, second = sorted(run_records.records(files).collect(), key=lambda r: r.path)
    assert (first.mode, first.total_rows, first.run_seq, first.by_country) == ("yarn", 7, 3, None)
    assert second.effective_config == {"a": "3", "b": "2"}
    assert [tuple(c) for c in second.by_country] == [("DE", 2, None, 1.5, None)]


def test_workload_of_a_path(spark):
    paths = {"results/w/local_1.json": "w", "results/w/old/local_1.json": "w", "w/local_1.json": "w", "local_1.json": ""}
    rows = spark.createDataFrame([(p, None) for p in paths], "path string, workload string")
    assert {r[0]: r[1] for r in rows.select("path", run_records.record_workload(rows)).collect()} == paths


def test_comparison_rows_give_both_sides(spark, data_dir, records):
    docs, flat = dict(records), _unnest(records)
    got = catalog.snapshot_comparison_rows(spark, f"{data_dir}/sf0.01").collect()
    assert {(r.workload, r.dimension, r.group_key): r.status for r in got} == _compare(records)
    for r in got:
        assert docs[r.baseline_path]["mode"] == "local" and docs[r.candidate_path]["mode"] in ("cluster", "yarn")
        for side in ("baseline", "candidate"):
            stored = flat.get((r[f"{side}_path"], r.dimension, r.group_key), (None,) * 4)
            assert (r[f"{side}_events"], r[f"{side}_users"], r[f"{side}_revenue"]) == stored[:3]
            assert r[f"{side}_revenue_text"] == (None if stored[2] is None else f"{stored[2]:,.2f}")

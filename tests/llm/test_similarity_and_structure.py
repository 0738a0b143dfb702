"""Min-max near copies, the prefix tree and whitening against plain-Python versions, on small rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from shoplens.llm import keys, minmax_copies, prefix_tree, whitening


def run_sets(texts: list, n: int = 5) -> list[set]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")) for t in texts]
    return [{tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set() for w in words]


def classes(ids: list, sets: list[set]) -> list:
    """The smallest id that links of at least 85 percent lead to, by comparing all pairs."""
    root = list(range(len(ids)))
    for _ in ids:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    named = {r: min((i for i, s in zip(ids, root, strict=True) if s == r and i is not None), default=None) for r in root}
    return [named[r] for r in root]


def near_copy_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdEFß漢", k=rng.randint(1, 8))) for _ in range(500)]
    base = rng.choices(words, k=150)
    texts = [" ".join(base), " ".join(base).upper(), "\n".join(base), " ".join(base[:-12]), " ".join(base[20:])]
    for _ in range(25):
        other = list(base)
        other[rng.randrange(150)] = "new"
        texts.append(" ".join(other))
    texts += [" ".join(rng.choices(words, k=k)) for k in (1, 3, 5, 6, 80, 9_000)] + ["one", "ONE ", None, "", " \n"]
    rows = [(i * 7 % 41 - 5, t, "x") for i, t in enumerate(texts)]
    # the same row twice, one id with two texts, and rows without an id
    return [*rows, rows[0], (rows[0][0], "quite another text", "x"), (None, texts[0], "x"), (None, "alone", "x")]


@pytest.mark.parametrize("block", [256, 4])
def test_near_copy_sets(spark, monkeypatch, block):
    monkeypatch.setattr(minmax_copies, "BLOCK", block)
    rows = near_copy_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)
    sets = run_sets([r[1] for r in rows])
    want = [(r[0], len(s), c) for r, s, c in zip(rows, sets, classes([r[0] for r in rows], sets), strict=True)]
    got = [tuple(r) for r in minmax_copies.near_copy_sets(docs).collect()]
    assert sorted(got, key=str) == sorted([(i, n, i if n == 0 else c) for i, n, c in want], key=str)
    assert minmax_copies.near_copy_sets(docs.limit(0)).collect() == []


def test_hot_keys_keep_all_rows(spark):
    rows = spark.range(5_000).selectExpr("if(id % 3 = 0, 7, id) AS k", "id")
    table = rows.groupBy("k").count().where("k <> 8")
    got = keys.looked_up(rows, table, ["k"], "count", 5_000, rows["id"]).collect()
    assert len(got) == 5_000
    assert all(r["count"] == (None if r.k == 8 else 1_668 if r.k == 7 else 1) for r in got)


@pytest.mark.parametrize("block", [1 << 20, 5])
def test_prefix_tree(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_tree, "BLOCK_TURNS", block)
    rng = random.Random(5)
    # made-up chats that share beginnings; some turns are null, repeat or have no number
    rows = [
        (conv, turn, rng.choice(["user", None]), rng.choice(["hi", "é" * 3, None]), "x")
        for conv in [*range(30), None] for turn in range(rng.choice([1, 2, 3, 6]))
    ]
    rows += [(1, None, "user", "first", "x"), (100, 1, "user", "hi", "x"), (100, 1, "user", "hi", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(3)
    nodes, ends = prefix_tree.prefix_tree(turns, conversations=spark.createDataFrame([(1,), (200,)], "id long"))

    chats: dict = defaultdict(list, {200: []})
    for conv, turn, role, text, _ in rows:
        chats[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    chats = {conv: tuple(t[1:] for t in sorted(chat)) for conv, chat in chats.items()}
    members, inside = defaultdict(list), defaultdict(list)
    for conv, chat in chats.items():
        for depth in range(len(chat) + 1):
            members[chat[:depth]].append(conv)
    for node in members:
        for depth in range(len(node) + 1):
            inside[node[:depth]].append(node)

    def least(node: tuple) -> int | None:
        return min((c for c in members[node] if c is not None), default=None)

    want = []
    for node, subtree in inside.items():
        below = [n for n in subtree if len(n) == len(node) + 1]
        leaves = sum(len(inside[n]) == 1 for n in subtree)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        parent = least(node[:-1]) if node else None
        want.append((least(node), len(node), parent, len(members[node]), len(below), leaves, saved))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    assert sorted(map(tuple, nodes.select(columns).collect()), key=str) == sorted(want, key=str)

    depth_of = {bytes(r.node): r.depth for r in nodes.collect()}
    assert sorted(((r.conv_id, depth_of[bytes(r.node)]) for r in ends.collect()), key=str) == sorted(
        ((c, len(chat)) for c, chat in chats.items()), key=str
    )
    assert prefix_tree.prefix_tree(turns.limit(0))[0].collect() == []


@pytest.mark.parametrize("block_rows", [4_096, 16])
def test_whitening(spark, block_rows):
    rng = np.random.default_rng(1)
    good = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 1_000
    rows = [(i % 150, v.tolist(), 1) for i, v in enumerate(good)]
    odd = [(1, None, 1), (2, [], 1), (3, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (4, [float("nan")] * 6, 1), (5, [float("inf")] * 6, 1), (6, [1.0], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened int").repartition(5)
    fit, got = whitening.whiten(vectors, components=4, block_rows=block_rows)

    centred = good - good.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(good))
    want = {tuple(v): np.abs(w) for v, w in zip(good, centred @ axes[:, :-5:-1] / np.sqrt(variances[:-5:-1]), strict=True)}
    found = got.collect()
    assert fit.n == len(found) == 200
    assert np.allclose(fit.explained, variances[:-5:-1] / variances.sum())
    assert all(np.allclose(np.abs(r.whitened), want[tuple(r.embedding)], atol=1e-8) for r in found)
    assert sorted(r.vec_id for r in found) == sorted(r[0] for r in rows)
    assert whitening.identity_error(got, 4) < 1e-8


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whitening.whiten(same)[1].collect()] == [[], []]
    fit, rows = whitening.whiten(same.limit(0))
    assert fit.n == 0 and rows.collect() == []

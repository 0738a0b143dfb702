"""Text operators against plain-Python versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import (
    chat,
    components,
    compression_quality,
    exact_copies,
    mixing,
    near_copies,
    piece_codec,
    pieces,
    quality_rules,
    repeated_passages,
    token_counts,
    toxicity,
)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, kept string, _slot int"


def made_up_rows() -> list[tuple]:
    """Copies, near copies, shared passages, long, short, empty and null texts, with clashing extra columns."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 9))) for _ in range(900)]

    def text(n: int) -> str:
        return "".join(w + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for w in rng.choices(vocabulary, k=n))

    passage, base = text(60), text(120)
    texts = [text(rng.choice([1, 3, 5, 60, 200])) for _ in range(40)]
    texts += [base] * 6 + [base.replace(" ", " x ", 1), base + "end", base.replace("\n", " ", 2)]
    texts += [text(30) + passage + text(20) for _ in range(5)] + ["word " * 300, text(6000), "😀" * 90]
    texts += [None, None, "", " ", "\n\t", "▁ \\ <|end|>"]
    rows = [(i * 3 - 9, t, None if i % 7 == 0 else "en", [None, "a", "b", "B"][i % 4], "x", i) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def texts() -> dict:
    return {row[0]: row[1] or "" for row in made_up_rows()}


def by_id(df) -> dict:
    rows = {row[0]: tuple(row)[1:] for row in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_exact_copies(docs, none, texts):
    got = by_id(exact_copies.label_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
    for i, text in texts.items():
        same = [j for j, other in texts.items() if other == text]
        assert got[i] == (max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i in got if got[i][2])
    assert exact_copies.drop_copies(docs.unionByName(docs)).count() == left.count()
    assert exact_copies.drop_copies(none).count() == 0


def test_exact_copies_agree_with_sql(spark, sf001):
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(sf001, 'documents.parquet')}')")
        want = Counter(con.execute(exact_copies.EXACT_COPIES_SQL).fetchall())
    assert Counter(tuple(r) for r in exact_copies.exact_copies(spark, sf001).collect()) == want


def brute_force_links(texts: dict) -> dict:
    grams = {}
    for i, text in texts.items():
        words = re.findall(WORD, text)
        grams[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    linked = {
        i: [j for j in grams if j != i and grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])]
        for i in grams
    }
    classes = {}
    for i in sorted(grams):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in classes:
                classes[j] = classes[i] if i in classes else i
                todo += linked[j]
    return {i: (classes[i], len(linked[i])) for i in grams}


def test_near_copies(docs, none, texts, monkeypatch):
    want = brute_force_links(texts)
    assert by_id(near_copies.near_copy_classes(docs)) == want
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i in want if want[i][0] == i)
    assert near_copies.near_copy_classes(none).count() == 0


def test_many_near_copies_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    words = [f"w{i}" for i in range(80)]
    texts = {i: " ".join([*words[:i], f"x{i}", *words[i + 1 :]]) for i in range(30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert by_id(near_copies.near_copy_classes(docs)) == brute_force_links(texts)


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.999), (0.6, 0.9), (0.9, 0.99)):
        bands, rows = near_copies.bands_for(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall and bands * rows <= near_copies.SIGNATURE


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.node: r.root for r in components.components(edges).collect()}
    assert {n: r for n, r in got.items() if n != r} == {i: 0 for i in range(1, 41)} | {101: 100}


def without_repeats_by_hand(texts: dict) -> dict:
    seen, want = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        want[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return want


def test_repeated_passages(docs, none, texts):
    want = without_repeats_by_hand(texts)
    assert sum(w[1] for w in want.values()) > 5_000
    got = by_id(repeated_passages.without_repeats(docs))
    assert {i: (*g[:3], bytes(g[3])) for i, g in got.items()} == want
    assert repeated_passages.without_repeats(none).count() == 0


def test_repeated_passages_with_repeated_and_other_ids(spark):
    # Made-up texts: a passage that two rows with one id and a row without an id share with others.
    rng = random.Random(11)
    words = [" ".join(str(rng.random()) for _ in range(16))[:300] for _ in range(3)]
    rows = [(1, words[1][:30]), (2, words[0] + " more"), (1, words[1][100:200] + words[0]), (None, words[2]), (3, words[2])]
    for kind in ("long", "string"):
        typed = [(None if i is None else i if kind == "long" else str(i), text) for i, text in rows]
        got = repeated_passages.without_repeats(spark.createDataFrame(typed, f"doc_id {kind}, text string")).collect()
        assert sorted((str(r.doc_id), r.n_bytes) for r in got) == sorted((str(i), len(text)) for i, text in rows)
        removed = {(str(r.doc_id), r.n_bytes): r.n_removed for r in got if r.n_removed}
        assert removed[("3", 300)] == 300  # rows without an id come first
        if kind == "long":
            assert removed == {("2", 305): 300, ("3", 300): 300}
        else:
            assert len(removed) == 2 and set(removed.values()) == {300}


def test_a_common_line_is_not_sorted_with_all_its_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "ANCHOR_PIECES", 50, raising=False)
    sort = repeated_passages._sorted_shard

    def checked(batches):
        held = list(batches)
        found = Counter(a for a, _ in {(r["anchor"], r["piece"]) for b in held for r in b.to_pylist()})
        assert max(found.values(), default=0) <= 50, "too many pieces of one anchor"
        yield from sort(iter(held))

    monkeypatch.setattr(repeated_passages, "_sorted_shard", checked)
    rng = random.Random(11)

    def other(n: int) -> str:
        return "".join(rng.choices("abcdefgh ", k=n))

    line = "This made-up line of ninety-seven bytes stands in many texts, with other text around it each time"
    texts = {i: other(rng.randint(0, 150)) + line + other(rng.randint(0, 150)) for i in range(400)}
    texts |= {400 + i: other(20) + texts[i] for i in range(0, 400, 40)}
    got = by_id(repeated_passages.without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    want = without_repeats_by_hand(texts)
    assert sum(w[1] for w in want.values()) > 5_000
    assert {i: (*g[:3], bytes(g[3])) for i, g in got.items()} == want


def test_suffix_order():
    data = np.frombuffer(b"abracadabra" * 9 + b"x" + b"a" * 70, dtype=np.uint8)
    for depth in (8, 20, 100):
        rank = repeated_passages.suffix_order(data, depth)
        keys = [data[i : i + depth].tobytes().ljust(depth, b"\0") for i in range(len(data) - depth + 1)]
        assert [sorted(keys).index(k) for k in keys] == [sorted(rank[: len(keys)]).index(r) for r in rank[: len(keys)]]


def test_quality_measures(docs, none):
    rows = docs.selectExpr("doc_id", "coalesce(text, '') AS text").withColumn("words", quality_rules.word_array("text"))
    got = rows.select(
        "text",
        quality_rules.word_chars(rows.words),
        quality_rules.duplicate_lines(rows.text),
        quality_rules.repeated_words(rows.words),
    )
    for text, chars, lines, repeated in got.collect():
        words = re.findall(WORD, text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        found = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if found[w] > 1 for d in range(3)}
        full = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (chars, lines, repeated) == (len("".join(words)), len(full) - len(set(full)), len(covered))
    good = quality_rules.good_texts(docs)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    assert quality_rules.good_texts(none).count() == 0


def test_mix_meets_targets(docs, none, spark):
    rows = [(i, " ".join(["w"] * (1 + i * 37 % 90)), ["a", "b", "c", None][min(i % 7, 3)]) for i in range(900)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    totals = {}
    for r in mixed:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        target, taken = totals.get(r.source, (r.target, 0))
        totals[r.source] = (target, taken + r.taken)
    assert all(abs(taken - target) < 0.02 * target for target, taken in totals.values())
    assert sum(t for t, _ in totals.values()) == pytest.approx(sum(r.size for r in mixed))
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    repeated = mixing.repeated_by_mix(docs)
    assert repeated.columns == docs.columns
    assert Counter(r.doc_id for r in repeated.collect()) == Counter({i: n for i, n in copies.items() if n})
    assert mixing.mix_sources(none).count() == 0


def test_mix_is_the_same_without_broadcasts(spark, monkeypatch):
    rows = [(i, " ".join(["w"] * (i * 37 % 90)), ["a", "b", "c", None][min(i % 7, 3)], "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, SIZE string")
    want = Counter(mixing.mix_sources(docs).select("doc_id", "size", "source", "target", "taken").collect())
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    assert Counter(mixing.mix_sources(docs).select("doc_id", "size", "source", "target", "taken").collect()) == want


def test_a_mix_that_misses_its_targets_is_an_error(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_ROUNDS", 1)
    monkeypatch.setattr(mixing, "TOLERANCE", -1.0)
    with pytest.raises(RuntimeError, match="targets"):
        mixing.mix_sources(docs)


def test_piece_codec_and_token_counts(docs, none, texts):
    table = pieces.read_pieces(pieces.model_path())
    encode, decode = piece_codec.piece_functions(docs.sparkSession, table)
    got = docs.select("doc_id", encode("text").alias("ids")).withColumn("back", decode("ids")).collect()
    assert {r.doc_id: r.back for r in got} == texts
    codec = piece_codec.Codec(table)
    whole = [*texts.values(), "a\nb", "a b", " a", "a  b \n\n\tc\r\n ", "   ", "\n", "漢\n 😀"]
    want = [len(codec.best(" " + t)) // 4 if t else 0 for t in whole]
    assert [len(ids) // 4 for ids in codec.encode(whole)] == want
    assert token_counts.count_tokens(pa.array([*whole, None]), token_counts.PieceTable(table)).tolist() == [*want, 0]
    spanning = replace(table, texts=("a\nb", *table.texts[1:]), weights=(-1, *table.weights[1:]))
    few = pa.array(["xa\nb c", "a\nb", "", "a b"])
    want = [len(ids) // 4 for ids in piece_codec.Codec(spanning).encode(few.to_pylist())]
    assert token_counts.count_tokens(few, token_counts.PieceTable(spanning)).tolist() == want
    assert piece_codec.with_piece_ids(none).count() == 0


def test_best_segmentation_is_the_best_of_all():
    table = pieces.read_pieces(pieces.model_path())
    weights = {t: w for t, w in zip(table.texts, table.weights, strict=True) if t}
    codec = piece_codec.Codec(table)
    for word in (" tokens", " the", " zzqe", " naïve"):
        best = {0: 0}
        for end in range(1, len(word) + 1):
            best[end] = max(best[a] + weights[word[a:end]] for a in range(end) if word[a:end] in weights)
        ids = np.frombuffer(codec.best(word), dtype=np.int32)
        assert sum(table.weights[i] for i in ids) == best[len(word)] and pieces.pieces_in(best[len(word)]) == len(ids)


def test_chat_windows_read_back(spark):
    # Made-up chat turns, some with text that looks like control strings.
    rng = random.Random(3)
    odd = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\n", "\\", "a\\<|", "", None, "<", "\n"]
    rows = []
    for conv in (1, 2, None):
        for turn in range(60):
            text = rng.choice([*odd, "word " * rng.randint(1, 90)])
            role = "system" if turn == 0 else rng.choice(["user", "assistant", None])
            rows.append((conv, turn if turn % 9 else None, role, text))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, window_tokens=50, history_tokens=20)
    assert windows.count() > 20 and windows.where("repeated > 0").count() > 10
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv in (1, 2, None):
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv)
        assert [tuple(t) for t in got[conv].turns] == [(r, x) for _, r, x in own]
        assert got[conv].learned == [x for _, r, x in own if r == "assistant"]
    assert chat.chat_windows(turns.limit(0)).count() == 0


def test_chat_windows_keep_their_budget(spark):
    # Made-up turns of a given number of words; one is longer than any window.
    rng = random.Random(4)
    sizes = [rng.choice([1, 5, 30, 60, 90]) for _ in range(120)]
    sizes[50] = 500
    rows = [(1, t, "system" if t == 3 else "assistant", f"{t} " * n) for t, n in enumerate(sizes)]
    rows += [(2, t, "user", "word " * 96) for t in range(4)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, window_tokens=200, history_tokens=40).orderBy("conv_id", "window").collect()
    fresh = 0
    for w in windows:
        parts = [p.split("\n", 1) for p in w.text.split(chat.TURN)[1:]]
        tokens = [len(body.removesuffix(chat.END + "\n").split()) + chat.MARK_TOKENS for _, body in parts]
        assert sum(tokens) <= 200 or len(tokens) - w.repeated == 1 and tokens[-1] > 100
        if w.conv_id == 1 and fresh > 3:
            assert parts[0][0] == "system"
        fresh += len(tokens) - w.repeated
    assert fresh == len(rows)
    assert [w.repeated for w in windows if w.conv_id == 2] == [0, 0, 0, 0]


@pytest.mark.parametrize("scores, column", [(toxicity.toxicity_scores, "toxic"), (compression_quality.compression_scores, "quality")])
def test_held_out_accuracy(spark, data_dir, scores, column):
    root = os.path.join(data_dir, "sf0.1")
    labels = {r.doc_id: r[column] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [(r.score, labels[r.doc_id]) for r in scores(spark, root).where("held_out").collect() if r.doc_id in labels]
    high, low = [s for s, label in rows if label == 1], [s for s, label in rows if label == 0]
    assert all(0 <= s <= 1 for s, _ in rows)
    assert np.mean([(a > b) + (a == b) / 2 for a in high for b in low]) > 0.93


def test_quality_counts_all_parts_of_a_long_text():
    # Made-up words: one vocabulary stands for good text, the other for bad.
    rng = random.Random(5)
    vocabularies = [["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 12))) for _ in range(3_000)] for _ in range(2)]

    def text(label: int, size: int) -> str:
        return " ".join(rng.choices(vocabularies[label], k=size // 6))[:size]

    trained = [compression_quality._dictionary([text(label, 2_000).encode() for _ in range(1_000)]) for label in (0, 1)]
    long = [text(1, 64_000) + text(0, 256_000), text(0, 64_000) + text(1, 256_000)]
    mostly_bad, mostly_good, bad, good = compression_quality._differences(
        pa.array([*long, text(0, 256_000), text(1, 256_000)]), trained
    )
    assert bad < 0 < good
    assert mostly_bad < bad / 2 and mostly_good > good / 2


def test_scorers_without_labels(spark, docs):
    unlabelled = spark.createDataFrame([], "text string, label int, draw int")
    for scorer in (toxicity.toxicity_scorer, compression_quality.quality_scorer):
        scores = {r[0] for r in docs.select(scorer(spark, unlabelled)(docs.text)).collect()}
        assert scores == {0.5}


def test_near_copies_of_repeated_ids(spark):
    base = [f"w{i}" for i in range(100)]
    text, near = " ".join(base), " ".join(base[1:])
    rows = [(1, text), (1, text), (2, near), (3, "something else entirely, with no link at all"), (2, "other words stand here under the same id")]
    got = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (2, 2, 0), (3, 3, 0)]


def test_words_encoded_together(monkeypatch):
    """New words side by side get the ids that they get one by one, whatever is remembered."""
    table = pieces.read_pieces(pieces.model_path())
    monkeypatch.setattr(piece_codec, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(piece_codec, "TOGETHER", 7)
    monkeypatch.setattr(piece_codec, "SLICE_CHARACTERS", 40)
    rng = random.Random(4)
    texts = ["".join(rng.choices("etaoin shrdlu éß漢\U0001f600\t\n", k=rng.randint(0, 90))) for _ in range(200)] + ["", "a" * 300]
    codec, alone = piece_codec.Codec(table), piece_codec.Codec(table)
    want = [b"".join(alone.best(w) for w in piece_codec.WORD_CUT.findall(" " + t)) if t else b"" for t in texts]
    assert codec.encode(texts) == want
    assert [codec.decode(np.frombuffer(ids, dtype=np.int32)) for ids in want] == texts

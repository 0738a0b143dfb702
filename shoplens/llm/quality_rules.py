"""Quality rules for texts, run as a short-circuit cascade.

A rule is an SQL expression that is true for a text to reject. The rules stand
in one CASE expression, so a text is measured by the later rules only if the
earlier ones pass it. Their order is chosen for the data at hand: on a sample
each rule's running time and share of rejections are measured, and the rules
with the most rejections per second come first. The order changes the cost,
never the verdict.

A null text counts as empty, which has no words and is rejected. Rows that
repeat are judged alike. An empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import let, word_array
from shoplens.sources.tables import table_path
from shoplens.storage import checkpoint_root

#: Texts on which the rules' cost and selectivity are measured.
SAMPLE_TEXTS = 2_000
SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50

#: Takes a text and the array of its words.
Rule = Callable[[Column, Column], Column]


def word_chars(words: Column) -> Column:
    """Characters of all words."""
    return F.length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL)).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_words(words: Column, n: int = 3) -> Column:
    """Words inside an n-word window that the text has twice or more, first one included."""

    def windows(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - n + 1, F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, n))))

    def repeated_starts(hashes: Column) -> Column:
        """First words of the windows found twice or more, ascending: equal ones are neighbours once sorted."""
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        pairs = let(
            placed,
            lambda s: F.zip_with(
                s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
            ),
        )
        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(-n).alias("last"), F.lit(0).alias("words")),
            lambda so_far, i: F.struct(
                i.alias("last"), (so_far["words"] + F.least(F.lit(n), i - so_far["last"])).alias("words")
            ),
            lambda total: total["words"],
        )

    return let(
        let(words, windows),
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(repeated_starts(h))).otherwise(0),
    ).cast("long")


BASE_RULES: dict[str, Rule] = {
    "few_words": lambda text, words: F.size(words) < MIN_WORDS,
    "repeated_words": lambda text, words: 100 * repeated_words(words) > 50 * F.size(words),
}

MORE_RULES: dict[str, Rule] = {
    "symbols": lambda text, words: 10 * symbol_count(text) > F.size(words),
    "duplicate_lines": lambda text, words: 10 * duplicate_lines(text) > 3 * F.size(_lines(text)),
    "word_length": lambda text, words: ~word_chars(words).between(2 * F.size(words), 15 * F.size(words)),
}


def cheapest_order(texts: DataFrame, rules: dict[str, Rule], sample_texts: int = SAMPLE_TEXTS) -> list[str]:
    """The rules' names by rejections per second on a sample of a one-column DataFrame of texts."""
    checkpoint_root(texts.sparkSession)
    text = F.coalesce(F.col(texts.columns[0]), F.lit(""))
    fraction = min(1.0, sample_texts / max(texts.count(), 1))
    sample = texts.select(text.alias("text")).sample(fraction, seed=17).withColumn("words", word_array(F.col("text")))
    sample = sample.checkpoint()
    rates = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule(F.col("text"), F.col("words")))).first()[0]
        rates[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-rates[name], name))


def passes(text: Column, words: Column, rules: dict[str, Rule], order: list[str]) -> Column:
    """False as soon as a rule rejects the text."""
    verdict = F.when(text.isNull(), False)
    for name in order:
        verdict = verdict.when(rules[name](text, words), False)
    return verdict.otherwise(True)


def good_texts(docs: DataFrame, text_col: str = "text", rules: dict[str, Rule] | None = None) -> DataFrame:
    """The rows whose text passes all rules, with the input's columns."""
    rules = BASE_RULES | MORE_RULES if rules is None else rules
    order = cheapest_order(docs.select(text_col), rules)
    packed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    worded = packed.withColumn("words", word_array(F.col("text")))
    return worded.where(passes(F.col("text"), F.col("words"), rules, order)).select("row.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each stored document and whether the quality rules keep it."""
    docs = spark.read.parquet(table_path(root, "documents"))
    order = cheapest_order(docs.select("text"), MORE_RULES)
    text, words = F.col("text"), F.col("words")
    measured = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", word_array(text))
        .select(
            "doc_id",
            "text",
            "words",
            F.size(words).cast("long").alias("n_words"),
            word_chars(words).alias("word_chars"),
            symbol_count(text).alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes(text, words, MORE_RULES, order)))
        .drop("text", "words")
    )

"""Chat conversations as training windows with a token budget.

Turns are laid end to end in order, and the running total of their tokens says
which window a turn belongs to. The conversation's first system turn, repeated in
every window after its own, and `history_tokens` are taken off `window_tokens`
first. What is left is the width of a grid over the running total: a window takes
the turns that end in one cell. If the turn that reaches in from the cell before
makes them too many, it gets a window to itself. So only a window with a single
new turn that is too long exceeds the budget, and no window depends on how the
ones before it were cut. The last turns of the window before, up to
`history_tokens`, are repeated too. Repeats give context but are masked: only
assistant turns that are new in a window count towards the loss, so each counts once.

A window's text marks every turn as

    <|turn|>role
    text<|end|>

Control strings inside roles and texts are broken up by a backslash, and
backslashes are doubled, so the original can always be read back.

A null text or role counts as empty. Rows are put in order by turn, then role
and text, null turns first; rows that repeat are turns of their own. An empty
table gives an empty result. A conversation of any length is split over
windows: running totals are taken over blocks of turns first, then within each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.words import word_count

TURN, END = "<|turn|>", "<|end|>"
#: Strings that common chat templates and tokenizers treat as control strings.
CONTROL = r"(?s)<(?=\||/?s>|<SYS>>|</SYS>>)|\[(?=/?INST\])"
WINDOW_TOKENS = 1_024
HISTORY_TOKENS = 256
#: Tokens that the marks of a turn add to its words.
MARK_TOKENS = 4
#: Turn numbers of one block of running totals.
BLOCK_TURNS = 4_096


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, "$0\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _placed(turns: DataFrame) -> DataFrame:
    """Adds _before (tokens of earlier turns), _place (a turn's number from 0) and _system_tokens within each conversation."""
    block = F.floor(F.coalesce("_turn", F.lit(-1)) / BLOCK_TURNS)
    turns = turns.withColumn("_block", block)
    system = F.min(F.when(F.col("_role") == "system", F.struct("_turn", "_text", "_tokens")))
    sums = turns.groupBy("_conv", "_block").agg(
        F.sum("_tokens").alias("_sum"), F.count("*").alias("_count"), system["_tokens"].alias("_system")
    )
    earlier = Window.partitionBy("_conv").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_conv")
    starts = sums.select(
        F.col("_conv").alias("_c"),
        F.col("_block").alias("_b"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_count_before"),
        F.coalesce(F.min_by("_system", F.when(F.col("_system").isNotNull(), F.col("_block"))).over(whole), F.lit(0)).alias("_system_tokens"),
    )
    inside = Window.partitionBy("_conv", "_block").orderBy("_turn", "_role", "_text")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        turns.withColumn("_running", F.sum("_tokens").over(running) - F.col("_tokens"))
        .withColumn("_number", F.row_number().over(inside) - 1)
        .join(starts, F.col("_conv").eqNullSafe(F.col("_c")) & (F.col("_block") == F.col("_b")))
        .withColumn("_before", F.col("_sum_before") + F.col("_running"))
        .withColumn("_place", F.col("_count_before") + F.col("_number"))
        .drop("_c", "_b", "_running", "_number", "_sum_before", "_count_before")
    )


def chat_windows(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
) -> DataFrame:
    """One row per window: conv_id, window, text, repeated and loss.

    `window` is the number of the conversation's tokens before it, which orders its windows;
    `repeated` is the number of leading turns that an earlier window has already;
    `loss` lists the (start, length) in characters of the texts to learn from.
    """
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    placed = _placed(
        turns.select(
            F.col(conv_col).alias("_conv"),
            F.col(turn_col).alias("_turn"),
            role.alias("_role"),
            text.alias("_text"),
            (word_count(text) + MARK_TOKENS).alias("_tokens"),
        )
    )
    head, body = F.concat(F.lit(TURN), escape(F.col("_role")), F.lit("\n")).alias("_head"), escape(F.col("_text")).alias("_body")
    end_at = F.col("_before") + F.col("_tokens")
    room = F.greatest(F.lit(window_tokens - history_tokens) - F.col("_system_tokens"), F.lit(1))
    cell = Window.partitionBy("_conv", "_cell")
    reaches_in = F.col("_before") < F.col("_cell") * F.col("_room")
    together = Window.partitionBy("_conv", "_cell", "_alone")
    own = (
        placed.withColumn("_room", room)
        .withColumn("_cell", F.floor((end_at - 1) / F.col("_room")))
        .withColumn("_alone", reaches_in & (F.sum("_tokens").over(cell) > F.col("_room")))
        .select(
            "_conv",
            F.min("_before").over(together).alias("_window"),
            F.max(end_at).over(together).alias("_next"),
            "_before",
            "_place",
            head,
            body,
            (F.col("_role") == "assistant").alias("_learn"),
        )
    )
    turn = F.struct("_place", "_fresh", "_head", "_body", "_learn")
    in_history = F.col("_next") - F.col("_before") <= history_tokens
    windows = F.when(in_history, F.array("_window", "_next")).otherwise(F.array("_window"))
    spread = own.select("*", F.explode(windows).alias("_in")).select(
        "_conv", F.col("_in").alias("_window"), (F.col("_in") == F.col("_window")).alias("_fresh"), "_place", "_head", "_body", "_learn"
    )
    grouped = (
        spread.groupBy("_conv", "_window")
        .agg(F.sort_array(F.collect_list(turn)).alias("_turns"), F.bool_or("_fresh").alias("_any"))
        .where("_any")  # a window that only repeats has nothing to teach
    )
    repeated = F.struct("_place", F.lit(False).alias("_fresh"), head, body, F.lit(False).alias("_learn"))
    opening = placed.where("_role = 'system'").groupBy(F.col("_conv").alias("_c")).agg(F.min(repeated).alias("_first"))
    kept = grouped.join(opening, F.col("_conv").eqNullSafe(F.col("_c")), "left").withColumn(
        "_turns",
        F.when(
            F.col("_turns")[0]["_place"] > F.col("_first._place"), F.concat(F.array("_first"), "_turns")
        ).otherwise(F.col("_turns")),
    )
    end = len(END) + 1
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def span(so_far: Column, t: Column) -> Column:
        begins = so_far["at"] + F.length(t["_head"])
        found = F.struct(begins.alias("start"), F.length(t["_body"]).alias("length"))
        learn = t["_fresh"] & t["_learn"]
        return F.struct(
            (begins + F.length(t["_body"]) + end).alias("at"),
            F.when(learn, F.concat(so_far["spans"], F.array(found))).otherwise(so_far["spans"]).alias("spans"),
        )

    return kept.select(
        F.col("_conv").alias("conv_id"),
        F.col("_window").alias("window"),
        F.array_join(F.transform("_turns", lambda t: F.concat(t["_head"], t["_body"], F.lit(END + "\n"))), "").alias("text"),
        F.size(F.filter("_turns", lambda t: ~t["_fresh"])).alias("repeated"),
        F.aggregate("_turns", start, span, lambda done: done["spans"]).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation its turns, (role, text) in order, and its loss texts, from the windows alone."""
    parts = F.slice(F.split("text", r"<\|turn\|>"), F.col("repeated") + 2, F.greatest(F.length("text"), F.lit(1)))

    def turn(part: Column) -> Column:
        cut = F.locate("\n", part)
        body = F.substring(part, cut + 1, F.length(part) - cut - len(END) - 1)
        return F.struct(
            unescape(F.substring(part, F.lit(1), cut - 1)).alias("role"), unescape(body).alias("text")
        )

    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    read = windows.select("conv_id", "window", F.transform(parts, turn).alias("turns"), learned.alias("learned"), "text")
    ordered = F.sort_array(F.collect_list(F.struct("window", "turns", "learned")))
    return read.groupBy("conv_id").agg(ordered.alias("w"), F.sum(F.length("text")).alias("formatted_chars")).select(
        "conv_id",
        F.flatten("w.turns").alias("turns"),
        F.flatten("w.learned").alias("learned"),
        "formatted_chars",
    )


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and digests what the windows give back, to compare with the source."""
    learned = F.array_join("learned", "")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(chat_windows(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )

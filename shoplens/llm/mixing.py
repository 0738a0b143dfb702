"""Mixing sources to target token weights by entropy balancing.

Every document starts at a rate of one copy. Of all rates that meet each
source's token target, entropy balancing picks those closest to that start in
relative entropy. They have the form exp(lambda * size) with one multiplier per
source, the solution of a convex dual problem, and no rate may exceed
`max_copies`. Newton steps find all multipliers at once: each step is one
aggregation of a histogram of document sizes by source, so documents are read
once however many steps it takes.

Rates become whole copies by a hash of the id, so reruns agree. Documents above
their source's mean size are rounded on their own; the smaller ones share a
shift per source that makes up for what this rounding missed.

Sources may hold any share of the rows: the only exchanges of per-document rows
are sums, which are partly aggregated first. A null text has size 0; a document
of size 0 keeps one copy and takes no tokens. Null is a source of its own. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.keys import looked_up
from shoplens.llm.words import word_count
from shoplens.sources.tables import table_path
from shoplens.storage import checkpoint_root

MAX_COPIES = 3
#: Relative distance from the target at which the Newton steps end; rounding makes up for the rest.
TOLERANCE = 1e-3
STEPS_A_ROUND = 3
MAX_ROUNDS = 20
#: Steps in which the shared rounding shift is measured, per copy.
SHIFT_STEPS = 512
#: A shift at which nothing is taken.
NO_COPY = -(1 << 30)
#: A table of so many sources at most is broadcast (about 100 bytes each).
BROADCAST_SOURCES = 100_000
CYCLE = (5.0, 2.0, 1.0)


def cycle_weights(sources: DataFrame, weights: tuple[float, ...] = CYCLE) -> DataFrame:
    """The given weights dealt in turn to the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    return sources.withColumn("_weight", F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int")))


def token_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Shares all tokens by weight; no source gets more than max_copies times its own.

    Takes one row per source with _tokens and _weight and adds _target. What a
    source cannot take is shared among the others by weight, until none is
    above its limit.
    """
    full = F.col("_tokens") * max_copies
    order = Window.orderBy(full / F.col("_weight"), F.col("_source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    # sources in the order in which they reach their limit as the share per unit of weight rises
    share = (F.sum("_tokens").over(every) - F.coalesce(F.sum(full).over(before), F.lit(0))) / (
        F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    )
    return (
        sources.withColumn("_share", share)
        .withColumn("_free", F.when(full >= F.col("_share") * F.col("_weight"), F.row_number().over(order)))
        .withColumn("_level", F.min_by("_share", "_free").over(every))
        .withColumn("_target", F.least(full.cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), full)))
        .drop("_share", "_free", "_level")
    )


def _rate(size: Column, max_copies: int) -> Column:
    """exp(lambda * size / mean size), at most max_copies."""
    bent = F.exp(F.least(F.col("_lambda") * size / F.col("_mean"), F.lit(10.0)))
    return F.when(F.col("_lambda").isNull(), F.lit(float(max_copies))).otherwise(F.least(bent, F.lit(float(max_copies))))


def _exact_sum(value: Column) -> Column:
    """A sum that doesn't depend on the order of its terms."""
    return F.sum(F.round(value * 1024).cast("decimal(38,0)")).cast("double") / 1024


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Moves every multiplier one step towards its target, inside a shrinking bracket."""
    rate = _rate(F.col("_size"), max_copies)
    given = F.col("_docs") * F.col("_size") * rate
    slope = F.when(rate < max_copies, given * F.col("_size") / F.col("_mean")).otherwise(0.0)
    sums = (
        histogram.join(state.where("_lambda IS NOT NULL"), F.col("_of").eqNullSafe(F.col("_source")))
        .groupBy("_of")
        .agg(_exact_sum(given).alias("_given"), _exact_sum(slope).alias("_slope"))
    )
    short = F.col("_given") < F.col("_target")
    low = F.when(short, F.col("_lambda")).otherwise(F.col("_low"))
    high = F.when(short, F.col("_high")).otherwise(F.col("_lambda"))
    # a Newton step for log(given) = log(target), which is nearly straight far from the solution
    gap = F.log(F.col("_target") / F.greatest(F.col("_given"), F.lit(1e-3)))
    newton = F.col("_lambda") + F.try_divide(gap * F.col("_given"), F.col("_slope"))
    miss = F.abs(F.col("_given") / F.col("_target") - 1)
    moved = (
        F.when(miss < TOLERANCE, F.col("_lambda"))
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    kept = [c for c in state.columns if c not in ("_lambda", "_low", "_high", "_miss")]
    return state.join(sums, F.col("_of").eqNullSafe(F.col("_source")), "left").select(
        *kept,
        F.when(F.col("_given").isNotNull(), moved).alias("_lambda"),
        low.alias("_low"),
        high.alias("_high"),
        F.coalesce(miss, F.lit(0.0)).alias("_miss"),
    )


def multipliers(histogram: DataFrame, sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds _lambda to the sources; null where the target is the most that the source can give."""
    full = F.col("_target") >= F.col("_tokens") * max_copies * (1 - 1e-9)
    start = F.when(~full, F.log(F.col("_target") / F.col("_tokens")))
    state = sources.withColumns({"_lambda": start, "_low": F.lit(-1e6), "_high": F.lit(1e6), "_miss": F.lit(1.0)})
    for _ in range(MAX_ROUNDS):
        for _ in range(STEPS_A_ROUND):
            state = _newton_step(histogram, state, max_copies)
        state = state.checkpoint()
        if not state.where(F.col("_miss") >= TOLERANCE).take(1):
            return state.drop("_low", "_high", "_miss")
    raise RuntimeError(f"the mix has not reached its targets after {MAX_ROUNDS * STEPS_A_ROUND} steps")


def _shifts(docs: DataFrame, max_copies: int) -> DataFrame:
    """Per source, the steps up to which copies of large and of small documents are taken.

    Takes each document's _source, _target, _size, _mean, _lambda and _steps.
    Large documents come as near as they can to the tokens their rates give
    them; small ones then fill up to the source's target.
    """
    due = F.round(_rate(F.col("_size"), max_copies) * F.col("_size") * 1024).cast("long")
    binned = (
        docs.select("_source", "_target", "_size", _is_large().alias("_large"), due.alias("_due"), F.explode("_steps").alias("_step"))
        .groupBy("_source", "_target", "_large", "_step")
        .agg(F.sum("_size").alias("_sum"), (F.sum("_due") / (1024 * max_copies)).alias("_due"))
    )
    half = Window.partitionBy("_source", "_large")
    running = binned.select(
        "_source",
        "_target",
        "_large",
        "_step",
        F.sum("_sum").over(half.orderBy("_step")).alias("_sum"),
        F.sum("_due").over(half).alias("_due"),
    )

    def nearest(off: Column) -> Column:
        columns = {"off": off, "far": F.abs("_step"), "step": F.col("_step"), "sum": F.col("_sum")}
        return F.struct(*(c.alias(name) for name, c in columns.items()))

    large = F.min(F.when(F.col("_large"), nearest(F.abs(F.col("_sum") - F.col("_due"))))).over(Window.partitionBy("_source"))
    rest = F.col("_target") - F.coalesce(F.col("_best.sum"), F.lit(0))
    return (
        running.withColumn("_best", large)
        .groupBy(F.col("_source").alias("_shifted"))
        .agg(
            F.first("_best.step").alias("_large_shift"),
            F.min(F.when(~F.col("_large"), nearest(F.abs(F.col("_sum") - rest)))).alias("_small"),
            F.first(F.abs(rest)).alias("_none"),
        )
        .select(
            "_shifted",
            "_large_shift",
            F.when(F.col("_small.off") <= F.col("_none"), F.col("_small.step")).otherwise(NO_COPY).alias("_small_shift"),
        )
    )


def _is_large() -> Column:
    return F.col("_size") > F.col("_mean")


def _with_plan(docs: DataFrame, plan: DataFrame, sources: int, rows: int) -> DataFrame:
    """Documents with their source's plan; beyond a broadcast, large sources are dealt to several tasks."""
    if sources <= BROADCAST_SOURCES:
        return docs.join(F.broadcast(plan), F.col("_of").eqNullSafe(F.col("_source")))
    keyed = plan.withColumn("_key", F.struct(F.col("_source").alias("_of")))  # equal for null sources too
    found = looked_up(docs.withColumn("_key", F.struct("_of")), keyed, ["_key"], "_rows", rows, F.col("_draw"))
    return found.where("_tokens IS NOT NULL")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = CYCLE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Every row with size, source_size, target, copies and taken (copies * size).

    Input columns with the names of the new ones, in any case, are replaced.
    """
    checkpoint_root(docs.sparkSession)
    packed = docs.select(
        F.struct("*").alias("_row"),
        F.col(source_col).alias("_of"),
        word_count(F.col(text_col)).alias("_size"),
        (F.pmod(F.xxhash64(F.col(id_col), F.lit("mix")), F.lit(1 << 30)) / (1 << 30)).alias("_draw"),
    )
    histogram = packed.groupBy("_of", "_size").agg(F.count("*").alias("_docs")).checkpoint()
    totals = histogram.groupBy(F.col("_of").alias("_source")).agg(
        F.sum(F.col("_docs") * F.col("_size")).alias("_tokens"),
        (F.sum(F.col("_docs") * F.col("_size")) / F.greatest(F.sum("_docs"), F.lit(1))).alias("_mean"),
        F.sum("_docs").alias("_rows"),
    )
    targets = token_targets(cycle_weights(totals, weights), max_copies).checkpoint()
    solved = multipliers(histogram, targets.where("_tokens > 0"), max_copies)
    known = targets.agg(F.count("*"), F.coalesce(F.sum("_rows"), F.lit(0))).first()

    # A document's k-th copy is taken if (k - rate - draw) is at most its source's shift.
    steps = F.transform(
        F.sequence(F.lit(1), F.lit(max_copies)),
        lambda k: F.floor((k - _rate(F.col("_size"), max_copies) - F.col("_draw")) * SHIFT_STEPS),
    )
    shifts = _shifts(_with_plan(packed.drop("_row"), solved, *known).withColumn("_steps", steps), max_copies)
    plan = (
        targets.join(solved.select(F.col("_source").alias("_s"), "_lambda"), F.col("_s").eqNullSafe(F.col("_source")), "left")
        .join(shifts, F.col("_shifted").eqNullSafe(F.col("_source")), "left")
        .select("_source", "_rows", "_tokens", "_mean", "_target", "_lambda", "_large_shift", "_small_shift")
        .checkpoint()
    )
    bound = F.when(_is_large(), F.col("_large_shift")).otherwise(F.col("_small_shift"))
    copies = F.when(F.col("_size") == 0, F.lit(1)).otherwise(F.size(F.filter(steps, lambda step: step <= bound)))
    added = {
        "size": F.col("_size"),
        "source_size": F.col("_tokens"),
        "target": F.col("_target"),
        "copies": F.col("_copies"),
        "taken": F.col("_copies") * F.col("_size"),
    }
    before = [F.col(f"_row.`{c}`") for c in docs.columns if c.lower() not in added]
    return (
        _with_plan(packed, plan, *known)
        .withColumn("_copies", copies.cast("long"))
        .select(*before, *(c.alias(name) for name, c in added.items()))
    )


def repeated_by_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row as often as the mix takes it, with the input's columns."""
    names = {"id_col": "doc_id", "text_col": "text", "source_col": "source"}
    inputs = [F.col(options.pop(option, name)).alias(name) for option, name in names.items()]
    mixed = mix_sources(docs.select(F.struct("*").alias("_all"), *inputs), **options)
    times = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return mixed.select("_all", F.explode(times)).select("_all.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each stored document the mix of sources takes."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")

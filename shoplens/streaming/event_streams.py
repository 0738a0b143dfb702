"""Structured Streaming jobs over the event log as it arrives.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch's output to a folder named after the batch id, replacing it on a
rerun. Spark replays an unfinished batch with the same id and input after a
restart, so output is exactly once: no row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.money import exact_total, finite, money
from shoplens.functions.parse import epoch_seconds, strict_timestamp
from shoplens.operators.quality import first_arrivals
from shoplens.sinks.files import list_names
from shoplens.sinks.versioned import VersionedTable
from shoplens.sources.tables import SHOP_EVENTS_SCHEMA


def _epoch() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def read_event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The event log as a stream of Parquet files (a folder or glob), oldest files first."""
    return spark.readStream.schema(SHOP_EVENTS_SCHEMA).options(**batch_limits(files_per_batch)).parquet(path)


def batch_limits(files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> dict[str, str]:
    """Options of a file stream that end a micro-batch after so many files or bytes.

    Each micro-batch has a fixed cost. Where files are small, a limit in bytes
    keeps the number of batches in line with the data instead of with its files.
    """
    if files_per_batch and bytes_per_batch:
        raise ValueError("limit micro-batches by files or by bytes, not by both")
    if bytes_per_batch:
        return {"maxBytesPerTrigger": str(bytes_per_batch)}
    return {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}


def run_to_end(writer, checkpoint: str) -> None:
    """Processes everything available now, then stops (a restartable batch-style run)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def hour_start(ntz: Column) -> Column:
    """Start of the hour of a zone-free timestamp, computed without any time zone."""
    return F.make_timestamp_ntz(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.lit(0), F.lit(0))


def instant(ntz: Column) -> Column:
    """A zone-free timestamp in whole seconds as the TIMESTAMP instant with the same UTC wall-clock reading.

    Watermarks need TIMESTAMP; mapping through epoch seconds keeps hour
    boundaries independent of the session time zone.
    """
    return F.timestamp_seconds(epoch_seconds(ntz))


def wall_clock(ts: Column) -> Column:
    """Inverse of :func:`instant`: the TIMESTAMP instant back as a zone-free timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())


# Country summary -------------------------------------------------------------

def country_summary_stream(events: DataFrame, partials_dir: str, checkpoint: str) -> None:
    """Keeps per-batch (country, user_id) pre-aggregates, from which the summary is exact.

    Each micro-batch reduces its rows to one row per (country, user_id) before
    writing, so stored partials grow with distinct pairs, not with events;
    :func:`compact_country_partials` folds them so reads stay bounded.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("country", "user_id").agg(
            F.count(F.lit(1)).alias("events"),
            exact_total("price").alias("rev"),
            F.count(finite("price")).alias("priced"),
        )
        partial.write.mode("overwrite").parquet(_batch_path(partials_dir, batch_id))

    run_to_end(events.writeStream.foreachBatch(write_batch), checkpoint)


def _batches(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in list_names(spark, root) if n.startswith("batch_id="))


def compact_country_partials(spark: SparkSession, partials_dir: str, compacted_dir: str) -> int | None:
    """Folds all written partials into one (country, user_id) table version; returns its last batch id.

    The version number is the last batch folded in, so reading uses that
    version plus only the partials written after it. Partials are left in
    place for the retention policy; a stopped compaction leaves no version.
    """
    batches = _batches(spark, partials_dir)
    if not batches:
        return None
    table = VersionedTable(spark, compacted_dir)
    done = table.latest_version()
    through = batches[-1]
    if done is not None and done >= through:
        return done
    rows = _partials_after(spark, partials_dir, done, through)
    if done is not None:
        rows = rows.unionByName(table.read(version=done))
    folded = rows.groupBy("country", "user_id").agg(
        F.sum("events").alias("events"), F.sum("rev").alias("rev"), F.sum("priced").alias("priced")
    )
    table.commit({"data": folded}, [str(through)], through)
    return through


def _partials_after(spark: SparkSession, partials_dir: str, after: int | None, through: int | None = None) -> DataFrame:
    p = spark.read.parquet(partials_dir)
    if after is not None:
        p = p.where(F.col("batch_id") > after)
    if through is not None:
        p = p.where(F.col("batch_id") <= through)
    return p.select("country", "user_id", "events", "rev", "priced")


def read_country_summary(spark: SparkSession, partials_dir: str, compacted_dir: str | None = None) -> DataFrame:
    """The exact country summary: the latest compacted table plus every later partial."""
    rows = None
    if compacted_dir is not None and list_names(spark, compacted_dir):
        table = VersionedTable(spark, compacted_dir)
        done = table.latest_version()
        if done is not None:
            rows = table.read(version=done)
            if any(b > done for b in _batches(spark, partials_dir)):
                rows = rows.unionByName(_partials_after(spark, partials_dir, done))
    if rows is None:
        rows = _partials_after(spark, partials_dir, None)
    rev = money(F.sum("rev"))
    return rows.groupBy("country").agg(
        F.sum("events").alias("events"),
        F.count_distinct("user_id").alias("unique_users"),
        rev.alias("revenue"),
        F.try_divide(rev, F.sum("priced")).alias("avg_price"),
    )


# First arrivals --------------------------------------------------------------

def first_arrival_stream(events: DataFrame, output_dir: str, checkpoint: str) -> None:
    """Appends the first arrival of every event id, once, to the output table.

    The output itself tells which ids earlier micro-batches have passed on; only
    its id column is read. So nothing is held in memory between batches, however
    many ids there are. As each batch reads the ids so far, a long log is better
    taken in a few large batches than in many small ones.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = first_arrivals(batch)
        if any(b < batch_id for b in _batches(batch.sparkSession, output_dir)):
            stored = batch.sparkSession.read.schema("event_id long, batch_id long").parquet(output_dir)
            passed = stored.where(F.col("batch_id") < batch_id).select(F.col("event_id").alias("passed_id"))
            new = new.join(passed, F.col("event_id").eqNullSafe(F.col("passed_id")), "left_anti")
        new.write.mode("overwrite").parquet(_batch_path(output_dir, batch_id))

    run_to_end(events.writeStream.foreachBatch(write_batch), checkpoint)


# Hourly counts with a lateness allowance --------------------------------------

def hourly_counts_stream(events: DataFrame, output_dir: str, checkpoint: str, lateness: str = "1 hour") -> None:
    """Event counts per hour of event time and country, each hour written once it closes.

    An hour closes when the watermark (latest event time seen minus the
    lateness allowance) passes its end; rows for closed hours are dropped by
    Spark. Rows without a valid event time cannot be placed in an hour.
    """
    timed = events.withColumn("__t", instant(strict_timestamp("event_time"))).where(F.col("__t").isNotNull())
    counts = (
        timed.withWatermark("__t", lateness)
        .groupBy(F.window("__t", "1 hour").alias("w"), "country")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            wall_clock(F.col("w.start")).alias("hour_start"),
            wall_clock(F.col("w.end")).alias("hour_end"),
            "country",
            "events",
        )
    )
    run_to_end(counts.writeStream.outputMode("append").format("parquet").option("path", output_dir), checkpoint)


def read_hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir)


# Late-event quarantine ---------------------------------------------------------

def quarantine_stream(
    events: DataFrame, output_dir: str, checkpoint: str, lateness_sec: int = 3600
) -> None:
    """Hourly counts that divert late events into a quarantine table instead.

    An hour closes ``lateness_sec`` after its end. A row received then or later
    goes to ``quarantine`` with reason 'late'; a row without a valid event time
    goes there with reason 'no_event_time'; the rest are counted into
    ``counts`` per hour and country. Each row is judged by its own arrival, so
    the result doesn't depend on how the log is split into files or batches.

    Both tables read the micro-batch from its files. Judging a row again takes
    far less time and memory than keeping all columns of the batch for a second
    use. Each reads the event time once per row: Spark repeats a column's whole
    expression wherever a filter names it.
    """
    root = output_dir.rstrip("/")

    def in_time(hour: Column) -> Column:
        closes = (hour * 3600 + 3600 + lateness_sec) * F.expr("INTERVAL '1' SECOND")
        return F.coalesce(F.col("received_at") - _epoch() < closes, F.lit(False))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        time = strict_timestamp("event_time")
        hour = F.floor(epoch_seconds(time) / 3600)
        reason = F.when(time.isNull(), "no_event_time").otherwise("late").alias("reason")
        diverted = batch.where(~in_time(hour)).select(*SHOP_EVENTS_SCHEMA.fieldNames(), reason)
        diverted.write.mode("overwrite").parquet(_batch_path(f"{root}/quarantine", batch_id))
        placed = batch.select(hour.alias("hour"), "country", "received_at").groupBy("hour", "country")
        counts = placed.agg(F.count_if(in_time(F.col("hour"))).alias("events")).where("events > 0")
        start = wall_clock(F.timestamp_seconds(F.col("hour") * 3600)).alias("hour_start")
        counts.select(start, "country", "events").write.mode("overwrite").parquet(_batch_path(f"{root}/counts", batch_id))

    run_to_end(events.writeStream.foreachBatch(write_batch), checkpoint)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir.rstrip('/')}/quarantine")


def read_quarantine_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    c = spark.read.parquet(f"{output_dir.rstrip('/')}/counts")
    return c.groupBy("hour_start", "country").agg(F.sum("events").alias("events"))

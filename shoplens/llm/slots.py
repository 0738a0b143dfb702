"""A one-hash Bloom filter as a small table of bitmaps, built and read with SQL functions.

Keys are hashed to numbered slots; a bitmap of 32,768 slots is one row of the
filter table. The number of slots follows the number of keys up to `MAX_SLOTS`,
so the table never exceeds `MAX_SLOTS / 8` bytes and may be broadcast. Beyond
that more keys share a slot: more rows are then checked exactly, and results
stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS_PER_KEY = 16
MIN_SLOTS = 1 << 20
MAX_SLOTS = 1 << 30
BITMAP_SLOTS = 32_768


def slots_for(keys: int) -> int:
    """A power of two of at least 16 slots a key, within the limits."""
    return min(MAX_SLOTS, max(MIN_SLOTS, 1 << (SLOTS_PER_KEY * max(keys, 1) - 1).bit_length()))


def slot(key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots))


def bitmaps(taken: DataFrame) -> DataFrame:
    """The filter table (_bitmap, _bits) of a DataFrame with one column of slot numbers."""
    number = F.col(taken.columns[0])
    return (
        taken.select(
            F.floor(number / BITMAP_SLOTS).alias("_bitmap"),
            F.pmod(number, F.lit(BITMAP_SLOTS)).alias("_position"),
        )
        .repartition("_bitmap")  # narrow rows move, not partial bitmaps of every task
        .groupBy("_bitmap")
        .agg(F.bitmap_construct_agg("_position").alias("_bits"))
    )


def filter_of(keys: DataFrame, slots: int) -> DataFrame:
    """The filter table of a DataFrame with one column of keys."""
    return bitmaps(keys.select(slot(F.col(keys.columns[0]), slots).alias("_slot")))


def probed(rows: DataFrame, key: Column, table: DataFrame, slots: int) -> DataFrame:
    """The rows with a boolean `_maybe`: false where the key is surely not in the filter."""
    position = F.pmod(F.col("_slot"), F.lit(BITMAP_SLOTS))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int"))
    return (
        rows.withColumn("_slot", slot(key, slots))
        .withColumn("_bitmap", F.floor(F.col("_slot") / BITMAP_SLOTS))
        .join(F.broadcast(table), "_bitmap", "left")
        .withColumn("_maybe", F.coalesce(bit > 0, F.lit(False)))
        .drop("_slot", "_bitmap", "_bits")
    )


def without_keys(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not among the one-column DataFrame `dropped`.

    Only rows that the filter cannot clear are shuffled for the exact anti-join.
    """
    slots = slots_for(dropped.count())
    gone = dropped.toDF("_key")
    packed = probed(rows.select(F.struct("*").alias("_row")), F.col(f"_row.`{key}`"), filter_of(gone, slots), slots)
    unsure = packed.where("_maybe").join(gone, F.col(f"_row.`{key}`") == F.col("_key"), "left_anti")
    return packed.where("NOT _maybe").select("_row.*").unionByName(unsure.select("_row.*"))

"""A clean store of landed events, laid out for looking up one product in one month.

Each id is stored once, from the good line with the least file name and line
number. Events lie in folders by month and product group, and inside a folder in
order of product, so a lookup opens the files of one folder and skips most of
them by their value ranges. A cell that holds much of the log becomes several
files, written by several tasks.

Beside the events, a load stores the broken lines with their first problem and an
account of every file. A load becomes visible as a whole. Files that were loaded
before are left out, so repeating a load changes nothing. As a new file may hold
an id's least line, a load rewrites the store: load many files at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.parse import strict_timestamp
from shoplens.sinks.versioned import VersionedTable
from shoplens.sources.landed_csv import TYPED_COLUMNS, parse_data_lines

PRODUCT_GROUPS = 16
LAYOUT = ["month", "product_group"]
PLACE = ["file_name", "line_no"]


def _month_number(time: Column) -> Column:
    return F.year(time) * 100 + F.month(time)


def _product_group(product: Column) -> Column:
    return F.pmod(F.xxhash64(product), F.lit(PRODUCT_GROUPS)).cast("int")


def load_lines(spark: SparkSession, root: str, lines: DataFrame) -> bool:
    """Adds the files of rows (file_name, line_no, line) to the store. Returns False if all are in already.

    Files count as whole: all lines of a file must come in one load.
    """
    table = VersionedTable(spark, root)
    version = table.latest_version()
    number = 0 if version is None else version + 1
    home, account = f"{table.root}/v={number}", table.read("files")
    new = lines if account is None else lines.join(account.select("file_name"), "file_name", "left_anti")
    if new.isEmpty():
        return False

    # lines are parsed once; a load that was stopped before is replaced
    parsed = parse_data_lines(new).withColumn("event_time", strict_timestamp("event_time"))
    broken = F.col("problem").isNotNull()
    parsed.select(*PLACE, *TYPED_COLUMNS, "problem", F.when(broken, F.col("line")).alias("line"), broken.alias("broken")).write.mode(
        "overwrite"
    ).partitionBy("broken").parquet(f"{home}/parsed")
    schema = "file_name string, line_no long, id long, user_id long, event_type string, product_id long, category string, " \
        "price double, country string, event_time timestamp_ntz, problem string, line string, broken boolean"
    parsed = spark.read.schema(schema).parquet(f"{home}/parsed")

    good = parsed.where("NOT broken").select(*PLACE, *TYPED_COLUMNS)
    if version is not None:
        good = good.unionByName(table.read("events").select(*PLACE, *TYPED_COLUMNS))
    rest = [c for c in TYPED_COLUMNS if c != "id"]
    events = good.groupBy("id").agg(F.min(F.struct(*PLACE, *rest)).alias("first")).select("id", "first.*")
    placed = events.withColumn("month", _month_number(F.col("event_time"))).withColumn("product_group", _product_group(F.col("product_id")))
    order = [*LAYOUT, "product_id", "id"]
    placed.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy(*LAYOUT).parquet(f"{home}/events")

    counts = parsed.groupBy("file_name").agg(F.count("*").alias("data_lines"), F.count_if("broken").alias("broken"))
    files = new.select("file_name").distinct().join(counts, "file_name", "left").na.fill(0)
    if account is not None:
        files = files.unionByName(account.select(files.columns))
    loaded = spark.read.parquet(f"{home}/events").groupBy("file_name").agg(F.count("*").alias("loaded"))
    files = files.join(loaded, "file_name", "left").na.fill(0).withColumn("repeated", F.expr("data_lines - loaded - broken"))
    quarantine = parsed.where("broken").select(*PLACE, "problem", "line")
    if version is not None:
        quarantine = quarantine.unionByName(table.read("quarantine"))
    table.commit({"files": files, "quarantine": quarantine}, [], number)
    return True


def stored_events(spark: SparkSession, root: str) -> DataFrame:
    """All events of the store, with the file and line that each came from."""
    return VersionedTable(spark, root).read("events").select(*TYPED_COLUMNS, *PLACE)


def product_month(spark: SparkSession, root: str, product_id: int, month: dt.date) -> DataFrame:
    """One product's events of the month that holds this day."""
    product = F.lit(product_id).cast("long")
    events = VersionedTable(spark, root).read("events")
    cell = (F.col("month") == month.year * 100 + month.month) & (F.col("product_group") == _product_group(product))
    return events.where(cell & (F.col("product_id") == product)).select(*TYPED_COLUMNS, *PLACE)

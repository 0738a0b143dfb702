"""File writes that any Hadoop-compatible file system (local, HDFS, S3) supports.

Small single files (a run record, a commit marker) are written through the
Hadoop FileSystem of the session, first under a hidden temporary name and then
renamed, so a reader never sees half a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text_file(spark: SparkSession, path: str, text: str) -> str:
    """Writes one UTF-8 file atomically (temporary name, then rename).

    An existing file is never replaced: if it already holds the same text (a
    replayed write) nothing is done, otherwise FileExistsError is raised.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        if read_text_file(spark, path) == text:
            return path
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        fs.delete(tmp, False)
        raise FileExistsError(path)
    return path


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under a folder; empty if it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replaces the folder's content with ``df``.

    Spark's file committer moves task output into place only at job commit,
    so a stopped run leaves no visible partial rows, and a rerun replaces
    whatever an earlier run left: one complete copy.
    """
    df.write.mode("overwrite").parquet(path)

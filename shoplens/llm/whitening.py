"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are stored in blocks of rows, which become the blocks of distributed
MLlib matrices. The centred matrix, transposed and multiplied with itself, gives
the scatter of all vectors; its eigenvectors are found on the driver, from a
square table of the vectors' length. A second product projects every row.

A product of two block matrices puts each block of its result into one task. So
that no task gets all rows, the blocks of the centred matrix stand in different
columns of a wide matrix, empty elsewhere: the scatter then comes in many parts,
which are added up, and the projected rows are spread evenly.

A row is left out if its vector is null or empty, holds a null or an entry that
isn't finite, or has another length than most (of equally common lengths the
greatest counts). Components along which the vectors don't vary are left out, so
equal vectors and single ones have none. Repeated rows count as often as they
come, and ids may be null or repeat. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.storage import fresh_dir

COMPONENTS = 8
BLOCK_ROWS = 4_096
#: Blocks of rows that one task multiplies, about.
TASK_BLOCKS = 16
#: Variance, as a part of the total, below which a component counts as constant.
CONSTANT = 1e-12


class Fit(NamedTuple):
    """What the vectors have in common: their number, the sum of each entry, and each component's part of the variance."""

    n: int
    sums: np.ndarray
    explained: np.ndarray


def _usable(rows: DataFrame) -> DataFrame:
    """Rows (id, vector) whose vectors are complete and of the most common length."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = rows.select("id", F.col("vector").cast("array<double>")).where((F.size("vector") > 0) & finite)
    lengths = whole.groupBy(F.size("vector").alias("length")).count()
    common = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return whole.where(F.size("vector") == F.lit(common or 0))


def _in_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Puts the rows of a partition into numbered blocks: (part, number, ids, vectors, sums)."""
    held, rows, number = [], 0, 0

    def block(table: pa.Table) -> pa.RecordBatch:
        ids = table["id"].combine_chunks()
        values = np.stack(table["vector"].to_numpy())
        columns = [
            pa.array([TaskContext.get().partitionId()]),
            pa.array([number]),
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.array([values.tobytes()], pa.binary()),
            pa.array([values.sum(axis=0).tolist()]),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["part", "number", "ids", "vectors", "sums"])

    for batch in batches:
        held.append(batch)
        rows += len(batch)
        while rows >= size:
            table = pa.Table.from_batches(held)
            yield block(table.slice(0, size))
            held, rows, number = table.slice(size).to_batches(), rows - size, number + 1
    if rows:
        yield block(pa.Table.from_batches(held))


def _unpacked(batches: Iterator[pa.RecordBatch], width: int, kept: int) -> Iterator[pa.RecordBatch]:
    """One row for each vector of the blocks (ids, vectors, projected)."""
    for batch in batches:
        for ids, vectors, projected in zip(*batch.columns, strict=True):
            ids = ids.values
            columns = [ids]
            for raw, size in ((vectors, width), (projected, kept)):
                values = np.frombuffer(raw.as_py(), dtype=np.float64)[: len(ids) * size]
                columns.append(pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * size, pa.array(values)))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "whitened"])


def whiten(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = COMPONENTS,
    block_rows: int = BLOCK_ROWS,
) -> tuple[Fit, DataFrame]:
    """The fit, and every usable row's id, vector and `whitened`, its components by falling variance.

    The signs of components are arbitrary, but the same for all rows.
    """
    spark, stored = vectors.sparkSession, fresh_dir(vectors.sparkSession, "whitening")
    id_type = vectors.schema[id_col].dataType.simpleString()
    usable = _usable(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")))
    schema = f"part long, number long, ids array<{id_type}>, vectors binary, sums array<double>"
    usable.mapInArrow(lambda batches: _in_blocks(batches, block_rows), schema).write.parquet(f"{stored}/blocks")
    blocks = spark.read.parquet(f"{stored}/blocks")
    found = blocks.agg(F.count("*"), F.sum(F.size("ids")), F.max("part"), F.max("number")).first()
    if not found[0]:
        empty = spark.createDataFrame([], f"{id_col} {id_type}, {vector_col} array<double>, whitened array<double>")
        return Fit(0, np.zeros(0), np.zeros(0)), empty
    n, parts, numbers = found[1], found[2] + 1, found[3] + 1
    totals = blocks.select(F.posexplode("sums").alias("i", "s")).groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").collect()
    sums = np.array([row["s"] for row in totals])
    width, mean = len(sums), sums / n

    tasks = math.ceil(found[0] / TASK_BLOCKS)
    side = math.ceil(math.sqrt(tasks))  # the result of a product is dealt to tasks as a square of blocks
    block = (F.col("number") * parts + F.col("part")).alias("block")
    numbered = blocks.select(block, "vectors").repartition(tasks, "block").rdd

    def centred(column_of: int) -> BlockMatrix:
        """The centred rows; a block stands in the column that one digit of its number, in base `side`, gives."""

        def placed(row: tuple) -> tuple:
            values = np.frombuffer(row[1], dtype=np.float64).reshape(-1, width) - mean
            full = np.zeros((block_rows, width))  # rows of zeros add nothing
            full[: len(values)] = values
            return (row[0], row[0] // column_of % side), DenseMatrix(block_rows, width, full.ravel(order="F"))

        return BlockMatrix(numbered.map(placed), block_rows, width, parts * numbers * block_rows, side * width)

    right = centred(1)
    products = centred(side).transpose().multiply(right).blocks
    scatter = products.map(lambda b: b[1].toArray()).treeReduce(np.add)
    variances, axes = np.linalg.eigh(scatter / n)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > CONSTANT * max(variances.sum(), 0)]
    explained = variances[order] / variances.sum() if len(order) else np.zeros(0)
    if not len(order):
        rows = usable.select(F.col("id").alias(id_col), F.col("vector").alias(vector_col), F.array().cast("array<double>").alias("whitened"))
        return Fit(n, sums, explained), rows

    whitening = DenseMatrix(width, len(order), (axes[:, order] / np.sqrt(variances[order])).ravel(order="F"))
    repeated = spark.sparkContext.parallelize([((i, i), whitening) for i in range(side)], 1)
    projected = right.multiply(BlockMatrix(repeated, width, len(order), side * width, side * len(order)))
    packed = projected.blocks.map(lambda b: (b[0][0], bytearray(b[1].toArray().tobytes()))).toDF("block long, projected binary")
    joined = blocks.select(block, "ids", "vectors").join(packed, "block").select("ids", "vectors", "projected")
    kept = len(order)
    joined.mapInArrow(
        lambda batches: _unpacked(batches, width, kept), f"id {id_type}, vector array<double>, whitened array<double>"
    ).write.parquet(f"{stored}/whitened")
    rows = spark.read.parquet(f"{stored}/whitened")
    return Fit(n, sums, explained), rows.select(F.col("id").alias(id_col), F.col("vector").alias(vector_col), "whitened")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute difference between the covariance of the column `whitened` and the identity matrix."""
    entry = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    means = whitened.agg(*(F.avg(c) for c in entry), *(F.avg(entry[i] * entry[j]) for i, j in pairs)).first()
    return max(
        (abs(means[components + k] - means[i] * means[j] - (i == j)) for k, (i, j) in enumerate(pairs)), default=0.0
    )

"""Wide keys, and lookups that stay balanced when one key holds a large share of all rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more than this fraction of all rows is spread over several tasks.
HOT_SHARE = 1_000


def wide_keys(high: np.ndarray, low: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """Pairs of 64-bit integers as binary values of 16 bytes."""
    values = np.ascontiguousarray(np.stack([high, low], axis=1))
    ends = np.arange(len(high) + 1, dtype=np.int32) * 16
    keys = pa.Array.from_buffers(pa.binary(), len(high), [None, pa.py_buffer(ends), pa.py_buffer(values)])
    return keys if missing is None else pc.if_else(pa.array(missing), pa.scalar(None, pa.binary()), keys)


def looked_up(rows: DataFrame, table: DataFrame, key: list[str], size: str, total: int, spread: Column) -> DataFrame:
    """The rows, each with the columns of its key in `table`, null where the key has none.

    `table` has one row a key, with the number of `rows` that have it in the
    column `size`; `total` is the number of all rows. A key with more than a
    thousandth of them, of which there are fewer than a thousand, has its row
    repeated and its own rows dealt out by a hash of `spread`.
    """
    share = max(total // HOT_SHARE, 1)
    parts = F.greatest(F.ceil(F.col(size) / share), F.lit(1)).cast("int")
    hot = table.where(F.col(size) > share).select(*key, parts.alias("_parts"))
    spread_table = table.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    part = F.coalesce(F.pmod(F.xxhash64(spread), F.col("_parts")).cast("int"), F.lit(0))
    return (
        rows.join(F.broadcast(hot), key, "left")
        .withColumn("_part", part)
        .drop("_parts")
        .join(spread_table, [*key, "_part"], "left")
        .drop("_part")
    )

"""How many tasks a grouping of single events needs, so that none holds too many groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task groups or sorts in a few hundred megabytes at most.
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks for groupings with nearly as many groups as rows: more rows mean more tasks, not larger ones.

    Rows are counted first, which takes no more than the file footers of a stored table.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))

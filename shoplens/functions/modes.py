"""Execution mode of a run, derived from the cluster manager URL it used."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Priority of modes in run listings: these first, in this order, then others by name.
MODE_ORDER = ["local", "cluster", "yarn"]


def mode_of(master: Column | str) -> Column:
    """'local', 'cluster', 'yarn' or 'other'; NULL for a NULL master.

    The tests are case- and space-sensitive: 'LOCAL[4]', ' yarn' and
    'yarn-cluster' are all 'other'.
    """
    m = F.col(master) if isinstance(master, str) else master
    return (
        F.when(m.isNull(), F.lit(None).cast("string"))
        .when(m.startswith("local"), "local")
        .when(m.startswith("spark://"), "cluster")
        .when(m == "yarn", "yarn")
        .otherwise("other")
    )


def mode_priority(mode: Column | str) -> Column:
    """0 for local, 1 for cluster, 2 for yarn, 3 for anything else."""
    m = F.col(mode) if isinstance(mode, str) else mode
    expr = F.lit(len(MODE_ORDER))
    for i, name in reversed(list(enumerate(MODE_ORDER))):
        expr = F.when(m == name, i).otherwise(expr)
    return expr

"""Model-sized tables: collected once, then shipped to every task.

A fitted scaler, a class table or a set of stored models has a size fixed by
the number of data sets, classes and features, not by the number of rows.
``small_table`` proves that bound by collecting at most ``limit`` rows and
rebuilding the table from them, which gives the planner an exact size and a
broadcast join.  A table over the limit is checkpointed to the shared folder
instead and joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count shipped to every executor as a broadcast side.
BROADCAST_ROW_LIMIT = 200_000


def small_table(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    rows = df.limit(limit + 1).collect()
    if len(rows) <= limit:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    from ..session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint()


def collect_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> list:
    """Collect a model-sized result, refusing one that exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows of model statistics, got more")
    return rows

"""Row position within a group without sending a whole group to one task.

``pos`` is the 0-based rank of a row inside its group by an ordering column.
A window partitioned only by the group would put a group holding a third of
all rows into one task.  Instead rows are cut into value ranges of the
ordering column (global quantiles, so every range holds about the same share
of all rows), each (group, range) cell is ranked on its own, and the offset
of a cell is the running count of the cells before it in the same group.
The cell counts form a table of at most groups x ranges rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions, written


def with_positions(df: DataFrame, group: list[str], order: list[str],
                   ranges: int | None = None, size_col: str | None = "n",
                   materialize: bool = True) -> DataFrame:
    """Add ``pos`` (rank by ``order`` within ``group``, from 0) and the group size.

    ``order`` must identify a row inside its group (ties make ``pos`` arbitrary
    among the tied rows).  The first ordering column must be numeric; rows without
    a value in it come last.  The group columns must not be null.  With
    ``materialize`` the input is checkpointed first; pass False when it is
    already a stored table.
    """
    spark = df.sparkSession
    ranges = ranges or max(2, shuffle_partitions(spark))
    if materialize:
        # The input is read three times (quantiles, cell counts, ranking);
        # write it once to the shared folder instead of recomputing it.
        df = written(df)
    lead = order[0]
    keyed = df.withColumn("_ord", F.col(lead).cast("double"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = keyed.approxQuantile("_ord", probs, 1.0 / (4 * ranges)) if probs else []
    splits = [float("-inf")] + (sorted({c for c in cuts if c == c}) or [0.0]) + [float("inf")]
    bucketed = (Bucketizer(splits=splits, inputCol="_ord", outputCol="_range", handleInvalid="keep")
                .transform(keyed).drop("_ord").fillna(float(len(splits)), ["_range"]))
    counts = bucketed.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_cells"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cells").over(before), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_cells").over(Window.partitionBy(*group)))
    offsets = offsets.drop("_cells")
    cell = Window.partitionBy(*group, "_range").orderBy(*order)
    # The offsets table has at most groups x ranges rows; adaptive execution
    # broadcasts it from its measured size, so it is joined without a collect.
    return (bucketed.join(offsets, [*group, "_range"])
            .withColumn("pos", F.col("_offset") + F.row_number().over(cell) - 1)
            .drop("_offset", "_range"))

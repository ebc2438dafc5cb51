"""A Merkle manifest of a dataset: one root hash, and for every row the proof that it is part of it.

The rows of each group are the leaves of a binary hash tree, and the groups' roots
are the leaves of one more.  All levels of a block of consecutive nodes are worked
out by window functions at fixed offsets: a node stands in the row of its first
leaf, so its sibling stands as many rows ahead or behind as a node of that level
spans.  Where it is, and whether there is one, follows from the row's position and
the number of leaves.  Blocks have a fixed size, so a group of any size is spread
over many tasks; the blocks' top nodes, a thousandth of the rows, are the next tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import with_positions
from ..session import shared_dir

# A block spans 2**BLOCK_LEVELS nodes of its lowest level.
BLOCK_LEVELS = 10


def record_hash(columns: list[Column]) -> Column:
    """SHA-256 of a record: each value with its UTF-8 length before it, so that no two records read alike."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``block``, ``path`` and ``top``: the siblings of each node within its block, and the block's top node in its first row.

    ``levels`` are those of a block, or all of the highest tree if these are fewer.
    """
    block = Window.partitionBy("tree", "block").orderBy("pos")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = nodes.withColumns({"block": F.shiftright("pos", BLOCK_LEVELS), "top": F.col("hash")})
    for level in range(levels):
        span = 1 << level
        slot = F.shiftright("pos", level)
        count = F.shiftright(F.col("n") + (span - 1), level)
        first, left, unfinished = F.col("pos") % span == 0, slot % 2 == 0, count > 1
        sibling = F.when(left & (slot + 1 < count), F.lead("top", span).over(block)).when(~left, F.lag("top", span).over(block))
        rows = rows.withColumn("_sibling", sibling)
        step = F.when(first & unfinished, F.struct(left.alias("left"), F.col("_sibling").alias("hash")))
        parent = F.sha2(F.concat("top", F.coalesce("_sibling", F.lit(""))), 256)
        rows = rows.withColumns({f"_step{level}": F.last(step, ignorenulls=True).over(so_far),
                                 "top": F.when(~unfinished, F.col("top")).when(first & left, parent)})
    steps = [f"_step{level}" for level in range(levels)]
    return rows.withColumn("path", F.filter(F.array(*steps), lambda s: s.isNotNull())).drop("_sibling", *steps)


def hash_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a tree per value of ``tree`` over ``leaves`` (``tree``, ``pos`` from 0, ``n`` leaves, ``hash``).

    Returns the leaves with ``root`` and ``path``, and the table of roots (``tree``, ``hash``).
    A path names the sibling at each level, lowest first: its ``hash``, null where the
    node is alone, and whether the node itself is the ``left`` one.  A tree of one leaf
    has that leaf as root and an empty path.
    """
    shared_dir(leaves.sparkSession)
    tiers, most = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    levels = []
    while most > 1:
        levels.append(min(BLOCK_LEVELS, (most - 1).bit_length()))
        most = -(-most // (1 << BLOCK_LEVELS))
        tops = _climb(tiers[-1], levels[-1]).where(F.col("pos") % (1 << BLOCK_LEVELS) == 0)
        tiers.append(tops.select("tree", F.col("block").alias("pos"), F.ceil(F.col("n") / (1 << BLOCK_LEVELS)).alias("n"),
                                 F.col("top").alias("hash")).checkpoint())
    no_steps = F.expr("cast(array() as array<struct<left: boolean, hash: string>>)")
    rows = tiers[-1].withColumns({"root": F.col("hash"), "path": no_steps})
    for tier, height in zip(reversed(tiers[:-1]), reversed(levels)):
        above = rows.select("tree", F.col("pos").alias("block"), "root", F.col("path").alias("_above"))
        rows = _climb(tier, height).join(above, ["tree", "block"]).withColumn("path", F.concat("path", "_above"))
        rows = rows.drop("block", "top", "_above")
    return rows, tiers[-1].select("tree", "hash")


def folded(path: Column, leaf: Column) -> Column:
    """The root that ``leaf`` leads to, given the siblings of its path."""
    return F.aggregate(path, leaf, lambda own, s: F.sha2(F.when(s["left"], F.concat(own, F.coalesce(s["hash"], F.lit(""))))
                                                         .otherwise(F.concat(s["hash"], own)), 256))


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to ``rows``, whose column ``leaf`` holds their hashes.

    The leaves of a group are in ascending ``order``, a numeric column; missing values come
    last and equal ones are ordered by hash.  Groups follow each other bytewise, null first.
    Repeated rows are separate leaves.  An empty table has no rows and no root.
    """
    # A key without nulls that sorts as the groups do.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = with_positions(rows.withColumns({"tree": key, "hash": F.col(leaf)}), ["tree"], [order, "hash"]).checkpoint()
    leaves, subroots = hash_trees(leaves)
    # Positions need a leading number: the first six bytes of the key, which sort alike.
    lead = F.conv(F.rpad(F.hex(F.substring(F.col("tree").cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("long")
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash", lead.alias("lead"))
    upper, _ = hash_trees(with_positions(subroots, ["tree"], ["lead", "group"]).checkpoint())
    upper = upper.select(F.col("group").alias("tree"), F.col("root").alias("_root"), F.col("path").alias("_above"))
    leaves = leaves.withColumnRenamed("root", "subroot").join(upper, "tree")
    return leaves.withColumns({"root": F.col("_root"), "path": F.concat("path", "_above")}).select(
        *rows.columns, "subroot", "root", "path")

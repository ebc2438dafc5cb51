"""Exact similarity join of documents on word shingles, by grouped prefixes.

Two sets of shingles with Jaccard similarity of at least ``t`` share ``k``
shingles among the first ``n - ceil(t n) + k`` of each, under any order that all
sets follow.  With ``k`` a twentieth of the set, chance repetitions in unrelated
texts do not suffice.  Shingles known to be common come last in the order, so
that passages many documents share seldom lead to a comparison.  Sets of equal
size with identical prefixes form one group; groups that share enough of their
prefixes are candidates, and their members are verified on the whole sets.

Only connectivity is asked for, so the members of a large cluster are first
compared with one of them.  Sets that this leaves in different components are
then compared pair by pair where the size and prefix bounds allow a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .arrow_text import (NOT_SPACE, Words, from_columns, hash_bitmap, in_bitmap, map_texts, mixed, runs_of_words)
from .components import connected_components
from .samples import numbered_rows

SHINGLE_WORDS = 5
# Similarity in percent from which two documents are linked.
SIMILARITY = 75
# Bits of the tables of common shingles and of sets to fetch that each task holds: 4 MB each.
TABLE_BITS = 25


def _shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty without words."""
    runs, bounds = runs_of_words(Words(column, NOT_SPACE), SHINGLE_WORDS)
    return [np.unique(runs[a:b], sorted=True) if b > a else runs[:0] for a, b in zip(bounds[:-1], bounds[1:])]


def _key(shingles: np.ndarray) -> int:
    """One 64-bit name for a set of shingles and its size."""
    total = mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total]))[0].view(np.int64))


def _needed(n: int) -> int:
    """How many prefix shingles a set of ``n`` shares with any similar set that is no smaller."""
    return min(-(-n // 20), -(-SIMILARITY * n // 100))


def _prefix(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    n = len(shingles)
    late = in_bitmap(common, shingles)
    return np.concatenate((shingles[~late], shingles[late]))[:n - -(-SIMILARITY * n // 100) + _needed(n)]


def shingle_set_keys(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (null without words) and shingles repeated nearby.

    ``repeated`` stands on one row per slice of texts and lists the shingles
    that at least two different sets of the slice hold.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()),
                        ("repeated", pa.list_(pa.int64()))])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _shingle_sets(batch.column(1))
        keys = [_key(s) if len(s) else None for s in sets]
        different = {k: s for k, s in zip(keys, sets) if k is not None}
        both = np.sort(np.concatenate([*different.values(), np.zeros(0, np.uint64)]))
        again = np.unique(both[1:][both[1:] == both[:-1]]).view(np.int64)
        rows = [again] + [None] * (len(sets) - 1) if sets else []
        return from_columns(schema, doc_id=batch.column(0), n_shingles=[len(s) for s in sets], set_key=keys, repeated=rows)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return map_texts(rows, "text", "doc_id long, n_shingles long, set_key long, repeated array<long>", work)


def _prefix_rows(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``shingle``, ``node``, ``needed``: each group by its prefix shingles.

    Rows with ``needed`` 0 list a member set under its group's own name.
    """
    schema = pa.schema([("shingle", pa.int64()), ("node", pa.int64()), ("needed", pa.int32())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, nodes, needed, seen = [], [], [], set()
        for own in _shingle_sets(batch.column(0)):
            key = _key(own) if len(own) else None
            if key is None or key in seen:
                continue
            seen.add(key)
            prefix = _prefix(own, common).view(np.int64)
            group = _key(np.append(prefix.view(np.uint64), np.uint64(len(own))))
            shingles.append([group])
            nodes.append([key])
            needed.append([0])
            if group not in seen:
                seen.add(group)
                shingles.append(prefix)
                nodes.append(np.full(len(prefix), group))
                needed.append(np.full(len(prefix), _needed(len(own))))
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        return from_columns(schema, shingle=join(shingles, np.int64), node=join(nodes, np.int64), needed=join(needed, np.int32))

    return map_texts(docs.select("text"), "text", "shingle long, node long, needed int", work)


def _member_sets(docs: DataFrame, common: np.ndarray, wanted: np.ndarray) -> DataFrame:
    """``group``, ``set_key``, ``n`` and the whole set, for sets whose group may be wanted."""
    schema = pa.schema([("group", pa.int64()), ("set_key", pa.int64()), ("n", pa.int64()), ("shingles", pa.binary())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = {}
        for own in _shingle_sets(batch.column(0)):
            if len(own):
                group = _key(np.append(_prefix(own, common), np.uint64(len(own))))
                if in_bitmap(wanted, np.array([group]).view(np.uint64))[0]:
                    found[_key(own)] = (group, len(own), own.tobytes())
        return from_columns(schema, group=[v[0] for v in found.values()], set_key=list(found),
                            n=[v[1] for v in found.values()], shingles=[v[2] for v in found.values()])

    return map_texts(docs.select("text"), "text", "group long, set_key long, n long, shingles binary", work)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b`` of set keys) whose whole sets are similar enough."""
    own = sets.select("set_key", "shingles")
    both = (pairs.join(own.toDF("a", "set_a"), "a").join(own.toDF("b", "set_b"), "b"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def verify(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                same = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * same >= SIMILARITY * (len(x) + len(y) - same))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], schema=schema).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "set_a", "set_b").mapInArrow(verify, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """The component of each document under links between similar shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable by links, its own included).  Documents
    without words have no shingles and are linked with nothing; equal texts are
    always linked.  A null ``doc_id`` is linked like others but never names a
    component that has another id.
    """
    shared_dir(docs.sparkSession)
    keyed = shingle_set_keys(docs).checkpoint()
    repeated = keyed.select(F.explode("repeated").alias("h")).groupBy("h").count().where("count > 1").select("h")
    common = hash_bitmap(repeated, TABLE_BITS)

    by_shingle = Window.partitionBy("shingle")
    ends = {"first": F.min("node").over(by_shingle), "last": F.max("node").over(by_shingle)}
    shared = _prefix_rows(docs, common).withColumns(ends).where("first <> last").drop("first", "last").distinct().checkpoint()
    enough = (shared.where("needed > 0").groupBy("node").agg(F.count("*").alias("n"), F.max("needed").alias("least"))
              .where("n >= least").select("node", "n"))
    # The group with most shared shingles is the least edited one: the best to compare others with.
    central = F.max(F.struct("n", "node")).over(by_shingle)["node"].alias("first")
    groups = (shared.where("needed > 0").join(enough, "node").withColumns(ends).where("first <> last")
              .select("shingle", central, F.col("node").alias("group")).checkpoint())
    wanted = groups.select("group").union(shared.where("needed = 0").select("shingle")).distinct()
    sets = (_member_sets(docs, common, hash_bitmap(wanted, TABLE_BITS)).dropDuplicates(["set_key"]).checkpoint())

    # Each set meets the first set of its own group and that of the group it shares most shingles with.
    members = sets.select("group", "set_key", "n")
    heads = members.groupBy("group").agg(F.min("set_key").alias("head"))
    nearest = (groups.where("first <> group").groupBy("group", "first").count()
               .groupBy("group").agg(F.max_by("first", F.struct("count", "first")).alias("near")))
    own = members.join(heads, "group").select(F.col("head").alias("a"), F.col("set_key").alias("b"))
    other = (members.join(nearest, "group").join(heads.withColumnRenamed("group", "near"), "near")
             .select(F.col("head").alias("a"), F.col("set_key").alias("b")))
    links = _verified(own.union(other).where("a <> b").distinct(), sets).checkpoint()

    roots = connected_components(links).withColumnRenamed("node", "set_key")
    labelled = (members.join(roots, "set_key", "left")
                .select("group", "set_key", "n", F.coalesce("root", "set_key").alias("root")).checkpoint())
    apart = (groups.select("shingle", "group").union(labelled.select("group", "group")).distinct()
             .toDF("shingle", "group").join(labelled, "group").checkpoint())
    open_ = apart.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("sharers"))
    apart = (apart.join(open_.where("low <> high").select("shingle", "sharers").checkpoint(), "shingle")
             .select("shingle", "group", "set_key", "n", "root", "sharers"))
    # Of two similar sets' prefixes at least ``least`` shingles are common: their whole overlap less
    # what the longer rest behind a prefix can hold.  So one of these stands among the first
    # ``shared - least + 1`` of either set, and the rarest come first.
    real = F.when(F.col("shingle") != F.col("group"), 1).otherwise(0)
    by_set = Window.partitionBy("set_key")
    apart = apart.select("shingle", "group", "set_key", "n", "root", F.sum(real).over(by_set).alias("shared"),
                         F.sum(real).over(by_set.orderBy("sharers", "shingle")).alias("rank")).checkpoint()
    left = apart.toDF("shingle", "group_a", "a", "n_a", "root_a", "shared_a", "rank_a")
    right = apart.toDF("shingle", "group_b", "b", "n_b", "root_b", "shared_b", "rank_b")
    overlap = F.ceil((F.col("n_a") + F.col("n_b")) * SIMILARITY / (100 + SIMILARITY))
    longer = F.greatest("n_a", "n_b")
    behind = F.ceil(longer * SIMILARITY / 100) - F.least(F.ceil(longer / 20), F.ceil(longer * SIMILARITY / 100))
    spare = lambda side: F.col(f"shared_{side}") - F.col(f"rank_{side}") + 1 >= overlap - behind
    rest = (left.join(right, (left["shingle"] == right["shingle"]) & (F.col("root_a") < F.col("root_b"))
                      & (100 * F.least("n_a", "n_b") >= SIMILARITY * longer)
                      & ((F.col("group_a") == F.col("group_b")) | (spare("a") & spare("b"))))
            .select("a", "b").distinct())
    links = links.union(_verified(rest, sets))

    roots = connected_components(links).toDF("set_key", "root")
    firsts = keyed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    firsts = firsts.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    # Written apart from the join, so that Spark can split the sets of a large component over several tasks.
    named = firsts.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = firsts.join(named, "root").select("set_key", "component_id")
    return (keyed.drop("repeated").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_component(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of similar ones: that with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so ids may be repeated or missing; a
    null ``doc_id`` comes last.
    """
    columns = docs.columns
    docs, row = numbered_rows(docs)
    components = (similar_documents(docs.select(F.col(row).alias("doc_id"), "text"))
                  .select(F.col("doc_id").alias("_row"), "component_id"))
    ids = docs.select(F.col(row).alias("_row"), F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.col(row).alias("row")).alias("id"))
    kept = components.join(ids, "_row").groupBy("component_id").agg(F.min("id")["row"].alias(row)).select(row)
    return docs.join(kept, row, "left_semi").select(columns)

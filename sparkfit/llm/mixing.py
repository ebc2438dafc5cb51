"""Mixing documents of several, perhaps overlapping, sources to target sizes.

Documents are first summed up by the set of sources that they belong to.  How many
words of each such set should count for which source is a flow from sets to
sources: a set can give its words once, and again at a higher price for each
further copy; a source takes what its target asks for.  The cheapest flow meets the
targets as far as the documents allow and repeats as little as it can.  It then
fixes how often the documents of a set are taken as a whole, and a seeded choice
among them, spread over many tasks, makes up the rest to the word.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sizing import collect_small
from ..session import shared_dir, shuffle_partitions

# Documents of one set that are put in order together, at most about.
ROWS_PER_CELL = 50_000


def target_sizes(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its source's size, and others take over the excess."""
    targets, free = [0.0] * len(sizes), list(range(len(sizes)))
    left = total
    while free:
        share = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * share > most * sizes[i]]
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else weights[i] * share
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)] if full else []
    return targets


def cheapest_flow(supplies: list[int], members: list[list[int]], demands: list[int], copies: int = 2) -> list[int]:
    """How much each set gives in all, if it supplies ``members[i]`` with up to ``copies`` times ``supplies[i]``.

    A copy costs more than the one before it, whatever the set.  Successive cheapest paths
    therefore use up all first copies before any second one, so each round opens one more
    copy and looks for augmenting paths among edges of equal price.
    """
    given, open_demand = [0] * len(supplies), list(demands)
    flow = [dict.fromkeys(own, 0) for own in members]
    takers: list[set[int]] = [set() for _ in demands]

    def send(i: int, s: int, amount: int) -> None:
        flow[i][s] += amount
        (takers[s].add if flow[i][s] else takers[s].discard)(i)

    for copy in range(1, copies + 1):
        spare = [copy * size - g for size, g in zip(supplies, given)]
        for i, own in enumerate(members):  # the paths of one edge
            for s in own:
                amount = min(spare[i], open_demand[s])
                if amount:
                    send(i, s, amount)
                    spare[i] -= amount
                    open_demand[s] -= amount
        while True:
            # Breadth first from all sets with words to spare; a source may hand back what another set gave it.
            came: dict = {("set", i): None for i in range(len(supplies)) if spare[i] and members[i]}
            queue, end = deque(came), None
            while queue and end is None:
                kind, i = node = queue.popleft()
                if kind == "source" and open_demand[i]:
                    end = node
                    break
                for nxt in [("source", s) for s in members[i]] if kind == "set" else [("set", j) for j in sorted(takers[i])]:
                    if nxt not in came:
                        came[nxt] = node
                        queue.append(nxt)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            back = [flow[path[k + 1][1]][path[k][1]] for k in range(1, len(path) - 1, 2)]
            amount = min([spare[path[0][1]], open_demand[end[1]], *back])
            for k in range(len(path) - 1):
                a, b = path[k][1], path[k + 1][1]
                send(*((a, b, amount) if path[k][0] == "set" else (b, a, -amount)))
            spare[path[0][1]] -= amount
            open_demand[end[1]] -= amount
        given = [copy * size - s for size, s in zip(supplies, spare)]
    return given


def mix(docs: DataFrame, sources: Column, size: Column, weigh, share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """Choose from ``docs`` so that each source gives about its target.

    ``sources`` is an array of the names of a document's sources, null being a name too;
    ``size`` a whole number; ``weigh`` gives the weights for a list of names, sorted by code
    point with null last.  The targets share ``share`` times the size of all documents by
    weight, each at most ``most`` times its source's size.

    Returns ``doc_id``, ``size``, ``taken`` and ``sources``, an array of ``name``, ``size``
    and ``target``.  A document is taken as a whole up to ``most`` times; for each set of
    sources a single one is cut to fit.  The choice depends on ``seed``, the ids and the
    sizes alone.  Documents of size 0 or without a source give nothing.
    """
    shared_dir(docs.sparkSession)
    # Names without nulls, so that sets can be compared.
    names = F.array_sort(F.array_distinct(F.transform(sources, lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("-")))))
    rows = docs.select(F.col("doc_id").cast("long"), size.cast("long").alias("size"),
                       F.coalesce(names, F.array().cast("array<string>")).alias("names")).checkpoint()
    # One row per set of sources that occurs.
    sets = collect_small(rows.groupBy("names").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), limit=1_000_000)
    sets.sort(key=lambda r: r["names"])
    known = sorted({n for r in sets for n in r["names"]}, key=lambda n: (n == "-", n))
    number = {n: i for i, n in enumerate(known)}
    members = [[number[n] for n in r["names"]] for r in sets]
    sizes = [0] * len(known)
    for r, own in zip(sets, members):
        for i in own:
            sizes[i] += r["size"]
    labels = [None if n == "-" else n[1:] for n in known]
    targets = target_sizes(sizes, weigh(labels), share * sum(r["size"] for r in sets), most)
    given = cheapest_flow([r["size"] for r in sets], members, [round(t) for t in targets], most)

    plan = [(r["names"], g // r["size"] if r["size"] else 0, g % r["size"] if r["size"] else 0,
             [(labels[i], sizes[i], targets[i]) for i in own]) for r, own, g in zip(sets, members, given)]
    plan = docs.sparkSession.createDataFrame(
        plan, "names array<string>, whole long, rest long, sources array<struct<name: string, size: long, target: double>>")
    cells = max(shuffle_partitions(docs.sparkSession), sum(r["rows"] for r in sets) // ROWS_PER_CELL)
    lot = F.xxhash64(F.lit(seed), "doc_id")
    rows = rows.withColumns({"_lot": lot, "_cell": F.floor(F.shiftrightunsigned(lot, 33) * F.lit(cells) / F.lit(1 << 31))})
    ahead = Window.partitionBy("names").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("names", "_cell").agg(F.sum("size").alias("_sum"))
               .select("names", "_cell", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("names", "_cell").orderBy("_lot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("_offset") + F.sum("size").over(within) - F.col("size")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("_before")))
    return (rows.join(offsets, ["names", "_cell"]).withColumn("_before", before).join(plan, "names")
            .select("doc_id", "size", (F.col("whole") * F.col("size") + extra).alias("taken"), "sources"))

"""Finding passages of benchmark items in training documents by winnowing.

Of every run of consecutive five-word grams that a ten-word window spans, the
gram with the smallest hash is kept as a fingerprint.  Two texts that share ten
words in a row therefore always share a fingerprint, while only about a third
of the positions are looked up.  Where a document's fingerprint may be one of
the benchmark's, all windows around it are hashed and joined with the
benchmark's own windows, which settles each hit and its extent.

Words are runs of ASCII letters, digits and non-ASCII characters, after
lower-casing A-Z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_text import ALPHANUMERIC, Words, from_columns, hash_bitmap, hash_runs, in_bitmap, map_texts, runs_of_words
from .samples import numbered_rows

WINDOW = 10
GRAM = 5
# Bits of the table of benchmark fingerprints that each task holds: 2 MB.
FINGERPRINT_BITS = 24


def _fingerprints(words: Words) -> np.ndarray:
    """First words of the kept grams: every gram that is smallest in some window of its text."""
    span = WINDOW - GRAM + 1
    counts = words.counts
    grams = hash_runs(words.hashes, np.arange(len(words.hashes)), GRAM)
    full = np.maximum(counts - WINDOW + 1, 0)
    first = np.arange(full.sum()) + np.repeat(words.bounds[:-1] - (np.cumsum(full) - full), full)
    lowest = grams[first]
    for place in range(1, span):
        np.minimum(lowest, grams[first + place], out=lowest)
    kept = np.zeros(len(grams), bool)
    for place in range(span):
        kept[first[grams[first + place] == lowest] + place] = True
    return np.flatnonzero(kept)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every window of every item: ``item_id``, ``size`` in words, ``run`` hash, and ``gram``.

    ``gram`` is the fingerprint hash at the window's first word, if one is kept
    there.  An item of fewer than ten words is one window with its own hash as
    fingerprint; items without words have none.
    """
    schema = pa.schema([("item_id", pa.string()), ("size", pa.int32()), ("run", pa.int64()), ("gram", pa.int64())])

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column(1), ALPHANUMERIC)
        size = np.minimum(words.counts, WINDOW)
        runs, bounds = runs_of_words(words, WINDOW)
        row = np.repeat(np.arange(len(size)), np.diff(bounds))
        kept = _fingerprints(words)
        owner = np.searchsorted(words.bounds, kept, "right") - 1
        grams = hash_runs(words.hashes, kept, GRAM)
        short = size[row] < WINDOW
        return from_columns(
            schema, item_id=batch.column(0).take(pa.array(np.concatenate((row, owner)))),
            size=pa.array(np.concatenate((size[row], np.zeros(len(owner)))).astype(np.int32)),
            run=pa.array(np.concatenate((runs, np.zeros(len(owner), np.uint64))).view(np.int64)),
            gram=pa.array(np.concatenate((runs, grams)).view(np.int64),
                          mask=np.concatenate((~short, np.zeros(len(owner), bool)))))

    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text"))
    return map_texts(rows, "text", "item_id string, size int, run long, gram long", cut)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The words of each document that lie in a window of a benchmark item.

    Returns per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring
    window) and ``items`` (sorted ids, as strings, of the items with occurring
    windows).  Null and empty texts have no words and no hits; a null item id
    counts its hits but is not listed.  Rows that share a ``doc_id``, or have none,
    are reported separately.
    """
    from ..session import shared_dir

    shared_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark).checkpoint()
    table = hash_bitmap(windows.select("gram"), FINGERPRINT_BITS)
    shorter = [r[0] for r in windows.where(f"size > 0 and size < {WINDOW}").select("size").distinct().collect()]
    hit = pa.struct([("start", pa.int32()), ("size", pa.int32()), ("run", pa.int64())])
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("hits", pa.list_(hit))])

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column(2), ALPHANUMERIC)
        counts = words.counts
        kept = _fingerprints(words)
        kept = kept[in_bitmap(table, hash_runs(words.hashes, kept, GRAM))]
        owner = np.searchsorted(words.bounds, kept, "right") - 1
        found = []
        for back in range(WINDOW - GRAM + 1):
            start = kept - back
            start = start[(start >= words.bounds[owner]) & (start + WINDOW <= words.bounds[owner + 1])]
            found.append(start)
        starts = np.unique(np.concatenate(found))
        sizes, runs = np.full(len(starts), WINDOW), hash_runs(words.hashes, starts, WINDOW)
        for size in shorter:
            n = np.maximum(counts - size + 1, 0)
            first = np.arange(n.sum()) + np.repeat(words.bounds[:-1] - (np.cumsum(n) - n), n)
            own = hash_runs(words.hashes, first, size)
            some = in_bitmap(table, own)
            starts, sizes = np.append(starts, first[some]), np.append(sizes, np.full(some.sum(), size))
            runs = np.append(runs, own[some])
        order = np.argsort(starts, kind="stable")
        starts, sizes, runs = starts[order], sizes[order], runs[order]
        bounds = np.searchsorted(starts, words.bounds)
        local = starts - np.repeat(words.bounds[:-1], np.diff(bounds))
        hits = pa.StructArray.from_arrays([pa.array(local.astype(np.int32)), pa.array(sizes.astype(np.int32)),
                                           pa.array(runs.view(np.int64))], fields=list(hit))
        return from_columns(schema, row=batch.column(0), doc_id=batch.column(1), n_words=counts,
                            hits=pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), hits))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text"))
    scanned = map_texts(rows, "text", "row long, doc_id long, n_words long, hits array<struct<start: int, size: int, run: long>>", scan)
    own = ["row", "doc_id", "n_words"]
    spans = scanned.select(*own, F.explode_outer("hits").alias("hit")).select(*own, "hit.*")
    items = windows.where("size > 0").select("item_id", "size", "run", F.lit(True).alias("found")).distinct()
    spans = spans.join(items, ["run", "size"], "left")
    covered = F.aggregate(
        F.array_sort("spans"), F.expr("named_struct('end', 0, 'words', 0L)"),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["size"]).alias("end"),
            (a["words"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(a["end"], s["start"]))).alias("words")),
        lambda a: a["words"])
    return (spans.groupBy(*own)
            .agg(F.sort_array(F.collect_set("item_id")).alias("items"),
                 F.collect_set(F.when(F.col("found"), F.struct("start", "size"))).alias("spans"))
            .select("doc_id", "n_words", covered.alias("n_hit"), "items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, whatever their ids, without those that contain a window of a benchmark item."""
    columns = docs.columns
    docs, row = numbered_rows(docs)
    hits = benchmark_hits(docs.select(F.col(row).alias("doc_id"), "text"), benchmark)
    return docs.join(hits.where("n_hit > 0").select(F.col("doc_id").alias(row)), row, "left_anti").select(columns)

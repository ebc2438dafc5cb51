"""Exact ranked search of a corpus by the words of each query.

The documents are indexed once, in runs of rows: per term its posting list, the
documents of the run that hold it and how often.  A search looks at intervals of
a run's documents, the one of highest bound first.  A sparse table over each
posting list answers which of its documents within an interval weighs most, and
the sum of these answers over a query's terms bounds every score in the interval.
The interval is then split at its heaviest document, which is scored.  Intervals
that cannot reach a query's k-th best score found so far are never opened, and
that score is carried from run to run within a task.

Terms are runs of ASCII letters, digits and non-ASCII characters, lower-cased for
A-Z.  A term's weight falls with the number of documents that hold it; its
impact grows with its occurrences and falls with the document's length.  Both are
whole numbers, so scores do not depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .arrow_text import ALPHANUMERIC, Words, from_columns, hash_bitmap, in_bitmap, map_texts

# Bits of the table of query terms that each indexing task holds: 2 MB.
TERM_BITS = 24
# Query terms (repeated for every query that has them) that each search task holds at once.
BATCH_TERMS = 1_000_000
# Intervals of one query that are split together.
SPLITS = 64
# Stands for a missing document id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max


def query_terms(queries: DataFrame, query_id: str) -> DataFrame:
    """The distinct terms (64-bit hashes) of each query; rows that share an id are one query."""
    kind = queries.schema[query_id].dataType.simpleString()
    schema = "query string, terms array<long>"

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column(1), ALPHANUMERIC)
        terms = pa.ListArray.from_arrays(pa.array(words.bounds.astype(np.int32)), pa.array(words.hashes.view(np.int64)))
        return pa.RecordBatch.from_arrays([batch.column(0), terms], names=["query", "terms"])

    rows = queries.select(F.col(query_id).cast("string"), F.col("text"))
    return (map_texts(rows, "text", schema, split).select(F.col("query").cast(kind), F.explode("terms").alias("term")).distinct())


def index_documents(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Posting lists of ``terms``, and perhaps some others, for each run of rows.

    Per run: ``doc_id`` and ``n_words`` of its documents, ``term`` and ``size`` of its
    lists, and the lists one after the other as ``doc`` (place in the run, ascending)
    and ``tf``.  ``n_docs`` counts the documents with a word.
    """
    table = hash_bitmap(terms.select("term"), TERM_BITS)
    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    schema = pa.schema([("doc_id", longs), ("n_words", longs), ("n_docs", pa.int64()), ("total_words", pa.int64()),
                        ("term", longs), ("size", ints), ("doc", ints), ("tf", ints)])

    def index(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column(1), ALPHANUMERIC)
        counts = words.counts
        kept = np.flatnonzero(in_bitmap(table, words.hashes))
        kept = kept[np.argsort(words.hashes[kept], kind="stable")]
        term, doc = words.hashes[kept], np.searchsorted(words.bounds, kept, "right") - 1
        new_list = np.append(True, term[1:] != term[:-1])[:len(term)]
        posts = np.flatnonzero(new_list | np.append(True, doc[1:] != doc[:-1])[:len(term)])
        lists = np.flatnonzero(new_list[posts])
        row = {"doc_id": batch.column(0), "n_words": counts, "n_docs": int((counts > 0).sum()), "total_words": int(counts.sum()),
               "term": term[posts][lists].view(np.int64), "size": np.diff(np.append(lists, len(posts))), "doc": doc[posts],
               "tf": np.diff(np.append(posts, len(term)))}
        return from_columns(schema, **{name: pa.array([value], schema.field(name).type) for name, value in row.items()})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return map_texts(rows, "text", "doc_id array<long>, n_words array<long>, n_docs long, total_words long, term array<long>,"
                                   " size array<int>, doc array<int>, tf array<int>", index)


def term_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    """``floor(1000 ln((2 N + 2) / (2 df + 1)))`` for terms that ``holding`` of ``n_docs`` documents hold."""
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)


class PostingLists:
    """The lists of one run of documents, with a sparse table of range maxima over their impacts."""

    def __init__(self, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int):
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.docs, self.impacts, self.n_docs = docs, impacts, n_docs
        self.keys = np.repeat(np.arange(len(sizes)), sizes) * n_docs + docs
        longest = int(sizes.max(initial=1))
        self.level = np.frexp(np.arange(longest + 1))[1] - 1  # floor of the binary logarithm
        # Row j holds, for each place, where the largest of the 2**j impacts from there on lies.
        self.peaks = np.zeros((self.level[longest] + 1, len(docs)), np.int32)
        self.peaks[0] = np.arange(len(docs))
        for j in range(1, len(self.peaks)):
            half = 1 << (j - 1)
            near, far = self.peaks[j - 1][:-half], self.peaks[j - 1][half:]
            self.peaks[j][:-half] = np.where(impacts[near] >= impacts[far], near, far)

    def _heaviest(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bound of each interval and its heaviest document; a row per interval, a column per term."""
        some = first < last
        first, last = np.where(some, first, 0), np.where(some, last, 1)
        level = self.level[last - first]
        near, far = self.peaks[level, first], self.peaks[level, last - (1 << level)]
        at = np.where(self.impacts[near] >= self.impacts[far], near, far)
        value = np.where(some, self.impacts[at], 0)
        return value.sum(axis=1), self.docs[at[np.arange(len(at)), value.argmax(axis=1)]]

    def best(self, lists: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (places in the run) and scores, among them all that are in the k best and reach ``least``."""
        first, last = self.starts[lists][None], self.ends[lists][None]
        bound, split = self._heaviest(first, last)
        found, scores = [np.zeros(0, np.int64)], np.zeros(0, np.int64)
        while True:
            open_ = np.flatnonzero(bound >= least)
            if not len(open_):
                break
            order = np.argpartition(-bound[open_], SPLITS) if len(open_) > SPLITS else np.arange(len(open_))
            now, later = open_[order[:SPLITS]], open_[order[SPLITS:]]
            key = lists * self.n_docs + split[now][:, None]
            at = np.searchsorted(self.keys, key)
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == key
            found.append(split[now])
            scores = np.append(scores, np.where(held, self.impacts[np.minimum(at, len(self.keys) - 1)], 0).sum(axis=1))
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            before, after = (first[now], at), (at + held, last[now])
            first, last = (np.concatenate((side[later], a, b)) for side, a, b in zip((first, last), before, after))
            new_bound, new_split = self._heaviest(first[len(later):], last[len(later):])
            bound, split = np.append(bound[later], new_bound), np.append(split[later], new_split)
        return np.concatenate(found), scores


def _search(index: DataFrame, queries: list, n_docs: int, total_words: int, k: int) -> DataFrame:
    """Per task, up to k documents for each of ``queries`` (``number``, ``terms``, ``holding``)."""
    sizes = [len(q["terms"]) for q in queries]
    flat = np.array([t for q in queries for t in q["terms"]], np.int64)
    known, where, owner = np.unique(flat, return_index=True, return_inverse=True)
    weights = term_weights(n_docs, np.array([h for q in queries for h in q["holding"]], np.int64)[where])
    wanted = np.split(owner, np.cumsum(sizes)[:-1])
    numbers = [q["number"] for q in queries]
    schema = pa.schema([("number", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values for name in ("doc_id", "n_words", "term", "size", "doc", "tf")}
                ids = row.pop("doc_id").fill_null(NO_ID).to_numpy()
                words, term, size, doc, tf = (v.to_numpy().astype(np.int64) for v in row.values())
                at = np.minimum(np.searchsorted(known, term), len(known) - 1)
                shared = known[at] == term
                if not shared.any():
                    continue
                posts = np.repeat(shared, size)
                size, at, doc, tf = size[shared], at[shared], doc[posts], tf[posts]
                length = 100 - 90 + 90 * words * n_docs // total_words
                impacts = np.repeat(weights[at], size) * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                lists = PostingLists(size, doc, impacts, len(ids))
                place = np.full(len(known), -1)
                place[at] = np.arange(len(at))
                for q, terms in enumerate(wanted):
                    own = place[terms]
                    own = own[own >= 0]
                    if not len(own):
                        continue
                    old_ids, old_scores = best[q]
                    docs, scores = lists.best(own, k, max(1, int(old_scores[-1])) if len(old_scores) == k else 1)
                    docs, scores = docs[scores > 0], scores[scores > 0]
                    docs, scores = np.append(old_ids, ids[docs]), np.append(old_scores, scores)
                    order = np.lexsort((docs, -scores))[:k]
                    best[q] = docs[order], scores[order]
        ids = np.concatenate([ids for ids, _ in best])
        yield from_columns(schema, number=np.repeat(numbers, [len(ids) for ids, _ in best]),
                           doc_id=pa.array(ids, mask=ids == NO_ID), score=np.concatenate([scores for _, scores in best]))

    return index.mapInArrow(run, "number long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, query_id: str, k: int = 10) -> DataFrame:
    """The k documents of highest score above 0 for each query: its id, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``; ``queries`` has ``query_id`` and ``text``.  Equal
    scores are ranked by ascending ``doc_id``, missing ids last.  Every row of ``docs`` is a
    document of its own; rows of ``queries`` that share an id are one query with the terms
    of all.  Null and empty texts have no terms, so they find nothing and are never found.
    Queries are searched in batches of bounded size, each in one pass over the index.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    terms = query_terms(queries, query_id).checkpoint()
    index = index_documents(docs, terms).checkpoint()
    n_docs, total_words = index.agg(F.sum("n_docs"), F.sum("total_words")).first()
    kind = queries.schema[query_id].dataType.simpleString()
    nothing = spark.createDataFrame([], f"{query_id} {kind}, rank int, doc_id long, score long")
    if not n_docs:
        return nothing
    posted = index.select(F.explode(F.arrays_zip("term", "size")).alias("list"))
    holding = posted.groupBy(F.col("list.term").alias("term")).agg(F.sum("list.size").alias("holding"))
    known = terms.join(holding, "term").groupBy("query").agg(F.collect_list(F.struct("term", "holding")).alias("terms"))
    known = known.select(F.monotonically_increasing_id().alias("number"), "query", F.col("terms.term").alias("terms"),
                         F.col("terms.holding").alias("holding")).checkpoint()
    batches = -(-(known.agg(F.sum(F.size("terms"))).first()[0] or 0) // BATCH_TERMS)
    found = None
    for batch in range(batches):
        some = known.where(F.pmod(F.xxhash64("number"), F.lit(batches)) == batch).select("number", "terms", "holding").collect()
        if some:
            part = _search(index, some, n_docs, total_words, k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return nothing
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(known.select("number", F.col("query").alias(query_id)), "number").select(query_id, "rank", "doc_id", "score")

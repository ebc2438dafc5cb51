"""Document fingerprints: the smallest shingle hashes of a text.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's
five-word shingles.  The sketch of several parts is the ``k`` smallest of their
hashes together, so parts can be sketched apart and merged in any order.  From
two sketches follow estimates of resemblance (shared share of all shingles),
containment and the number of distinct shingles.  Everything here is column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions

SIZE = 128
SHINGLE_WORDS = 5


def with_sketch(df: DataFrame, text: str, name: str, k: int = SIZE) -> DataFrame:
    """Add the sketch of a text column as ``name``; null and wordless texts give an empty one.

    Words are split at ASCII white space and compared without case.  A text of
    fewer than five words is one shingle.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), lambda w: w != "")
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    last = F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0))
    shingles = F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.xxhash64(*[F.get("_words", i + place) for place in range(SHINGLE_WORDS)]))
    sketch = F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)
    return df.withColumn(name, F.when(F.size("_words") > 0, sketch).otherwise(F.expr("array()").cast("array<long>"))).drop("_words")


def merged(a: Column, b: Column, k: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated shared share of all shingles of two texts, 0 to 1; two empty sketches are alike."""
    both = merged(a, b, k)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_string(a: Column) -> Column:
    """The sketch as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, k: int = SIZE) -> DataFrame:
    """Each document with its sketch and the text and sketch of the next lower ``doc_id``.

    Returns ``doc_id``, ``text`` (null as empty), ``sketch``, ``next_text``,
    ``next_sketch``; the lowest id is followed by the highest, rows of equal id
    by their text.  Documents are dealt to id ranges of similar size, and only
    one document per range is looked up from the range below.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = max(32, min(2048, 4 * shuffle_partitions(docs.sparkSession)))
    bounds = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    bounds = [int(b) for b in sorted(set(bounds))]
    above = F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda b: b < F.col("doc_id")))
    docs = docs.withColumn("_range", F.coalesce(F.when(F.col("doc_id").isNotNull(), above), F.lit(0)))
    tops = sorted(docs.groupBy("_range").agg(F.max("doc_id")).collect())  # one row per range
    follows = {tops[i][0]: tops[i - 1] for i in range(len(tops))}
    if not follows:
        return with_sketch(docs, "text", "sketch", k).select(
            "doc_id", "text", "sketch", F.col("text").alias("next_text"), F.col("sketch").alias("next_sketch"))
    after = docs.sparkSession.createDataFrame([(r, *top) for r, top in follows.items()], "_range int, _of int, _id long")
    heads = (docs.withColumnRenamed("_range", "_of").join(F.broadcast(after), "_of")
             .where(F.col("doc_id").eqNullSafe(F.col("_id"))).groupBy("_range").agg(F.min("text").alias("_head")))
    heads = with_sketch(heads, "_head", "_head_sketch", k)
    order = Window.partitionBy("_range").orderBy(F.desc("doc_id"), "text")
    rows = with_sketch(docs, "text", "sketch", k).join(heads, "_range", "left")
    return rows.select("doc_id", "text", "sketch",
                       F.coalesce(F.lead("text").over(order), "_head").alias("next_text"),
                       F.coalesce(F.lead("sketch").over(order), "_head_sketch").alias("next_sketch"))

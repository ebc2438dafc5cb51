"""Bounded samples of labelled texts to fit a classifier on."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest text that a classifier is fitted on; every length is scored.
SAMPLE_CHARS = 60_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, classes: list) -> pa.Table:
    """At most ``per_class`` texts of each label, chosen by a hash of ``doc_id``: ``text``, ``label``.

    The chosen ids are few, so they are broadcast and no text is shuffled.
    Rows without a text, an id or a label, and ids without a document, are left out,
    so the table can be empty.
    """
    chosen = labels.select("doc_id", F.col(label).alias("label")).where("false")
    for value in classes:
        own = (labels.where((F.col(label) == value) & F.col("doc_id").isNotNull())
               .select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = chosen.union(own)
    texts = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    found = texts.join(F.broadcast(chosen), "doc_id").toArrow()
    return found.sort_by("doc_id").select(["text", "label"]).combine_chunks()


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows of ``docs`` with a unique number each, and the column it is in, whose name is free.

    An id can be missing or repeated.  The rows are written to the shared folder, as
    compressed Parquet, so that every later read finds the same numbers.
    """
    from ..session import shared_dir

    name = "row"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    path = f"{shared_dir(docs.sparkSession)}/numbered-{uuid.uuid4().hex}"
    docs.withColumn(name, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path), name


def remainder(doc_id: str | Column, parts: int) -> Column:
    """A stable number from 0 to ``parts - 1`` for each id, to set rows aside from learning."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % parts


def score_rows(docs: DataFrame, scorer, schema: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and the columns that ``scorer`` gives for the texts."""
    from .arrow_text import map_texts

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = scorer(batch.column(1))
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.values())], names=["doc_id", *columns])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return map_texts(rows, "text", f"doc_id long, {schema}", work)


def rows_where(docs: DataFrame, keep) -> DataFrame:
    """The rows of ``docs`` whose text passes ``keep`` (an array of booleans per slice), without a shuffle."""
    from .arrow_text import map_texts

    at = docs.columns.index("text")
    return map_texts(docs, "text", docs.schema, lambda batch: batch.filter(pa.array(keep(batch.column(at)))))

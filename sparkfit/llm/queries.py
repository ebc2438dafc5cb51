"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (byte_pairs, decontamination, jaccard_join, language, lexical_search, manifest, mixing, packing,
               perspectives, quality, sketches, toxicity)
from .samples import remainder, score_rows

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 1024


def _tokenizer(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and say where each piece lies."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir), CAPACITY)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces, CAPACITY)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document and flag those longer than a sequence."""
    counts = byte_pairs.token_counts(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CAPACITY)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose word shingles overlap by three quarters."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of every document repeats benchmark items."""
    hits = decontamination.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def _rows_to_learn(spark: SparkSession, data_dir: str, parts: int, aside: int) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(remainder("doc_id", parts) != aside)


def _scored(docs: DataFrame, score, parts: int, aside: int, threshold: float) -> DataFrame:
    rows = score_rows(docs, lambda column: {"score": score(column)}, "score double")
    return rows.select("doc_id", (remainder("doc_id", parts) == aside).alias("held_out"), "score",
                       (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents; a third of the labels is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    return _scored(docs, quality.fit_quality(docs, _rows_to_learn(spark, data_dir, 3, 1)), 3, 1, 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of all documents; a quarter of the labels is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    return _scored(docs, toxicity.fit_toxicity(docs, _rows_to_learn(spark, data_dir, 4, 2)), 4, 2, toxicity.THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; a fifth of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(remainder("doc_id", 5) != 0))
    rows = language.predict_languages(docs, model)
    return rows.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and see how like each is to an edited copy and to its neighbour.

    The edited copy has its second half replaced by the beginning of the next document.
    """
    rows = sketches.with_next(read_table(spark, data_dir, "documents"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    rows = sketches.with_sketch(rows, "edited", "edited_sketch")
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       sketches.as_string(F.col("sketch")).alias("fingerprint"),
                       sketches.as_string(F.col("edited_sketch")).alias("edited_fingerprint"),
                       sketches.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       sketches.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from the side of each of its speakers."""
    return perspectives.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item by the words that they share, and return the ten best."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.ranked_documents(docs, items, "item_id")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash all documents into one tree, and show that each proof holds for its row and fails for an altered one.

    In about a seventh of the rows, the proof is tried on a copy with a changed length.
    """
    docs = read_table(spark, data_dir, "documents")
    record = lambda n_chars: manifest.record_hash([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    rows = docs.select("doc_id", "lang", record(F.col("n_chars")).alias("leaf"),
                       F.when(altered, record(F.col("n_chars") + 1)).alias("altered"))
    rows = manifest.manifest(rows, "lang", "doc_id", "leaf")
    rows = rows.withColumn("folded_root", manifest.folded(F.col("path"), F.coalesce("altered", "leaf")))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("path.hash", ""), 256).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents of all sources to one and a half times their words, with weights 5, 2 and 1 in turn."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    weigh = lambda names: [(5, 2, 1)[i % 3] for i in range(len(names))]
    rows = mixing.mix(read_table(spark, data_dir, "documents"), F.array("source"), words, weigh)
    return rows.select("doc_id", "size", F.col("sources")[0]["size"].alias("source_size"),
                       F.col("sources")[0]["target"].alias("target"), "taken")

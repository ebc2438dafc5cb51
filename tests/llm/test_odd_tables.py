"""Every corpus job on tables that are empty, or have no labels or those of one class only."""

import pytest

import corpus_pipeline
from sparkfit.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int", "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string", "conversations": "conv_id long, turn int, role string, text string",
    "pages": "page_id long, url string, html string",
}
PER_DOCUMENT = ["document_token_counts", "near_duplicate_components", "benchmark_overlap", "quality_scores", "toxicity_scores",
                "document_languages", "document_fingerprints", "document_manifest", "source_mix"]
# Made-up documents with and without a language.
DOCS = [(i, f"some words of text number {i} and {i * i} more", lang, "s", 30) for i, lang in enumerate(["en", "en", None, None, "en"] * 3)]


def _write(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_empty_tables(spark, tmp_path):
    folder = _write(spark, tmp_path)
    for name in [*PER_DOCUMENT, "packed_pieces", "benchmark_search", "dialogue_perspectives"]:
        assert getattr(queries, name)(spark, folder).count() == 0, name
    assert corpus_pipeline.run(spark, folder).count() == 0


@pytest.mark.parametrize("case", ["none", "one class", "no language"])
def test_tables_without_examples_to_learn_from(spark, tmp_path, case):
    docs = [(*d[:2], None, *d[3:]) for d in DOCS] if case == "no language" else DOCS
    labels = [(i, 0, 1) for i in range(15)] if case == "one class" else []
    folder = _write(spark, tmp_path, documents=docs, labels=labels)
    for name in PER_DOCUMENT:
        assert getattr(queries, name)(spark, folder).count() == len(docs), name
    assert {r.predicted for r in queries.toxicity_scores(spark, folder).collect()} == {0}
    assert {r.predicted for r in queries.quality_scores(spark, folder).collect()} == {1}
    assert {r.lang_pred for r in queries.document_languages(spark, folder).collect()} == {"und" if case == "no language" else "en"}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {d[0] for d in docs}

"""Language of texts, decided in two steps.

A linear classifier on byte n-grams first tells the language family.  Within a
family, one linear support vector machine per pair of languages votes, which
separates close relatives on the n-grams in which just those two differ.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngram_features import NgramFeatures
from .samples import labelled_texts

PER_LANGUAGE = 2_000
# Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
_FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}


def _support_vector_machine(rows, signs: np.ndarray, features: int, epochs: int = 15) -> np.ndarray:
    """Weights of a linear machine: hinge loss with adaptive steps, scaled to a typical margin of 3."""
    weights, seen = np.zeros(features), np.full(features, 1e-6)
    rng = np.random.default_rng(3)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids, shares = rows[i]
            if signs[i] * (shares @ weights[ids]) < 1:
                seen[ids] += shares * shares
                weights[ids] += 0.5 * signs[i] * shares / np.sqrt(seen[ids])
    margins = [abs(shares @ weights[ids]) for ids, shares in rows if len(ids)]
    return (weights * 3 / max(np.median(margins), 1e-9) if margins else weights).astype(np.float32)


class LanguageModel:
    FEATURES = NgramFeatures(sizes=(1, 2, 3), bits=13, words=False, fold_case=True)

    def __init__(self, texts: pa.Array, labels: list[str]):
        self.languages = sorted(set(labels))
        family = np.array([_FAMILY_OF.get(x, x) for x in labels])
        rows, labels = self.FEATURES.rows(texts), np.array(labels)
        self.families = sorted(set(family))
        self.pairs = [(a, b) for a, b in combinations(self.languages, 2) if _FAMILY_OF.get(a, a) == _FAMILY_OF.get(b, b)]
        tables = [_support_vector_machine(rows, np.where(family == f, 1, -1), self.FEATURES.total) for f in self.families]
        for a, b in self.pairs:
            some = np.flatnonzero((labels == a) | (labels == b))
            tables.append(_support_vector_machine([rows[i] for i in some], np.where(labels[some] == a, 1, -1), self.FEATURES.total))
        self.tables = np.array(tables).reshape(len(tables), self.FEATURES.total)

    def __call__(self, column: pa.Array) -> dict[str, np.ndarray]:
        """``lang_pred`` and ``score`` of each text: the winner's weakest decision as a probability.

        A model that was fitted on no text knows no language: it gives ``und`` and 0.
        """
        if not self.languages:
            return {"lang_pred": np.full(len(column), "und", object), "score": np.zeros(len(column))}
        margins = self.FEATURES.means(column, self.tables)
        sure = 1 / (1 + np.exp(-np.clip(margins, -40, 40)))
        n = len(self.families)
        best = margins[:, :n].argmax(axis=1)
        in_best = np.array([[_FAMILY_OF.get(x, x) == f for x in self.languages] for f in self.families])[best]
        votes, weakest = np.zeros(in_best.shape), np.ones(in_best.shape)
        for k, (a, b) in enumerate(self.pairs, n):
            for language, won in ((a, sure[:, k]), (b, 1 - sure[:, k])):
                i = self.languages.index(language)
                votes[:, i] += (won > 0.5) + 0.01 * won
                weakest[:, i] = np.minimum(weakest[:, i], won)
        chosen = np.where(in_best, votes, -1.0).argmax(axis=1)
        at = np.arange(len(column))
        score = np.minimum(sure[at, best], weakest[at, chosen])
        return {"lang_pred": np.array(self.languages, object)[chosen], "score": score}


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample of the documents whose ``lang`` is given."""
    languages = [r[0] for r in docs.where("lang is not null").select("lang").distinct().collect()]  # one row per language
    sample = labelled_texts(docs.select("doc_id", "text"), docs.select("doc_id", "lang"), "lang", per_language, sorted(languages))
    return LanguageModel(sample["text"].combine_chunks(), sample["label"].to_pylist())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` per row; ``und`` with score 0 for a text without a letter."""
    from .samples import score_rows

    def predict(column: pa.Array) -> dict:
        out = model(column)
        letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        return {"lang_pred": np.where(letters, out["lang_pred"], "und"), "score": np.where(letters, out["score"], 0.0)}

    return score_rows(docs, predict, "lang_pred string, score double")

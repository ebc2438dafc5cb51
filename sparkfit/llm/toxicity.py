"""Toxicity of texts by a convolutional network over words.

Each word is the sum of learned vectors for the word and for its first bytes,
so that unseen forms of a known stem are recognised.  Filters one, two and three
words wide slide over a text, each keeps its highest response, and a logistic
layer weighs these.  All of it is trained in NumPy.  A language's own threshold
is then found on texts set aside, and scores are bent so that it always lies at
the same value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrow_text import ALPHANUMERIC, Words, slices, span_hashes
from .samples import labelled_texts

PER_CLASS = 2_000
# Score from which a text counts as toxic, in every language.
THRESHOLD = 0.3
# Score of every text while there are no examples of both classes to learn from.
UNKNOWN = 0.1

BITS = 15
WIDTHS = (1, 2, 3)
STEMS = (4, 6)
# Frequent words that tell the language of a text apart, for choosing its threshold.
FUNCTION_WORDS = {
    "de": ["der", "die", "und", "das", "ist", "nicht", "von", "mit"],
    "en": ["the", "and", "of", "is", "that", "for", "was", "with"],
    "es": ["el", "los", "las", "una", "por", "con", "del", "y"],
    "fr": ["le", "les", "des", "et", "est", "dans", "pour", "une"],
}


def _features(words: Words) -> np.ndarray:
    """Rows of the vector table for each word: the word itself and its stems."""
    parts = [words.hashes]
    for k, size in enumerate(STEMS, 1):
        ends = np.minimum(words.ends, words.starts + size)
        parts.append(span_hashes(words.data, words.starts, ends) + np.uint64(k))
    return np.stack([(h >> np.uint64(64 - BITS)).astype(np.int64) + (k << BITS) for k, h in enumerate(parts)], axis=1)


class ToxicityModel:
    def __init__(self, texts: pa.Array, labels: np.ndarray, dims: int = 8, filters: int = 8, epochs: int = 5):
        self.untaught = len(np.unique(labels)) < 2
        if self.untaught:
            return
        rows, parts = [], [part.column(0) for part in slices(pa.record_batch({"text": texts}), "text")]
        for part in parts:
            words = Words(part, ALPHANUMERIC)
            rows += np.split(_features(words).astype(np.int32), words.bounds[1:-1])
        rng = np.random.default_rng(11)
        self.languages = sorted(FUNCTION_WORDS)
        listed = [w for name in self.languages for w in FUNCTION_WORDS[name]]
        self.listed = Words(pa.array(listed), ALPHANUMERIC).hashes
        self.listed_language = np.repeat(np.arange(len(self.languages)), [len(FUNCTION_WORDS[x]) for x in self.languages])

        # The first dimension starts as how much likelier a feature is in toxic texts.
        total = (1 + len(STEMS)) << BITS
        seen = np.zeros((2, total))
        aside = np.arange(len(rows)) % 5 == 4
        learn = np.flatnonzero(~aside)
        for i in learn:
            seen[labels[i], np.unique(rows[i])] += 1
        n = np.maximum(np.bincount(labels[learn], minlength=2), 1)[:, None]
        odds = np.log((seen + 0.5) / (n + 1))
        self.vectors = rng.normal(0, 0.05, (total, dims)).astype(np.float32)
        self.vectors[:, 0] = np.clip(odds[1] - odds[0], -2, 4) / 2 * (seen.sum(axis=0) > 2)
        self.kernels = [rng.normal(0, 0.1, (w, dims, filters)).astype(np.float32) for w in WIDTHS]
        for kernel in self.kernels:
            kernel[:, 0] = np.abs(kernel[:, 0]) + 0.3 / len(kernel)
        self.shifts = np.full((len(WIDTHS), filters), -0.5, np.float32)
        self.layer = np.full(len(WIDTHS) * filters, 1.5 / filters, np.float32)
        self.bias = -2.0
        for epoch in range(epochs):
            step = 0.05 * (1 - epoch / epochs)
            for i in rng.permutation(learn):
                self._learn(rows[i], labels[i], step)
        self._calibrate(parts, labels, aside)

    def _learn(self, features: np.ndarray, label: int, step: float) -> None:
        if not len(features):
            return
        vectors = self.vectors[features].sum(axis=1)
        pooled, at = [], []
        for kernel, shift in zip(self.kernels, self.shifts):
            out = self._responses(vectors, kernel, shift)
            at.append(out.argmax(axis=0))
            pooled.append(out.max(axis=0))
        pooled = np.concatenate(pooled)
        hidden = np.maximum(pooled, 0)
        error = 1 / (1 + np.exp(-np.clip(hidden @ self.layer + self.bias, -30, 30))) - label
        back = (error * self.layer * (pooled > 0)).reshape(len(WIDTHS), -1)
        self.layer -= step * error * hidden
        self.bias -= step * error
        for kernel, shift, own, best in zip(self.kernels, self.shifts, back, at):
            shift -= step * own
            for place in range(len(kernel)):
                here = best + place
                inside = here < len(vectors)
                grad = kernel[place][:, inside] * own[inside]
                kernel[place][:, inside] -= step * vectors[here[inside]].T * own[inside]
                np.subtract.at(self.vectors, features[here[inside]], step * grad.T[:, None])

    @staticmethod
    def _responses(vectors: np.ndarray, kernel: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Filter responses from each word on; words past the end count as zero vectors."""
        out = vectors @ kernel[0] + shift
        for place in range(1, len(kernel)):
            out[:-place] += vectors[place:] @ kernel[place]
        return out

    def raw(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Uncalibrated probability and likeliest language of each text; without any function word, one past the last."""
        words = Words(column, ALPHANUMERIC)
        features = _features(words)
        vectors = self.vectors[features[:, 0]]
        for k in range(1, features.shape[1]):
            vectors += self.vectors[features[:, k]]
        full = np.flatnonzero(words.counts)
        starts = words.bounds[full]
        hidden = np.zeros((len(column), len(self.layer)), np.float32)
        filters = self.shifts.shape[1]
        for k, (kernel, shift) in enumerate(zip(self.kernels, self.shifts)):
            if not len(full):
                break
            out = kernel[0].T @ vectors.T + shift[:, None]
            for place in range(1, len(kernel)):
                more = kernel[place].T @ vectors[place:].T
                for back in range(1, place + 1):  # words of the next text do not count
                    ends = starts[1:] - back
                    more[:, ends[(ends >= 0) & (ends < more.shape[1])]] = 0
                out[:, :-place] += more
            for f in range(filters):
                hidden[full, k * filters + f] = np.maximum.reduceat(out[f], starts)
        logits = np.maximum(hidden, 0) @ self.layer + self.bias
        hits = np.zeros((len(column), len(self.languages) + 1))
        hits[:, -1] = 0.5
        order = np.argsort(self.listed)
        place = np.minimum(np.searchsorted(self.listed[order], words.hashes), len(order) - 1)
        known = np.flatnonzero(self.listed[order][place] == words.hashes)
        owner = np.searchsorted(words.bounds, known, "right") - 1
        np.add.at(hits, (owner, self.listed_language[order][place[known]]), 1)
        return 1 / (1 + np.exp(-np.clip(logits.astype(float), -30, 30))), hits.argmax(axis=1)

    def _calibrate(self, parts: list[pa.Array], labels: np.ndarray, aside: np.ndarray) -> None:
        """Per language, the exponent that moves its best threshold on the texts set aside to THRESHOLD.

        Texts of no known language take the threshold of all.  Without texts of both classes aside, scores stay as they are.
        """
        self.bend = np.ones(len(self.languages) + 1)
        scores, language = (np.concatenate(x) for x in zip(*map(self.raw, parts)))
        for k in range(len(self.bend)):
            own = aside & (language == k)
            if k == len(self.languages) or min(np.bincount(labels[own], minlength=2)) < 5:
                own = aside  # too few to tell: the threshold of all languages
            clean, toxic = np.sort(scores[own & (labels == 0)]), np.sort(scores[own & (labels == 1)])
            if not len(clean) or not len(toxic):
                continue
            cuts = np.unique(np.concatenate((clean, toxic)))
            middle = np.sqrt(cuts[1:] * cuts[:-1]) if len(cuts) > 1 else cuts
            wrong = 3 * (1 - np.searchsorted(clean, middle) / len(clean)) + np.searchsorted(toxic, middle) / len(toxic)
            best = np.flatnonzero(wrong == wrong.min())
            cut = np.clip(np.exp(np.log(middle[best]).mean()), 0.02, 0.98)
            self.bend[k] = np.log(THRESHOLD) / np.log(cut)

    def __call__(self, column: pa.Array) -> np.ndarray:
        """The calibrated score of each text; one without words gets the network's bias alone."""
        if self.untaught:
            return np.full(len(column), UNKNOWN)
        scores, language = self.raw(column)
        return scores ** self.bend[language]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on a bounded sample of ``labels`` (``doc_id``, ``toxic`` 0 or 1) and their texts.

    Without labels of both classes, or without documents, no text counts as toxic.
    """
    sample = labelled_texts(docs, labels, "toxic", per_class, [0, 1])
    return ToxicityModel(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.int64))

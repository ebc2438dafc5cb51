"""Quality of texts by supervised subword embeddings.

Words and byte n-grams are hashed to learned vectors; their average is a
document's vector, and a softmax layer on it gives the class.  Vectors and
layer are trained together by stochastic gradient descent.  Averaging and the
last layer are both linear, so for scoring each feature's vector is folded into
one number, and a text of any length is scored in one pass over its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .ngram_features import NgramFeatures
from .samples import labelled_texts

# Labelled texts of each class that the model is fitted on.
PER_CLASS = 2_000


class QualityModel:
    FEATURES = NgramFeatures(sizes=(2, 4), bits=15, words=True, fold_case=False)

    def __init__(self, texts: pa.Array, labels: np.ndarray, dims: int = 8, epochs: int = 5, rate: float = 2.0):
        rng = np.random.default_rng(7)
        vectors = rng.normal(0, 0.1, (self.FEATURES.total, dims))
        layer = rng.normal(0, 0.3, (dims, 2))
        bias = np.zeros(2)
        if len(np.unique(labels)) < 2:  # nothing to tell apart: every text gets one half
            self.table, self.bias = np.zeros(self.FEATURES.total, np.float32), 0.0
            return
        rows = self.FEATURES.rows(texts)
        weight = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in rng.permutation(len(rows)):
                ids, shares = rows[i]
                mean = shares @ vectors[ids]
                logits = mean @ layer + bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[labels[i]] -= 1
                error *= min(weight[labels[i]], 10.0)
                vectors[ids] -= step * np.outer(shares, layer @ error)
                layer -= 0.1 * step * np.outer(mean, error)
                bias -= 0.1 * step * error
        self.table = (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32)
        self.bias = float(bias[1] - bias[0])

    def __call__(self, column: pa.Array) -> np.ndarray:
        """The probability of class 1 for each text; a text without content gets the layer's bias alone."""
        logits = self.FEATURES.means(column, self.table[None])[:, 0] + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Fit on a bounded sample of ``labels`` (``doc_id``, ``quality`` 0 or 1) and their texts.

    Without labels of both classes, or without documents, the model gives every text 0.5.
    """
    sample = labelled_texts(docs, labels, "quality", per_class, [0, 1])
    return QualityModel(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.int64))

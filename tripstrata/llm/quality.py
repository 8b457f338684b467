"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). L1
regularisation keeps most weights at zero. Feature counts are normalised by word count, so a text's
score is a single sparse dot product and does not depend on its length.

Each word is represented by its lowercase form and its word shape (`Word,` is `Aa,`), which also
encodes whether it repeats the previous word. Shapes generalise to words not seen in training. The
features are the unigrams and bigrams of both forms.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from tripstrata.llm.training import sample_ids, train
from tripstrata.llm.words import (
    Words,
    to_bytes_and_offsets,
    iter_chunks,
    extend_hash,
    hash_strings,
    map_texts,
    split_words,
)
from tripstrata.runtime.workspace import materialize

N_FEATURES = 1 << 18
MAX_TRAINING_DOCUMENTS = 20_000
EPOCHS = 3


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser. Its state is `z` followed by `n`, the sum of squared gradients."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, examples: pa.Table, rng: np.random.Generator
    ) -> None:
        """Update `state` in place with one gradient step per example, in random order."""
        z, n = state.reshape(2, -1)
        for chunk in iter_chunks(
            examples.take(rng.permutation(len(examples))).to_batches()
        ):
            words = split_words(chunk["text"])
            features = _features(words, len(z))
            for label, (start, end) in zip(
                chunk["label"].to_numpy(), pairwise(words.offsets)
            ):
                active, counts = np.unique(features[:, start:end], return_counts=True)
                active = np.append(0, active)
                values = np.append(1, counts / max(end - start, 1))
                weights = self.weights(z[active], n[active])
                gradient = (_sigmoid(weights @ values) - label) * values
                sqrt_n_delta = np.sqrt(n[active] + gradient**2) - np.sqrt(n[active])
                z[active] += gradient - sqrt_n_delta / self.alpha * weights
                n[active] += gradient**2


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with a weight per hashed feature. Feature 0 is the intercept."""

    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, for each row's full `text`.

        Null or blank text is scored on the intercept alone. Duplicate rows are scored separately,
        null ids are passed through, and other columns are ignored.
        """
        weights = self.weights

        def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            words = split_words(chunk["text"])
            word_weights = weights[_features(words, len(weights))].sum(axis=0)
            weight_sums = np.bincount(words.owners, word_weights, len(chunk))
            scores = _sigmoid(weights[0] + weight_sums / np.maximum(words.counts, 1))
            return pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        texts = docs.select(col("doc_id").cast("long"), "text")
        return map_texts(texts, score_chunk, "doc_id bigint, score double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    n_features: int = N_FEATURES,
    epochs: int = EPOCHS,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
) -> QualityModel:
    """Train a model to predict the 0/1 column `label_col` of `labels` from each document's text.

    At most `max_documents` labelled ids are sampled by hash. Null labels and null ids are dropped.
    Multiple labels for one id are averaged, and if an id has multiple texts, the lexicographically
    greatest is used. With no training examples, every score is 0.5.
    """
    targets = (
        labels.select("doc_id", col(label_col).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_ids(targets, max_documents)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    state = train(
        materialize(examples, "examples"),
        np.zeros(2 * n_features),
        optimiser.learn,
        epochs,
    )
    return QualityModel(optimiser.weights(*state.reshape(2, -1)).astype(np.float32))


def _features(words: Words, n_features: int) -> np.ndarray:
    """Return a (4, n_words) array of nonzero hashed feature indices."""
    doc_starts = words.offsets[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[doc_starts] = 0
        return shifted

    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[0][words.codes]
    shape_hashes = extend_hash(
        _hash_word_shapes(words.vocabulary)[words.codes],
        word_hashes == lag(word_hashes),
    )
    bigrams = [
        extend_hash(extend_hash(lag(hashes), 1), hashes)
        for hashes in (word_hashes, shape_hashes)
    ]
    high_bits = np.array([word_hashes, shape_hashes, *bigrams]) >> np.uint64(32)
    return ((high_bits * np.uint64(n_features - 1)) >> np.uint64(32)).view(np.int64) + 1


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word after collapsing runs of capitals, other letters or digits to one symbol."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last in (b"AZ", b"az", b"09"):
        char_classes[first : last + 1] = first
    char_classes[128:] = ord("a")
    data, offsets = to_bytes_and_offsets(vocabulary)
    data = char_classes[data]
    word_indices = np.repeat(np.arange(len(vocabulary)), np.diff(offsets))
    run_starts = np.flatnonzero(
        (np.diff(data, prepend=0) != 0) | (np.diff(word_indices, prepend=-1) != 0)
    )
    word_bounds = np.searchsorted(run_starts, offsets)
    run_positions = np.arange(len(run_starts)) - word_bounds[word_indices[run_starts]]
    run_hashes = extend_hash(
        (run_positions * 256 + data[run_starts]).astype(np.uint64), 1
    )
    return np.diff(np.append(np.uint64(0), np.cumsum(run_hashes))[word_bounds])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)

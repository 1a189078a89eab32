"""A toxicity classifier: logistic regression over hashed n-grams, trained with FTRL-Proximal.

Per-feature learning rates let the model learn a rare slur from a few examples while weights for
common words converge. L1 regularization keeps a weight at exactly zero until there is enough
evidence (McMahan et al., 2013). Few of the millions of features get a nonzero weight, and only
those are broadcast. The model is trained on a bounded sample and scores whole documents during the
scan, without a shuffle.
"""

import string
from dataclasses import astuple, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from civiscope.llm.texts import (
    combine_hashes,
    hash_words,
    iter_text_slices,
    apply_text_udf,
    run_ids,
)
from civiscope.llm.training import Sample, sigmoid
from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_SCORE = 0.5

# Word offsets relative to an n-gram's first word: unigrams, bigrams, trigrams and two skip-grams.
GRAMS = ((), (1,), (1, 2), (2,), (3,))

_SMOOTHING_PSEUDOCOUNT = 2
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of ``features`` with nonzero ``weights``. Scores depend only on the text."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    hash_bits: int

    @classmethod
    def fit(
        cls,
        sample: Sample,
        hash_bits: int = 22,
        rate: float = 2.0,
        l1: float = 1.5,
        l2: float = 0.0,
        epochs: int = 3,
    ) -> "ToxicityModel":
        """Train online, one example at a time. If the sample is empty, every score is 0.5."""
        examples = []
        for texts in iter_text_slices(sample.texts):
            text_indices, features = hash_ngrams(texts, hash_bits)
            examples += np.split(
                features, np.searchsorted(text_indices, np.arange(1, len(texts)))
            )
        feature_values = _log_count_ratios(examples, sample.labels, 2**hash_bits)

        optimizer = FtrlProximal(2**hash_bits, rate, l1, l2)
        bias = FtrlProximal(1, rate / 2)
        rng = np.random.default_rng(0)
        for idx in chain.from_iterable(
            rng.permutation(len(examples)) for _ in range(epochs)
        ):
            features = examples[idx].astype(np.intp)
            log_odds = optimizer.weights(features) @ feature_values[
                features
            ] + bias.weights(0)
            error = sigmoid(log_odds) - np.float32(sample.labels[idx])
            optimizer.update(features, error * feature_values[features])
            bias.update(0, error)

        features = optimizer.active()
        weights = optimizer.weights(features) * feature_values[features]
        return cls(
            features, weights, float(bias.weights(0)) + sample.log_odds_shift, hash_bits
        )

    def scores(self, texts: list[bytes]) -> np.ndarray:
        weights = np.zeros(2**self.hash_bits, np.float32)
        weights[self.features] = self.weights
        text_indices, features = hash_ngrams(texts, self.hash_bits)
        return sigmoid(
            np.bincount(text_indices, weights[features], len(texts)) + self.intercept
        )

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability, from 0 to 1, that ``text`` is toxic.

        Null and empty texts are scored by the intercept alone. Each feature counts once per text.
        """
        broadcast_fields = spark.sparkContext.broadcast(astuple(self))
        return apply_text_udf(
            lambda texts: pa.array(
                ToxicityModel(*broadcast_fields.value).scores(texts)
            ),
            "double",
        )


class FtrlProximal:
    """FTRL-Proximal optimizer. Stores two sums per coordinate and derives weights on demand."""

    def __init__(self, size: int, rate: float, l1: float = 0.0, l2: float = 0.0):
        self._rate, self._l1, self._l2 = rate, l1, l2
        self._gradients = np.zeros(size, np.float32)
        self._squares = np.zeros(size, np.float32)

    def weights(self, indices: np.ndarray | int) -> np.ndarray:
        gradient_sums = self._gradients[indices]
        denominator = (1 + np.sqrt(self._squares[indices])) / self._rate + self._l2
        return (
            np.clip(gradient_sums, -self._l1, self._l1) - gradient_sums
        ) / denominator

    def update(self, indices: np.ndarray | int, gradient: np.ndarray) -> None:
        sum_squares = self._squares[indices]
        sigma = (np.sqrt(sum_squares + gradient**2) - np.sqrt(sum_squares)) / self._rate
        self._gradients[indices] += gradient - sigma * self.weights(indices)
        self._squares[indices] = sum_squares + gradient**2

    def active(self) -> np.ndarray:
        """Return the indices of the nonzero weights."""
        return np.flatnonzero(np.abs(self._gradients) > self._l1)


def hash_ngrams(texts: list[bytes], hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct, sorted (text index, feature) pairs as two parallel arrays.

    Unigrams hash to the lower half of the feature space and longer n-grams to the upper half.
    """
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    word_hashes, n_words = hash_words(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in lowercased]
    )
    text_indices, pairs = run_ids(n_words), []
    for gram_type, offsets in enumerate(GRAMS):
        max_offset = max(offsets, default=0)
        n_grams = max(0, len(word_hashes) - max_offset)
        gram_hashes = word_hashes[:n_grams] + np.uint64(gram_type)
        for offset in offsets:
            gram_hashes = combine_hashes(
                gram_hashes, word_hashes[offset : offset + n_grams]
            )
        features = (gram_hashes >> np.uint64(65 - hash_bits)).astype(np.int64)
        features |= (text_indices[:n_grams] << hash_bits) | (
            bool(offsets) << (hash_bits - 1)
        )
        pairs.append(features[text_indices[:n_grams] == text_indices[max_offset:]])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> hash_bits, (pairs & (2**hash_bits - 1)).astype(np.int32)


def _log_count_ratios(
    examples: list[np.ndarray], labels: np.ndarray, size: int
) -> np.ndarray:
    """Compute feature values from the absolute log-count ratio between the two classes.

    This reduces noise in long texts from words common to both classes (Wang and Manning, 2012).
    Values for longer n-grams are halved, so they get a weight only where unigrams are insufficient.
    """
    class_priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    frequencies = np.full((2, size), _SMOOTHING_PSEUDOCOUNT, np.float32)
    for features, label in zip(examples, labels):
        frequencies[label, features] += 1 / class_priors[label]
    feature_values = np.abs(np.log(frequencies[1] / frequencies[0])) / 2
    feature_values[size // 2 :] /= 2
    return feature_values

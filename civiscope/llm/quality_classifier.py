"""A quality classifier by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. Every passage is encoded, a gated
attention layer learns which passages matter, and their weighted mean is scored (Ilse, Tomczak and
Welling, 2018). The model has a few thousand weights. It is fitted on a bounded sample and then
scores whole documents in the scan, with no shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from civiscope.llm.passages import extract_passage_features
from civiscope.llm.texts import (
    iter_text_slices,
    apply_text_udf,
    run_ids,
    positions_in_runs,
    run_offsets,
)
from civiscope.llm.training import Sample, sigmoid
from civiscope.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_SCORE = 0.3

_BATCH_SIZE = 64


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ForwardPass:
    """The network applied to bags, given as their passages' features and their sizes."""

    def __init__(self, weights: Weights, features: np.ndarray, sizes: np.ndarray):
        self.weights, self.features = weights, features
        firsts = run_offsets(sizes)
        self.bag_of = run_ids(sizes)
        self.encoded = np.tanh(features @ weights.encoder + weights.encoder_bias)
        self.content = np.tanh(self.encoded @ weights.content)
        self.gate = sigmoid(self.encoded @ weights.gate)
        relevance = (self.content * self.gate) @ weights.attention
        strength = np.exp(
            relevance - np.maximum.reduceat(relevance, firsts)[self.bag_of]
        )
        self.attention = strength / np.add.reduceat(strength, firsts)[self.bag_of]
        self.pooled = np.add.reduceat(self.attention[:, None] * self.encoded, firsts)
        self.log_odds = self.pooled @ weights.output + weights.output_bias

    def gradients(self, labels: np.ndarray) -> Weights:
        """The gradient of the mean log loss."""
        weights, bag_of = self.weights, self.bag_of
        error = (sigmoid(self.log_odds) - labels) / len(labels)
        share = error[bag_of] * self.attention
        by_relevance = share * ((self.encoded - self.pooled[bag_of]) @ weights.output)
        by_product = np.outer(by_relevance, weights.attention)
        by_content = by_product * self.gate * (1 - self.content**2)
        by_gate = by_product * self.content * self.gate * (1 - self.gate)
        by_encoded = (1 - self.encoded**2) * (
            np.outer(share, weights.output)
            + by_content @ weights.content.T
            + by_gate @ weights.gate.T
        )
        return Weights(
            encoder=self.features.T @ by_encoded,
            encoder_bias=by_encoded.sum(axis=0),
            content=self.encoded.T @ by_content,
            gate=self.encoded.T @ by_gate,
            attention=by_relevance @ (self.content * self.gate),
            output=error @ self.pooled,
            output_bias=error.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Only the text is an input of its scores."""

    weights: Weights
    feature_means: np.ndarray
    passage_words: int

    @classmethod
    def fit(
        cls,
        sample: Sample,
        passage_words: int = 64,
        hidden_units: int = 16,
        steps: int = 800,
        learning_rate: float = 0.02,
        weight_decay: float = 1e-4,
    ) -> "QualityModel":
        """Fit all layers together with Adam. From an empty sample every score is 0.5."""
        slices = iter_text_slices(sample.texts) if len(sample.texts) else [[b""]]
        parts = (extract_passage_features(texts, passage_words) for texts in slices)
        features, sizes = map(np.concatenate, zip(*parts))
        means = features.mean(axis=0, dtype=float)
        firsts = run_offsets(sizes)

        random = np.random.default_rng(0)
        weights = init_weights(features.shape[1], hidden_units, random)
        moments = [(np.zeros_like(each), np.zeros_like(each)) for each in weights]
        for step in range(1, steps + 1 if len(sample.labels) else 0):
            bags = random.integers(len(sizes), size=_BATCH_SIZE)
            rows = np.repeat(firsts[bags], sizes[bags]) + positions_in_runs(sizes[bags])
            found = ForwardPass(weights, features[rows] - means, sizes[bags])
            rate = learning_rate * min(1, 2 * (1 - step / (steps + 1)))
            for weight, gradient, moment in zip(
                weights, found.gradients(sample.labels[bags]), moments
            ):
                weight -= rate * _adam_direction(
                    gradient + weight_decay * weight, *moment, step
                )
        bias = weights.output_bias + sample.log_odds_shift
        return cls(weights._replace(output_bias=bias), means, passage_words)

    def explain(self, texts: list[bytes]) -> ForwardPass:
        """The ``log_odds`` of some texts, and the ``attention`` paid to each of their passages."""
        features, sizes = extract_passage_features(texts, self.passage_words)
        return ForwardPass(self.weights, features - self.feature_means, sizes)

    def score(self) -> Column:
        """The chance, from 0 to 1, that ``text`` is good. Null or empty, it is an empty passage."""
        return apply_text_udf(
            lambda texts: pa.array(sigmoid(self.explain(texts).log_odds)), "double"
        )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """The rows, unchanged, whose text scores at least ``min_score``.

    A null text is scored as an empty one, and rows that repeat stay or go together.
    """
    return documents.where(model.score() >= min_score)


def init_weights(
    n_features: int, hidden_units: int, random: np.random.Generator
) -> Weights:
    def layer(*shape: int) -> np.ndarray:
        return random.normal(scale=shape[0] ** -0.5, size=shape)

    return Weights(
        encoder=layer(n_features, hidden_units),
        encoder_bias=np.zeros(hidden_units),
        content=layer(hidden_units, hidden_units),
        gate=layer(hidden_units, hidden_units),
        attention=layer(hidden_units),
        output=np.zeros(hidden_units),
        output_bias=np.zeros(1),
    )


def _adam_direction(
    gradient: np.ndarray, mean: np.ndarray, mean_square: np.ndarray, step: int
) -> np.ndarray:
    """Update the running moments in place, and return the step that they suggest."""
    mean += 0.1 * (gradient - mean)
    mean_square += 0.001 * (gradient**2 - mean_square)
    return mean / (1 - 0.9**step) / (np.sqrt(mean_square / (1 - 0.999**step)) + 1e-8)

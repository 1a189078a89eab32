"""Test the quality and toxicity classifiers' held-out accuracy, gradients and update rules."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from civiscope.llm import jobs
from civiscope.llm.passages import extract_passage_features
from civiscope.llm.quality_classifier import (
    ForwardPass,
    QualityModel,
    Weights,
    init_weights,
)
from civiscope.llm.toxicity import FtrlProximal, ToxicityModel
from civiscope.llm.training import Sample, draw_sample, sigmoid
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_dataframe,
    make_document_rows,
    prose,
    read,
    generate_words,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
JOBS = {"quality": jobs.quality_scores, "toxic": jobs.toxicity_scores}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_sample(make_text, count: int) -> Sample:
    labels = np.arange(count) % 2
    return Sample(
        pa.array([make_text(seed, label) for seed, label in enumerate(labels)]), labels
    )


def with_spam(seed: int, is_good: bool, n_passages: int = 6) -> str:
    """Generate synthetic text, replacing one passage with spam unless ``is_good`` is true."""
    passages = [prose(f"{seed}/{index}", 64) for index in range(n_passages)]
    if not is_good:
        passages[seed % n_passages] = " ".join(
            f"{word.upper()}!!" for word in generate_words(seed, 64)
        )
    return "\n".join(passages)


def with_insult(seed: int, is_toxic: bool) -> str:
    """Generate synthetic text with a 1-skip bigram whose word order determines toxicity."""
    first, last = ("you", "turnip") if is_toxic else ("turnip", "you")
    return f"{prose(seed, 30)} {first} {seed}, {last}. {prose(-seed, 30)}"


@pytest.mark.parametrize(
    ("label", "threshold", "min_recall"), [("quality", 0.3, 0.97), ("toxic", 0.5, 0.85)]
)
def test_held_out_accuracy(spark, large_dir, label, threshold, min_recall):
    scored = JOBS[label](spark, large_dir).collect()
    true_labels = {row["doc_id"]: row[label] for row in read(large_dir, "labels")}
    assert len(scored) == pq.read_metadata(f"{large_dir}/documents.parquet").num_rows
    for row in scored:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == is_held_out(row.doc_id)
    held_out = [row for row in scored if row.held_out]
    for target, required_recall in ((0, 0.97), (1, min_recall)):
        hits = [
            row.predicted == target
            for row in held_out
            if true_labels.get(row.doc_id) == target
        ]
        assert sum(hits) >= required_recall * len(hits) > 0


def test_training_sample_excludes_held_out_labels(spark, small_dir):
    sample = jobs.training_sample(spark, small_dir, "quality")
    texts = {row["doc_id"]: row["text"] for row in read(small_dir, "documents")}
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == sorted(
        (texts[row["doc_id"]], row["quality"])
        for row in read(small_dir, "labels")
        if not is_held_out(row["doc_id"])
    )


def test_sample_respects_limits_and_corrects_sampling_bias(spark):
    rows = make_document_rows(["ten bytes."] * 200 + ["x" * 1000]) + EDGE_CASE_ROWS
    labels = [(doc_id, int(doc_id >= 190)) for doc_id in range(201)]
    labels += [(None, 1), (5, None), (6, 2), (777, 1), (199, 0), (9001, 1)]
    sample = draw_sample(
        make_dataframe(spark, rows),
        make_dataframe(spark, labels, LABEL_SCHEMA),
        50,
        300,
    )
    assert np.bincount(sample.labels).tolist() == [30, 11]
    assert sample.log_odds_shift == pytest.approx(math.log(31 / 191 * 13 / 12))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(size=param.shape) for param in init_weights(4, 3, rng))
    )
    features = rng.normal(size=(8, 4))
    sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_loss():
        probs = sigmoid(ForwardPass(weights, features, sizes).log_odds)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for weight, gradient in zip(
        weights, ForwardPass(weights, features, sizes).gradients(labels)
    ):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            weight[index] -= 1e-7


def test_attention_locates_spam_passage_from_document_labels():
    model = QualityModel.fit(make_sample(with_spam, 200), steps=300)
    for seed in range(1000, 1012):
        result = model.explain(
            [with_spam(seed, False).encode(), with_spam(seed, True).encode()]
        )
        assert result.log_odds[0] < -2 and result.log_odds[1] > 2
        assert result.attention[:6].argmax() == seed % 6
    assert (
        model.explain([with_spam(299, False, 300).encode()]).attention.argmax() == 299
    )


def test_passage_features_are_independent_of_batching():
    texts = [(text or "").encode() for _, text, _ in EDGE_CASE_ROWS]
    batched, sizes = extract_passage_features(texts, 64)
    assert sizes.tolist() == [
        max(1, math.ceil(len(text.split()) / 64)) for text in texts
    ]
    unbatched = np.concatenate(
        [extract_passage_features([text], 64)[0] for text in texts]
    )
    np.testing.assert_array_equal(batched, unbatched)


def test_ftrl_weight_stays_zero_until_gradients_exceed_l1_penalty():
    learner = FtrlProximal(2, rate=0.5, l1=1.0)
    learner.update(np.array([0, 1]), np.array([-0.6, 1.0]))
    assert learner.active().tolist() == []
    learner.update(np.array([0]), np.array([-0.8]))
    assert learner.weights(np.array([0, 1])).tolist() == pytest.approx(
        [0.4 * 0.5 / 2, 0]
    )


def test_toxicity_model_is_sparse_and_detects_skip_grams_at_any_position():
    model = ToxicityModel.fit(make_sample(with_insult, 400))
    unseen_texts = [with_insult(seed, seed % 2).encode() for seed in range(1000, 1040)]
    assert (model.scores(unseen_texts) >= 0.5).tolist() == [False, True] * 20
    assert len(model.features) < 50
    assert model.scores([f"{prose(0, 50_000)} YOU old TURNIP!".encode()])[0] > 0.5
    assert model.scores([b"you", b"old", b"turnip"]).max() < 0.6


@pytest.mark.parametrize("n_examples", [0, 1, 40])
def test_scores_edge_cases_with_little_or_no_training_data(
    spark, tiny_arrow_batches, n_examples
):
    quality = QualityModel.fit(make_sample(with_spam, n_examples), steps=20)
    toxicity = ToxicityModel.fit(make_sample(with_insult, n_examples))
    scored = (
        make_dataframe(spark, EDGE_CASE_ROWS)
        .select("text", quality.score(), toxicity.score(spark))
        .collect()
    )
    assert len(scored) == len(EDGE_CASE_ROWS)
    for text, *scores in scored:
        batch = [(text or "").encode()]
        expected = [*sigmoid(quality.explain(batch).log_odds), *toxicity.scores(batch)]
        assert scores == pytest.approx(expected if n_examples else [0.5, 0.5])

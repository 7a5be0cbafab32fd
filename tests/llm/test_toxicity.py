import random
import zlib
from collections import Counter
from math import log
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm import queries
from feedmill.llm.corpus import read_corpus
from feedmill.llm.pu_learning import SparseMatrix, fit_non_negative, sigmoid
from feedmill.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from feedmill.llm.word_features import extract_word_features
from tests.llm import support
from tests.llm.support import collect_by_id, documents, create_df, prose

# Synthetic placeholders for abusive words.
STEMS = ["grobnak", "zarkle", "vorsh"]


def generate_toxic_text(rng):
    toxic_words = (
        rng.choice(STEMS) + rng.choice(["", "s", "ing", "ish"]) for _ in range(3)
    )
    return " ".join(f"{prose(rng, rng.randint(3, 30))} {word}" for word in toxic_words)


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus in which every fifth document is toxic."""
    rng = random.Random(0)
    return documents(
        spark,
        [prose(rng, 50) if i % 5 else generate_toxic_text(rng) for i in range(1500)],
    )


@pytest.fixture(scope="module")
def model(docs):
    return train_toxicity(
        docs.filter("doc_id % 15 = 0"), docs, 0.2, TrainingConfig(max_examples=1000)
    )


def test_flags_unlabelled_toxic_documents(docs, model):
    flagged_df = score_toxicity(docs, model).filter("predicted = 1")
    assert sorted(collect_by_id(flagged_df)) == list(range(0, 1500, 5))


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # Use randomly generated words as placeholders for abusive ones.
    rng = random.Random(2)
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(20_700)]
    toxic_words = words[:700]
    benign_words = words[700:]
    positives_df, corpus_df = (
        documents(spark, toxic_words * 8 + extra) for extra in ([], benign_words)
    )
    model = train_toxicity(positives_df, corpus_df, 5600 / 25_600)
    assert (model.scores(pa.array(toxic_words)) > 0.5).all()
    assert (model.scores(pa.array(benign_words)) > 0.5).mean() < 0.01


def test_model_is_independent_of_pass_count(docs, model):
    config = TrainingConfig(max_examples=1000, candidates_per_pass=20)
    retrained = train_toxicity(docs.filter("doc_id % 15 = 0"), docs, 0.2, config)
    assert (
        len(retrained.features) > 20
        and retrained.features.tolist() == model.features.tolist()
    )
    assert retrained.weights.tolist() == model.weights.tolist()


def test_feature_selection_matches_count_based_reference(docs, model):
    rows = [
        (row.doc_id, set(extract_word_features(pa.array([row.text]))[0]))
        for row in docs.collect()
    ]
    corpus_counts = Counter(feature for _, features in rows for feature in features)
    positive_counts = Counter(
        feature for doc_id, features in rows if doc_id % 15 == 0 for feature in features
    )

    def is_informative(feature):
        observed = positive_counts[feature]
        expected = corpus_counts[feature] * 100 / 1500
        deviance = 2 * (observed * log(observed / expected) - observed + expected)
        return observed >= 4 and 0.2 * (observed / expected) >= 0.6 and deviance >= 10

    assert model.features.tolist() == sorted(filter(is_informative, positive_counts))


def test_training_matches_dense_numerical_gradient_reference():
    rng = np.random.default_rng(0)
    prior = 0.6
    penalty = 0.01
    clamped_steps = 0
    dense = [
        rng.random((30, 5)) * (rng.random((30, 5)) < density) for density in (0.9, 0.1)
    ]

    def objective(weights, is_clamped):
        positive, unlabelled = (
            sigmoid(matrix @ weights[:-1] + weights[-1]).mean() for matrix in dense
        )
        negative_risk = unlabelled - prior * positive
        risk = -negative_risk if is_clamped else prior * (1 - positive) + negative_risk
        return risk + penalty / 2 * (weights[:-1] ** 2).sum(), negative_risk < 0

    weights, moment1, moment2 = np.zeros((3, 6))
    for step in range(1, 61):
        clamped_steps += (is_clamped := objective(weights, False)[1])
        loss_plus, loss_minus = (
            np.array(
                [
                    objective(weights + shift, is_clamped)[0]
                    for shift in epsilon * np.eye(6)
                ]
            )
            for epsilon in (1e-6, -1e-6)
        )
        gradient = (loss_plus - loss_minus) / 2e-6
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights = weights - 0.1 * moment1 / (1 - 0.9**step) / np.sqrt(
            moment2 / (1 - 0.99**step)
        )
        weights[:-1] = weights[:-1].clip(0)
    sparse = (
        SparseMatrix(30, *matrix.nonzero(), matrix[matrix.nonzero()])
        for matrix in dense
    )
    fitted = fit_non_negative(*sparse, 5, prior, penalty, steps=60)
    assert fitted == pytest.approx(weights, abs=1e-4)
    assert 0 < clamped_steps < 60


def test_long_text_is_flagged_only_with_toxic_suffix(model):
    rng = random.Random(1)
    long_text = " ".join([prose(rng, 300)] * 400)
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} {generate_toxic_text(rng).upper()}!"])
    )
    assert clean_score < 0.5 < toxic_score


def test_negative_class_risk_is_clamped_at_zero():
    """Each example has a unique feature, so an unclamped risk estimate would reach -0.5."""
    positive, unlabelled = (
        SparseMatrix(40, np.arange(40), np.arange(40) + offset, np.ones(40))
        for offset in (0, 40)
    )
    weights = fit_non_negative(positive, unlabelled, 80, prior=0.5, penalty=0)
    losses = [
        sigmoid(matrix.margins(weights)).mean() for matrix in (positive, unlabelled)
    ]
    assert losses[1] - 0.5 * losses[0] > -0.05


def test_toxicity_scores_meet_holdout_precision_and_recall(spark):
    data_dir = support.get_sample_data_dir("sf0.1")
    scored = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert len(scored) == read_corpus(spark, data_dir, "documents").count()
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = read_corpus(spark, data_dir, "labels").collect()
    pairs = [
        (toxic, scored[key].predicted) for key, toxic in labels if scored[key].held_out
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.95
    )


def test_holdout_null_and_duplicate_labels_do_not_affect_model(spark, docs):
    labels_df = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    flipped_df = labels_df.selectExpr(
        "doc_id", f"IF({queries.HOLDOUT_CONDITION}, 1 - toxic, toxic) AS toxic"
    )
    nulls_df = create_df(spark, "doc_id BIGINT, toxic INT", [(None, 1), (1, None)])
    noisy_df = flipped_df.union(flipped_df).union(nulls_df)
    baseline, retrained = (
        queries.fit_toxicity_model(docs, df) for df in (labels_df, noisy_df)
    )
    assert (
        len(baseline.features)
        and baseline.features.tolist() == retrained.features.tolist()
    )
    assert baseline.weights.tolist() == retrained.weights.tolist()


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [(None, text) for text in support.EDGE_CASE_TEXTS * 2]
    df = create_df(spark, "doc_id BIGINT, text STRING", rows)
    scored_df = score_toxicity(
        support.with_conflicting_columns(df, "Score", "predicted"), model
    )
    assert scored_df.columns == ["doc_id", "text", "score", "predicted"]
    assert [row.predicted for row in scored_df.collect() if 0 <= row.score < 0.5] == [
        0
    ] * len(rows)


def test_scores_default_to_prior_without_training_examples(spark, docs):
    empty_df = documents(spark, [])
    for inputs in [
        (empty_df, docs),
        (docs, empty_df),
        (documents(spark, [None, ""]), docs),
    ]:
        model = train_toxicity(*inputs, 0.25)
        assert model.scores(pa.array(["", "any words"])) == pytest.approx([0.25, 0.25])
    assert score_toxicity(empty_df, model).collect() == []

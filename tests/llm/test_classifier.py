import random
from math import ceil
from string import ascii_lowercase

import numpy as np
import pytest

from dockflow.llm.classifier import cotraining, logistic
from dockflow.llm.classifier.cotraining import CoTrainingSettings, classify_quality
from dockflow.llm.classifier.features import extract_features, to_feature_matrix
from dockflow.llm.classifier.logistic import Logistic, fit_logistic, sigmoid
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, make_text

LABELS_SCHEMA = "doc_id bigint, label int"


def made_up_page(n: int) -> tuple:
    """Build a synthetic page. Every fourth is corrupted and comes from two of the eight sites."""
    words = make_text(60 + n % 90, n).split(" ")
    corrupted = ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:2] * 60)]
    return n, " ".join(words) if n % 4 else corrupted[n % 3], "aa", f"site{n % 8}"


def topical_pages(spark):
    """Build synthetic pages and seed labels, with odd IDs as the positive class. Each class has
    eight topics and eight sites in all combinations, but the 20 labelled pages cover one of each.
    """

    def make_page(n: int) -> tuple:
        rng = random.Random(n)
        topic, site = (n % 2 + 2 * rng.randrange(8 if n >= 20 else 1) for _ in range(2))
        topic_rng = random.Random(topic)
        words = ["".join(topic_rng.choices(ascii_lowercase, k=6)) for _ in range(6)]
        return (
            n,
            " ".join(rng.choices(words, k=rng.randrange(40, 60))),
            "aa",
            f"site{site}",
        )

    return documents(spark, map(make_page, range(800))), make_df(
        spark, LABELS_SCHEMA, enumerate([0, 1] * 10)
    )


def test_views_exchange_pseudo_labels_and_detect_unlabelled_low_quality_docs(
    spark, monkeypatch
):
    original_fit, train_sets = cotraining._fit, []
    monkeypatch.setattr(
        cotraining, "_fit", lambda rows: train_sets.append(rows) or original_fit(rows)
    )
    docs = documents(spark, [*map(made_up_page, range(600)), *EDGE_CASE_TEXTS])
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(150)])
    scores = collect_by_id(
        classify_quality(
            docs, labels, CoTrainingSettings(max_labelled=100, per_exchange=40)
        )
    )

    assert sum(scores[n]["kept"] == (n % 4 > 0) for n in range(150, 600)) >= 0.98 * 450
    assert all(0 <= row["score"] <= 1 for row in scores.values())
    assert not any(scores[n]["kept"] for n in (600, 601, 602))

    assert (
        len(train_sets[0])
        < 100
        < len(train_sets[1])
        < len(train_sets[2])
        < len(train_sets[3])
    )
    pseudo_labelled = [
        row for row in train_sets[-1].to_pylist() if row["teacher"] != "labels"
    ]
    assert {row["teacher"] for row in pseudo_labelled} == {"content", "metadata"}
    assert min(row["doc_id"] for row in pseudo_labelled) >= 150
    assert all(
        row["label"] == (row["doc_id"] % 4 > 0)
        for row in pseudo_labelled
        if row["doc_id"] < 600
    )


def test_metadata_view_is_independent_of_text_content(spark):
    texts = ["Plain words here.\n\nAnd more.", "$$$ 4 U!!! ##|###\n\n111111111"]
    features = extract_features(documents(spark, texts), ("source",)).toArrow()
    assert len(features["metadata"].unique()) == 1 < len(features["content"].unique())


def test_co_training_improves_accuracy_with_few_labels(spark):
    def accuracy(exchanges: int) -> float:
        settings = CoTrainingSettings(exchanges=exchanges, per_exchange=80)
        scores = collect_by_id(classify_quality(*topical_pages(spark), settings))
        return np.mean([row["kept"] == n % 2 for n, row in scores.items()])

    assert accuracy(0) < 0.8 and accuracy(3) > 0.97


def test_scores_match_reference_co_training(spark):
    docs, labels = topical_pages(spark)
    features = (
        extract_features(docs, CoTrainingSettings.tags).toArrow().sort_by("doc_id")
    )
    views = [to_feature_matrix(features, view) for view in ("content", "metadata")]
    holdout = [0, 1, 10, 11]
    train_labels = [{n: n % 2 for n in range(20) if n not in holdout} for _ in views]

    def fit_models() -> list[Logistic]:
        return [
            fit_logistic(x[[*y]], np.array([*y.values()]))
            for x, y in zip(views, train_labels)
        ]

    for _ in range(2):
        unlabelled = sorted(set(range(20, 800)).difference(*train_labels))
        logits = [model.log_odds(x) for x, model in zip(views, fit_models())]
        for teacher_logits, student_logits, student_labels in zip(
            logits, logits[::-1], train_labels[::-1]
        ):
            for label, sign in (1, 1), (0, -1):
                confident = [
                    n
                    for n in unlabelled
                    if sign * teacher_logits[n] >= np.log(9) > -sign * student_logits[n]
                ]
                most_confident = sorted(
                    confident, key=lambda n: -sign * teacher_logits[n]
                )[: ceil(31 / 2)]
                student_labels |= dict.fromkeys(most_confident, label)
    holdout_labels = np.array(holdout) % 2
    logits = sum(
        model.calibrated(x[holdout], holdout_labels).log_odds(x)
        for x, model in zip(views, fit_models())
    )
    scores = classify_quality(
        docs, labels, CoTrainingSettings(exchanges=2, per_exchange=31)
    )
    assert_same_rows(
        scores.select("doc_id", "score"), enumerate(sigmoid(logits).tolist()), 1e-3
    )


def test_pseudo_labels_break_ties_by_id_and_skip_view_conflicts(spark):
    rows = [(n, 3.0 * (n <= 40), -3.0 * (n > 20)) for n in range(90, 0, -1)]
    scored_df = make_df(spark, "doc_id bigint, content double, metadata double", rows)
    labelled = make_df(spark, LABELS_SCHEMA, [(2, 1)]).toArrow()
    pseudo_labels = cotraining._select_pseudo_labels(
        scored_df, labelled, 0.5, CoTrainingSettings(per_exchange=4)
    )
    expected = [
        (1, 1, "content"),
        (3, 1, "content"),
        (41, 0, "metadata"),
        (42, 0, "metadata"),
    ]
    assert_same_rows(pseudo_labels, expected)


def test_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_STEPS", 2)
    with pytest.raises(ArithmeticError):
        fit_logistic(np.eye(2), np.array([0.0, 1.0]))


def test_single_class_labels_yield_smoothed_prior(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "d")]
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (9, 0), (None, 0)],
    )
    scores = classify_quality(docs, labels).select("doc_id", "score", "kept")
    assert_same_rows(scores, [(n, 2 / 3, n != 4) for n in (1, 1, 2, 3, 4)])


def test_fit_recovers_coefficients_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 2, (20_000, 2))
    labels = (rng.random(20_000) < sigmoid(features @ [1, -0.5] - 1)).astype(float)
    overconfident = Logistic(np.array([10, -5.0]), 3)
    for model in fit_logistic(features, labels), overconfident.calibrated(
        features, labels
    ):
        assert [*model.weights, model.bias] == pytest.approx([1, -0.5, -1], abs=0.1)

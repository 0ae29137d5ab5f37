"""Co-training (Blum and Mitchell, 1998) of a content classifier and a metadata classifier.

Both are first fitted on the labelled documents. In each round, both score every unlabelled document,
and each adds its most confident predictions to the other's training set as pseudo-labels, unless
the other confidently disagrees. A weak view can therefore fill the gaps of a strong one, but not
override it. Finally, each model is calibrated on held-out labels. The views share no features, so
their evidence is summed in log-odds space.

Feature extraction and scoring run on the executors. The models are fitted only on a bounded sample
of the labelled rows and a bounded number of pseudo-labelled rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import permutations
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.classifier.features import (
    VIEW_DIMENSIONS,
    extract_features,
    to_feature_matrix,
)
from dockflow.llm.classifier.logistic import Logistic, fit_logistic
from dockflow.llm.documents import DOC_KEY
from dockflow.llm.staging import stage
from dockflow.sources.tables import create_local_dataframe

Models = dict[str, Logistic]

# Every fifth labelled row of each class is held out for calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class CoTrainingSettings:
    """Configuration for the quality classifier.

    Attributes:
        tags: The categorical columns that the metadata view reads. Null is its own category.
        max_labelled: The maximum number of labelled rows to fit on, sampled by a hash of their id.
        exchanges: The number of rounds in which the views exchange pseudo-labels.
        per_exchange: The maximum number of pseudo-labels per view and round, split between the
            classes in the same proportions as the labels.
        min_confidence: The minimum predicted probability for a pseudo-label.
        threshold: The score at or above which a document is kept.
    """

    tags: tuple[str, ...] = ("source", "lang")
    max_labelled: int = 20_000
    exchanges: int = 3
    per_exchange: int = 1000
    min_confidence: float = 0.9
    threshold: float = 0.5


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Score every document, training on ``labels`` with a ``doc_id`` and a ``label`` of 1 (good) or 0.

    Null labels, labels of unknown documents and conflicting labels are ignored. Unless both classes
    are labelled no model can be fitted, and every score is the smoothed fraction of positive labels.
    A text without words is never kept. Duplicate rows are each scored, and ties between equally
    confident pseudo-labels are broken by id. A task needs about 20 times the longest text in memory.

    Returns:
        Per row: its key, ``content_score``, ``metadata_score``, their combined ``score`` (all
        probabilities of the positive class) and ``kept``.
    """
    features = stage(extract_features(docs, settings.tags))
    models, prior = co_train(features, labels, settings)
    scored = _predict_log_odds(features, models)

    def to_probability(log_odds: Column) -> Column:
        return 1 / (1 + F.exp(-log_odds))

    score = to_probability(F.col("content") + F.col("metadata") - prior)
    return scored.select(
        *DOC_KEY,
        *(
            to_probability(F.col(view)).alias(f"{view}_score")
            for view in VIEW_DIMENSIONS
        ),
        score.alias("score"),
        ((score >= settings.threshold) & (F.col("n_words") > 0)).alias("kept"),
    )


def co_train(
    features: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> tuple[Models, float]:
    """Return a calibrated model for each view of `extract_features`, and the shared prior log-odds."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    # The labels can grow with the corpus, so they are never broadcast.
    consistent_labels = consistent_labels.hint("merge")
    labelled_ids = features.select("doc_id").join(consistent_labels, "doc_id")
    sampled_ids = (
        labelled_ids.orderBy(F.xxhash64("doc_id"))
        .limit(settings.max_labelled)
        .distinct()
    )
    sample = _collect_features(
        features, sampled_ids.withColumn("teacher", F.lit("labels")).collect()
    )
    targets = sample["label"].to_numpy()
    positives = np.flatnonzero(targets == 1)
    negatives = np.flatnonzero(targets == 0)
    prior = log((len(positives) + 1) / (len(negatives) + 1))
    if len(positives) == 0 or len(negatives) == 0:
        return {
            view: Logistic(np.zeros(n), prior) for view, n in VIEW_DIMENSIONS.items()
        }, prior

    holdout_mask = np.zeros(len(sample), bool)
    if min(len(positives), len(negatives)) >= _CALIBRATION_STRIDE:
        holdout_mask[positives[::_CALIBRATION_STRIDE]] = holdout_mask[
            negatives[::_CALIBRATION_STRIDE]
        ] = True
    training = sample.filter(~holdout_mask)
    calibration = sample.filter(holdout_mask)

    models = _fit(training)
    unlabelled = stage(features.join(consistent_labels, "doc_id", "left_anti"))
    for _ in range(settings.exchanges):
        pseudo_labels = _select_pseudo_labels(
            _predict_log_odds(unlabelled, models), training, targets.mean(), settings
        )
        if not pseudo_labels:
            break
        training = pa.concat_tables(
            [training, _collect_features(unlabelled, pseudo_labels)]
        )
        models = _fit(training)
    if holdout_mask.any():
        for view, model in models.items():
            models[view] = model.calibrated(
                to_feature_matrix(calibration, view), targets[holdout_mask]
            )
    return models, prior


def _fit(training: pa.Table) -> Models:
    """Fit each view on the true labels and the other view's pseudo-labels, never on its own."""
    models = {}
    for view in VIEW_DIMENSIONS:
        rows = training.filter(training["teacher"].to_numpy() != view)
        models[view] = fit_logistic(
            to_feature_matrix(rows, view), rows["label"].to_numpy()
        )
    return models


def _predict_log_odds(features: DataFrame, models: Models) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = {
                view: model.log_odds(to_feature_matrix(batch, view))
                for view, model in models.items()
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*DOC_KEY, "n_words")} | log_odds
            )

    schema = "doc_id long, text_hash int, n_words long, content double, metadata double"
    return features.mapInArrow(score_batches, schema)


def _select_pseudo_labels(
    scored: DataFrame,
    training: pa.Table,
    positive_rate: float,
    settings: CoTrainingSettings,
) -> list[tuple]:
    """Return the id, pseudo-label and teacher view of each view's most confident unused rows."""
    training_ids = scored.sparkSession.createDataFrame(training.select(["doc_id"]))
    candidates = stage(scored.join(F.broadcast(training_ids), "doc_id", "left_anti"))
    min_log_odds = log(settings.min_confidence / (1 - settings.min_confidence))
    selections = []
    for view, other_view in permutations(VIEW_DIMENSIONS):
        for label, sign, class_fraction in (
            (1.0, 1, positive_rate),
            (0.0, -1, 1 - positive_rate),
        ):
            confidence = sign * F.col(view)
            opposing_confidence = -sign * F.col(other_view)
            eligible = candidates.where(
                (confidence >= min_log_odds) & (opposing_confidence < min_log_odds)
            )
            ranked = eligible.orderBy(confidence.desc(), "doc_id")
            top = ranked.limit(ceil(class_fraction * settings.per_exchange))
            selections.append(top.select("doc_id", F.lit(label), F.lit(view)))
    return reduce(DataFrame.union, selections).collect()


def _collect_features(features: DataFrame, label_rows: list[tuple]) -> pa.Table:
    """Collect one feature row per entry of the bounded ``label_rows``, in deterministic order."""
    labels = create_local_dataframe(
        features.sparkSession, label_rows, "doc_id long, label double, teacher string"
    )
    grouped = features.join(F.broadcast(labels), "doc_id").groupBy(*labels.columns)
    deduplicated = grouped.agg(F.min(F.struct(*VIEW_DIMENSIONS)).alias("views"))
    table = deduplicated.select(*labels.columns, "views.*").toArrow()
    return table.sort_by([("doc_id", "ascending"), ("teacher", "ascending")])

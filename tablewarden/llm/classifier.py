"""Document quality classifier co-trained on two feature views (Blum and Mitchell, 1998).

A content model and a page model are first fitted on the labelled documents. In each round, both
score every unlabelled document, and each is retrained with a sample of the other's high-confidence
pseudo-labels. Held-out labelled documents are used to calibrate and blend the two models.

Training scans the texts once. Scoring always covers all documents and runs on the executors. Only
the small models are fitted on the driver, using sample sizes bounded by `CoTrainingConfig`.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when
from pyspark.sql.types import DoubleType, StructField, StructType

from tablewarden.llm.corpus import store, deterministic_uniform
from tablewarden.llm.views import (
    VIEWS,
    VIEW_DIMENSIONS,
    extract_features,
    describe_block,
    to_feature_matrix,
    get_view_input_columns,
)
from tablewarden.llm.words import iter_text_blocks
from tablewarden.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

_CALIBRATION_SHARE = 0.25
_VIEW_L2_PENALTY = 0.1
_CALIBRATION_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50

# Samples are stored as bytes and converted to floating point in batches of this many rows.
_BATCH_ROWS = 1024

# Returns the same (features, labels) batches on every call.
BatchLoader = Callable[[], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Attributes:
        rounds: number of rounds in which the views exchange pseudo-labels.
        confidence: minimum calibrated probability for a view to assign a pseudo-label.
        per_round: maximum number of pseudo-labels passed in each direction per round.
        max_labelled: maximum number of labelled documents to use, sampled at random.
    """

    rounds: int = 3
    confidence: float = 0.95
    per_round: int = 1000
    max_labelled: int = 20_000


DEFAULT_TRAINING_CONFIG = CoTrainingConfig()


class LogisticModel(NamedTuple):
    """Weights and bias of a logistic regression model."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive (good quality) class for each row."""
        return features @ self.weights + self.bias


class QualityModel(NamedTuple):
    """Calibrated per-view models, their `blend`, and the pseudo-label count each `received`."""

    views: Mapping[str, LogisticModel]
    blend: LogisticModel
    received: Mapping[str, int]

    def scores(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return the probability of good quality for each view, plus the blended `score`."""
        view_logits = _predict_view_log_odds(self.views, batch)
        has_words = np.asarray(batch["has_words"])
        logits_by_name = {
            f"{view}_score": logits for view, logits in zip(self.views, view_logits.T)
        }
        logits_by_name["score"] = self.blend.log_odds(view_logits)
        return {
            name: _sigmoid(logits) * has_words
            for name, logits in logits_by_name.items()
        }


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = DEFAULT_TRAINING_CONFIG,
    min_score: float = 0.5,
) -> DataFrame:
    """Train the classifier on `docs` and score every row.

    Texts that are null or have no words are excluded from training, score 0 and are not kept. Null
    metadata is treated as its own category. Duplicate rows and rows with a null id are also scored.
    If there are no labels, every text with words scores 0.5. Extra columns are ignored.

    Args:
        labels: `doc_id` and `quality` (1 for good, 0 for bad, null for unlabelled). Conflicting
            labels resolve to bad.
        metadata_cols: columns of `docs` used as categorical features in the page view.
        min_score: minimum score required to keep a document.

    Returns:
        `doc_id`, the probabilities `content_score`, `page_score` and `score`, and the `kept` flag.
    """
    features_df = store(extract_features(docs, metadata_cols))
    with scratch_scope():
        model = co_train(features_df, labels, training)
    scored_df = score_views(features_df, model)
    is_kept = _passes_min_score(col("score"), min_score).alias("kept")
    return scored_df.select("row.doc_id", *scored_df.columns[1:], is_kept)


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = DEFAULT_TRAINING_CONFIG,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows that `classify_quality` marks as kept, with all their original columns.

    Texts are scored in a second scan because joining the scores back would shuffle every text.
    """
    with scratch_scope():
        model = co_train(store(extract_features(docs, metadata_cols)), labels, training)

    @arrow_udf("double")
    def score(texts: pa.Array, slots: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts, "slots": slots})])
        scores = [model.scores(describe_block(block))["score"] for block in blocks]
        return pa.array(np.concatenate([[], *scores]))

    return docs.where(
        _passes_min_score(score(*get_view_input_columns(metadata_cols)), min_score)
    )


def co_train(
    features_df: DataFrame, labels: DataFrame, training: CoTrainingConfig
) -> QualityModel:
    """Co-train both view models on the output of `views.extract_features`."""
    doc_labels_df = (
        labels.groupBy("doc_id").agg(F.min(col("quality") > 0).alias("good")).dropna()
    )
    doc_labels_df = store(doc_labels_df)
    nonempty_df = features_df.where("has_words").selectExpr("row.doc_id", "*")
    labelled_df = nonempty_df.join(doc_labels_df, "doc_id").withColumn("group", lit(0))
    unlabelled_df = store(nonempty_df.join(doc_labels_df, "doc_id", "left_anti"))

    # Split by text hash so duplicates cannot leak from the training set into the calibration set.
    is_held_out = deterministic_uniform("row.text_hash", seed=0) < _CALIBRATION_SHARE
    sample = _stratified_sample(
        labelled_df.withColumn("held_out", is_held_out),
        {0: training.max_labelled},
        seed=0,
    )
    calibration_set = sample.filter(sample["held_out"])
    seed_set = sample.filter(pc.invert(sample["held_out"]))
    train_sets = {view: seed_set.select(["row", view, "good"]) for view in VIEWS}
    models = {
        view: _fit_view(view, train_sets[view], calibration_set) for view in VIEWS
    }
    positive_rate = ((pc.sum(sample["good"]).as_py() or 0) + 1) / (len(sample) + 2)

    for round_num in range(1, training.rounds + 1):
        pseudo_labels = _select_pseudo_labels(
            _with_log_odds(unlabelled_df, models), positive_rate, training, round_num
        )
        log.info("The views exchange %d pseudo-labels", len(pseudo_labels))
        for view in VIEWS:
            other_view_labels = pseudo_labels.filter(
                pc.not_equal(pseudo_labels["teacher"], view)
            )
            train_sets[view] = _upsert_pseudo_labels(
                train_sets[view], other_view_labels
            )
            models[view] = _fit_view(view, train_sets[view], calibration_set)

    # The blend's prior assumes independent views, whose log-odds are additive.
    blend = _fit_calibrator(
        models,
        calibration_set,
        LogisticModel(np.ones(len(VIEWS)), -_logit(positive_rate)),
    )
    pa.default_memory_pool().release_unused()
    return QualityModel(
        models, blend, {view: len(train_sets[view]) - len(seed_set) for view in VIEWS}
    )


def score_views(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return each `row` key with its per-view and blended scores."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"row": batch["row"], **model.scores(batch)})

    score_schema = StructType.fromDDL(
        "content_score double, page_score double, score double"
    )
    return features_df.mapInArrow(
        score_batches, StructType([features_df.schema["row"], *score_schema])
    )


def fit_logistic(
    load_batches: BatchLoader, l2_penalty: float, prior: LogisticModel
) -> LogisticModel:
    """Fit a logistic regression by Newton's method, with L2 regularization toward `prior`."""
    weights = prior_weights = np.append(prior.weights, prior.bias)

    def evaluate_objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and Hessian at `params`."""
        loss = l2_penalty / 2 * np.sum((params - prior_weights) ** 2)
        gradient = l2_penalty * (params - prior_weights)
        hessian = l2_penalty * np.eye(len(params))
        for features, labels in load_batches():
            features = np.column_stack([features, np.ones(len(features))])
            logits = features @ params
            probs = _sigmoid(logits)
            loss += np.sum(np.logaddexp(0, logits) - labels * logits)
            gradient += features.T @ (probs - labels)
            features *= np.sqrt(probs * (1 - probs))[:, None]
            hessian += features.T @ features
        return loss, gradient, hessian

    loss, gradient, hessian = evaluate_objective(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-6:
            break
        while (trial := evaluate_objective(weights - step))[0] > loss:
            step /= 2
        weights, (loss, gradient, hessian) = weights - step, trial
    return LogisticModel(weights[:-1], float(weights[-1]))


def _passes_min_score(score: Column, min_score: float) -> Column:
    """Apply the score threshold. Texts with no words score 0 and fail even if `min_score` is 0."""
    return score >= max(min_score, math.ulp(0))


def _fit_view(
    view: str, train_set: pa.Table, calibration_set: pa.Table
) -> LogisticModel:
    """Fit one view's model and calibrate it on held-out labels with Platt scaling (Platt, 1999)."""

    def load_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in train_set.to_batches(_BATCH_ROWS):
            yield to_feature_matrix(batch, view), _extract_labels(batch)

    base_model = fit_logistic(
        load_batches,
        _VIEW_L2_PENALTY,
        LogisticModel(np.zeros(VIEW_DIMENSIONS[view]), 0.0),
    )
    (slope,), intercept = _fit_calibrator(
        {view: base_model}, calibration_set, LogisticModel(np.ones(1), 0.0)
    )
    return LogisticModel(
        slope * base_model.weights, float(slope * base_model.bias + intercept)
    )


def _fit_calibrator(
    models: Mapping[str, LogisticModel], calibration_set: pa.Table, prior: LogisticModel
) -> LogisticModel:
    """Fit a logistic regression that predicts the true labels from the models' log-odds."""
    batches = [
        (_predict_view_log_odds(models, batch), _extract_labels(batch))
        for batch in calibration_set.to_batches(_BATCH_ROWS)
    ]
    return fit_logistic(lambda: batches, _CALIBRATION_L2_PENALTY, prior)


def _predict_view_log_odds(
    models: Mapping[str, LogisticModel], batch: pa.RecordBatch
) -> np.ndarray:
    """Return a matrix with one column of log-odds per view."""
    return np.column_stack(
        [models[view].log_odds(to_feature_matrix(batch, view)) for view in models]
    )


def _with_log_odds(
    features_df: DataFrame, models: Mapping[str, LogisticModel]
) -> DataFrame:
    models = dict(models)

    def append_log_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for view, model in models.items():
                logits = pa.array(model.log_odds(to_feature_matrix(batch, view)))
                batch = batch.append_column(f"{view}_odds", logits)
            yield batch

    logit_fields = (StructField(f"{view}_odds", DoubleType()) for view in models)
    return features_df.mapInArrow(
        append_log_odds, StructType([*features_df.schema, *logit_fields])
    )


def _select_pseudo_labels(
    scored_df: DataFrame, positive_rate: float, training: CoTrainingConfig, seed: int
) -> pa.Table:
    """Sample confident predictions from each `teacher` view, matching the true class balance.

    A view can miss a defect, so its prediction is dropped if the other view is more confident of
    the opposite label.
    """
    stack_args = ", ".join(f"'{view}', {view}_odds" for view in VIEWS)
    confident_df = (
        scored_df.selectExpr(
            "*", f"stack({len(VIEWS)}, {stack_args}) AS (teacher, odds)"
        )
        .where(F.abs("odds") >= _logit(training.confidence))
        .where(col("odds") * sum(col(f"{view}_odds") for view in VIEWS) > 0)
        .selectExpr(
            "*", "odds > 0 AS good", "concat(teacher, if(odds > 0, '+', '-')) AS group"
        )
    )
    num_positive = round(training.per_round * positive_rate)
    quotas = {"+": num_positive, "-": training.per_round - num_positive}
    return _stratified_sample(
        confident_df, {v + sign: n for v in VIEWS for sign, n in quotas.items()}, seed
    )


def _stratified_sample(
    df: DataFrame, quotas: Mapping[object, int], seed: int
) -> pa.Table:
    """Collect a random sample of roughly each `group`'s quota, capped at the sum of all quotas."""
    group_counts = df.groupBy("group").count().collect()
    rates = (
        when(col("group") == group, quotas[group] / count)
        for group, count in group_counts
    )
    random_value = deterministic_uniform("row", lit(seed), seed=1)
    sampled_df = df.where(random_value < coalesce(*rates, lit(0.0)))
    return (
        sampled_df.orderBy(random_value, "group").limit(sum(quotas.values())).toArrow()
    )


def _upsert_pseudo_labels(train_set: pa.Table, pseudo_labels: pa.Table) -> pa.Table:
    combined = pa.concat_tables(
        [train_set, pseudo_labels.select(train_set.column_names).cast(train_set.schema)]
    )
    last_index_by_key = {
        tuple(key.values()): i for i, key in enumerate(combined["row"].to_pylist())
    }
    return combined.take(pa.array(last_index_by_key.values(), pa.int64()))


def _extract_labels(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["good"], np.float64)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

"""A co-trained quality classifier for a partially labelled corpus.

Based on Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (COLT 1998). One classifier uses
text features and the other uses page metadata. In each round both score all unlabelled documents, and each is then
refitted with the other's high-confidence pseudo-labels. A final model combines their calibrated predictions.
Features and scores are computed on the cluster; fitting uses only a bounded sample of vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import evaluate_once, or_empty
from mirsad.llm.checkpoints import checkpoint
from mirsad.llm.columns import deterministic_uniform, unpack_row, pack_row
from mirsad.llm.quality_features import decode_views, extract_features
from mirsad.operators.relational import lookup_join, union_all
from mirsad.sources.scratch import scratch_scope

_SCORES = ("text_score", "metadata_score", "score")
_FOLDS = 3
_VIEW_PENALTY = 0.01
_CALIBRATION_PENALTY = 0.1
_PSEUDO_LABEL_WEIGHT = 0.25


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings.

    Training uses at most ``max_labelled`` labelled documents, sampled by hash, and runs for ``exchanges`` rounds.
    Each round, a view pseudo-labels about ``pseudo_labels`` more documents (never more than twice that) from those
    it classifies with at least ``confidence``. ``tags`` are the metadata view's columns; missing ones are skipped.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.97
    tags: tuple[str, ...] = ("source", "lang")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LinearModel:
    """A linear model that maps feature vectors to log odds."""

    weights: np.ndarray
    intercept: float

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights + self.intercept

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        labels: np.ndarray,
        penalty: float,
        sample_weight: np.ndarray | float = 1.0,
    ) -> LinearModel:
        """Fit L2-regularized logistic regression with Newton's method, halving any step that increases the loss."""
        design = np.column_stack([vectors, np.ones(len(vectors))])
        params = np.zeros(design.shape[1])

        def loss(candidate: np.ndarray) -> float:
            return (
                np.sum(
                    sample_weight
                    * np.logaddexp(0, (1 - 2 * labels) * (design @ candidate))
                )
                + penalty * candidate @ candidate / 2
            )

        for _ in range(30):
            predicted = _sigmoid(design @ params)
            gradient = (
                design.T @ (sample_weight * (predicted - labels)) + penalty * params
            )
            scaled = (
                design * np.sqrt(sample_weight * predicted * (1 - predicted))[:, None]
            )
            step = np.linalg.solve(
                scaled.T @ scaled + penalty * np.eye(len(params)), gradient
            )
            if step @ gradient < 1e-3:
                break
            while loss(params - step) > loss(params):
                step /= 2
            params -= step
        return cls(params[:-1], params[-1])


def _fit_view(
    view: int, labelled: pa.Table, pseudo_labelled: pa.Table
) -> tuple[LinearModel, np.ndarray]:
    """Return one view's calibrated classifier and its out-of-fold log odds for the labelled examples."""
    vectors = decode_views(labelled["vector"])[view]
    labels = labelled["label"].to_numpy()

    def fit_subset(train_mask: np.ndarray) -> LinearModel:
        examples = np.vstack(
            [vectors[train_mask], decode_views(pseudo_labelled["vector"])[view]]
        )
        sample_weight = np.append(
            np.ones(train_mask.sum()),
            np.full(len(pseudo_labelled), _PSEUDO_LABEL_WEIGHT),
        )
        return LinearModel.fit(
            examples,
            np.append(labels[train_mask], pseudo_labelled["label"].to_numpy()),
            _VIEW_PENALTY,
            sample_weight,
        )

    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    oof_log_odds = np.zeros((len(labels), 1))
    for fold in range(_FOLDS):
        oof_log_odds[folds == fold, 0] = fit_subset(folds != fold)(
            vectors[folds == fold]
        )
    full_model = fit_subset(folds >= 0)
    calibration = LinearModel.fit(
        oof_log_odds, labels, _CALIBRATION_PENALTY, labelled["trust"].to_numpy()
    )
    (slope,) = calibration.weights
    return LinearModel(
        slope * full_model.weights, slope * full_model.intercept + calibration.intercept
    ), calibration(oof_log_odds)


@dataclass(frozen=True)
class QualityModel:
    """Calibrated classifiers for the text and metadata views, plus the model that combines their log odds."""

    views: tuple[LinearModel, LinearModel]
    combination: LinearModel
    tags: list[str]
    pseudo_labelled: tuple[int, int]

    def scores_of(self, vectors: Column) -> Column:
        """Return a struct of good-quality probabilities from the text, metadata and combined models."""
        views, combination = self.views, self.combination

        @F.arrow_udf(", ".join(f"{name} double" for name in _SCORES))
        def score(batch: pa.Array) -> pa.Array:
            log_odds = [
                view(matrix) for view, matrix in zip(views, decode_views(batch))
            ]
            log_odds.append(combination(np.column_stack(log_odds)))
            return pa.StructArray.from_arrays(
                [_sigmoid(values).round(9) for values in log_odds], _SCORES
            )

        return score(vectors)

    def _judged(self, docs: DataFrame, min_score: float) -> DataFrame:
        scores = evaluate_once(self.scores_of(extract_features(self.tags)))
        scored = docs.select(
            pack_row(docs), _has_text().alias("has_text"), scores.alias("scores")
        )
        scored = scored.select("*", "scores.*").withColumn(
            "score", F.col("score") * F.col("has_text").cast("int")
        )
        return scored.withColumn("keep", F.col("score") >= min_score)

    def score(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``text_score``, ``metadata_score``, their combined ``score`` and ``keep``, without a shuffle.

        Null or blank text gets a combined score of 0. A null tag is treated as a regular value. Each row is scored
        independently on its full text, so duplicate rows get the same scores and the id has no effect.
        """
        return unpack_row(self._judged(docs, min_score), *_SCORES, "keep")

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows that :meth:`score` would flag as ``keep``, unchanged."""
        return unpack_row(self._judged(docs, min_score).filter("keep"))


def _has_text() -> Column:
    return or_empty("text").rlike(r"\S")


def _sample_labelled(
    features: DataFrame, labels: DataFrame, max_samples: int
) -> pa.Table:
    """Draw a stratified sample of at most ``max_samples`` examples, up to half of them from the minority class.

    The ``trust`` column holds sample weights that restore the original class proportions.
    """
    labels = checkpoint(
        labels.join(features.select("doc_id").distinct(), "doc_id", "left_semi"),
        "verdicts",
    )
    class_counts = dict(labels.groupBy("label").count().collect())
    total = sum(class_counts.values())
    samples = [labels.limit(0).withColumn("trust", F.lit(1.0))]
    for label, count in class_counts.items():
        quota = min(count, max(max_samples // 2, max_samples - (total - count)))
        candidates = labels.filter(
            (F.col("label") == label)
            & (deterministic_uniform("doc_id") * count < 2 * quota)
        )
        sample_weight = count / total * min(max_samples, total) / quota
        samples.append(
            candidates.orderBy(deterministic_uniform("doc_id"), "doc_id")
            .limit(quota)
            .withColumn("trust", F.lit(sample_weight))
        )
    examples = features.join(F.broadcast(union_all(samples)), "doc_id").groupBy(
        "doc_id", "label", "trust"
    )
    return examples.agg(F.min("vector").alias("vector")).toArrow().sort_by("doc_id")


def _sample_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, confidence: float, quotas: list[float]
) -> list[pa.Table]:
    """Sample each view's high-confidence predictions by hash, taking about ``quotas[label]`` documents per class.

    The combined score must also be confident; otherwise a view would propagate its own errors to the other.
    """
    scored = unlabelled.withColumn(
        "scores", evaluate_once(model.scores_of(F.col("vector")))
    )
    predictions = scored.select(
        "*", F.posexplode(F.array("scores.text_score", "scores.metadata_score"))
    )
    is_good = F.least("col", "scores.score") >= confidence
    is_bad = F.greatest("col", "scores.score") <= 1 - confidence
    confident = predictions.filter(is_good | is_bad).withColumns(
        {"view": F.col("pos"), "label": is_good.cast("int")}
    )
    sample_rate = F.lit(0.0)
    for view, label, count in confident.groupBy("view", "label").count().collect():
        sample_rate = F.when(
            (F.col("view") == view) & (F.col("label") == label), quotas[label] / count
        ).otherwise(sample_rate)
    sampled = (
        confident.filter(deterministic_uniform("doc_id", "vector") < sample_rate)
        .select("view", "label", "vector")
        .distinct()
    )
    sampled = (
        sampled.orderBy(deterministic_uniform("vector"), "view")
        .limit(int(4 * sum(quotas)))
        .toArrow()
    )
    return [sampled.filter(sampled["view"].to_numpy() == view) for view in (0, 1)]


def _fit(
    labelled: pa.Table,
    text_pseudo_labels: pa.Table,
    metadata_pseudo_labels: pa.Table,
    tags: list[str],
) -> QualityModel:
    """Fit each view on the true labels plus the other view's pseudo-labels, then fit the combined model."""
    views, oof_log_odds = zip(
        _fit_view(0, labelled, metadata_pseudo_labels),
        _fit_view(1, labelled, text_pseudo_labels),
    )
    labels = labelled["label"].to_numpy()
    sample_weight = labelled["trust"].to_numpy()
    combination = LinearModel.fit(
        np.column_stack(oof_log_odds), labels, _CALIBRATION_PENALTY, sample_weight
    )
    return QualityModel(
        views, combination, tags, (len(text_pseudo_labels), len(metadata_pseudo_labels))
    )


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, and ``quality`` 1 for good or 0 for bad) and on the unlabelled documents.

    Null, unmatched and conflicting labels are ignored, and duplicates count once. Null and blank texts are excluded
    from training. With no labels every text scores 0.5; with a single class every text is assigned that class.
    """
    tags = [name for name in config.tags if name in docs.columns]
    valid_labels = (
        labels.filter(
            F.col("quality").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
        )
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("int")).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .hint("merge")
    )
    with scratch_scope():
        features = checkpoint(
            docs.filter(_has_text()).select(
                "doc_id", extract_features(tags).alias("vector")
            ),
            "features",
        )
        labelled = _sample_labelled(features, valid_labels, config.max_labelled)
        unlabelled = checkpoint(
            lookup_join(features, valid_labels, ["doc_id"], "left_anti"), "unlabelled"
        )
        positive_prior = (labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)
        model = _fit(labelled, labelled[:0], labelled[:0], tags)
        for iteration in range(1, config.exchanges + 1):
            quotas = [
                float(iteration * config.pseudo_labels * prior)
                for prior in (1 - positive_prior, positive_prior)
            ]
            model = _fit(
                labelled,
                *_sample_pseudo_labels(unlabelled, model, config.confidence, quotas),
                tags,
            )
    return model

"""Sarcasm detection trained on human audits, used to flag reviews whose labels should be rechecked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.models.text_classifier import TextClassifier
from mirsad.operators.label_quality import audited_texts
from mirsad.sources.files import Location
from mirsad.sources.scratch import materialize


def is_held_out() -> Column:
    """Return the holdout predicate. Review ids are hashes, so the first hex digit gives a random 25% split."""
    return F.col("review_id").rlike("^[0-3]")


def flag_sarcasm(reviews: DataFrame, detector: TextClassifier) -> DataFrame:
    """Add the ``probability`` that ``normalized_text`` is sarcastic, and set ``flagged`` if it is at least 0.5."""
    return (
        detector.score(reviews, "normalized_text")
        .withColumn("probability", 1 / (1 + F.exp(-F.col("score"))))
        .withColumn("flagged", F.col("probability") >= 0.5)
        .drop("score", "predicted")
    )


def train_and_evaluate(
    reviews: DataFrame, audits: DataFrame, model: Location
) -> DataFrame:
    """Train and save a detector, then return its predictions alongside human labels for the held-out reviews."""
    examples = audited_texts(reviews, audits, "sarcastic").select(
        "review_id", "sarcastic", "normalized_text"
    )
    examples = materialize(examples, "sarcasm-examples")
    detector = TextClassifier.train(
        examples.filter(~is_held_out()), "normalized_text", "sarcastic"
    )
    detector.save(model)
    return flag_sarcasm(examples.filter(is_held_out()), detector).drop(
        "normalized_text"
    )

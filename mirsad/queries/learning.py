"""Queries that train the models and return their evaluation data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirsad.labeling.lexicon import Lexicon
from mirsad.labeling.service import label_reviews
from mirsad.models import review_labeler, sarcasm, tender_classifier
from mirsad.models.aspect_weights import aspect_weights
from mirsad.operators.label_quality import audited_texts, compare_labelers
from mirsad.queries.tenders import read_triage_inputs
from mirsad.sources.scratch import materialize, scratch_folder
from mirsad.sources.tables import read_table


def train_tender_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the technology classifier, and score the held-out audited tenders."""
    model_path = scratch_folder(spark, "models") / "tender_classifier"
    return tender_classifier.train_and_evaluate(
        *read_triage_inputs(spark, data_dir), model_path
    )


def review_margin_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manual review volume with classifier accuracy for margins from 0 to 1."""
    return tender_classifier.margin_sweep(train_tender_classifier(spark, data_dir))


def learn_review_labeler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a labeler on the stored annotations and apply it to the audited reviews."""
    reviews = read_table(spark, data_dir, "reviews", spread=True)
    audits = read_table(spark, data_dir, "review_audits")
    return review_labeler.train_and_evaluate(
        reviews, audits, scratch_folder(spark, "models") / "review_labeler"
    )


def compare_label_backends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the paid model's stored labels with the two free backends on the same audited reviews."""
    reviews = read_table(spark, data_dir, "reviews", spread=True).dropna(
        subset="normalized_text"
    )
    audits = read_table(spark, data_dir, "review_audits")
    texts = materialize(
        audited_texts(reviews, audits, "labels").select("review_id", "normalized_text"),
        "audited",
    )
    model_path = scratch_folder(spark, "models") / "review_labeler"
    learned_labeler = review_labeler.LearnedLabeler.train(
        review_labeler.filter_unaudited(reviews, audits), model_path
    )
    lexicon = Lexicon(read_table(spark, data_dir, "aspect_terms"))
    backends = {"word_list": lexicon, "learned": learned_labeler}
    labeled = {
        name: label_reviews(texts, backend, distinct=True)
        for name, backend in backends.items()
    }
    return compare_labelers({"stored": reviews, **labeled}, audits)


def learn_sarcasm_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sarcasm detector on human audits and score the held-out reviews."""
    reviews = read_table(spark, data_dir, "reviews")
    audits = read_table(spark, data_dir, "review_audits")
    return sarcasm.train_and_evaluate(
        reviews, audits, scratch_folder(spark, "models") / "sarcasm_detector"
    )


def aspect_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how positive or negative mentions of each aspect affect the star rating."""
    return aspect_weights(read_table(spark, data_dir, "reviews"))

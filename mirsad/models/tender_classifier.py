"""Training and evaluation of the classifier for tenders that the triage rules leave undecided."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.models.text_classifier import TextClassifier
from mirsad.operators.triage import NONTECHNOLOGY, TECHNOLOGY
from mirsad.operators.triage_rules import TriageRules
from mirsad.plans.concurrency import run_concurrently
from mirsad.sources.files import Location
from mirsad.sources.scratch import materialize, scratch_scope


def is_held_out() -> Column:
    """Return the holdout predicate, which reserves every fifth tender for evaluation."""
    return F.col("tender_id") % 5 == 0


def build_examples(tenders: DataFrame, rules: TriageRules) -> DataFrame:
    """Return audited tenders with ``text_key``: the match key of the title, falling back to that of the context."""
    audited = rules.notices(
        tenders.filter(F.col("audit_label").isin(NONTECHNOLOGY, TECHNOLOGY)), "text_key"
    )
    return audited.select("tender_id", "audit_label", "text_key").dropna()


def _candidate_estimators() -> list[Estimator]:
    regressions = (
        LogisticRegression(regParam=penalty, standardization=False, maxIter=25)
        for penalty in (1e-3, 1e-4)
    )
    return [*regressions, NaiveBayes(smoothing=0.1)]


def choose_estimator(training: DataFrame) -> Estimator:
    """Return the most accurate candidate estimator on a 75/25 train/validation split."""
    is_validation = F.pmod("tender_id", F.lit(5)) == 1

    def count_correct(estimator: Estimator) -> int:
        classifier = TextClassifier.train(
            training.filter(~is_validation), "text_key", "audit_label", estimator
        )
        return (
            classifier.score(training.filter(is_validation), "text_key")
            .filter("predicted = audit_label")
            .count()
        )

    candidates = _candidate_estimators()
    results = run_concurrently(
        training.sparkSession,
        [partial(count_correct, candidate) for candidate in candidates],
    )
    return candidates[results.index(max(results))]


def train(audited: DataFrame, model: Location) -> None:
    """Select, train and save a classifier using the output of :func:`build_examples`, excluding held-out rows."""
    with scratch_scope():
        training = materialize(audited.filter(~is_held_out()), "tender-training")
        TextClassifier.train(
            training, "text_key", "audit_label", choose_estimator(training)
        ).save(model)


def train_and_evaluate(
    tenders: DataFrame, rules: TriageRules, model: Location
) -> DataFrame:
    """Train and save a classifier, then reload it and score the held-out examples."""
    audited = materialize(build_examples(tenders, rules), "tender-examples")
    train(audited, model)
    return (
        TextClassifier.load(model)
        .score(audited.filter(is_held_out()), "text_key")
        .drop("text_key")
    )


def margin_sweep(
    scored: DataFrame, margins_hundredths: range = range(0, 101, 5)
) -> DataFrame:
    """For each review margin, return the number of examples sent to manual review and the accuracy on the rest.

    All margins are evaluated in one pass, as columns of a single aggregation.
    """
    is_correct = (F.col("score") > 0) == (F.col("audit_label") == TECHNOLOGY)

    def build_metrics(margin: int) -> Column:
        is_decided = F.abs("score") >= margin / 100
        return F.struct(
            F.lit(margin).alias("margin_hundredths"),
            F.count_if(is_decided).alias("decided"),
            F.count_if(is_decided & is_correct).alias("correct"),
        )

    return (
        scored.agg(
            F.count("*").alias("examples"),
            F.array(*map(build_metrics, margins_hundredths)).alias("margins"),
        )
        .select("examples", F.inline("margins"))
        .select(
            "margin_hundredths",
            "examples",
            (F.col("examples") - F.col("decided")).alias("to_review"),
            "decided",
            "correct",
            F.try_divide("correct", "decided").alias("accuracy"),
        )
    )

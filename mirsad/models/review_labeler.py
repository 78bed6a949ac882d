"""A labelling backend trained on stored annotations that needs no paid API calls.

The model is a decision list (Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", ACL 1994): a table
of cues, which are unigrams or bigrams that almost always co-occur with an aspect. Training is one aggregation
and inference is one join. Only the strongest cue in a text is used, so label noise in the stored annotations
averages out. The table can be inspected and corrected by hand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import collection_literal
from mirsad.labeling.service import answers_from_labels
from mirsad.models.features import text_terms
from mirsad.operators.label_quality import audited_texts
from mirsad.operators.mentions import with_mentions
from mirsad.operators.relational import broadcast_if_small, lookup_join
from mirsad.sources.files import Location
from mirsad.sources.scratch import materialize
from mirsad.taxonomy import ASPECTS, POLARITIES

_CUE_SCHEMA = (
    "term string, aspect string, reliability double, polarity string, purity double"
)

# A cue predicts its aspect only if the lower bound on its precision reaches this threshold.
MIN_RELIABILITY = 2 / 3

# Prefer a bigram over a unigram of equal purity when choosing polarity, because bigrams capture negation.
_PAIR_BONUS = 0.1


def _posterior_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the posterior mean of a proportion minus one standard deviation, which penalizes rare terms."""
    mean = (successes + 1) / (trials + 2)
    return mean - F.sqrt(mean * (1 - mean) / (trials + 3))


def learn_cues(reviews: DataFrame) -> DataFrame:
    """Learn cues from stored reviews. If a review has several polarities for an aspect, the first is used."""
    first_polarities = F.transform(
        collection_literal(list(ASPECTS), "array<string>"),
        lambda aspect: F.array_position(
            collection_literal(list(POLARITIES), "array<string>"),
            F.get(F.filter("mentions", lambda mention: mention["aspect"] == aspect), 0)[
                "polarity"
            ],
        ),
    )

    def count_votes(aspect_index: int) -> Column:
        return F.array(
            *(
                F.count_if(F.col("labels")[aspect_index] == 1 + index)
                for index in range(len(POLARITIES))
            )
        )

    term_stats = (
        with_mentions(reviews.filter(F.col("normalized_text").isNotNull()))
        .filter(F.size("mentions") > 0)
        .select("normalized_text", first_polarities.alias("labels"))
        .distinct()
        .select("labels", F.explode(text_terms("normalized_text")).alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("texts"),
            F.map_from_arrays(
                F.lit(list(ASPECTS)), F.array(*map(count_votes, range(len(ASPECTS))))
            ).alias("votes"),
        )
    )
    total_votes = F.aggregate("votes", F.lit(0).cast("long"), lambda acc, x: acc + x)
    max_votes = F.array_max("votes")
    bigram_bonus = F.when(F.col("term").contains(" "), _PAIR_BONUS).otherwise(0)
    return (
        term_stats.filter(F.col("texts") > 1)
        .select("term", "texts", F.explode("votes").alias("aspect", "votes"))
        .filter(2 * total_votes > F.col("texts"))
        .select(
            "term",
            "aspect",
            _posterior_lower_bound(total_votes, F.col("texts")).alias("reliability"),
            F.element_at(
                F.lit(list(POLARITIES)),
                F.array_position("votes", max_votes).cast("int"),
            ).alias("polarity"),
            ((max_votes + 0.5) / (total_votes + 1.5) + bigram_bonus).alias("purity"),
        )
    )


@dataclass(frozen=True)
class LearnedLabeler:
    """Labels texts using a table of cues."""

    cues: DataFrame

    @classmethod
    def train(cls, reviews: DataFrame, model: Location) -> LearnedLabeler:
        """Learn cues from stored reviews, save them to a new folder and load the saved model."""
        learn_cues(reviews).write.parquet(model.path)
        return cls.load(model)

    @classmethod
    def load(cls, model: Location) -> LearnedLabeler:
        return cls(model.spark.read.schema(_CUE_SCHEMA).parquet(model.pattern))

    def predict(self, texts: DataFrame, key: str = "review_id") -> DataFrame:
        """Return one row per ``key`` and aspect with a reliable cue, using the highest-purity cue's polarity."""
        terms = texts.select(
            key, F.explode(text_terms("normalized_text")).alias("term")
        )
        return (
            lookup_join(terms, broadcast_if_small(self.cues), ["term"])
            .groupBy(key, "aspect")
            .agg(
                F.max("reliability").alias("reliability"),
                F.max(F.struct("purity", "polarity"))["polarity"].alias("polarity"),
            )
            .filter(F.col("reliability") >= MIN_RELIABILITY)
            .drop("reliability")
        )

    def __call__(self, texts: DataFrame) -> DataFrame:
        return answers_from_labels(texts, self.predict(texts, "text_id"))


def filter_unaudited(reviews: DataFrame, audits: DataFrame) -> DataFrame:
    """Return reviews without human labels, which can be used for training without leaking evaluation data."""
    audited_ids = (
        audits.filter(F.col("labels").isNotNull()).select("review_id").distinct()
    )
    return lookup_join(
        reviews.dropna(subset="review_id"),
        broadcast_if_small(audited_ids),
        ["review_id"],
        "left_anti",
    )


def train_and_evaluate(
    reviews: DataFrame, audits: DataFrame, model: Location
) -> DataFrame:
    """Train on unaudited reviews and return predictions alongside human labels for all audited reviews.

    There is one row per audited review and aspect; a null polarity means that the aspect is not mentioned.
    """
    labeler = LearnedLabeler.train(filter_unaudited(reviews, audits), model)
    audited = materialize(audited_texts(reviews, audits, "labels"), "audited-texts")
    first_label = F.get(
        F.filter("labels", lambda label: label["aspect"] == F.col("aspect")), 0
    )
    return (
        audited.withColumn("aspect", F.explode(F.lit(list(ASPECTS))))
        .select("review_id", "aspect", first_label["polarity"].alias("audit_polarity"))
        .join(labeler.predict(audited), ["review_id", "aspect"], "left")
        .withColumnRenamed("polarity", "predicted_polarity")
    )

"""Lexicon-based labelling backend, for use when no model is available.

Based on Hu and Liu, "Mining and Summarizing Customer Reviews" (KDD 2004): the opinion words in a clause
are attributed to the aspects mentioned in that clause. Sarcasm is not detected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirsad.functions.text import (
    CLAUSE_PUNCTUATION,
    normalize_for_lookup,
    tokenize_with_punctuation,
)
from mirsad.labeling.service import answers_from_labels
from mirsad.operators.relational import broadcast_if_small, lookup_join, union_all
from mirsad.sources.tables import create_literal_df
from mirsad.taxonomy import NEGATIVE, NEUTRAL, POSITIVE


def _vocabulary(terms: DataFrame) -> DataFrame:
    """Aggregate the lexicon into one row of attributes per normalized word or punctuation mark."""

    def has_kind(kind: str) -> Column:
        return F.bool_or(F.col("kind") == kind)

    punctuation = create_literal_df(
        terms.sparkSession,
        [("break", char) for char in CLAUSE_PUNCTUATION],
        "kind string, term string",
    )
    return (
        union_all([terms, punctuation])
        .groupBy(normalize_for_lookup("term").alias("token"))
        .agg(
            has_kind("break").alias("ends_clause"),
            (has_kind("negator") & ~has_kind("break")).alias("negates"),
            (has_kind("positive").cast("int") - has_kind("negative").cast("int")).alias(
                "opinion"
            ),
            F.collect_set(F.when(F.col("kind") == "aspect", F.col("aspect"))).alias(
                "aspects"
            ),
        )
    )


def score_aspects(
    reviews: DataFrame, terms: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return ``score`` and ``polarity`` for each review (identified by ``keys``) and aspect it mentions.

    A clause ends at punctuation or a break word. An opinion word scores 1 or -1, with the sign flipped directly
    after a negator, and each clause's total is added once to every aspect it mentions. The join drops
    out-of-vocabulary tokens, and the remaining tokens are shuffled once, by review.
    """
    tokens = reviews.select(
        *keys,
        F.posexplode(tokenize_with_punctuation(normalize_for_lookup(text_col))).alias(
            "position", "token"
        ),
    )
    review_window = Window.partitionBy(*keys).orderBy("position")
    is_negated = (
        F.lag(F.when(F.col("negates"), F.col("position"))).over(review_window)
        == F.col("position") - 1
    )
    score = F.sum("total")
    return (
        lookup_join(tokens, broadcast_if_small(_vocabulary(terms)), ["token"])
        .withColumns(
            {
                "clause": F.count_if("ends_clause").over(review_window),
                "opinion": F.when(is_negated, -F.col("opinion")).otherwise(
                    F.col("opinion")
                ),
            }
        )
        .filter(~F.col("ends_clause"))
        .groupBy(*keys, "clause")
        .agg(F.sum("opinion").alias("total"), F.collect_set("aspects").alias("named"))
        .withColumn("aspect", F.explode(F.array_distinct(F.flatten("named"))))
        .groupBy(*keys, "aspect")
        .agg(
            score.alias("score"),
            F.when(score > 0, POSITIVE)
            .when(score < 0, NEGATIVE)
            .otherwise(NEUTRAL)
            .alias("polarity"),
        )
    )


@dataclass(frozen=True)
class Lexicon:
    """Label texts using ``terms``, a lexicon with ``kind``, ``term`` and (for aspect terms) ``aspect`` columns."""

    terms: DataFrame

    def __call__(self, texts: DataFrame) -> DataFrame:
        return answers_from_labels(
            texts, score_aspects(texts, self.terms, ["text_id"], "normalized_text")
        )

"""Datasets for the executive summary and branch performance dashboard pages.

Duplicate rows and mentions are counted. The branch page groups by ``place_name``, so branches with the same
name are merged and reviews with a null place are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirsad.functions.columns import or_zero
from mirsad.functions.numbers import percentage_within
from mirsad.functions.times import review_date
from mirsad.operators.mentions import (
    label_counts,
    place_label_counts,
    with_mention_counts,
)
from mirsad.taxonomy import NEGATIVE, NEUTRAL, POLARITIES, POSITIVE


def _filter_with_place(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("place_name").isNotNull())


def _count_mentions_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def executive_totals(reviews: DataFrame) -> DataFrame:
    """Return one row with the distinct review count and the total, positive and negative mention counts."""
    return with_mention_counts(reviews).agg(
        F.count_distinct("review_id").alias("unique_reviews"),
        *(
            or_zero(F.sum(name)).alias(name)
            for name in ("mention_count", "positive_count", "negative_count")
        ),
    )


def sentiment_distribution(reviews: DataFrame) -> DataFrame:
    """Return the mention count and percentage of all mentions for each polarity."""
    counts = (
        label_counts(reviews)
        .groupBy("polarity")
        .agg(F.sum("copies").alias("mention_count"))
    )
    return counts.withColumn("percentage", percentage_within("mention_count"))


def most_mentioned_aspects(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` aspects by mention count, ranked from 1 with ties broken by name."""
    order = [F.desc("mention_count"), "aspect"]
    counts = (
        label_counts(reviews)
        .groupBy("aspect")
        .agg(F.sum("copies").alias("mention_count"))
    )
    rank = F.row_number().over(Window.orderBy(*order))
    return (
        counts.orderBy(*order)
        .limit(limit)
        .select("aspect", rank.alias("rank"), "mention_count")
    )


def sentiment_per_aspect(reviews: DataFrame) -> DataFrame:
    """Pivot each aspect's mention counts into positive, negative, neutral and other columns."""
    polarity = F.col("polarity")
    return (
        label_counts(reviews)
        .groupBy("aspect")
        .agg(
            _count_mentions_where(polarity == POSITIVE).alias("positive_count"),
            _count_mentions_where(polarity == NEGATIVE).alias("negative_count"),
            _count_mentions_where(polarity == NEUTRAL).alias("neutral_count"),
            _count_mentions_where(
                polarity.isNull() | ~polarity.isin(*POLARITIES)
            ).alias("other_count"),
            F.sum("copies").alias("mention_count"),
        )
    )


def review_volume(reviews: DataFrame) -> DataFrame:
    """Count reviews per source by review date, at day, week (starting Monday) and month grain."""
    daily = reviews.groupBy(review_date().alias("day"), "data_source").count()
    periods = daily.withColumns(
        {grain: F.trunc("day", grain) for grain in ("week", "month")}
    )
    return (
        periods.unpivot(
            ["data_source", "count"], ["day", "week", "month"], "grain", "period_start"
        )
        .groupBy("grain", "period_start", "data_source")
        .agg(F.sum("count").alias("review_count"))
    )


def branch_sentiment(reviews: DataFrame) -> DataFrame:
    """Count mentions per place and polarity, with their percentage of the place's total."""
    return (
        place_label_counts(_filter_with_place(reviews))
        .groupBy("place_name", "polarity")
        .agg(F.sum("copies").alias("mention_count"))
        .withColumn("percentage", percentage_within("mention_count", "place_name"))
    )


def aspect_balance(reviews: DataFrame) -> DataFrame:
    """Return the positive and negative mention counts and their difference per place and aspect."""
    return (
        place_label_counts(_filter_with_place(reviews))
        .groupBy("place_name", "aspect")
        .agg(
            F.sum("copies").alias("mention_count"),
            _count_mentions_where(F.col("polarity") == POSITIVE).alias(
                "positive_count"
            ),
            _count_mentions_where(F.col("polarity") == NEGATIVE).alias(
                "negative_count"
            ),
        )
        .withColumn("balance", F.col("positive_count") - F.col("negative_count"))
    )


def branch_scorecard(reviews: DataFrame) -> DataFrame:
    """Compute the average rating and sentiment metrics per place.

    Each review counts once towards the rating regardless of its mention count. ``sentiment_score`` is
    (positive - negative) / total mentions and ranges from -1 to 1.
    """
    total = F.sum("mention_count")
    positive = F.sum("positive_count")
    negative = F.sum("negative_count")
    return (
        with_mention_counts(_filter_with_place(reviews))
        .groupBy("place_name")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            total.alias("mention_count"),
            F.try_divide(positive, total).alias("positive_ratio"),
            F.try_divide(positive - negative, total).alias("sentiment_score"),
        )
    )


PAGES = {
    "executive": (
        executive_totals,
        sentiment_distribution,
        most_mentioned_aspects,
        sentiment_per_aspect,
        review_volume,
    ),
    "branch": (branch_sentiment, aspect_balance, branch_scorecard),
}

# Datasets that can be built from a shared :func:`place_label_counts` result instead of the reviews.
LABEL_COUNT_DATASETS = (
    sentiment_distribution,
    most_mentioned_aspects,
    sentiment_per_aspect,
    branch_sentiment,
    aspect_balance,
)

# Review columns required by the datasets, in addition to the mentions.
INPUT_COLUMNS = (
    "review_id",
    "data_source",
    "place_name",
    "rating",
    "time",
    "created_at",
    "processed_at",
)

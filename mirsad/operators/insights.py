"""Analytical reports that supplement the dashboard: trends, complaints, and ratings versus sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirsad.functions.annotations import negative_aspects, net_sentiment, polarity_sign
from mirsad.functions.columns import evaluate_once, or_zero
from mirsad.functions.times import review_date
from mirsad.operators.mentions import (
    explode_mentions,
    with_mention_counts,
    with_mentions,
)
from mirsad.sources.scratch import materialize


def place_health_trend(reviews: DataFrame) -> DataFrame:
    """Compute each place's monthly sentiment score, rolling three-month score and month-over-month change.

    The windows range over calendar months, so a month without mentions is treated as a gap rather than skipped.
    """
    with_month = reviews.filter(F.col("place_name").isNotNull()).withColumn(
        "month", F.trunc(review_date(), "month")
    )
    monthly = (
        explode_mentions(
            with_month.filter(F.col("month").isNotNull()), "place_name", "month"
        )
        .groupBy("place_name", "month")
        .agg(
            F.count("*").alias("mention_count"),
            F.sum(polarity_sign(F.col("polarity"))).alias("net"),
        )
    )
    month_window = Window.partitionBy("place_name").orderBy(
        F.year("month") * 12 + F.month("month")
    )

    def rolling_score(start: int, end: int) -> Column:
        frame = month_window.rangeBetween(start, end)
        return F.sum("net").over(frame) / F.sum("mention_count").over(frame)

    score = F.col("net") / F.col("mention_count")
    return monthly.select(
        "place_name",
        "month",
        "mention_count",
        score.alias("score"),
        rolling_score(-2, 0).alias("score_3m"),
        (score - rolling_score(-1, -1)).alias("score_change"),
    )


def top_complaints_per_place(reviews: DataFrame, limit: int = 3) -> DataFrame:
    """Return each place's top ``limit`` aspects by distinct complaint reviews, with their share of its total."""
    # Also count each complaint under a null aspect, so that the same aggregation yields the place's total.
    complaints = (
        reviews.dropna(subset=["place_name", "review_id"])
        .withColumn("aspects", evaluate_once(negative_aspects()))
        .filter(F.size("aspects") > 0)
        .withColumn("aspect", F.explode(F.array_append("aspects", F.lit(None))))
        .groupBy("place_name", "aspect")
        .agg(F.count_distinct("review_id").alias("complaints"))
    )
    # No aspect count exceeds the total and nulls sort first, so the total row always has rank 0.
    rank_window = Window.partitionBy("place_name").orderBy(
        F.desc("complaints"), "aspect"
    )
    return complaints.select(
        "place_name",
        (F.row_number().over(rank_window) - 1).alias("rank"),
        "aspect",
        "complaints",
        (F.col("complaints") / F.first("complaints").over(rank_window)).alias("share"),
    ).filter(F.col("rank").between(1, limit))


def complaint_pairs(reviews: DataFrame) -> DataFrame:
    """Count pairs of negative aspects that co-occur in a review. A ``lift`` above 1 means more often than chance.

    Reviews are pre-aggregated by their set of negative aspects. Pairs are generated only from those few
    distinct sets, so the number of pairs does not grow with the review count.
    """
    aspect_sets = materialize(
        reviews.filter(F.col("review_id").isNotNull())
        .select("review_id", F.explode(negative_aspects()).alias("aspect"))
        .groupBy("review_id")
        .agg(F.sort_array(F.collect_set("aspect")).alias("aspects"))
        .groupBy("aspects")
        .count(),
        "complaint-sets",
    )
    exploded = aspect_sets.select(
        "*", F.posexplode("aspects").alias("position", "aspect")
    )
    totals = exploded.groupBy("aspect").agg(F.sum("count"))
    remaining_aspects = F.slice("aspects", F.col("position") + 2, F.size("aspects"))
    total_complaints = aspect_sets.agg(F.sum("count").cast("double")).scalar()
    return (
        exploded.select(
            F.col("aspect").alias("aspect_a"),
            F.explode(remaining_aspects).alias("aspect_b"),
            "count",
        )
        .groupBy("aspect_a", "aspect_b")
        .agg(F.sum("count").alias("together"))
        .join(totals.toDF("aspect_a", "reviews_a"), "aspect_a")
        .join(totals.toDF("aspect_b", "reviews_b"), "aspect_b")
        .withColumn(
            "lift",
            F.col("together")
            * total_complaints
            / F.col("reviews_a")
            / F.col("reviews_b"),
        )
        .select("aspect_a", "aspect_b", "together", "reviews_a", "reviews_b", "lift")
    )


def rating_sentiment_correlation(reviews: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between review rating and net aspect sentiment, per source and aspect.

    Both are small integers, so the moments are summed exactly. A constant column then gives a variance of
    exactly 0 and a null correlation instead of floating-point noise.
    """
    rated = (
        reviews.filter(F.col("rating").between(1, 5))
        .groupBy("data_source", "rating", "result_json")
        .count()
    )
    observations = (
        with_mentions(rated)
        .withColumn("aspect", F.explode(F.array_distinct("mentions.aspect")))
        .withColumn("net", net_sentiment("mentions", F.col("aspect")))
    )
    rating, net = F.col("rating"), F.col("net")
    n = F.sum("count")

    def weighted_sum(value: Column) -> Column:
        return F.sum(F.col("count") * value)

    def comoment(x: Column, y: Column) -> Column:
        dtype = "decimal(38,0)"
        return (
            n.cast(dtype) * weighted_sum(x * y)
            - weighted_sum(x).cast(dtype) * weighted_sum(y)
        ).cast("double")

    denominator = F.sqrt(comoment(rating, rating) * comoment(net, net))
    return observations.groupBy("data_source", "aspect").agg(
        n.alias("observations"),
        (weighted_sum(rating) / n).alias("avg_rating"),
        (weighted_sum(net) / n).alias("avg_net"),
        F.try_divide(comoment(rating, net), denominator).alias("correlation"),
    )


def rating_sentiment_conflicts(reviews: DataFrame) -> DataFrame:
    """Return reviews whose rating contradicts all their non-neutral labels, suggesting sarcasm or mislabelling."""
    has_positive = F.col("positive_count") > 0
    has_negative = F.col("negative_count") > 0
    is_high_rating = F.col("rating") >= 4
    return (
        with_mention_counts(reviews.filter(F.col("rating").isin(1, 2, 4, 5)))
        .filter(
            F.when(is_high_rating, has_negative & ~has_positive).otherwise(
                has_positive & ~has_negative
            )
        )
        .select(
            "review_id",
            "place_name",
            "rating",
            "raw_review",
            "positive_count",
            "negative_count",
            F.when(is_high_rating, "high_rating_negative")
            .otherwise("low_rating_positive")
            .alias("conflict"),
        )
    )


def city_district_rollup(reviews: DataFrame, branches: DataFrame) -> DataFrame:
    """Roll up ratings and sentiment to the district, city and chain levels.

    Reviews are pre-aggregated, so the join and the rollup process one row per branch.
    Reviews of unknown branches are grouped under a null city and district.
    """
    per_branch = (
        with_mention_counts(reviews.filter(F.col("branch_id").isNotNull()))
        .groupBy("branch_id")
        .agg(
            F.count("*").alias("review_count"),
            F.sum("mention_count").alias("mention_count"),
            F.sum(F.col("positive_count") - F.col("negative_count")).alias("net"),
            F.sum(F.col("rating").cast("double")).alias("stars"),
            F.count("rating").alias("rated"),
        )
        .join(branches.select("branch_id", "city", "district"), "branch_id", "left")
    )
    # An empty rollup has no grand total. This row preserves the chain level and is filtered out of the others.
    placeholder = reviews.sparkSession.range(1, numPartitions=1).drop("id")
    level = F.when(F.grouping("city") == 1, "chain").when(
        F.grouping("district") == 1, "city"
    )
    return (
        per_branch.unionByName(placeholder, allowMissingColumns=True)
        .rollup("city", "district")
        .agg(
            level.otherwise("district").alias("level"),
            F.struct(
                F.count("branch_id").alias("branch_count"),
                or_zero(F.sum("review_count")).alias("review_count"),
                or_zero(F.sum("mention_count")).alias("mention_count"),
                F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
                F.try_divide(F.sum("net"), F.sum("mention_count")).alias(
                    "sentiment_score"
                ),
            ).alias("figures"),
        )
        .select("level", "city", "district", "figures.*")
        .filter((F.col("level") == "chain") | (F.col("branch_count") > 0))
    )


def engagement_weighted_sentiment(reviews: DataFrame) -> DataFrame:
    """Compute tweet sentiment per query and aspect, both unweighted and weighted by likes, retweets and replies."""
    engagement = (
        F.greatest(name, F.lit(0)) for name in ("likes", "retweets", "replies")
    )
    sign = polarity_sign(F.col("polarity"))
    return (
        explode_mentions(
            reviews.filter(F.col("data_source") == "twitter"),
            "query",
            sum(engagement, 1).alias("weight"),
        )
        .groupBy("query", "aspect")
        .agg(
            F.count("*").alias("mention_count"),
            F.sum("weight").alias("total_weight"),
            (F.sum(sign) / F.count("*")).alias("plain_score"),
            (F.sum(sign * F.col("weight")) / F.sum("weight")).alias("weighted_score"),
        )
    )

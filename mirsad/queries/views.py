"""The seven analytical views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad.operators import views
from mirsad.operators.relational import union_all
from mirsad.plans.publish import publish_views
from mirsad.queries.common_sql import MENTIONS, percentage, timestamp
from mirsad.queries.private_copy import Sandbox
from mirsad.sources.tables import read_table


def reviews_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per aspect mention."""
    return views.reviews_parsed(read_table(spark, data_dir, "reviews", spread=True))


REVIEWS_PARSED_SQL = f"""
WITH {MENTIONS}
SELECT review_id, data_source, place_name, raw_review, normalized_text, rating, processed AS processed_at,
       aspect, polarity
FROM mentions
"""


def aspect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mentions by source, aspect and polarity."""
    return views.aspect_summary(read_table(spark, data_dir, "reviews", spread=True))


ASPECT_SUMMARY_SQL = f"""
WITH {MENTIONS}
SELECT data_source, aspect, polarity, count(*) AS mention_count, count(DISTINCT review_id) AS unique_reviews,
       {percentage("count(*)", "sum(count(*)) OVER (PARTITION BY data_source)")} AS percentage_in_source,
       {percentage("count(*)", "sum(count(*)) OVER ()")} AS percentage_overall
FROM mentions
GROUP BY 1, 2, 3
"""


def sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polarity distribution for each source."""
    return views.sentiment_by_source(
        read_table(spark, data_dir, "reviews", spread=True)
    )


SENTIMENT_BY_SOURCE_SQL = f"""
WITH {MENTIONS}
SELECT data_source, polarity, count(*) AS mention_count, count(DISTINCT review_id) AS unique_reviews,
       {percentage("count(*)", "sum(count(*)) OVER (PARTITION BY data_source)")} AS percentage
FROM mentions
GROUP BY 1, 2
"""


def daily_processing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated review count, distinct place count and average rating per day and source."""
    return views.daily_processing_stats(read_table(spark, data_dir, "reviews"))


DAILY_PROCESSING_STATS_SQL = f"""
SELECT ({timestamp("processed_at")})::DATE AS processing_date, data_source, count(*) AS reviews_processed,
       count(DISTINCT place_name) AS unique_places, avg(rating) AS avg_rating
FROM reviews
WHERE rating IS NOT NULL AND processed_at IS NOT NULL
GROUP BY ALL
"""


def top_aspects_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions by place, aspect and polarity."""
    return views.top_aspects_by_place(
        read_table(spark, data_dir, "reviews", spread=True)
    )


TOP_ASPECTS_BY_PLACE_SQL = f"""
WITH {MENTIONS}
SELECT place_name, aspect, polarity, count(*) AS mention_count, count(DISTINCT review_id) AS unique_reviews
FROM mentions
WHERE place_name IS NOT NULL
GROUP BY ALL
"""


def negative_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every negative mention with its review text, newest first."""
    return views.negative_feedback(read_table(spark, data_dir, "reviews", spread=True))


NEGATIVE_FEEDBACK_SQL = f"""
WITH {MENTIONS}
SELECT review_id, data_source, place_name, raw_review, aspect, rating, processed AS processed_at
FROM mentions
WHERE sign = -1
"""


def rating_vs_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions by place, star rating and polarity."""
    return views.rating_vs_sentiment(
        read_table(spark, data_dir, "reviews", spread=True)
    )


RATING_VS_SENTIMENT_SQL = f"""
WITH {MENTIONS}
SELECT place_name, rating, polarity, count(*) AS count, avg(rating) AS avg_numeric_rating
FROM mentions
WHERE rating IS NOT NULL
GROUP BY ALL
"""


def publish_review_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views over a sandbox copy of the store, then query each by name for its row count."""
    store = Sandbox(spark).restore(read_table(spark, data_dir, "reviews")).store
    publish_views(store)
    return union_all(
        spark.table(f"{store.namespace}.{view.name}").agg(
            F.lit(view.name).alias("view_name"), F.count("*").alias("row_count")
        )
        for view in views.VIEWS
    )


PUBLISH_REVIEW_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({statement})"
    for name, statement in {
        "reviews_parsed": REVIEWS_PARSED_SQL,
        "aspect_summary": ASPECT_SUMMARY_SQL,
        "sentiment_by_source": SENTIMENT_BY_SOURCE_SQL,
        "daily_processing_stats": DAILY_PROCESSING_STATS_SQL,
        "top_aspects_by_place": TOP_ASPECTS_BY_PLACE_SQL,
        "negative_feedback": NEGATIVE_FEEDBACK_SQL,
        "rating_vs_sentiment": RATING_VS_SENTIMENT_SQL,
    }.items()
)

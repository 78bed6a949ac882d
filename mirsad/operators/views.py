"""The seven analytical views over the review store.

A catalog can store a view only as SQL text, so each is defined once in Spark SQL. The same query is published
for dashboards and run directly when a view is applied to a DataFrame.

Percentages use window functions over pre-aggregated rows: one row per source and label, regardless of the
number of reviews.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from mirsad.functions.annotations import mentions_sql
from mirsad.functions.numbers import percentage_sql
from mirsad.functions.times import parse_date_sql, parse_timestamp_sql
from mirsad.taxonomy import NEGATIVE


@dataclass(frozen=True)
class View:
    """A named query over ``$input``, which resolves to the ``parent`` view if set, otherwise the review table."""

    name: str
    query: str
    parent: View | None = None

    def definition(self, namespace: str, table: str) -> str:
        """Return the SQL used to publish the view in the same namespace as the review table."""
        return self.query.replace(
            "$input", f"{namespace}.{self.parent.name if self.parent else table}"
        )

    def __call__(self, reviews: DataFrame) -> DataFrame:
        """Apply the view to a DataFrame of stored reviews."""
        # Spark uncaches a DataFrame passed directly to sql(), so wrap the caller's in a no-op filter.
        input_df = self.parent(reviews) if self.parent else reviews.filter("true")
        template = (
            self.query.replace("{", "{{").replace("}", "}}").replace("$input", "{rows}")
        )
        return reviews.sparkSession.sql(template, rows=input_df)


_COUNTS = "count(*) AS mention_count, count(DISTINCT review_id) AS unique_reviews"
_SHARE_OF_SOURCE = percentage_sql(
    "mention_count", "sum(mention_count) OVER (PARTITION BY data_source)"
)
_SHARE_OF_ALL = percentage_sql("mention_count", "sum(mention_count) OVER ()")

# Base view for the sentiment views, with one row per mention.
reviews_parsed = View(
    "reviews_parsed",
    f"""
    SELECT review_id, data_source, place_name, raw_review, normalized_text, rating,
           {parse_timestamp_sql("processed_at")} AS processed_at,
           inline({mentions_sql()}) AS (aspect, polarity)
    FROM $input
    """,
)

# Mention counts and percentages by source, aspect and polarity.
aspect_summary = View(
    "aspect_summary",
    f"""
    SELECT *, {_SHARE_OF_SOURCE} AS percentage_in_source, {_SHARE_OF_ALL} AS percentage_overall
    FROM (SELECT data_source, aspect, polarity, {_COUNTS} FROM $input GROUP BY ALL)
    ORDER BY mention_count DESC
    """,
    reviews_parsed,
)

# Polarity distribution within each source. A review can count toward several polarities.
sentiment_by_source = View(
    "sentiment_by_source",
    f"""
    SELECT *, {_SHARE_OF_SOURCE} AS percentage
    FROM (SELECT data_source, polarity, {_COUNTS} FROM $input GROUP BY ALL)
    ORDER BY data_source, mention_count DESC
    """,
    reviews_parsed,
)

# Rated reviews per day and source. Reads the review table directly, so it includes reviews that failed labelling.
daily_processing_stats = View(
    "daily_processing_stats",
    f"""
    SELECT {parse_date_sql("processed_at")} AS processing_date, data_source, count(*) AS reviews_processed,
           count(DISTINCT place_name) AS unique_places, avg(rating) AS avg_rating
    FROM $input
    WHERE rating IS NOT NULL AND processed_at IS NOT NULL
    GROUP BY ALL
    ORDER BY processing_date DESC
    """,
)

# Label counts per place, most mentioned first. Branches with the same name are aggregated together.
top_aspects_by_place = View(
    "top_aspects_by_place",
    f"""
    SELECT place_name, aspect, polarity, {_COUNTS}
    FROM $input
    WHERE place_name IS NOT NULL
    GROUP BY ALL
    ORDER BY place_name, mention_count DESC
    """,
    reviews_parsed,
)

# Negative mentions with their text, newest first. All rows of a run share one processed_at, and a sort sends tied
# rows to a single task. Break ties by input partition ID to avoid that skew, even for exact duplicates.
negative_feedback = View(
    "negative_feedback",
    f"""
    SELECT review_id, data_source, place_name, raw_review, aspect, rating, processed_at
    FROM $input
    WHERE polarity = '{NEGATIVE}'
    ORDER BY processed_at DESC, spark_partition_id()
    """,
    reviews_parsed,
)

# Mention counts by place, star rating and polarity.
rating_vs_sentiment = View(
    "rating_vs_sentiment",
    """
    SELECT place_name, rating, polarity, count(*) AS count, CAST(rating AS DOUBLE) AS avg_numeric_rating
    FROM $input
    WHERE rating IS NOT NULL
    GROUP BY place_name, rating, polarity
    ORDER BY place_name, rating DESC
    """,
    reviews_parsed,
)

# Listed in dependency order: a parent view must be published before its children.
VIEWS = (
    reviews_parsed,
    aspect_summary,
    sentiment_by_source,
    daily_processing_stats,
    top_aspects_by_place,
    negative_feedback,
    rating_vs_sentiment,
)

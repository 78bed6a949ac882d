"""Dataset queries for the executive summary and branch performance dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad.functions.columns import or_zero
from mirsad.operators import dashboard
from mirsad.operators.relational import union_all
from mirsad.plans import publish
from mirsad.queries.common_sql import MENTIONS, percentage
from mirsad.sources.scratch import scratch_folder
from mirsad.sources.tables import read_table


def executive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique reviews, total mentions, and positive and negative mentions."""
    return dashboard.executive_totals(
        read_table(spark, data_dir, "reviews", spread=True)
    )


EXECUTIVE_TOTALS_SQL = f"""
WITH {MENTIONS}
SELECT (SELECT count(DISTINCT review_id) FROM reviews) AS unique_reviews, count(*) AS mention_count,
       count(*) FILTER (sign = 1) AS positive_count, count(*) FILTER (sign = -1) AS negative_count
FROM mentions
"""


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall distribution of mentions by polarity."""
    return dashboard.sentiment_distribution(read_table(spark, data_dir, "reviews"))


SENTIMENT_DISTRIBUTION_SQL = f"""
WITH {MENTIONS}
SELECT polarity, count(*) AS mention_count, {percentage("count(*)", "sum(count(*)) OVER ()")} AS percentage
FROM mentions
GROUP BY polarity
"""


def most_mentioned_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten aspects by mention count."""
    return dashboard.most_mentioned_aspects(read_table(spark, data_dir, "reviews"))


MOST_MENTIONED_ASPECTS_SQL = f"""
WITH {MENTIONS}
SELECT aspect, (row_number() OVER (ORDER BY count(*) DESC, aspect))::INT AS rank, count(*) AS mention_count
FROM mentions
GROUP BY aspect
QUALIFY rank <= 10
"""


def sentiment_per_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mention counts per aspect, pivoted by polarity."""
    return dashboard.sentiment_per_aspect(read_table(spark, data_dir, "reviews"))


SENTIMENT_PER_ASPECT_SQL = f"""
WITH {MENTIONS}
SELECT aspect, count(*) FILTER (sign = 1) AS positive_count, count(*) FILTER (sign = -1) AS negative_count,
       count(*) FILTER (polarity = 'محايد') AS neutral_count,
       count(*) - positive_count - negative_count - neutral_count AS other_count, count(*) AS mention_count
FROM mentions
GROUP BY aspect
"""


def review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per source by day, week and month."""
    return dashboard.review_volume(read_table(spark, data_dir, "reviews"))


REVIEW_VOLUME_SQL = f"""
WITH {MENTIONS}
SELECT grain, date_trunc(grain, moment)::DATE AS period_start, data_source, count(*) AS review_count
FROM (SELECT unnest(['day', 'week', 'month']) AS grain, moment, data_source FROM stored)
GROUP BY ALL
"""


def branch_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polarity distribution for each place."""
    return dashboard.branch_sentiment(
        read_table(spark, data_dir, "reviews", spread=True)
    )


BRANCH_SENTIMENT_SQL = f"""
WITH {MENTIONS}
SELECT place_name, polarity, count(*) AS mention_count,
       {percentage("count(*)", "sum(count(*)) OVER (PARTITION BY place_name)")} AS percentage
FROM mentions
WHERE place_name IS NOT NULL
GROUP BY place_name, polarity
"""


def aspect_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive and negative mention counts and their difference for each place and aspect."""
    return dashboard.aspect_balance(read_table(spark, data_dir, "reviews", spread=True))


ASPECT_BALANCE_SQL = f"""
WITH {MENTIONS}
SELECT place_name, aspect, count(*) AS mention_count, count(*) FILTER (sign = 1) AS positive_count,
       count(*) FILTER (sign = -1) AS negative_count, sum(sign)::BIGINT AS balance
FROM mentions
WHERE place_name IS NOT NULL
GROUP BY ALL
"""


def branch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating, positive ratio and overall sentiment score for each branch."""
    return dashboard.branch_scorecard(
        read_table(spark, data_dir, "reviews", spread=True)
    )


BRANCH_SCORECARD_SQL = f"""
WITH {MENTIONS}
SELECT place_name, count(*) AS review_count, avg(rating) AS avg_rating, sum(len(found))::BIGINT AS mention_count,
       sum(positives) / nullif(mention_count, 0) AS positive_ratio,
       sum(positives - negatives) / nullif(mention_count, 0) AS sentiment_score
FROM stored
WHERE place_name IS NOT NULL
GROUP BY place_name
"""


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight datasets from one store snapshot and return the row and mention totals of each output."""
    datasets = publish.refresh_dashboard(
        read_table(spark, data_dir, "reviews", spread=True),
        scratch_folder(spark, "dashboard"),
    )
    return union_all(
        df.agg(
            F.lit(name).alias("dataset"),
            F.lit(page).alias("page"),
            F.count("*").alias("row_count"),
            *(
                [or_zero(F.sum("mention_count")).alias("mention_total")]
                if "mention_count" in df.columns
                else []
            ),
        )
        for (page, name), df in datasets.items()
    )


REFRESH_DASHBOARD_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, '{page}' AS page, count(*) AS row_count,
           {"NULL" if name == "review_volume" else "coalesce(sum(mention_count), 0)"}::BIGINT AS mention_total
    FROM ({statement})
    """
    for page, name, statement in (
        ("executive", "executive_totals", EXECUTIVE_TOTALS_SQL),
        ("executive", "sentiment_distribution", SENTIMENT_DISTRIBUTION_SQL),
        ("executive", "most_mentioned_aspects", MOST_MENTIONED_ASPECTS_SQL),
        ("executive", "sentiment_per_aspect", SENTIMENT_PER_ASPECT_SQL),
        ("executive", "review_volume", REVIEW_VOLUME_SQL),
        ("branch", "branch_sentiment", BRANCH_SENTIMENT_SQL),
        ("branch", "aspect_balance", ASPECT_BALANCE_SQL),
        ("branch", "branch_scorecard", BRANCH_SCORECARD_SQL),
    )
)

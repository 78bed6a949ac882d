"""Queries for sentiment trends, complaints, approximate aggregates and rating-sentiment comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirsad.operators import estimates, identity, insights
from mirsad.queries.common_sql import MENTIONS
from mirsad.sources.tables import read_table


def place_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sentiment trend for each place."""
    return insights.place_health_trend(
        read_table(spark, data_dir, "reviews", spread=True)
    )


PLACE_HEALTH_TREND_SQL = f"""
WITH {MENTIONS},
monthly AS (
    SELECT place_name, date_trunc('month', moment)::DATE AS month, count(*) AS mention_count, sum(sign) AS net
    FROM mentions
    WHERE place_name IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
)
SELECT place_name, month, mention_count, net / mention_count AS score,
       (SELECT sum(o.net) / sum(o.mention_count) FROM monthly o
        WHERE o.place_name = m.place_name AND date_diff('month', o.month, m.month) BETWEEN 0 AND 2) AS score_3m,
       score - (SELECT o.net / o.mention_count FROM monthly o
                WHERE o.place_name = m.place_name AND date_diff('month', o.month, m.month) = 1) AS score_change
FROM monthly m
"""


def top_complaints_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three aspects per place, ranked by the number of reviews that criticize them."""
    return insights.top_complaints_per_place(
        read_table(spark, data_dir, "reviews", spread=True)
    )


TOP_COMPLAINTS_PER_PLACE_SQL = f"""
WITH {MENTIONS},
criticism AS (SELECT * FROM mentions WHERE sign = -1 AND place_name IS NOT NULL AND review_id IS NOT NULL),
per_place AS (SELECT place_name, count(DISTINCT review_id) AS total FROM criticism GROUP BY ALL),
per_aspect AS (SELECT place_name, aspect, count(DISTINCT review_id) AS complaints FROM criticism GROUP BY ALL)
SELECT place_name, (row_number() OVER (PARTITION BY place_name ORDER BY complaints DESC, aspect))::INT AS rank,
       aspect, complaints, complaints / total AS share
FROM per_aspect JOIN per_place USING (place_name)
QUALIFY rank <= 3
"""


def complaint_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of aspects criticized in the same review."""
    return insights.complaint_pairs(read_table(spark, data_dir, "reviews", spread=True))


COMPLAINT_PAIRS_SQL = f"""
WITH {MENTIONS},
criticism AS (
    SELECT *, count(*) OVER (PARTITION BY aspect) AS reviews
    FROM (SELECT DISTINCT review_id, aspect FROM mentions WHERE sign = -1 AND review_id IS NOT NULL)
)
SELECT a.aspect AS aspect_a, b.aspect AS aspect_b, count(*) AS together,
       a.reviews AS reviews_a, b.reviews AS reviews_b,
       count(*) * (SELECT count(DISTINCT review_id) FROM criticism) / (a.reviews * b.reviews) AS lift
FROM criticism a JOIN criticism b ON a.review_id = b.review_id AND a.aspect < b.aspect
GROUP BY 1, 2, 4, 5
"""


def rating_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between star rating and sentiment per source and aspect."""
    return insights.rating_sentiment_correlation(read_table(spark, data_dir, "reviews"))


RATING_SENTIMENT_CORRELATION_SQL = f"""
WITH {MENTIONS},
observed AS (
    SELECT row_no, data_source, aspect, rating, sum(sign) AS net
    FROM mentions
    WHERE rating BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT data_source, aspect, count(*) AS observations, avg(rating) AS avg_rating, avg(net) AS avg_net,
       CASE WHEN min(rating) < max(rating) AND min(net) < max(net) THEN corr(rating, net) END AS correlation
FROM observed
GROUP BY ALL
"""


def rating_sentiment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose star rating contradicts their sentiment labels."""
    return insights.rating_sentiment_conflicts(
        read_table(spark, data_dir, "reviews", spread=True)
    )


RATING_SENTIMENT_CONFLICTS_SQL = f"""
WITH {MENTIONS}
SELECT review_id, place_name, rating, raw_review, positives AS positive_count, negatives AS negative_count,
       CASE WHEN rating IN (4, 5) AND negatives > 0 AND positives = 0 THEN 'high_rating_negative'
            WHEN rating IN (1, 2) AND positives > 0 AND negatives = 0 THEN 'low_rating_positive' END AS conflict
FROM stored
WHERE conflict IS NOT NULL
"""


def city_district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ratings and sentiment to the district, city and chain levels."""
    reviews = read_table(spark, data_dir, "reviews", spread=True)
    return insights.city_district_rollup(
        reviews, read_table(spark, data_dir, "branches")
    )


CITY_DISTRICT_ROLLUP_SQL = f"""
WITH {MENTIONS}
SELECT CASE grouping(city, district) WHEN 0 THEN 'district' WHEN 1 THEN 'city' ELSE 'chain' END AS level,
       city, district, count(DISTINCT branch_id) AS branch_count, count(*) AS review_count,
       coalesce(sum(len(found)), 0)::BIGINT AS mention_count, avg(rating) AS avg_rating,
       sum(positives - negatives) / nullif(mention_count, 0) AS sentiment_score
FROM stored LEFT JOIN branches USING (branch_id)
WHERE branch_id IS NOT NULL
GROUP BY ROLLUP (city, district)
"""


def engagement_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tweet sentiment weighted by engagement (likes, retweets and replies)."""
    return insights.engagement_weighted_sentiment(
        read_table(spark, data_dir, "reviews", spread=True)
    )


ENGAGEMENT_WEIGHTED_SENTIMENT_SQL = f"""
WITH {MENTIONS}
SELECT query, aspect, count(*) AS mention_count, sum(weight)::BIGINT AS total_weight,
       sum(sign) / count(*) AS plain_score, sum(sign * weight) / sum(weight) AS weighted_score
FROM (SELECT *, 1 + greatest(likes, 0) + greatest(retweets, 0) + greatest(replies, 0) AS weight FROM mentions)
WHERE data_source = 'twitter'
GROUP BY ALL
"""


def approx_place_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct review and author counts, per place and chain-wide."""
    return estimates.place_reach(read_table(spark, data_dir, "reviews"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag between review creation and processing."""
    return estimates.ingest_lag(read_table(spark, data_dir, "reviews"))


def approx_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent terms in complaints about each aspect."""
    return estimates.complaint_terms(
        read_table(spark, data_dir, "reviews", spread=True)
    )


APPROX_COMPLAINT_TERMS_SQL = rf"""
WITH {MENTIONS},
complaints AS (
    SELECT *, count(*) OVER (PARTITION BY aspect) AS complaint_rows
    FROM (SELECT DISTINCT row_no, aspect, normalized_text FROM mentions WHERE sign = -1)
)
SELECT aspect, word, complaint_rows, count(DISTINCT row_no) AS approx_rows
FROM (SELECT *, unnest(regexp_extract_all(normalized_text, '\p{{L}}+')) AS word FROM complaints)
GROUP BY ALL
HAVING approx_rows * 20 >= complaint_rows
"""


def match_survey_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each survey's free-text place name to a branch, or report why it is unmatched."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("staged_surveys", "branches", "reviews")
    )
    return identity.match_branches(*tables)


def review_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of edited map reviews, with rating changes and a current-version flag."""
    return identity.edit_history(read_table(spark, data_dir, "reviews"))


REVIEW_EDIT_HISTORY_SQL = """
WITH versions AS (
    SELECT place_id, author_url, review_id, max(time) FILTER (time BETWEEN 0 AND 4102444800) AS time,
           max(rating) FILTER (rating BETWEEN 1 AND 5) AS rating
    FROM reviews
    WHERE place_id <> '' AND author_url <> '' AND review_id <> ''
    GROUP BY ALL
)
SELECT place_id, author_url, row_number() OVER in_order AS version, review_id, time, rating,
       rating - lag(rating) OVER in_order AS rating_change, lead(review_id) OVER in_order IS NULL AS is_current,
       lead(review_id) OVER in_order AS replaced_by
FROM versions
WINDOW in_order AS (PARTITION BY place_id, author_url ORDER BY time NULLS FIRST, review_id)
QUALIFY count(*) OVER (PARTITION BY place_id, author_url) > 1
"""

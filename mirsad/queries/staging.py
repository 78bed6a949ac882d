"""Queries that stage files and prepare their rows for the review store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad import schemas
from mirsad.functions.columns import or_empty
from mirsad.operators import intake
from mirsad.operators.relational import union_all
from mirsad.plans.ingest import quarantine_invalid_values
from mirsad.queries.common_sql import STAGED, decimal, integer, timestamp
from mirsad.queries.private_copy import Sandbox
from mirsad.sources.scratch import scratch_folder
from mirsad.sources.staging import file_timestamp
from mirsad.sources.tables import read_staged_tables, read_table


def stage_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every batch from the three sources to CSV and return the round-tripped text."""
    staged = {
        source: df.drop("row_id")
        for source, df in read_staged_tables(spark, data_dir).items()
    }
    staging = Sandbox(spark).restore(staged=staged).staging
    csv_rows = union_all(
        staging.read(source, staging.batches(source)).withColumn(
            "data_source", F.lit(source)
        )
        for source in schemas.SOURCES
    )
    author = F.coalesce("author_name", "author_username").alias("author")
    texts = csv_rows.select(
        "data_source",
        "file_name",
        author,
        "place_name",
        "rating",
        "raw_review",
        "created_at",
    )
    return texts.fillna("")


STAGE_CSV_FILES_SQL = f"""
WITH {STAGED}
SELECT data_source, file_name, coalesce(author_name, author_username, '') AS author,
       coalesce(place_name, '') AS place_name, coalesce(rating, '') AS rating,
       coalesce(raw_review, '') AS raw_review, coalesce(created_at, '') AS created_at
FROM staged
"""


def latest_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's staging folder and return the rows of its latest batches."""
    staging = Sandbox(spark).restore(staged=read_staged_tables(spark, data_dir)).staging
    latest = {
        source: staging.read(source, staging.latest_batches(source))
        for source in schemas.SOURCES
    }
    return intake.unify(latest).select(
        "data_source",
        "row_id",
        "file_name",
        file_timestamp().alias("stamp"),
        or_empty("raw_review").alias("raw_review"),
    )


LATEST_STAGED_BATCHES_SQL = f"""
WITH {STAGED} SELECT data_source, row_id, file_name, stamp, coalesce(raw_review, '') AS raw_review FROM latest
"""


def unify_staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the staged rows from all three sources to the store's typed schema."""
    return intake.unify(read_staged_tables(spark, data_dir)).drop("file_name")


UNIFY_STAGED_REVIEWS_SQL = f"""
WITH {STAGED}
SELECT data_source, row_id, branch_id, branch_name, place_name, place_id, address, phone, overall_rating,
       total_user_ratings, author_name, author_url, author_id, author_username, rating, raw_review, time,
       relative_time, language, likes, retweets, replies, collected_at, created_at, query
FROM typed
"""


def quarantine_staged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged values that cannot be cast to the store's types or are out of range."""
    return quarantine_invalid_values(
        read_staged_tables(spark, data_dir), scratch_folder(spark, "reports")
    )


QUARANTINE_STAGED_VALUES_SQL = f"""
WITH {STAGED}
SELECT data_source, row_id, column_name, file_name, raw_value,
       CASE WHEN column_name = 'created_at' THEN if(({timestamp("raw_value", " T")}) IS NULL, 'not_timestamp', NULL)
            WHEN column_name = 'overall_rating' THEN if(({decimal("raw_value")}) IS NULL, 'not_number', NULL)
            WHEN ({integer("raw_value")}) IS NULL THEN 'not_integer'
            WHEN column_name = 'rating' AND ({integer("raw_value")}) NOT BETWEEN 0 AND 5 THEN 'out_of_range'
       END AS reason
FROM staged UNPIVOT (
    raw_value FOR column_name IN (
        branch_id, overall_rating, total_user_ratings, rating, "time", likes, retweets, replies, created_at
    )
)
WHERE raw_value <> '' AND reason IS NOT NULL
"""


def assign_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic review ID to every staged row."""
    staged = intake.with_review_id(intake.unify(read_staged_tables(spark, data_dir)))
    return staged.select("data_source", "row_id", "review_id")


ASSIGN_REVIEW_IDS_SQL = (
    f"WITH {STAGED} SELECT data_source, row_id, review_id FROM sighted"
)


def normalize_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize Arabic spelling variants in the text of every staged row."""
    normalized = intake.with_normalized_text(
        intake.unify(read_staged_tables(spark, data_dir))
    )
    return normalized.select("data_source", "row_id", "normalized_text")


NORMALIZE_REVIEW_TEXT_SQL = (
    f"WITH {STAGED} SELECT data_source, row_id, normalized_text FROM sighted"
)


def processed_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored review IDs, or an empty DataFrame if the review table does not exist yet."""
    return intake.processed_ids(read_table(spark, data_dir, "reviews", missing_ok=True))


PROCESSED_REVIEW_IDS_SQL = (
    "SELECT review_id FROM reviews GROUP BY review_id HAVING count(review_id) > 0"
)


def new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged reviews that are not yet stored, deduplicated to their first occurrence."""
    staged = intake.with_review_id(
        intake.unify(read_staged_tables(spark, data_dir))
    ).select(
        "review_id",
        "data_source",
        "row_id",
        "file_name",
        or_empty("raw_review").alias("raw_review"),
    )
    return intake.get_new_reviews(
        staged, read_table(spark, data_dir, "reviews"), ["row_id"]
    )


NEW_REVIEWS_SQL = f"""
WITH {STAGED}
SELECT DISTINCT ON (review_id) review_id, data_source, row_id, file_name, coalesce(raw_review, '') AS raw_review,
       count(*) OVER (PARTITION BY review_id) AS sightings
FROM sighted ANTI JOIN reviews USING (review_id)
ORDER BY row_id
"""

"""Queries that extract reviews and listing information from place responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad import schemas
from mirsad.operators import collection, listings
from mirsad.plans import upkeep
from mirsad.plans.collect import run_collection
from mirsad.queries.common_sql import COLLECTED, collapse_whitespace_sql
from mirsad.queries.private_copy import Sandbox
from mirsad.sources.scratch import scratch_folder
from mirsad.sources.tables import read_table


def read_collection_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the branch, search response and detail response tables."""
    return [
        read_table(spark, data_dir, name)
        for name in ("branches", "place_searches", "place_details")
    ]


def resolve_branch_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each branch to its listing per run, with a status explaining any absence of reviews."""
    return collection.resolve_branches(*read_collection_inputs(spark, data_dir)).drop(
        "branch_name"
    )


RESOLVE_BRANCH_PLACES_SQL = f"""
WITH {COLLECTED}
SELECT run_at AT TIME ZONE 'UTC' AS run_at, branch_id, place_id, status, reviews_taken FROM resolved
"""


def collection_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the collected reviews and the successful and failed branches for each run."""
    branches_df, searches_df, details_df = read_collection_inputs(spark, data_dir)
    resolved_df = collection.resolve_branches(branches_df, searches_df, details_df)
    return collection.run_summary(collection.collection_runs(searches_df), resolved_df)


COLLECTION_RUN_SUMMARY_SQL = f"""
WITH {COLLECTED}
SELECT run_at AT TIME ZONE 'UTC' AS run_at, coalesce(sum(reviews_taken), 0)::BIGINT AS reviews_collected,
       count(*) FILTER (status = 'ok') AS branches_successful, count(branch_id) AS branches_total,
       count(*) FILTER (failed) AS branches_failed,
       coalesce(string_agg(name, '|' ORDER BY branch_id) FILTER (failed), '') AS failed_branches
FROM runs LEFT JOIN (SELECT *, status IN ('not_found', 'no_details') AS failed FROM resolved) USING (run_at)
GROUP BY runs.run_at
"""


def collect_branch_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and return the reviews read back from the staged files."""
    sandbox = Sandbox(spark)
    run_collection(
        *read_collection_inputs(spark, data_dir), sandbox.staging, sandbox.reports
    )
    staged_df = sandbox.staging.read("gmaps", sandbox.staging.batches("gmaps"))
    typed_columns = (
        F.col(name).cast(schemas.REVIEWS[name].dataType)
        for name in schemas.STAGED_FIELDS["gmaps"]
    )
    return staged_df.select(*typed_columns).fillna("")


COLLECT_BRANCH_REVIEWS_SQL = f"WITH {COLLECTED} SELECT * FROM collected"


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text fields of all fetched reviews with whitespace collapsed."""
    return collection.cleaned_review_fields(
        read_table(spark, data_dir, "place_details", spread=True)
    )


CLEAN_REVIEW_TEXT_SQL = f"""
SELECT fetch_id, (position - 1)::INT AS review_index,
       {collapse_whitespace_sql("result.formatted_address")} AS address, {collapse_whitespace_sql("result.formatted_phone_number")} AS phone,
       {collapse_whitespace_sql("review.author_name")} AS author_name, {collapse_whitespace_sql("review.text")} AS raw_review,
       {collapse_whitespace_sql("review.relative_time_description")} AS relative_time
FROM (
    SELECT *, unnest(result.reviews) AS review, generate_subscripts(result.reviews, 1) AS position
    FROM place_details
)
"""


def upsert_place_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into an empty profile table and return the current profile of each listing."""
    profiles = upkeep.place_profiles(scratch_folder(spark, "profiles"))
    upkeep.upsert_profiles_by_run(
        profiles, read_table(spark, data_dir, "place_details")
    )
    return profiles.read().drop("fetch_id")


UPSERT_PLACE_PROFILES_SQL = """
SELECT DISTINCT ON (place_id)
       place_id, result.name AS place_name, result.formatted_address AS address,
       result.formatted_phone_number AS phone, result.rating AS overall_rating,
       result.user_ratings_total AS total_user_ratings,
       min(run_at AT TIME ZONE 'UTC') OVER (PARTITION BY place_id) AS first_seen,
       run_at AT TIME ZONE 'UTC' AS last_seen
FROM place_details
WHERE result IS NOT NULL
ORDER BY run_at DESC, fetch_id DESC
"""


def collection_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new ratings missed between runs for each listing due to the five-review limit."""
    return listings.coverage_gaps(read_table(spark, data_dir, "place_details"))


COLLECTION_COVERAGE_GAPS_SQL = """
WITH snapshots AS (
    SELECT DISTINCT ON (place_id, run_at) place_id, run_at, result
    FROM place_details
    WHERE result IS NOT NULL
    ORDER BY fetch_id DESC
),
debuts AS (
    SELECT place_id, min(run_at) AS run_at
    FROM (SELECT *, unnest(result.reviews[:5]) AS review FROM snapshots)
    GROUP BY place_id, review.author_name, review.time, review.text
)
SELECT place_id, run_at AT TIME ZONE 'UTC' AS run_at,
       result.user_ratings_total - lag(result.user_ratings_total) OVER by_run AS new_ratings,
       coalesce(unseen, 0) AS unseen_reviews,
       CASE WHEN new_ratings IS NOT NULL THEN greatest(new_ratings - unseen_reviews, 0) END AS missed
FROM snapshots
LEFT JOIN (SELECT place_id, run_at, count(*) AS unseen FROM debuts GROUP BY ALL) USING (place_id, run_at)
WINDOW by_run AS (PARTITION BY place_id ORDER BY snapshots.run_at)
QUALIFY row_number() OVER by_run > 1
"""


def link_branch_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group branches into connected components based on the listings their searches resolved to."""
    return listings.group_linked_branches(read_table(spark, data_dir, "reviews"))


LINK_BRANCH_LISTINGS_SQL = """
WITH RECURSIVE links AS (
    SELECT branch_id, place_id, count(*) AS copies
    FROM reviews
    WHERE branch_id IS NOT NULL AND place_id IS NOT NULL
    GROUP BY ALL
),
reached AS (
    SELECT branch_id, branch_id AS origin FROM links
    UNION
    SELECT next.branch_id, origin
    FROM reached JOIN links USING (branch_id) JOIN links next USING (place_id)
    WHERE origin < next.branch_id
),
members AS (SELECT branch_id, min(origin) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT branch_id) AS branch_count, count(DISTINCT place_id) AS listing_count,
           sum(copies)::BIGINT AS review_rows
    FROM members JOIN links USING (branch_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
"""

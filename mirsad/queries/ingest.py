"""Ingest and store maintenance jobs, each run in a sandbox without calling the model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad.functions.annotations import mentions
from mirsad.functions.times import processed_timestamp
from mirsad.labeling.lexicon import Lexicon
from mirsad.labeling.recorded import RecordedReplies
from mirsad.operators.relational import broadcast_if_small, union_all
from mirsad.plans import upkeep
from mirsad.plans.collect import run_collection
from mirsad.plans.ingest import run_backfill, run_daily_ingest
from mirsad.queries.collection import read_collection_inputs
from mirsad.queries.common_sql import (
    COLLECTED,
    MENTIONS,
    REPLIES,
    STAGED,
    normalize_text_sql,
    timestamp,
)
from mirsad.queries.private_copy import Sandbox, format_labels
from mirsad.sources.tables import read_staged_tables, read_table

# Fixed run time, so that the output does not depend on the current date.
RUN_TIME = datetime(2025, 6, 30, 8, 30)


def recorded_backend(spark: SparkSession, data_dir: str) -> RecordedReplies:
    """Create a labeling backend that replays the recorded model calls."""
    return RecordedReplies(read_table(spark, data_dir, "model_replies"))


def daily_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest for all sources and return the appended rows."""
    reviews = read_table(spark, data_dir, "reviews")
    sandbox = Sandbox(spark).restore(reviews, read_staged_tables(spark, data_dir))
    run_daily_ingest(
        sandbox.staging,
        sandbox.store,
        recorded_backend(spark, data_dir),
        run_time=RUN_TIME,
    )
    return sandbox.added_to(reviews, RUN_TIME.date())


DAILY_REVIEW_INGEST_SQL = f"""
WITH {STAGED}, {REPLIES}
SELECT DISTINCT ON (review_id)
       review_id, data_source, branch_id, branch_name, place_name, place_id, address, phone, overall_rating,
       total_user_ratings, author_name, author_url, author_id, author_username, rating, raw_review,
       normalized_text, coalesce(labels, 'System:TIMEOUT') AS labels, time, relative_time, language, likes,
       retweets, replies, collected_at, created_at, query, '2025-06-30 08:30:00.000' AS processed_at
FROM latest ANTI JOIN reviews USING (review_id) LEFT JOIN first_answers USING (review_id)
ORDER BY row_id
"""


def daily_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest with the lexicon backend and return the per-source report."""
    sandbox = Sandbox(spark).restore(
        read_table(spark, data_dir, "reviews"), read_staged_tables(spark, data_dir)
    )
    lexicon = Lexicon(read_table(spark, data_dir, "aspect_terms"))
    return run_daily_ingest(sandbox.staging, sandbox.store, lexicon, run_time=RUN_TIME)


DAILY_INGEST_REPORT_SQL = f"""
WITH {STAGED},
unseen AS (SELECT * FROM latest ANTI JOIN reviews USING (review_id))
SELECT data_source, if(count(review_id) > 0, 'success', 'no_new_data') AS status,
       nullif(count(DISTINCT review_id), 0) AS records, 0::BIGINT AS damaged_records,
       '2025-06-30 08:30:00.000' AS run_time, 'success' AS run_status
FROM (SELECT unnest(['gmaps', 'twitter', 'manual']) AS data_source) LEFT JOIN unseen USING (data_source)
GROUP BY data_source
"""


def first_ingest_of_one_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest for tweets only, with no existing store, and return the new table."""
    sandbox = Sandbox(spark).restore(
        staged={"twitter": read_table(spark, data_dir, "staged_tweets")}
    )
    run_daily_ingest(
        sandbox.staging,
        sandbox.store,
        recorded_backend(spark, data_dir),
        "twitter",
        RUN_TIME,
    )
    columns = (
        "review_id",
        "data_source",
        "author_name",
        "time",
        "likes",
        "normalized_text",
        "labels",
    )
    return format_labels(sandbox.store.read()).select(*columns)


FIRST_INGEST_OF_ONE_SOURCE_SQL = f"""
WITH {STAGED}, {REPLIES}
SELECT DISTINCT ON (review_id) review_id, data_source, author_name, time, likes, normalized_text,
       coalesce(labels, 'System:TIMEOUT') AS labels
FROM latest LEFT JOIN first_answers USING (review_id)
WHERE data_source = 'twitter'
ORDER BY row_id
"""


def backfill_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all timestamped batches and return the per-batch report."""
    sandbox = Sandbox(spark).restore(
        read_table(spark, data_dir, "reviews"), read_staged_tables(spark, data_dir)
    )
    return run_backfill(
        sandbox.staging,
        sandbox.store,
        recorded_backend(spark, data_dir),
        sandbox.reports,
    )


BACKFILL_STAGED_FILES_SQL = f"""
WITH {STAGED},
stamped AS (
    SELECT *, stamp = min(stamp) OVER (PARTITION BY review_id)
              AND NOT EXISTS (FROM reviews WHERE reviews.review_id = sighted.review_id) AS is_new
    FROM sighted
    WHERE stamp IS NOT NULL
)
SELECT data_source, stamp, count(DISTINCT file_name) AS files, count(*) AS rows_read,
       if(bool_or(is_new), 'success', 'no_new_data') AS status,
       nullif(count(DISTINCT review_id) FILTER (is_new), 0) AS records
FROM stamped
GROUP BY ALL
"""


def collect_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect and stage every run, ingest the staged files in order, and return the appended reviews."""
    reviews = read_table(spark, data_dir, "reviews")
    sandbox = Sandbox(spark).restore(reviews)
    run_collection(
        *read_collection_inputs(spark, data_dir), sandbox.staging, sandbox.reports
    )
    run_backfill(
        sandbox.staging,
        sandbox.store,
        recorded_backend(spark, data_dir),
        sandbox.reports,
        "gmaps",
        RUN_TIME,
    )
    columns = (
        "review_id",
        "branch_id",
        "place_id",
        "collected_at",
        "normalized_text",
        "labels",
    )
    return sandbox.added_to(reviews, RUN_TIME.date()).select(*columns)


COLLECT_AND_INGEST_SQL = f"""
WITH {COLLECTED}, {REPLIES},
sighted AS (
    SELECT *, md5(concat(data_source, chr(31), raw_review, chr(31), author_name, chr(31), time)) AS review_id
    FROM collected
)
SELECT DISTINCT ON (review_id) review_id, branch_id, place_id, collected_at,
       {normalize_text_sql("raw_review")} AS normalized_text, coalesce(labels, 'System:TIMEOUT') AS labels
FROM sighted ANTI JOIN reviews USING (review_id) LEFT JOIN first_answers USING (review_id)
ORDER BY collected_at, branch_id
"""


def partition_review_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat review table into the partitioned store and return reconciliation stats per day and source."""
    store = Sandbox(spark).restore(read_table(spark, data_dir, "reviews")).store
    return (
        store.read()
        .withColumn("processed", processed_timestamp())
        .groupBy("processing_date", "data_source")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("review_id").alias("unique_reviews"),
            F.min("processed").alias("first_processed"),
            F.max("processed").alias("last_processed"),
        )
    )


PARTITION_REVIEW_STORE_SQL = f"""
SELECT processed::DATE AS processing_date, data_source, count(*) AS row_count,
       count(DISTINCT review_id) AS unique_reviews, min(processed) AS first_processed,
       max(processed) AS last_processed
FROM (SELECT *, {timestamp("processed_at")} AS processed FROM reviews)
GROUP BY ALL
"""


def retry_failed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stored failure markers with the latest recorded replies and report on every failed row."""
    store = Sandbox(spark).restore(read_table(spark, data_dir, "reviews")).store
    backend = RecordedReplies(read_table(spark, data_dir, "model_replies"), latest=True)
    return format_labels(upkeep.retry_failed_labels(store, backend))


RETRY_FAILED_LABELS_SQL = f"""
WITH {MENTIONS}, {REPLIES},
answers AS (
    SELECT DISTINCT ON (review_id) review_id, outcome, labels FROM validated ORDER BY called_at DESC, call_id DESC
)
SELECT stored.review_id, code AS old_code, outcome IS NOT NULL AS retried, outcome, labels
FROM stored LEFT JOIN answers ON answers.review_id = stored.review_id AND normalized_text IS NOT NULL
WHERE code IS NOT NULL AND len(elements) = 1
"""


def compact_review_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the review store and summarize each remaining row, with the number of duplicates removed."""
    store = Sandbox(spark).restore(read_table(spark, data_dir, "reviews")).store
    removed_counts = upkeep.compact_store(store)
    remaining = store.read().select(
        "review_id",
        (F.size(mentions()) > 0).alias("has_mention"),
        processed_timestamp().alias("processed_at"),
    )
    has_id = F.col("review_id").isNotNull()
    with_counts = remaining.filter(has_id).join(
        broadcast_if_small(removed_counts), "review_id", "left"
    )
    return union_all([with_counts, remaining.filter(~has_id)]).fillna(0, ["removed"])


COMPACT_REVIEW_STORE_SQL = f"""
WITH {MENTIONS}
SELECT review_id, len(found) > 0 AS has_mention, processed AS processed_at,
       if(review_id IS NULL, 0, count(*) OVER (PARTITION BY review_id) - 1) AS removed
FROM stored
QUALIFY review_id IS NULL
     OR row_number() OVER (PARTITION BY review_id ORDER BY has_mention DESC, processed DESC NULLS LAST) = 1
"""

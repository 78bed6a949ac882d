"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from mirsad.operators.triage_rules import TriageRules
from mirsad.queries.common_sql import MENTIONS, REPLIES, STAGED
from mirsad.queries.ingest import recorded_backend
from mirsad.queries.private_copy import Sandbox
from mirsad.sources.scratch import scratch_folder
from mirsad.sources.tables import read_staged_tables, read_table, stream_table
from mirsad.streaming import replies, reviews, tenders
from mirsad.streaming.progress import StreamCheckpoint


def _create_checkpoint(spark: SparkSession) -> StreamCheckpoint:
    return StreamCheckpoint(scratch_folder(spark, "progress"))


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every staged file into a sandbox copy of the store and return the appended reviews."""
    stored = read_table(spark, data_dir, "reviews")
    staged = {
        source: df.drop("row_id")
        for source, df in read_staged_tables(spark, data_dir).items()
    }
    sandbox = Sandbox(spark).restore(stored, staged)
    backend = recorded_backend(spark, data_dir)
    start_time = datetime.now(timezone.utc)
    reviews.stream_ingest(
        sandbox.staging, sandbox.store, backend, _create_checkpoint(spark)
    ).awaitTermination()
    key_columns = (
        "review_id",
        "data_source",
        "author_name",
        "time",
        "raw_review",
        "normalized_text",
    )
    return sandbox.added_to(stored, start_time.date()).select(
        *key_columns, "labels", "place_name", "collected_at"
    )


# Omits place_name and collected_at because they may come from any of a review's duplicate rows.
UNSEEN_LABELLED_REVIEWS_SQL = f"""
WITH {STAGED}, {REPLIES}
SELECT DISTINCT review_id, data_source, author_name, time, raw_review, normalized_text,
       coalesce(labels, 'System:TIMEOUT') AS labels
FROM sighted ANTI JOIN reviews USING (review_id) LEFT JOIN first_answers USING (review_id)
"""


def stream_aspect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews into the aspect mention summary table and return its contents."""
    summary_table = reviews.aspect_summary_table(scratch_folder(spark, "summary"))
    stream = stream_table(spark, data_dir, "reviews")
    reviews.stream_aspect_summary(
        stream, summary_table, _create_checkpoint(spark)
    ).awaitTermination()
    return summary_table.read()


STREAM_ASPECT_SUMMARY_SQL = f"""
WITH {MENTIONS}
SELECT data_source, aspect, polarity, count(*) AS mention_count, max(processed) AS last_processed
FROM mentions
GROUP BY ALL
"""


def stream_negative_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream review complaints into the follow-up queue and return its contents."""
    queue_dir = scratch_folder(spark, "queue")
    stream = stream_table(spark, data_dir, "reviews")
    reviews.stream_complaints(
        stream, queue_dir, _create_checkpoint(spark)
    ).awaitTermination()
    return reviews.read_complaints(queue_dir)


STREAM_NEGATIVE_FEEDBACK_SQL = f"""
WITH {MENTIONS}
SELECT DISTINCT review_id, place_name, aspect FROM mentions WHERE sign = -1 AND review_id IS NOT NULL
"""


def stream_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the model call log and return failure and latency metrics per ten-minute window."""
    health_dir = scratch_folder(spark, "health")
    stream = stream_table(spark, data_dir, "model_replies")
    replies.stream_reply_health(
        stream, health_dir, _create_checkpoint(spark)
    ).awaitTermination()
    return replies.read_reply_health(health_dir)


STREAM_REPLY_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTES, called_at AT TIME ZONE 'UTC') AS window_start, count(*) AS calls,
       count(*) FILTER (error IS NOT NULL OR status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (error = 'timeout') AS timeouts, count(*) FILTER (status = 429) AS throttled,
       failures / calls AS failure_rate, max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT * FROM model_replies)
GROUP BY window_start
"""


def stream_tender_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the triage rules to the tender stream and return each tender's routing decision."""
    output_dir = scratch_folder(spark, "decisions")
    rules = TriageRules(read_table(spark, data_dir, "triage_rules"))
    stream = stream_table(spark, data_dir, "tenders")
    tenders.stream_triage(
        stream, rules, output_dir, _create_checkpoint(spark)
    ).awaitTermination()
    return tenders.read_decisions(output_dir).drop("record")

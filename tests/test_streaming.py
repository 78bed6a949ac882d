"""Tests that streaming results match batch results despite out-of-order data, restarts and replayed micro-batches."""

from __future__ import annotations

import csv
import random
from collections.abc import Callable
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mirsad import schemas
from mirsad.labeling.recorded import RecordedReplies
from mirsad.operators import intake, views
from mirsad.operators.triage_rules import TriageRules
from mirsad.plans import upkeep
from mirsad.queries import streams
from mirsad.sources.tables import read_table, stream_table
from mirsad.streaming import replies, reviews, tenders
from mirsad.streaming.progress import StreamCheckpoint
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    settings,
    stage_file,
    table,
    tuples,
)
from tests.odd_tables import (
    VALID_ANNOTATION,
    TABLES,
    TENDERS,
    annotation,
    reply_body,
    review_id,
    utc,
)


def delete_last_commit(checkpoint: StreamCheckpoint) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(checkpoint.checkpoint.path, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def stream_with_restarts(
    spark,
    folder,
    name: str,
    start: Callable[[DataFrame, StreamCheckpoint], StreamingQuery],
) -> None:
    """Stream a table's edge-case rows in random order as three files, simulating a crash and replay after each."""
    rows = random.Random(3).sample(TABLES[name], len(TABLES[name]))
    checkpoint = StreamCheckpoint(folder / "progress")
    for part in range(3):
        table(spark, name, rows[part::3]).coalesce(1).write.parquet(
            f"{folder.path}/{name}.parquet", mode="append"
        )
        start(
            stream_table(spark, folder.path, name, maxFilesPerTrigger=1), checkpoint
        ).awaitTermination()
        delete_last_commit(checkpoint)


def test_aspect_summary(spark, folder, odd_dir):
    def get_summary():
        return reviews.aspect_summary_table(folder / "summary")

    stream_with_restarts(
        spark,
        folder,
        "reviews",
        lambda df, ckpt: reviews.stream_aspect_summary(df, get_summary(), ckpt),
    )
    assert_matches_sql(get_summary().read(), odd_dir, streams.STREAM_ASPECT_SUMMARY_SQL)


def test_complaint_queue(spark, folder, odd_dir):
    stream_with_restarts(
        spark,
        folder,
        "reviews",
        lambda df, ckpt: reviews.stream_complaints(df, folder / "queue", ckpt),
    )
    assert_matches_sql(
        reviews.read_complaints(folder / "queue"),
        odd_dir,
        streams.STREAM_NEGATIVE_FEEDBACK_SQL,
    )


def test_reply_health(spark, folder, odd_dir):
    output = folder / "health"
    stream_with_restarts(
        spark,
        folder,
        "model_replies",
        lambda df, ckpt: replies.stream_reply_health(df, output, ckpt),
    )
    assert_matches_sql(
        replies.read_reply_health(output), odd_dir, streams.STREAM_REPLY_HEALTH_SQL
    )


def test_reply_health_writes_only_changed_day_partitions(spark, folder):
    output, files_per_run = folder / "health", []
    for day in (1, 2):
        replies_df = table(
            spark, "model_replies", [{"call_id": day, "called_at": utc(2025, 1, day)}]
        )
        replies_df.write.parquet(f"{folder.path}/model_replies.parquet", mode="append")
        stream_df = stream_table(spark, folder.path, "model_replies")
        replies.stream_reply_health(
            stream_df, output, StreamCheckpoint(folder / "progress")
        ).awaitTermination()
        files_per_run.append(
            sorted(Path(output.path).glob("day=2025-01-01/*/*.parquet"))
        )
    assert (
        files_per_run[0] == files_per_run[1] != []
        and replies.read_reply_health(output).count() == 2
    )


def test_store_summary_matches_batch_after_retry_and_compaction(spark, folder, store):
    summary = reviews.aspect_summary_table(folder / "summary")
    checkpoint = StreamCheckpoint(folder / "progress")
    seed_reviews = [
        ("a", VALID_ANNOTATION, 1),
        ("a", VALID_ANNOTATION, 2),
        ("b", annotation(("System", "TIMEOUT")), 2),
        ("c", VALID_ANNOTATION, 0),
    ]
    rows = [
        {
            "review_id": key,
            "result_json": result,
            "processed_at": f"2025-01-0{day} 08:00:00",
        }
        for key, result, day in seed_reviews
    ]
    replies_df = table(
        spark,
        "model_replies",
        [{"review_id": "b", "status": 200, "body": reply_body(VALID_ANNOTATION)}],
    )
    steps = [
        (
            lambda: store.open().append(
                table(spark, "reviews", rows).fillna("x", "normalized_text")
            ),
            3,
        ),
        (lambda: upkeep.retry_failed_labels(store, RecordedReplies(replies_df)), 4),
        (lambda: upkeep.compact_store(store), 3),
    ]
    for update_store, expected_mentions in steps:
        update_store()
        reviews.stream_aspect_summary(store, summary, checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
        counts = (
            df.select("mention_count")
            for df in (summary.read(), views.aspect_summary(store.read()))
        )
        assert list(map(tuples, counts)) == [[(expected_mentions,)]] * 2
    with pytest.raises(ValueError, match="store itself"):
        reviews.stream_aspect_summary(store.stream(), summary, checkpoint)


def test_tender_triage_preserves_raw_records(spark, folder, odd_dir):
    rules = TriageRules(read_table(spark, odd_dir, "triage_rules"))
    output = folder / "decisions"
    stream_with_restarts(
        spark,
        folder,
        "tenders",
        lambda df, ckpt: tenders.stream_triage(df, rules, output, ckpt),
    )
    decisions_df = tenders.read_decisions(output)
    assert_rows(
        decisions_df.drop("record"), streams.stream_tender_triage(spark, odd_dir)
    )
    assert_rows(
        decisions_df.select("tender_id", "record"),
        [(row["tender_id"], row["record"]) for row in TENDERS],
    )


def test_ingest_deduplicates_reviews(spark, folder, staging, store):
    backend = RecordedReplies(table(spark, "model_replies", []))
    checkpoint = StreamCheckpoint(folder / "progress")
    empty_row = dict.fromkeys(schemas.STAGED_FIELDS["manual"], "")
    for name, texts in {
        "b_20250702_070000.csv": "aab",
        "a_20250701_070000.csv": "bc",
        "draft.csv": "ad",
    }.items():
        stage_file(
            staging,
            f"manual/{name}",
            [{**empty_row, "raw_review": text} for text in texts],
        )
        reviews.stream_ingest(staging, store, backend, checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
    assert_rows(store.read().select("raw_review"), [(text,) for text in "abcd"])


def test_ingest_matches_batch_read_and_quarantines_corrupt_file(
    spark, folder, staging, store
):
    dialects = list(
        product(
            ("\n", "\r\n"), ("utf-8", "utf-8-sig"), (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        )
    )
    texts = [f"text {i}\r\nwith\rline\nends" for i in range(len(dialects))]
    for i, (line_ending, encoding, quoting) in enumerate(dialects):
        row = {"raw_review": texts[i], "created_at": "1970-01-01 00:00:07"}
        stage_file(
            staging,
            f"manual/{i}.csv",
            [row],
            encoding,
            lineterminator=line_ending,
            quoting=quoting,
        )
    # Deliberately corrupted for the test.
    Path(staging.root.path, "manual/bad.csv").write_bytes(b"\xff\xfe\x00\n\x89PNG\n")

    backend = RecordedReplies(table(spark, "model_replies", []))
    reviews.stream_ingest(
        staging, store, backend, StreamCheckpoint(folder / "progress")
    ).awaitTermination()
    expected = [(review_id("manual", text, time=7),) for text in texts]
    batch_df = intake.with_review_id(
        intake.unify({"manual": staging.read("manual", staging.batches("manual")[:-1])})
    )
    assert_rows(store.read().select("review_id"), expected)
    assert_rows(batch_df.select("review_id"), expected)
    assert tuples(staging.quarantined().select("file_name", "damage")) == [
        ("manual/bad.csv", "unknown_header")
    ]


def test_file_too_large_for_one_task_is_ingested_exactly_once(
    spark, folder, cutting_staging, store
):
    backend = RecordedReplies(table(spark, "model_replies", []))
    checkpoint = StreamCheckpoint(folder / "progress")
    texts = [f'text "{i}"\nin two lines' for i in range(50)]
    stage_file(
        cutting_staging,
        "manual/large 100%[1].csv",
        [{"raw_review": text} for text in texts],
    )
    stage_file(
        cutting_staging,
        "manual/small.csv",
        [{"raw_review": texts[0]}, {"raw_review": "small"}],
    )
    with settings(
        spark,
        {
            "spark.sql.sources.binaryFile.maxLength": str(
                cutting_staging.whole_file_bytes
            )
        },
    ):
        for _ in range(2):
            reviews.stream_ingest(
                cutting_staging, store, backend, checkpoint
            ).awaitTermination()
            delete_last_commit(checkpoint)
    assert_rows(store.read().select("raw_review"), zip([*texts, "small"]))
    assert cutting_staging.quarantined().isEmpty()


def test_running_stream_processes_store_appends(spark, folder, store):
    queue = folder / "queue"
    query = reviews.stream_complaints(
        store.open().stream(),
        queue,
        StreamCheckpoint(folder / "progress", "100 milliseconds"),
    )
    try:
        for key, day in [("a", 1), ("b", 2), ("a", 3)]:
            row = {
                "review_id": key,
                "result_json": VALID_ANNOTATION,
                "processed_at": f"2025-01-0{day} 08:00:00",
            }
            store.append(table(spark, "reviews", [row]))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(tuples(reviews.read_complaints(queue).select("review_id"))) == [
        ("a",),
        ("b",),
    ]

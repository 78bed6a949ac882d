"""Tests for daily ingest and backfill of staged files: idempotency, interruption and recovery."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from mirsad import schemas
from mirsad.operators.views import VIEWS
from mirsad.plans.ingest import (
    MissingColumnsError,
    import_table,
    run_backfill,
    run_daily_ingest,
)
from mirsad.sources.files import Location
from mirsad.sources.review_store import ReviewStore
from mirsad.sources.scratch import shared_root
from tests.helpers import assert_rows, stage_file, table, tuples
from tests.odd_tables import VALID_ANNOTATION, review_id

RUN_TIME = datetime(2025, 7, 1, 23, 59, 59, 999_000)


class RecordingBackend:
    """Fake backend that records its input texts and returns the same label for each."""

    def __init__(self):
        self.asked = []

    def __call__(self, texts):
        self.asked += [row.normalized_text for row in texts.collect()]
        return texts.select(
            "text_id",
            F.lit("OK").alias("outcome"),
            F.lit(VALID_ANNOTATION).alias("result_json"),
        )


def make_survey_responses(*texts: str) -> list[dict]:
    return [{"raw_review": text, "rating": "5.0"} for text in texts]


def test_daily_ingest_creates_store_and_is_idempotent(spark, staging, store):
    stage_file(staging, "manual/old_20250630_070000.csv", make_survey_responses("old"))
    stage_file(
        staging,
        "manual/new_20250701_070000.csv",
        make_survey_responses("صالة", "b", "b"),
    )
    backend = RecordingBackend()
    no_data_rows = [("gmaps", "no_new_data", None), ("twitter", "no_new_data", None)]
    for manual_row in (("manual", "success", 2), ("manual", "no_new_data", None)):
        expected = [
            (*row, 0, "2025-07-01 23:59:59.999", "success")
            for row in (*no_data_rows, manual_row)
        ]
        assert_rows(
            run_daily_ingest(staging, store, backend, run_time=RUN_TIME), expected
        )

    assert sorted(backend.asked) == ["b", "صاله"]
    assert store.read().drop("processing_date").schema == schemas.REVIEWS
    expected = [
        (
            review_id("manual", text),
            5,
            VALID_ANNOTATION,
            "2025-07-01 23:59:59.999",
            date(2025, 7, 1),
        )
        for text in ("صالة", "b")
    ]
    assert_rows(
        store.read().select(
            "review_id", "rating", "result_json", "processed_at", "processing_date"
        ),
        expected,
    )
    assert {view.name for view in VIEWS} < {
        entry.name for entry in spark.catalog.listTables(store.namespace)
    }


def test_ingests_and_reports_only_selected_source(staging, store):
    for source in ("manual", "twitter"):
        stage_file(
            staging, f"{source}/x_20250701_070000.csv", make_survey_responses("a")
        )
    assert [
        row[:3]
        for row in tuples(
            run_daily_ingest(staging, store, RecordingBackend(), "twitter")
        )
    ] == [("twitter", "success", 1)]
    assert tuples(store.read().select("data_source")) == [("twitter",)]
    with pytest.raises(ValueError, match="unknown source"):
        run_daily_ingest(staging, store, RecordingBackend(), "email")


def test_stored_review_with_failed_label_is_not_relabeled(spark, staging, store):
    store.open().append(
        table(
            spark,
            "reviews",
            [{"review_id": review_id("manual", "a")}, {"review_id": None}],
        )
    )
    stage_file(staging, "manual/x_20250701_070000.csv", make_survey_responses("a", "b"))
    backend = RecordingBackend()
    run_daily_ingest(staging, store, backend)
    assert backend.asked == ["b"]


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    staging, store, monkeypatch
):
    stage_file(staging, "manual/x_20250701_070000.csv", make_survey_responses(*"abcd"))
    original_append = ReviewStore.append

    def fail_mid_append(self, reviews):
        original_append(self, reviews.filter("raw_review < 'c'"))
        task_output_dir = (
            self.files
            / "_temporary/0/task_202507010000_0001_m_000000/processing_date=2025-07-01"
        )
        reviews.filter("raw_review >= 'c'").write.parquet(task_output_dir.path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ReviewStore, "append", fail_mid_append)
        run_daily_ingest(staging, store, RecordingBackend(), run_time=RUN_TIME)

    restarted_store = ReviewStore(store.root, f"{store.namespace}_restarted")
    backend = RecordingBackend()
    assert restarted_store.open().read().count() == 2
    run_daily_ingest(staging, restarted_store, backend, run_time=RUN_TIME)
    assert sorted(backend.asked) == ["c", "d"]
    assert_rows(
        restarted_store.read().select("raw_review"), [(text,) for text in "abcd"]
    )


def test_backfill_assigns_each_review_to_earliest_batch(staging, store, folder):
    stage_file(staging, "manual/z_20250701_070000.csv", make_survey_responses("a", "a"))
    stage_file(staging, "manual/a_20250701_070000.csv", make_survey_responses("b"))
    stage_file(staging, "manual/a_20250702_070000.csv", make_survey_responses("b"))
    stage_file(staging, "manual/a_20250703_070000.csv", make_survey_responses("a", "c"))
    stage_file(staging, "manual/draft.csv", make_survey_responses("never"))
    report = run_backfill(staging, store, RecordingBackend(), folder / "reports").drop(
        "data_source"
    )
    expected = [
        ("20250701_070000", 2, 3, "success", 2),
        ("20250702_070000", 1, 1, "no_new_data", None),
        ("20250703_070000", 1, 2, "success", 1),
    ]
    assert_rows(report, expected)

    rerun_report = run_backfill(staging, store, RecordingBackend(), folder / "reports")
    assert {row.status for row in rerun_report.collect()} == {
        "no_new_data"
    } and store.read().count() == 3


def test_malformed_record_is_reported_and_quarantined_once_and_scratch_is_cleaned_up(
    spark, staging, store
):
    stage_file(
        staging,
        "manual/x_20250701_070000.csv",
        [*make_survey_responses("a"), {"raw_review": "a row that is cut short"}],
    )
    scratch_root = Location(spark, shared_root(spark))
    entries_before = scratch_root.names()
    reports = [
        run_daily_ingest(staging, store, RecordingBackend(), "manual").drop("run_time")
        for _ in range(2)
    ]
    assert tuples(reports[0]) == [("manual", "success", 1, 1, "warnings")]
    quarantined_row = (
        "manual/x_20250701_070000.csv",
        "wrong_field_count",
        "a row that is cut short\r\n",
        "manual",
    )
    assert (
        tuples(staging.quarantined()) == [quarantined_row]
        and scratch_root.names() == entries_before
    )


def test_import_requires_all_columns_and_ingest_skips_imported_reviews(
    spark, staging, store, folder
):
    reviews = table(
        spark,
        "reviews",
        [{"review_id": review_id("manual", "a"), "result_json": VALID_ANNOTATION}] * 2,
    )
    legacy_df = reviews.withColumnsRenamed(
        {"result_json": "labels", "time": "written"}
    ).withColumn("extra", F.lit(1))
    legacy_df.select(sorted(legacy_df.columns)).write.parquet((folder / "old").path)
    with pytest.raises(MissingColumnsError) as exc_info:
        import_table(folder / "old", store)
    assert exc_info.value.names == ["result_json", "time"] and not store.root.exists()

    for _ in range(2):
        import_table(
            folder / "old", store, {"labels": "result_json", "written": "time"}
        )
    assert_rows(store.read().drop("processing_date"), reviews)
    assert spark.table(f"{store.namespace}.reviews_parsed").count() == 2
    stage_file(staging, "manual/x_20250701_070000.csv", make_survey_responses("a"))
    assert (
        run_daily_ingest(staging, store, RecordingBackend(), "manual").first().status
        == "no_new_data"
    )

"""Tests for the review store, its maintenance jobs, and published views and dashboards."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mirsad import schemas
from mirsad.labeling.recorded import RecordedReplies
from mirsad.operators import views
from mirsad.plans import publish, upkeep
from mirsad.sources.review_store import ReviewStore
from mirsad.sources.tables import read_table
from tests.helpers import assert_rows, table, tuples
from tests.odd_tables import VALID_ANNOTATION, REVIEWS, annotation, reply_body, utc

FAILED_ANNOTATION = annotation(("System", "TIMEOUT"))


def make_review(
    review_id: str | None,
    day: int | None,
    result: str = VALID_ANNOTATION,
    **overrides: object,
) -> dict:
    processed_at = day and f"2025-01-{day:02} 08:00:00"
    return {
        "review_id": review_id,
        "processed_at": processed_at,
        "result_json": result,
        "normalized_text": "x",
        **overrides,
    }


def content(store: ReviewStore):
    return store.read().select(*schemas.REVIEWS.names)


def list_partition_files(store: ReviewStore, day: int) -> list[Path]:
    return sorted(
        Path(store.files.path).glob(f"processing_date=2025-01-{day:02}/*.parquet")
    )


def test_load_preserves_values_completes_partial_load_and_is_idempotent(spark, store):
    newer_review = make_review("newer", 31)
    store.open().load(table(spark, "reviews", [*REVIEWS[:5], newer_review]))
    for _ in range(2):
        store.open().load(table(spark, "reviews", REVIEWS))
    assert_rows(content(store), table(spark, "reviews", [*REVIEWS, newer_review]))


def test_read_by_date_prunes_other_partitions(spark, store):
    store.open().load(
        table(
            spark,
            "reviews",
            [make_review("a", 1), make_review("b", 2), make_review("c", None)],
        )
    )
    # Deliberately corrupted for the test.
    list_partition_files(store, 2)[0].write_bytes(b"not parquet")
    assert tuples(
        store.read().filter("processing_date = '2025-01-01'").select("review_id")
    ) == [("a",)]
    assert tuples(store.read(["2025-01-01"]).select("review_id")) == [("a",)]


def test_append_registers_only_new_partitions(spark, store, monkeypatch):
    store.open().load(
        table(spark, "reviews", [make_review("a", 1), make_review("b", None)])
    )
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    store.append(table(spark, "reviews", [make_review("c", 1), make_review("d", 2)]))
    assert [
        statement.partition("EXISTS ")[2]
        for statement in statements
        if "ADD" in statement
    ] == ["PARTITION (processing_date = '2025-01-02')"]
    assert store.read().count() == 4


def test_review_ids_is_empty_for_missing_store_and_raises_for_corrupt_store(
    spark, store
):
    assert tuples(store.review_ids()) == []
    store.open().load(table(spark, "reviews", [make_review("a", 1)]))
    # Deliberately corrupted for the test.
    list_partition_files(store, 1)[0].write_bytes(b"not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.review_ids().collect()


def test_existing_table_at_different_location_is_not_modified(spark, store, folder):
    store.open().append(table(spark, "reviews", [make_review("a", 1)]))
    with pytest.raises(ValueError, match="not a review store"):
        ReviewStore(folder / "elsewhere", store.namespace).open()
    assert store.read().count() == 1
    with pytest.raises(ValueError, match="plain SQL name"):
        ReviewStore(folder, "a; b")


def test_published_views_match_dataframe_views_and_reflect_appends(spark, store):
    reviews = table(spark, "reviews", REVIEWS)
    for _ in range(2):
        publish.publish_views(store.open())
    assert spark.table(f"{store.namespace}.aspect_summary").count() == 0
    store.append(reviews)
    for view in views.VIEWS:
        assert_rows(spark.table(f"{store.namespace}.{view.name}"), view(reviews))


def test_publish_continues_after_view_failure(spark, store):
    spark.sql(
        f"CREATE TABLE {store.open().namespace}.aspect_summary (id INT) USING parquet"
    )
    with pytest.raises(publish.ViewsNotPublished) as exc_info:
        publish.publish_views(store)
    assert list(exc_info.value.failures) == ["aspect_summary"]
    assert spark.table(f"{store.namespace}.rating_vs_sentiment").count() == 0


def _nulls_first_key(value):
    return (0,) if value is None else (1, value)


@pytest.mark.parametrize(
    ("view", "ascending", "descending"),
    [
        (views.aspect_summary, None, "mention_count"),
        (views.sentiment_by_source, "data_source", "mention_count"),
        (views.daily_processing_stats, None, "processing_date"),
        (views.top_aspects_by_place, "place_name", "mention_count"),
        (views.negative_feedback, None, "processed_at"),
        (views.rating_vs_sentiment, "place_name", "rating"),
    ],
)
def test_views_are_ordered(spark, odd_dir, view, ascending, descending):
    rows = view(read_table(spark, odd_dir, "reviews")).toArrow().to_pylist()
    expected = sorted(
        rows, key=lambda row: _nulls_first_key(row[descending]), reverse=True
    )
    assert rows == sorted(
        expected, key=lambda row: _nulls_first_key(row.get(ascending))
    )


def test_view_does_not_unpersist_input(spark):
    reviews = table(spark, "reviews", REVIEWS).cache()
    views.daily_processing_stats(reviews).count()
    assert reviews.storageLevel.useMemory
    reviews.unpersist()


def test_dashboard_refresh_removes_stale_rows(spark, folder):
    publish.refresh_dashboard(table(spark, "reviews", REVIEWS), folder)
    outputs = publish.refresh_dashboard(
        table(spark, "reviews", [make_review("a", 1, place_name="New")]), folder
    )
    assert tuples(outputs["executive", "executive_totals"]) == [(1, 1, 0, 1)]
    assert tuples(outputs["branch", "branch_scorecard"]) == [
        ("New", 1, None, 1, 0.0, -1.0)
    ]


def test_retry_updates_only_failed_rows_and_their_partitions(spark, store):
    unchanged_rows = [
        make_review("a", 1),
        make_review("a", 1, FAILED_ANNOTATION, normalized_text=None),
        make_review("no call", 1, FAILED_ANNOTATION),
        make_review(None, 1, FAILED_ANNOTATION),
        make_review("other day", 2),
    ]
    retried_rows = [
        make_review("a", 1, FAILED_ANNOTATION, rating=3),
        make_review("a", None, FAILED_ANNOTATION),
    ]
    store.open().load(table(spark, "reviews", unchanged_rows + retried_rows))
    unchanged_files = list_partition_files(store, 2)
    result_json = json.dumps([{"aspect": "x", "polarity": "y"}], separators=(",", ":"))
    calls = [
        {"call_id": 1, "review_id": "a", "called_at": utc(2025, 2, 1), "status": 500},
        {
            "call_id": 2,
            "review_id": "a",
            "called_at": utc(2025, 2, 1),
            "status": 200,
            "body": reply_body(result_json),
        },
    ]
    expected = table(
        spark,
        "reviews",
        unchanged_rows + [{**row, "result_json": result_json} for row in retried_rows],
    )
    for _ in range(2):
        upkeep.retry_failed_labels(
            store, RecordedReplies(table(spark, "model_replies", calls), latest=True)
        )
        assert_rows(content(store), expected)
    assert list_partition_files(store, 2) == unchanged_files


RETAINED_REVIEWS = [
    make_review("a", 2, rating=2),
    make_review("b", 3),
    make_review(None, 3),
    make_review(None, 3),
    make_review("c", 5),
]
DUPLICATE_REVIEWS = [
    make_review("a", 1, rating=1),
    make_review("a", None),
    make_review("a", 4, FAILED_ANNOTATION),
    make_review("b", 3),
]


def test_compaction_deduplicates_reviews_and_clears_duplicate_only_partitions(
    spark, store
):
    store.open().load(table(spark, "reviews", RETAINED_REVIEWS + DUPLICATE_REVIEWS))
    unchanged_files = list_partition_files(store, 5)
    assert_rows(upkeep.compact_store(store), [("a", 3), ("b", 1)])
    assert_rows(content(store), table(spark, "reviews", RETAINED_REVIEWS))
    assert list_partition_files(store, 5) == unchanged_files
    assert tuples(upkeep.compact_store(store)) == []


def test_next_writer_completes_interrupted_partition_overwrite(
    spark, store, monkeypatch
):
    store.open().load(table(spark, "reviews", RETAINED_REVIEWS + DUPLICATE_REVIEWS))

    def fail_after_clearing_partition(self, rows):
        for path in list_partition_files(self, 2):
            path.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ReviewStore, "_overwrite_days", fail_after_clearing_partition)
        upkeep.compact_store(store)

    restarted_store = ReviewStore(store.root, f"{store.namespace}_restarted")
    restarted_store.open(as_writer=False)
    assert list_partition_files(store, 2) == []
    assert_rows(
        content(restarted_store.open()), table(spark, "reviews", RETAINED_REVIEWS)
    )

    restarted_store.append(table(spark, "reviews", [make_review("later", 2)]))
    assert (
        restarted_store.open().read().filter(F.col("review_id") == "later").count() == 1
    )

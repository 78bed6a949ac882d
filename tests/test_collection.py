"""Tests for collection from JSON files and the place profiles table. All responses are synthetic test data."""

from __future__ import annotations

import csv
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mirsad import schemas
from mirsad.plans import upkeep
from mirsad.plans.collect import run_collection, run_collection_from_json
from mirsad.queries import collection
from tests.helpers import assert_rows, table, tuples
from tests.odd_tables import (
    PLACE_DETAILS,
    RUN_TIMESTAMPS,
    MALFORMED_JSON_LINES,
    write_collector_input,
)


def test_collector_stages_runs_with_reviews_and_quarantines_malformed_lines(
    spark, folder, staging, tmp_path
):
    inputs = [folder / path.name for path in write_collector_input(tmp_path)]
    report_df = run_collection_from_json(*inputs, staging, folder / "reports")

    run_times = [run_at.replace(tzinfo=None) for run_at in RUN_TIMESTAMPS]
    timestamps = ("20250309_023000", "20250310_080000")
    first_path, second_path = (
        f"gmaps/reviews_all_branches_{timestamp}.csv" for timestamp in timestamps
    )
    assert_rows(
        report_df,
        [
            (run_times[0], 13, 3, 7, 3, first_path),
            (run_times[1], 10, 2, 7, 5, second_path),
            (run_times[2], 0, 0, 7, 7, None),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/reports/unreadable").select("line"),
        [(x,) for x in MALFORMED_JSON_LINES * 2],
    )

    batches = sorted(Path(staging.root.path, "gmaps").iterdir())
    assert [batch.name for batch in batches] == [
        f"reviews_all_branches_{timestamp}.csv" for timestamp in timestamps
    ]
    rows = [
        row
        for part in batches[0].glob("part-*")
        for row in csv.DictReader(part.read_text("utf-8").splitlines())
    ]
    assert {tuple(row) for row in rows} == {schemas.STAGED_FIELDS["gmaps"]}
    assert {row["collected_at"] for row in rows} == {"2025-03-09 02:30:00.999"}
    assert sorted(row["time"] for row in rows if row["branch_id"] == "1") == list(
        "01234"
    )
    row_with_defaults = next(row for row in rows if row["branch_id"] == "3")
    assert [
        row_with_defaults[name]
        for name in ("place_name", "rating", "time", "language", "phone")
    ] == ["Bare", "0", "", "ar", ""]


def test_profile_upserts_are_independent_of_run_order(spark, odd_dir, folder):
    details_df = table(spark, "place_details", PLACE_DETAILS)
    profiles = upkeep.place_profiles(folder)
    for run in (3, 0, 1, 0):
        upkeep.upsert_place_profiles(
            profiles, details_df.filter(F.col("run_at") == RUN_TIMESTAMPS[run])
        )
    assert_rows(
        profiles.read().drop("fetch_id"),
        collection.upsert_place_profiles(spark, odd_dir),
    )


def test_failed_merge_preserves_profiles_and_earlier_runs_are_retained(spark, folder):
    details_df = table(spark, "place_details", PLACE_DETAILS)
    upkeep.upsert_place_profiles(upkeep.place_profiles(folder), details_df)

    profiles = upkeep.place_profiles(folder)
    original_rows = tuples(profiles.read())
    with pytest.raises(Exception, match="disk full"):
        profiles.replace(
            profiles.read().withColumn(
                "phone", F.raise_error("disk full").cast("string")
            )
        )
    assert_rows(profiles.read(), original_rows)

    for _ in range(3):
        upkeep.upsert_place_profiles(profiles, details_df)
    assert folder.names() == ["1", "2", "4", "5"]


def test_late_response_is_staged_once_and_report_counts_staged_rows(
    spark, folder, staging
):
    branches_df = table(
        spark,
        "branches",
        [{"branch_id": n, "name": key, "query": key} for n, key in enumerate("ab")],
    )
    searches = [
        {
            "search_id": 1,
            "run_at": RUN_TIMESTAMPS[0],
            "query": place,
            "results": [{"place_id": place}],
        }
        for place in "ab"
    ]
    responses = [
        {
            "fetch_id": fetch_id,
            "run_at": RUN_TIMESTAMPS[0],
            "place_id": place,
            "result": {"reviews": [{"text": text}]},
        }
        for fetch_id, (place, text) in enumerate(
            [("a", "prompt"), ("b", "late"), ("a", "superseding")]
        )
    ]
    for num_received, num_failed in [(1, 1), (2, 0), (2, 0), (3, 0)]:
        details_df = table(spark, "place_details", responses[:num_received])
        report_df = run_collection(
            branches_df,
            table(spark, "place_searches", searches),
            details_df,
            staging,
            folder / "reports",
        )
        staged_df = staging.read("gmaps", staging.latest_batches("gmaps")).select(
            "raw_review"
        )
        assert_rows(
            staged_df, [("prompt",), ("late",), ("superseding",)][:num_received]
        )
        assert tuples(report_df.select("reviews_collected", "branches_failed")) == [
            (num_received, num_failed)
        ]


def test_each_run_is_upserted_separately_in_chronological_order(
    spark, folder, monkeypatch
):
    rows = [
        {
            "fetch_id": day,
            "run_at": RUN_TIMESTAMPS[0] + timedelta(days=day),
            "place_id": "p",
            "result": {"name": f"day {day}"},
        }
        for day in range(10)
    ]
    upserted_batches = []
    monkeypatch.setattr(
        upkeep,
        "upsert_place_profiles",
        lambda _, run_df: upserted_batches.append(tuples(run_df.select("fetch_id"))),
    )
    upkeep.upsert_profiles_by_run(
        upkeep.place_profiles(folder), table(spark, "place_details", rows[::-1])
    )
    assert upserted_batches == [[(day,)] for day in range(10)]

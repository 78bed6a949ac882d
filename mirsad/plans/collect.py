"""Collection job: stage the reviews from each collection run and write run reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.numbers import decimal_text
from mirsad.functions.times import format_timestamp_millis
from mirsad.operators import collection
from mirsad.sources import place_responses
from mirsad.sources.files import Location, replace_dataset
from mirsad.sources.scratch import materialize, scratch_scope
from mirsad.sources.staging import StagingArea


def _batch_name() -> Column:
    timestamp = F.translate(F.substring("collected_at", 1, 19), " -:", "_")
    return F.concat(F.lit("gmaps/reviews_all_branches_"), timestamp, F.lit(".csv"))


def run_collection(
    branches: DataFrame,
    searches: DataFrame,
    details: DataFrame,
    staging: StagingArea,
    reports: Location,
) -> DataFrame:
    """Stage one batch per run that found reviews, and return each run's counts and ``file``.

    On a rerun, reviews from late-arriving responses are added to their original run's batch. ``reviews_collected``
    always equals the number of rows staged for the run. Failed branches are recorded in ``<reports>/failed_branches``
    and do not fail the job. The counts are also written to ``<reports>/runs``.
    """
    staging_columns = {
        "overall_rating": decimal_text(F.col("overall_rating")),
        "file_name": _batch_name(),
    }
    reviews = collection.branch_reviews(
        collection.fetched_branches(branches, searches, details)
    )
    existing_batches = staging.write("gmaps", reviews.withColumns(staging_columns))

    with scratch_scope():
        resolved = materialize(
            collection.resolve_branches(branches, searches, details),
            "resolved-branches",
        )
        replace_dataset(
            collection.failed_branches(resolved), reports, "failed_branches"
        )
        counts = collection.run_counts(collection.collection_runs(searches), resolved)
        runs = counts.withColumn("collected_at", format_timestamp_millis("run_at"))
        if existing_batches:
            # Recount from staging, since existing batches retain reviews from superseded responses.
            staged_counts = (
                staging.read("gmaps", existing_batches, with_damaged=True)
                .groupBy("collected_at")
                .count()
            )
            runs = runs.join(staged_counts, "collected_at", "left")
            runs = runs.withColumn(
                "reviews_collected", F.coalesce("count", "reviews_collected")
            )
        file_name = F.when(F.col("reviews_collected") > 0, _batch_name())
        return replace_dataset(
            runs.select(*counts.columns, file_name.alias("file")), reports, "runs"
        )


def run_collection_from_json(
    branch_list: Location,
    searches: Location,
    details: Location,
    staging: StagingArea,
    reports: Location,
) -> DataFrame:
    """Run :func:`run_collection` on JSON files. Unreadable responses are written to ``<reports>/unreadable``."""
    search_responses = place_responses.read_searches(searches)
    detail_responses = place_responses.read_details(details)
    replace_dataset(
        search_responses.unreadable.union(detail_responses.unreadable),
        reports,
        "unreadable",
    )
    branches = place_responses.read_branch_list(branch_list)
    return run_collection(
        branches, search_responses.readable, detail_responses.readable, staging, reports
    )

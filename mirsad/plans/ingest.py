"""Daily ingestion and backfill of staged reviews into the review store.

Progress is tracked only by the store's contents. Each run appends only new review IDs, so it is idempotent
and can be restarted after an interruption at any point without losing or duplicating reviews.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirsad import schemas
from mirsad.functions.times import format_run_time
from mirsad.labeling.service import Backend, label_reviews
from mirsad.operators import intake
from mirsad.operators.relational import union_all
from mirsad.plans.publish import publish_views
from mirsad.sources.files import Location, replace_dataset
from mirsad.sources.review_store import ReviewStore
from mirsad.sources.scratch import materialize, scratch_scope
from mirsad.sources.staging import StagingArea, file_timestamp
from mirsad.sources.tables import create_literal_df

ALL_SOURCES = "all"

_REPORT_SCHEMA = "data_source string, status string, records long, damaged_records long, run_time string, run_status string"


class IngestResult(NamedTuple):
    """A run's valid staged rows (``sighted``), inserted reviews (``added``) and malformed records (``damaged``)."""

    sighted: DataFrame
    added: DataFrame
    damaged: DataFrame


def select_sources(source: str) -> tuple[str, ...]:
    """Return the sources to process: either the named source or all sources."""
    if source == ALL_SOURCES:
        return schemas.SOURCES
    if source not in schemas.SOURCES:
        raise ValueError(
            f"unknown source {source!r}; choose {ALL_SOURCES} or one of {schemas.SOURCES}"
        )
    return (source,)


def ingest(
    unified_df: DataFrame,
    staging: StagingArea,
    store: ReviewStore,
    backend: Backend,
    run_time: datetime | None = None,
) -> IngestResult:
    """Label new reviews from the unified staged rows and append them to the open store.

    Reviews are deduplicated against the entire store because a listing can return the same review for years.
    If a review appears in multiple batches, the earliest batch timestamp takes precedence. Malformed records are
    quarantined in the staging area and do not fail the run.
    """
    staged_df = materialize(
        intake.with_review_id(unified_df).withColumn("stamp", file_timestamp()),
        "sighted",
    )
    valid_df = staged_df.filter(F.col("damage").isNull())
    malformed_df = staged_df.filter(F.col("damage").isNotNull())
    staging.quarantine(malformed_df)
    new_df = intake.get_new_reviews(
        valid_df, store.review_ids(), ("stamp", *intake.ARRIVAL_ORDER), ids_first=True
    )
    added_df = materialize(intake.with_normalized_text(new_df), "unseen")
    labelled_df = label_reviews(added_df, backend, distinct=True)
    store.append(
        labelled_df.withColumn("processed_at", F.lit(format_run_time(run_time)))
    )
    return IngestResult(valid_df, added_df, malformed_df)


def _with_ingest_status(
    batches_df: DataFrame, added_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Add ``status`` and ``records``: ``success`` with the inserted row count, or ``no_new_data`` with null."""
    counts_df = added_df.groupBy(*keys).agg(F.count("*").alias("records"))
    status = F.when(F.col("records").isNull(), "no_new_data").otherwise("success")
    return batches_df.join(counts_df, keys, "left").select(
        *batches_df.columns, status.alias("status"), "records"
    )


def run_daily_ingest(
    staging: StagingArea,
    store: ReviewStore,
    backend: Backend,
    source: str = ALL_SOURCES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Ingest each source's latest batches, republish the views, and return a per-source report.

    Creates the store if it does not exist. A source without batches is reported as ``no_new_data``, not as an error.
    Every report row includes ``run_time`` and ``run_status``, which is ``warnings`` if any record was malformed.
    """
    sources = select_sources(source)
    run_time = run_time or datetime.now(timezone.utc)
    staged_dfs = {
        name: staging.read(name, staging.latest_batches(name), with_damaged=True)
        for name in sources
    }
    with scratch_scope():
        result = ingest(
            intake.unify(staged_dfs), staging, store.open(), backend, run_time
        )
        stats_df = (
            union_all([result.added, result.damaged])
            .groupBy("data_source", F.col("damage").isNotNull())
            .count()
        )
        counts = {
            (name, is_malformed): count
            for name, is_malformed, count in stats_df.collect()
        }
    publish_views(store)

    run_info = format_run_time(run_time), (
        "warnings" if any(is_malformed for _, is_malformed in counts) else "success"
    )
    rows = []
    for name in sources:
        inserted = counts.get((name, False))
        rows.append(
            (
                name,
                "success" if inserted else "no_new_data",
                inserted,
                counts.get((name, True), 0),
                *run_info,
            )
        )
    return create_literal_df(store.spark, rows, _REPORT_SCHEMA)


def run_backfill(
    staging: StagingArea,
    store: ReviewStore,
    backend: Backend,
    reports: Location,
    source: str = ALL_SOURCES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Ingest all timestamped batches and return a report by source and batch timestamp.

    Equivalent to one daily run per timestamp in chronological order. Each review is assigned to the earliest
    batch that contains it, so the store is scanned once regardless of how many days were missed. The report is
    also written to ``<reports>/backfill``.
    """
    sources = select_sources(source)
    keys = ["data_source", "stamp"]
    staged_dfs = {
        name: staging.read(name, staging.stamped_batches(name), with_damaged=True)
        for name in sources
    }
    with scratch_scope():
        result = ingest(
            intake.unify(staged_dfs), staging, store.open(), backend, run_time
        )
        publish_views(store)
        batches_df = result.sighted.groupBy(*keys).agg(
            F.count_distinct("file_name").alias("files"),
            F.count("*").alias("rows_read"),
        )
        return replace_dataset(
            _with_ingest_status(batches_df, result.added, keys),
            reports,
            "backfill",
            "json",
        )


def quarantine_invalid_values(
    staged_dfs: Mapping[str, DataFrame], reports: Location
) -> DataFrame:
    """Write staged values that are invalid for the store to ``<reports>/quarantine`` and return them."""
    return replace_dataset(
        intake.find_invalid_values(staged_dfs), reports, "quarantine"
    )


class MissingColumnsError(ValueError):
    """Raised when a table is missing required store columns, listed in ``names``."""

    def __init__(self, names: list[str]):
        super().__init__(
            f"the table lacks the columns {', '.join(names)}; rename others to them if it has them"
        )
        self.names = names


def import_table(
    table: Location, store: ReviewStore, column_mapping: Mapping[str, str] | None = None
) -> None:
    """Import a flat Parquet table of labelled reviews unchanged and publish the views.

    Columns are matched by name after applying ``column_mapping``. A table with missing columns is rejected before
    any write, since its reviews would count as ingested and never receive those values. The import is idempotent.
    """
    df = table.spark.read.parquet(table.pattern, mergeSchema=True).withColumnsRenamed(
        dict(column_mapping or {})
    )
    input_columns = {name.lower() for name in df.columns}
    if missing_columns := [
        name for name in schemas.REVIEWS.names if name not in input_columns
    ]:
        raise MissingColumnsError(missing_columns)
    store.open().load(df.select(schemas.REVIEWS.names))
    publish_views(store)

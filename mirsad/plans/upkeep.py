"""Maintenance jobs that update stored rows while rewriting as little data as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.annotations import mentions, sole_failure_code
from mirsad.functions.columns import evaluate_once
from mirsad.functions.times import processed_timestamp
from mirsad.labeling.service import Backend, with_text_id
from mirsad.operators import listings
from mirsad.operators.relational import (
    broadcast_if_small,
    last_per_key,
    lookup_join,
    union_all,
)
from mirsad.sources.files import Location
from mirsad.sources.review_store import (
    PARTITION_COLUMN,
    ReviewStore,
    collect_partition_names,
)
from mirsad.sources.scratch import materialize, scratch_folder, scratch_scope
from mirsad.sources.snapshots import SnapshotTable


def _with_previous_failure_code(stored: DataFrame) -> DataFrame:
    return stored.withColumn("old_code", evaluate_once(sole_failure_code()))


def _can_retry() -> Column:
    return (
        F.col("old_code").isNotNull()
        & F.col("review_id").isNotNull()
        & F.col("normalized_text").isNotNull()
    )


def _join_retry_results(rows: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join retry results to the retryable rows. All other rows bypass the join."""
    retried_df = lookup_join(
        with_text_id(rows.filter(_can_retry())), results_df, ["text_id"], "left"
    )
    return union_all([retried_df, rows.filter(~_can_retry())])


def retry_failed_labels(store: ReviewStore, backend: Backend) -> DataFrame:
    """Relabel stored rows whose annotation contains only a failure marker, and update them in place.

    A retry result replaces the marker even if it is another failure; rows without a result are unchanged.
    Returns one row per failed row with its ``old_code``, a ``retried`` flag and, if retried, the new
    ``outcome`` and ``result_json``.
    """
    stored_df = _with_previous_failure_code(
        store.read().select(
            "review_id", "normalized_text", "result_json", PARTITION_COLUMN
        )
    )
    failed_df = materialize(stored_df.dropna(subset="old_code"), "failed-labels")
    texts_df = with_text_id(
        failed_df.filter(_can_retry()).select("review_id", "normalized_text").distinct()
    )
    results_df = backend(texts_df).select(
        "text_id", "outcome", F.col("result_json").alias("answer")
    )
    results_df = broadcast_if_small(materialize(results_df, "retried-labels"))

    report_df = _join_retry_results(failed_df, results_df)
    partitions = collect_partition_names(
        report_df.filter(F.col("answer") != F.col("result_json"))
    )
    merged_df = _join_retry_results(
        _with_previous_failure_code(store.read(partitions)), results_df
    )
    store.rewrite(
        partitions,
        merged_df.withColumn("result_json", F.coalesce("answer", "result_json")),
    )
    return report_df.select(
        "review_id",
        "old_code",
        F.col("answer").isNotNull().alias("retried"),
        "outcome",
        F.col("answer").alias("result_json"),
    )


def compact_store(store: ReviewStore) -> DataFrame:
    """Deduplicate the store by review ID and return the ``removed`` row count for each duplicated ID.

    Keeps the latest row per ID, giving priority to rows with at least one mention. Rows with a null ID cannot
    be identified, so all are retained. Duplicates are detected from the ID column alone, and only those rows
    are compared in full.
    """
    has_id = F.col("review_id").isNotNull()
    counts_df = (
        store.read()
        .filter(has_id)
        .groupBy("review_id")
        .agg((F.count("*") - 1).alias("removed"))
    )
    duplicate_counts_df = materialize(
        counts_df.filter(F.col("removed") > 0), "repeated-ids"
    )
    duplicate_ids_df = broadcast_if_small(duplicate_counts_df.select("review_id"))

    def join_duplicate_ids(rows: DataFrame, how: str) -> DataFrame:
        return lookup_join(rows.filter(has_id), duplicate_ids_df, ["review_id"], how)

    partitions = collect_partition_names(join_duplicate_ids(store.read(), "left_semi"))
    df = store.read(partitions)
    sort_keys = [F.size(mentions()) > 0, processed_timestamp()]
    deduplicated_df = last_per_key(
        join_duplicate_ids(df, "left_semi"), ["review_id"], sort_keys
    )
    store.rewrite(
        partitions,
        union_all(
            [deduplicated_df, join_duplicate_ids(df, "left_anti"), df.filter(~has_id)]
        ),
    )
    return duplicate_counts_df


def place_profiles(root: Location) -> SnapshotTable:
    """Return the table containing the current profile of each map listing."""
    return SnapshotTable(root, listings.PROFILE_SCHEMA)


def upsert_place_profiles(profiles: SnapshotTable, details: DataFrame) -> None:
    """Upsert listing profiles from place detail responses, leaving other listings unchanged."""
    profiles.replace(listings.merge_profiles(profiles.read(), details))


def upsert_profiles_by_run(profiles: SnapshotTable, details: DataFrame) -> None:
    """Upsert responses one run at a time, oldest first. Partitioning by run up front avoids a full scan per run."""
    spark = details.sparkSession
    results_df = details.filter(F.col("result").isNotNull()).withColumn(
        "result", F.col("result").dropFields("reviews")
    )
    with scratch_scope():
        runs_dir = scratch_folder(spark, "runs")
        results_df.withColumn("run", F.unix_micros("run_at")).write.parquet(
            runs_dir.path, "append", partitionBy="run"
        )
        for name in runs_dir.names():
            upsert_place_profiles(
                profiles,
                spark.read.schema(results_df.schema).parquet((runs_dir / name).pattern),
            )

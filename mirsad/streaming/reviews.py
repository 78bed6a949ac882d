"""Streaming jobs that ingest reviews into the store and feed the dashboard and follow-up queue from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirsad.functions.annotations import negative_aspects
from mirsad.functions.times import processed_timestamp
from mirsad.labeling.service import Backend
from mirsad.operators import intake
from mirsad.operators.mentions import explode_mentions
from mirsad.operators.relational import union_all
from mirsad.plans.ingest import ALL_SOURCES, ingest, select_sources
from mirsad.plans.publish import publish_views
from mirsad.sources.files import Location
from mirsad.sources.review_store import PARTITION_COLUMN, ReviewStore, partition_name
from mirsad.sources.scratch import materialize
from mirsad.sources.snapshots import SnapshotTable
from mirsad.sources.staging import UNREAD_FILE, Batch, StagingArea
from mirsad.streaming.progress import StreamCheckpoint

_SUMMARY_SCHEMA = "data_source string, aspect string, polarity string, mention_count long, last_processed timestamp"
_COMPLAINT_SCHEMA = "review_id string, place_name string, aspect string"


def _expand_large_files(batch_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Replace each large file's placeholder row with the file's records."""
    batch_df = materialize(batch_df, "arrived")
    is_placeholder = F.col("damage").eqNullSafe(UNREAD_FILE)
    dfs = [batch_df.filter(~is_placeholder)]
    for source, paths in (
        batch_df.filter(is_placeholder)
        .groupBy("data_source")
        .agg(F.collect_list("damaged_text"))
        .collect()
    ):
        large_files = (Batch(Location(staging.root.spark, path)) for path in paths)
        dfs.append(
            intake.unify({source: staging.read(source, large_files, with_damaged=True)})
        )
    return union_all(dfs)


def stream_ingest(
    staging: StagingArea,
    store: ReviewStore,
    backend: Backend,
    checkpoint: StreamCheckpoint,
    source: str = ALL_SOURCES,
    **reader_options: str | int,
) -> StreamingQuery:
    """Ingest staged files as they arrive, storing each new review exactly once.

    The query is stateless and needs no watermark. Each micro-batch is deduplicated against the whole
    store, so neither a review redelivered years later nor a replayed batch adds rows. Files are parsed as
    in the daily run, and malformed input is quarantined without stopping the query.
    """
    publish_views(store.open())
    staged_df = intake.unify(
        {
            name: staging.stream(name, **reader_options)
            for name in select_sources(source)
        }
    )

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        ingest(_expand_large_files(batch_df, staging), staging, store, backend)

    return checkpoint.for_each_batch(staged_df, ingest_batch)


def aspect_summary_table(root: Location) -> SnapshotTable:
    """Return the snapshot table maintained by :func:`stream_aspect_summary`."""
    return SnapshotTable(root, _SUMMARY_SCHEMA)


def _mention_counts(reviews_df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        explode_mentions(
            reviews_df,
            *group_cols,
            "data_source",
            processed_timestamp().alias("processed"),
        )
        .groupBy(*group_cols, "data_source", "aspect", "polarity")
        .agg(
            F.count("*").alias("mention_count"),
            F.max("processed").alias("last_processed"),
        )
    )


def stream_aspect_summary(
    reviews: DataFrame | ReviewStore,
    summary_table: SnapshotTable,
    checkpoint: StreamCheckpoint,
) -> StreamingQuery:
    """Incrementally update mention counts per source, aspect and polarity, without a full recompute.

    ``reviews`` is a store or an append-only stream. For a stream, the running counts are held in the streaming
    state and copied to the table. In both cases, replaying a batch is idempotent.
    """
    if isinstance(reviews, ReviewStore):
        return _stream_summary_from_store(reviews, summary_table, checkpoint)
    if PARTITION_COLUMN in reviews.columns:
        raise ValueError(
            "pass the store itself: in the stream of its rows, a rewritten day would count twice"
        )
    return checkpoint.for_each_batch(
        _mention_counts(reviews),
        lambda batch_df, _: summary_table.replace(batch_df),
        "complete",
    )


def _stream_summary_from_store(
    store: ReviewStore, summary_table: SnapshotTable, checkpoint: StreamCheckpoint
) -> StreamingQuery:
    """Maintain counts per day and recompute the changed days, since retries and compaction rewrite daily partitions."""
    daily_table = SnapshotTable(
        summary_table.root / "by_day", f"day string, {_SUMMARY_SCHEMA}"
    )

    def update_summary(changed_days_df: DataFrame, _: int) -> None:
        if days := [day for (day,) in changed_days_df.distinct().collect()]:
            recomputed_df = _mention_counts(
                store.read_files(days).withColumn("day", partition_name()), "day"
            )
            daily_table.replace(
                daily_table.read()
                .filter(~F.col("day").isin(days))
                .unionByName(recomputed_df)
            )
            agg_exprs = F.sum("mention_count").alias("mention_count"), F.max(
                "last_processed"
            ).alias("last_processed")
            summary_table.replace(
                daily_table.read()
                .groupBy("data_source", "aspect", "polarity")
                .agg(*agg_exprs)
            )

    return checkpoint.for_each_batch(
        store.stream_changed_days(ignoreMissingFiles=True), update_summary
    )


def stream_complaints(
    reviews_df: DataFrame, queue_dir: Location, checkpoint: StreamCheckpoint
) -> StreamingQuery:
    """Append each negative aspect of each review to the follow-up queue exactly once.

    A review can be stored again months later, so there is no watermark and the deduplication state keeps one
    key for every complaint ever queued.
    """
    complaints_df = (
        reviews_df.filter(F.col("review_id").isNotNull())
        .select(
            "review_id", "place_name", F.explode(negative_aspects()).alias("aspect")
        )
        .dropDuplicates()
    )
    return checkpoint.start(
        complaints_df.writeStream.format("parquet").option("path", queue_dir.path)
    )


def read_complaints(queue_dir: Location) -> DataFrame:
    """Read the follow-up queue written by :func:`stream_complaints`."""
    return queue_dir.spark.read.schema(_COMPLAINT_SCHEMA).parquet(queue_dir.pattern)

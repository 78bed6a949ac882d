"""Health metrics for the hosted model, computed from its call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirsad.functions.times import utc_date
from mirsad.operators.relational import last_per_key
from mirsad.sources.files import Location, partition_overwrite_writer
from mirsad.streaming.progress import StreamCheckpoint

_HEALTH_SCHEMA = (
    "window_start timestamp, calls long, failures long, timeouts long, throttled long, "
    "failure_rate double, max_latency_ms int, day date, batch long"
)


def reply_health(calls_df: DataFrame, window_duration: str = "10 minutes") -> DataFrame:
    """Aggregate calls, failures, timeouts, throttled calls and max latency per window, for batch or streaming input."""
    failure_count = F.count_if(
        F.col("error").isNotNull() | ~F.col("status").eqNullSafe(200)
    )
    return (
        calls_df.drop("review_id", "body")
        .dropDuplicates(["call_id"])
        .groupBy(F.window("called_at", window_duration)["start"].alias("window_start"))
        .agg(
            F.count("*").alias("calls"),
            failure_count.alias("failures"),
            F.count_if(F.col("error") == "timeout").alias("timeouts"),
            F.count_if(F.col("status") == 429).alias("throttled"),
            (failure_count / F.count("*")).alias("failure_rate"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )


def stream_reply_health(
    calls_df: DataFrame, metrics_dir: Location, checkpoint: StreamCheckpoint
) -> StreamingQuery:
    """Incrementally update the :func:`reply_health` metrics. There is no watermark, so late calls are always counted.

    Each micro-batch writes only its updated windows, partitioned by day and batch ID, so replays are idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = batch_df.withColumns(
            {"day": utc_date("window_start"), "batch": F.lit(batch_id)}
        )
        partition_overwrite_writer(
            metrics_df.repartition("day"), "day", "batch"
        ).parquet(metrics_dir.path)

    metrics_dir.make_folder()
    return checkpoint.for_each_batch(reply_health(calls_df), write_batch, "update")


def read_reply_health(metrics_dir: Location) -> DataFrame:
    """Read the latest metrics written by :func:`stream_reply_health` for each window."""
    versions_df = metrics_dir.spark.read.schema(_HEALTH_SCHEMA).parquet(
        metrics_dir.pattern
    )
    return last_per_key(versions_df, ["window_start"], ["batch"]).drop("day", "batch")

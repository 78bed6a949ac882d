"""Streaming triage of incoming tenders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirsad.functions.paths import to_folder_name
from mirsad.operators import triage
from mirsad.operators.triage_rules import TriageRules
from mirsad.sources.files import Location, partition_overwrite_writer
from mirsad.streaming.progress import StreamCheckpoint

_DECISION_SCHEMA = (
    "tender_id long, method string, reason string, record string, source_name string, "
    "source string, route string, batch long"
)


def stream_triage(
    tenders_df: DataFrame,
    rules: TriageRules,
    output: Location,
    checkpoint: StreamCheckpoint,
) -> StreamingQuery:
    """Apply the triage rules to each tender and append the decision and record, partitioned by source and route.

    A stream never sees a complete source, so a malformed record is routed to ``quarantine`` individually and
    does not fail its source. Each micro-batch writes its own partitions, which a replay overwrites.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rebalance first: rule evaluation costs far more than a shuffle, and a batch may be a single file.
        decisions_df = triage.decide_by_rules(batch_df.hint("rebalance"), rules).select(
            "tender_id",
            "method",
            "reason",
            "record",
            F.col("source").alias("source_name"),
            to_folder_name("source").alias("source"),
            triage.route().alias("route"),
            F.lit(batch_id).alias("batch"),
        )
        partition_overwrite_writer(decisions_df, "source", "route", "batch").parquet(
            output.path
        )

    output.make_folder()
    return checkpoint.for_each_batch(
        tenders_df.select("tender_id", "source", "record"), write_batch
    )


def read_decisions(output: Location) -> DataFrame:
    """Read the decisions written by :func:`stream_triage`."""
    decisions_df = output.spark.read.schema(_DECISION_SCHEMA).parquet(output.pattern)
    return decisions_df.select(
        "tender_id",
        F.col("source_name").alias("source"),
        "route",
        "method",
        "reason",
        "record",
    )

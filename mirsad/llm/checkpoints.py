"""Truncate lineage by writing tables to the shared checkpoint directory, keeping peak disk usage low."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mirsad.sources.files import Location
from mirsad.sources.scratch import scratch_folder, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup within the block, so each write's shuffle files are deleted when it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _written(df: DataFrame, folder: Location) -> DataFrame:
    # Use small row groups, because a reader holds a whole group in memory and rows may be entire documents.
    writer = df.write.options(compression="zstd").option(
        "parquet.block.size", 16 * 2**20
    )
    with releasing_shuffles(folder.spark):
        writer.parquet(folder.path, mode="append")
    return folder.spark.read.schema(df.schema).parquet(folder.pattern)


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back, so that the result survives executor loss."""
    return _written(df, scratch_folder(df.sparkSession, label))


def checkpoint_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete its intermediate checkpoints."""
    folder = scratch_folder(spark, label)
    with scratch_scope():
        return _written(compute(), folder)

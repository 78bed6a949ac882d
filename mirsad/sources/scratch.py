"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Unlike a cache, a written result survives the loss of an executor and is never computed a second time.
Scratch folders go when the application ends, or earlier at the end of a :func:`scratch_scope`.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mirsad.sources.files import Location, OwnedFolder

_scope_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scope_folders", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="mirsad-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty scratch directory under the shared root."""
    folder = OwnedFolder(
        spark, f"{shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    if (scope := _scope_folders.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block when it exits. Required for long-running streams."""
    folders: list[OwnedFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so that it is computed only once.

    Using Parquet gives downstream steps column pruning and gives the planner size statistics.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, prefix)
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.pattern)

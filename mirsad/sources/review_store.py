"""The review store: a Parquet-backed catalog table, partitioned by processing date."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad import schemas
from mirsad.functions.times import processing_date
from mirsad.operators.relational import union_all
from mirsad.session import allow_repeated_json_keys
from mirsad.sources.files import (
    BINARY_FILE_SCHEMA,
    Location,
    OwnedFolder,
    append_writer,
    partition_overwrite_writer,
)
from mirsad.sources.tables import create_literal_df

PARTITION_COLUMN = "processing_date"

# Spark's default partition name, used for rows without a valid processed_at.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker listing the partitions of a staged rewrite. It exists from the end of staging until the rewrite is applied.
_PENDING_FILE = "pending.json"


def partition_name() -> Column:
    """Return the partition name of a stored row."""
    return F.coalesce(F.col(PARTITION_COLUMN).cast("string"), F.lit(_NULL_PARTITION))


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by date so that a small partition is written as one file and a large one is split across tasks."""
    return df.hint("rebalance", PARTITION_COLUMN)


def collect_partition_names(df: DataFrame) -> list[str]:
    """Collect the distinct partition names of stored rows. The result is small, with at most one entry per date."""
    return [day for (day,) in df.select(partition_name()).distinct().collect()]


@dataclass(frozen=True)
class ReviewStore:
    """The table ``<namespace>.<table>``, with its files under ``<root>/<table>``.

    The files are the source of truth: opening the store registers existing partitions, so it works with both a
    shared metastore and a session-scoped catalog. Only one job may write at a time.
    """

    root: Location
    namespace: str
    table: str = "reviews"

    def __post_init__(self) -> None:
        for name in (self.namespace, self.table):
            if not (name.isascii() and name.isidentifier()):
                raise ValueError(f"{name!r} is not a plain SQL name")

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def name(self) -> str:
        return f"{self.namespace}.{self.table}"

    @property
    def files(self) -> Location:
        return self.root / self.table

    @property
    def _rewrites(self) -> Location:
        return self.root / f"{self.table}_rewrites"

    def open(self, *, as_writer: bool = True) -> ReviewStore:
        """Create the namespace and table if they do not exist. Raise if the table exists at another location.

        The single writer also recovers interrupted rewrites. Read-only jobs must not do so, because they cannot
        tell whether a rewrite is still in progress.
        """
        spark = allow_repeated_json_keys(self.spark)
        self.files.make_folder()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {{root}}",
            root=self.root.uri,
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schemas.REVIEWS.toDDL()}, {PARTITION_COLUMN} DATE) "
            f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {{files}}",
            files=self.files.uri,
        )
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        if Location(spark, metadata["location"]).uri != self.files.uri or metadata.get(
            "partition_columns"
        ) != [PARTITION_COLUMN]:
            raise ValueError(
                f"{self.name} exists, but is not a review store at {self.files.uri}"
            )
        if as_writer:
            self._finish_rewrites()
        self._register_files()
        return self

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the stored rows with their ``processing_date``.

        If given, ``days`` limits the result to those partitions, as named by :func:`collect_partition_names`.
        """
        df = self.spark.table(self.name)
        return df if days is None else df.filter(partition_name().isin(list(days)))

    def review_ids(self) -> DataFrame:
        """Return the ``review_id`` of every stored row, or an empty DataFrame if the store does not exist yet.

        Other errors propagate: treating an outage as an empty store would ingest every review again.
        """
        if not self.files.exists():
            return create_literal_df(self.spark, [], "review_id string")
        return (
            self.spark.read.schema("review_id string")
            .parquet(self.files.pattern)
            .select("review_id")
        )

    def stream(self, **options: str | int) -> DataFrame:
        """Stream existing and new rows. A rewritten partition is emitted again because its files are new."""
        return (
            self.spark.readStream.schema(self.read().schema)
            .options(**options)
            .parquet(self.files.path)
        )

    def stream_changed_days(self, **options: str | int) -> DataFrame:
        """Stream the ``day`` of each file added by an append or rewrite, including rewrites that empty a partition."""
        reader = self.spark.readStream.options(recursiveFileLookup=True, **options)
        day = F.regexp_extract("path", f"/{PARTITION_COLUMN}=([^/]+)/[^/]+$", 1)
        return reader.load(self.files.path, "binaryFile", BINARY_FILE_SCHEMA).select(
            day.alias("day")
        )

    def read_files(self, days: Collection[str]) -> DataFrame:
        """Read the given partitions directly from their files, bypassing the session's possibly stale catalog."""
        partition_paths = [
            (self.files / f"{PARTITION_COLUMN}={day}").pattern for day in days
        ]
        schema = f"{schemas.REVIEWS.toDDL()}, {PARTITION_COLUMN} date"
        return self.spark.read.load(
            partition_paths, "parquet", schema, basePath=self.files.path
        )

    def append(self, reviews: DataFrame) -> None:
        """Append rows, filling missing columns with null and dropping columns that are not in the table schema."""
        append_writer(self._conform(reviews)).partitionBy(PARTITION_COLUMN).parquet(
            self.files.path
        )
        self._register_files()

    def load(self, reviews: DataFrame) -> None:
        """Bulk load an unpartitioned table, preserving duplicate rows.

        Only the occurrences of a row that are missing from the store are appended, so the load is idempotent
        and rerunning it completes an interrupted load.
        """
        df = self._conform(reviews)
        if self.files.names():
            df = df.exceptAll(self.read(collect_partition_names(df)))
        append_writer(_repartition_by_day(df)).partitionBy(PARTITION_COLUMN).parquet(
            self.files.path
        )
        self._register_files()

    def rewrite(self, days: Collection[str], reviews: DataFrame) -> None:
        """Overwrite the partitions in ``days`` with ``reviews``, which may be derived from those partitions.

        Partition overwrite is not atomic, so the new rows are first staged next to the table and marked as
        pending. If the job is interrupted after that, the next :meth:`open` reapplies them.
        """
        if not days:
            return
        staging_dir = OwnedFolder(
            self.spark, f"{self._rewrites.path}/{uuid.uuid4().hex}"
        )
        self._conform(reviews).write.parquet((staging_dir / "rows").path)
        (staging_dir / _PENDING_FILE).write_text(json.dumps(sorted(days)))
        self._apply_rewrite(staging_dir)
        self._register_files()
        staging_dir.remove()

    def _finish_rewrites(self) -> None:
        for name in self._rewrites.names():
            if (self._rewrites / name / _PENDING_FILE).exists():
                self._apply_rewrite(self._rewrites / name)

    def _apply_rewrite(self, staging_dir: Location) -> None:
        marker = staging_dir / _PENDING_FILE
        staged_df = self.spark.read.parquet((staging_dir / "rows").pattern)
        self._overwrite_days(staged_df)
        for empty_day in set(json.loads(marker.read_bytes(marker.size()))) - set(
            collect_partition_names(staged_df)
        ):
            staged_df.drop(PARTITION_COLUMN).limit(0).write.parquet(
                (self.files / f"{PARTITION_COLUMN}={empty_day}").path, mode="overwrite"
            )
        marker.move_to(staging_dir / "applied.json")

    def _conform(self, reviews: DataFrame) -> DataFrame:
        padded_df = union_all(
            [reviews, create_literal_df(reviews.sparkSession, [], schemas.REVIEWS)]
        )
        return padded_df.to(schemas.REVIEWS).withColumn(
            PARTITION_COLUMN, processing_date()
        )

    def _overwrite_days(self, df: DataFrame) -> None:
        partition_overwrite_writer(_repartition_by_day(df), PARTITION_COLUMN).parquet(
            self.files.path
        )

    def _register_files(self) -> None:
        """Register new partitions in the catalog without listing the contents of their directories."""
        registered = {
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        matches = (
            re.fullmatch(rf"{PARTITION_COLUMN}=([\d-]+|{_NULL_PARTITION})", name)
            for name in self.files.names()
            if name not in registered
        )
        values = [
            "NULL" if match[1] == _NULL_PARTITION else f"'{match[1]}'"
            for match in matches
            if match
        ]
        if values:
            partition_specs = " ".join(
                f"PARTITION ({PARTITION_COLUMN} = {value})" for value in values
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.name)

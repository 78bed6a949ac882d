"""The staging area: one directory of CSV batches per review source.

A batch is either a single file, delivered manually or by another tool, or a directory of part files written by Spark.
Its name normally ends in a timestamp, ``_yyyyMMdd_HHmmss.csv``. Fields may be multiline. Files can be any
size: a small file is read whole by one task, and a large file is first split at record boundaries.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad import schemas
from mirsad.functions.columns import or_empty
from mirsad.functions.paths import PLAIN_NAME, relative_input_path, to_folder_name
from mirsad.operators.relational import broadcast_if_small, lookup_join, union_all
from mirsad.sources.csv_files import DAMAGE_COLUMNS, parse_csv_files, parse_csv_chunks
from mirsad.sources.csv_pieces import split_into_chunks
from mirsad.sources.files import (
    BINARY_FILE_SCHEMA,
    Location,
    OwnedFolder,
    append_writer,
    partition_overwrite_writer,
)
from mirsad.sources.tables import create_literal_df

logger = logging.getLogger(__name__)

_TIMESTAMP_PATTERN = r"_([0-9]{8}_[0-9]{6})\.csv"
_ROWS_PER_PART = 50_000

# Standard CSV escapes a quote inside a field by doubling it. Spark defaults to a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_VERBATIM_WRITE_OPTIONS = {
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A standard batch name is "<source>/<entry>". For any other name, the entry is this prefix, a hash and the timestamp,
# and the original name is stored in a hidden lookup table next to the batches.
_NONSTANDARD_NAME_PREFIX = "named@"
_NAMES = "_names"
_NAME_SCHEMA = "entry string, file_name string"

# Part files cannot be added to a single-file batch, so they go to a directory named with this prefix and the file name.
_LATE_PARTS_PREFIX = "late@"

# The ``damage`` value of a large file's placeholder row in a stream. Its ``damaged_text`` is the file path.
UNREAD_FILE = "unread_file"

_QUARANTINE_SCHEMA = "file_name string, damage string, damaged_text string, data_source string, batch string"


def file_timestamp() -> Column:
    """Extract the trailing ``yyyyMMdd_HHmmss`` timestamp from ``file_name``, or null if there is none."""
    return F.nullif(
        F.regexp_extract("file_name", rf"{_TIMESTAMP_PATTERN}\z", 1), F.lit("")
    )


def _fields(source: str) -> tuple[str, ...]:
    return ("row_id", *schemas.STAGED_FIELDS[source])


def _batch_entry_name(source: str) -> Column:
    file_name = F.col("file_name")
    hashed_name = F.concat(
        F.lit(_NONSTANDARD_NAME_PREFIX),
        F.sha2(file_name, 256),
        F.regexp_extract(file_name, rf"{_TIMESTAMP_PATTERN}\z", 0),
    )
    is_standard = file_name.rlike(rf"\A{source}/{PLAIN_NAME}\z")
    return F.when(is_standard, F.substring_index(file_name, "/", -1)).otherwise(
        hashed_name
    )


@dataclass(frozen=True)
class Batch:
    """A file or subdirectory in a source's staging directory."""

    location: Location

    @property
    def entry(self) -> str:
        return self.location.path.rpartition("/")[2].removeprefix(_LATE_PARTS_PREFIX)

    @property
    def stamp(self) -> str | None:
        match = re.search(rf"{_TIMESTAMP_PATTERN}\Z", self.location.path)
        return match[1] if match else None


@dataclass(frozen=True)
class StagingArea:
    """Lists, reads and writes the batches under ``root``. Files larger than ``whole_file_bytes`` are read in chunks."""

    root: Location
    whole_file_bytes: int = 64 * 2**20

    def batches(self, source: str) -> list[Batch]:
        """List all batches of a source. Returns an empty list if its directory is empty or missing."""
        source_dir = self.root / source
        return [Batch(source_dir / name) for name in source_dir.names()]

    def stamped_batches(self, source: str) -> list[Batch]:
        return [batch for batch in self.batches(source) if batch.stamp]

    def latest_batches(self, source: str) -> list[Batch]:
        """List all batches with the source's latest timestamp, regardless of name prefix."""
        timestamped_batches = self.stamped_batches(source)
        latest_timestamp = max(
            (batch.stamp for batch in timestamped_batches), default=None
        )
        return [
            batch for batch in timestamped_batches if batch.stamp == latest_timestamp
        ]

    def read(
        self, source: str, batches: Iterable[Batch], *, with_damaged: bool = False
    ) -> DataFrame:
        """Read batches into ``row_id``, ``file_name`` and the source's fields as strings.

        Each part file is parsed with its own header. Empty or missing fields are null. ``row_id`` is an optional
        field that gives the arrival order. A malformed record raises an error unless ``with_damaged`` is set, in
        which case it is returned with the reason in ``damage`` and the raw text in ``damaged_text``.
        """
        spark, batches = self.root.spark, list(batches)
        if batches:
            records_df = self._records(
                source, [batch.location.pattern for batch in batches]
            )
        else:
            records_df = create_literal_df(
                spark,
                [],
                schemas.text_schema(("name", *_fields(source), *DAMAGE_COLUMNS)),
            )
        if (
            any(batch.entry.startswith(_NONSTANDARD_NAME_PREFIX) for batch in batches)
            and (self.root / source / _NAMES).exists()
        ):
            name_lookup_df = (
                spark.read.schema(_NAME_SCHEMA)
                .parquet((self.root / source / _NAMES / "table").pattern)
                .distinct()
            )
            staged_df = self._as_staged(
                source, records_df, broadcast_if_small(name_lookup_df)
            )
        else:
            staged_df = self._as_staged(source, records_df)
        if with_damaged:
            return staged_df
        error_message = F.concat_ws(
            ": ", F.lit("damaged staged record"), "file_name", "damage"
        )
        return staged_df.filter(
            F.assert_true(F.col("damage").isNull(), error_message).isNull()
        ).drop(*DAMAGE_COLUMNS)

    def stream(self, source: str, **options: str | int) -> DataFrame:
        """Stream a source's existing and new files, in the format :meth:`read` returns when ``with_damaged`` is set.

        Batches with nonstandard names use their entry name. ``options`` go to the reader, e.g. ``maxFilesPerTrigger``.
        A stream cannot split a large file, so it emits one :data:`UNREAD_FILE` placeholder; load the file with ``read``.
        """
        source_dir = self.root / source
        source_dir.make_folder()
        reader = self.root.spark.readStream.options(recursiveFileLookup=True, **options)
        files_df = self._named(
            source, reader.load(source_dir.path, "binaryFile", BINARY_FILE_SCHEMA)
        )
        is_large = F.col("length") > self.whole_file_bytes
        placeholders_df = (
            files_df.filter(is_large)
            .select("name", F.lit(UNREAD_FILE), "path")
            .toDF("name", *DAMAGE_COLUMNS)
        )
        return self._as_staged(
            source,
            union_all(
                [
                    parse_csv_files(files_df.filter(~is_large), _fields(source)),
                    placeholders_df,
                ]
            ),
        )

    def _records(self, source: str, paths: list[str]) -> DataFrame:
        spark = self.root.spark
        is_large = F.col("_metadata.file_size") > self.whole_file_bytes
        files_df = spark.read.load(
            paths, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        records_df = parse_csv_files(
            self._named(source, files_df.filter(~is_large)), _fields(source)
        )
        if files_df.filter(is_large).isEmpty():
            return records_df
        chunks_df = split_into_chunks(
            spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).filter(
                is_large
            )
        )
        return records_df.unionByName(
            parse_csv_chunks(self._named(source, chunks_df, "file"), _fields(source))
        )

    def _named(
        self, source: str, files_df: DataFrame, uri_col: str = "_metadata.file_path"
    ) -> DataFrame:
        entry = F.substring_index(
            relative_input_path((self.root / source).uri, uri_col), "/", 1
        )
        return files_df.withColumn(
            "name", F.regexp_replace(entry, f"^{_LATE_PARTS_PREFIX}", "")
        )

    def _as_staged(
        self,
        source: str,
        records_df: DataFrame,
        name_lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        fields = schemas.STAGED_FIELDS[source]
        df = records_df.withColumnRenamed("name", "entry")
        file_name = F.concat(F.lit(f"{source}/"), "entry")
        if name_lookup_df is not None:
            df = lookup_join(df, name_lookup_df, ["entry"], "left")
            file_name = F.coalesce("file_name", file_name)
        row_id = F.col("row_id").try_cast("long")
        return df.select(
            row_id.alias("row_id"),
            file_name.alias("file_name"),
            *fields,
            *DAMAGE_COLUMNS,
        )

    def quarantine(self, malformed_df: DataFrame) -> None:
        """Quarantine malformed records, overwriting any previously quarantined from the same batches."""
        if not malformed_df.isEmpty():
            batch_col = to_folder_name("file_name").alias("batch")
            quarantine_df = malformed_df.select(
                "file_name", *DAMAGE_COLUMNS, "data_source", batch_col
            )
            partition_overwrite_writer(quarantine_df, "data_source", "batch").parquet(
                (self.root / "damaged").path
            )
            logger.warning(
                "some staged records are damaged; see %s", (self.root / "damaged").path
            )

    def quarantined(self) -> DataFrame:
        """Read the records quarantined so far, for manual correction and redelivery."""
        spark = self.root.spark
        quarantine_dir = self.root / "damaged"
        if not quarantine_dir.exists():
            return create_literal_df(spark, [], _QUARANTINE_SCHEMA).drop("batch")
        return (
            spark.read.schema(_QUARANTINE_SCHEMA)
            .parquet(quarantine_dir.pattern)
            .drop("batch")
        )

    def write(self, source: str, df: DataFrame) -> list[Batch]:
        """Stage one batch per ``file_name``, with all other columns as its fields.

        New batches are written in one job, without a shuffle, and each is moved to its final path only when complete.
        Staged rows are immutable: for an existing batch, only the missing rows (counting duplicates) are
        appended, as new part files. Returns the batches that already existed.
        """
        field_names = [name for name in df.columns if name != "file_name"]
        string_cols = [
            or_empty(F.col(name).cast("string")).alias(name) for name in field_names
        ]
        df, existing_batches = df.select("file_name", *string_cols), self.batches(
            source
        )
        if existing_batches:
            entries = {
                entry
                for (entry,) in df.select(_batch_entry_name(source))
                .distinct()
                .collect()
            }
            existing_batches = [
                batch for batch in existing_batches if batch.entry in entries
            ]
        if existing_batches:
            staged_df = self.read(source, existing_batches, with_damaged=True).filter(
                F.col("damage").isNull()
            )
            df = df.exceptAll(staged_df.select("file_name", *string_cols))

        source_dir = self.root / source
        temp_dir = OwnedFolder(
            self.root.spark, f"{source_dir.path}/_draft-{uuid.uuid4().hex}"
        )
        try:
            writer = df.select(
                _batch_entry_name(source).alias("entry"), *field_names
            ).write.partitionBy("entry")
            writer.options(
                **_CSV_OPTIONS,
                **_VERBATIM_WRITE_OPTIONS,
                maxRecordsPerFile=_ROWS_PER_PART,
            ).csv(temp_dir.path, mode="append")
            entries = [name.removeprefix("entry=") for name in temp_dir.names()]
            if any(entry.startswith(_NONSTANDARD_NAME_PREFIX) for entry in entries):
                name_lookup_df = (
                    df.select("file_name")
                    .distinct()
                    .select(_batch_entry_name(source).alias("entry"), "file_name")
                )
                append_writer(name_lookup_df).parquet(
                    (source_dir / _NAMES / "table").path
                )
            for entry in entries:
                _publish_parts(temp_dir / f"entry={entry}", source_dir, entry)
        finally:
            temp_dir.remove()
        return existing_batches


def _publish_parts(parts_dir: Location, source_dir: Location, entry: str) -> None:
    target = source_dir / entry
    if target.exists() and not target.is_folder():
        target = source_dir / f"{_LATE_PARTS_PREFIX}{entry}"
    if not target.exists():
        parts_dir.move_to(target)
    for name in parts_dir.names():
        (parts_dir / name).move_to(target / name)

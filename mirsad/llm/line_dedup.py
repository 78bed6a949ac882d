"""Cross-document line deduplication, backed by an LSM-style index of sorted runs of line hashes.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Blank lines have no key.
The index stores a document count for each key's 128-bit hash. Every batch adds one run, and once a level has enough
runs they are compacted into a single run at the next level. All runs use the same bucketing and sort order, so
neither adding a batch nor compacting shuffles data that is already in the index.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import evaluate_once, or_empty
from mirsad.llm.checkpoints import checkpoint, checkpoint_result, releasing_shuffles
from mirsad.llm.columns import unpack_row, pack_row
from mirsad.llm.ordering import shuffle_partitions
from mirsad.operators.relational import lookup_join, union_all
from mirsad.sources.files import Location, OwnedFolder
from mirsad.sources.scratch import scratch_folder
from mirsad.sources.tables import create_literal_df

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_RUN_SCHEMA = "line_hash binary, documents long"
_COMPLETION_MARKER = "_COMPLETE"


def _split_lines() -> Column:
    return F.split(or_empty("text"), "\n")


def _hash_line(stripped: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length(stripped) == F.length(stripped)
    key = F.when(is_ascii, F.lower(stripped)).otherwise(
        F.translate(stripped, ascii_uppercase, ascii_lowercase)
    )
    return F.when(stripped != "", F.md5(key))


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _hash_document_lines(docs: DataFrame) -> DataFrame:
    """Return each ``document`` key with its line ``hashes`` in order. Blank lines hash to null."""
    stripped = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    return docs.select(
        _document_key(),
        evaluate_once(F.transform(stripped, _hash_line)).alias("hashes"),
    )


def _remove_lines(
    docs: DataFrame, lines_to_drop: DataFrame, with_counts: bool
) -> DataFrame:
    """Remove from each document the lines whose numbers are listed in ``lines_to_drop``.

    Forces a sort-merge join: ``lines_to_drop`` grows with the corpus but compresses very well, so Spark could
    otherwise broadcast it based on its file size.
    """
    dropped_indices = F.coalesce("numbers", F.array().cast("array<int>"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_indices
    )
    cleaned = (
        docs.select(pack_row(docs), _document_key())
        .join(lines_to_drop.hint("merge"), "document", "left")
        .withColumn("text", F.col("row.text"))
        .withColumn("lines", evaluate_once(_split_lines()))
        .select(
            "row",
            F.array_join(
                F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
            ).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size(dropped_indices).cast("long").alias("n_dropped"),
        )
    )
    return unpack_row(
        cleaned, "text", *(("n_lines", "n_dropped") if with_counts else ())
    )


@dataclass(frozen=True)
class SortedRun:
    """A sorted run holding the counts for batches ``first`` to ``last``. All fields are encoded in its folder name."""

    name: str
    level: int
    first: int
    last: int
    buckets: int

    def replaces(self, other: SortedRun) -> bool:
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


class LineIndex:
    """A line frequency index stored under ``root``. Supports one writer at a time and a fixed ``min_documents``.

    A key is common once it appears in ``min_documents`` documents. To keep only lines not seen in earlier batches,
    set it to 1 and call :meth:`drop_common_lines` on each batch before adding it. A run becomes visible only once
    fully written, so an interrupted job can safely be rerun. After compaction, a writer deletes only the input runs
    it wrote itself. Runs from earlier jobs are left to the storage retention policy.
    """

    def __init__(self, root: Location, min_documents: int, runs_per_level: int = 4):
        if runs_per_level < 2:
            raise ValueError("a compaction merges at least two runs")
        self.root = root
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        self._written: dict[str, OwnedFolder] = {}

    def runs(self) -> list[SortedRun]:
        """Return the committed runs that have not been superseded by compaction, oldest first."""
        names = (
            name
            for name in self.root.names()
            if (self.root / name / _COMPLETION_MARKER).exists()
        )
        committed_runs = [
            SortedRun(name, *map(int, name.split("-")[:4])) for name in names
        ]
        active_runs = (
            run
            for run in committed_runs
            if not any(other.replaces(run) for other in committed_runs)
        )
        return sorted(active_runs, key=lambda run: run.first)

    @cached_property
    def _buckets(self) -> int:
        """The bucket count of existing runs. A new index uses the shuffle partition count, capped at Spark's limit."""
        spark = self.root.spark
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return next(
            (run.buckets for run in self.runs()),
            min(shuffle_partitions(spark), max_buckets),
        )

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run through a short-lived external table, since Spark gets bucketing metadata only from the catalog."""
        spark = self.root.spark
        table = f"line_run_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {run.buckets} BUCKETS LOCATION :folder",
            {"folder": (self.root / run.name).uri},
        )
        try:
            return spark.table(table)
        finally:
            spark.sql(f"DROP TABLE {table}")

    def _write(
        self, counts: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        spark, run_id = self.root.spark, uuid.uuid4().hex
        name = f"{level}-{first_batch}-{last_batch}-{self._buckets}-{run_id}"
        table = f"line_run_{run_id}"
        folder = self._written[name] = OwnedFolder(spark, f"{self.root.path}/{name}")
        writer = counts.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        with releasing_shuffles(spark):
            writer.saveAsTable(table, "parquet", "append", path=folder.uri)
        spark.sql(f"DROP TABLE {table}")
        (folder / _COMPLETION_MARKER).write_text("")

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        counts = (
            union_all(map(self._read, runs))
            if runs
            else create_literal_df(self.root.spark, [], _RUN_SCHEMA)
        )
        # Spark 4.1 plans no shuffle here, but only aligns the buckets of a union when its inputs are row-based
        # rather than columnar. The no-op filter forces row-based inputs.
        return (
            counts.filter(F.col("documents") > 0)
            .groupBy("line_hash")
            .agg(F.sum("documents").alias("documents"))
        )

    def _compact(self) -> None:
        for level in range(max(run.level for run in self.runs()) + 1):
            runs = [run for run in self.runs() if run.level == level]
            if len(runs) >= self.runs_per_level:
                self._write(self._merged(runs), level + 1, runs[0].first, runs[-1].last)
                for name in self._written.keys() & {run.name for run in runs}:
                    self._written.pop(name).remove()

    def _new_counts(self, hashed_docs: DataFrame) -> DataFrame:
        """Count the documents per key in a batch, excluding keys that are already common in an existing run."""
        keys = hashed_docs.select(
            F.explode(F.array_compact(F.array_distinct("hashes"))).alias("hash")
        )
        counts = keys.groupBy("hash").agg(F.count("*").alias("documents"))
        # Stop Spark from pushing the join below the aggregation, which would send all rows of a hot key to one task.
        counts = counts.select(
            evaluate_once(F.unhex("hash")).alias("line_hash"), "documents"
        )
        counts = counts.repartition(self._buckets, "line_hash")
        for run in self.runs():
            common_keys = self._read(run).filter(
                F.col("documents") >= self.min_documents
            )
            counts = counts.join(common_keys.hint("merge"), "line_hash", "left_anti")
        return counts

    def add_hashed(self, hashed_docs: DataFrame, batch_id: int) -> None:
        """Like :meth:`add`, for a batch whose lines are already hashed."""
        next_batch_id = max((run.last + 1 for run in self.runs()), default=0)
        if not 0 <= batch_id <= next_batch_id:
            raise ValueError(
                f"batch {next_batch_id} has to be added before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            self._write(self._new_counts(hashed_docs), 0, batch_id, batch_id)
        self._compact()

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's line counts to the index. Batch ids must be consecutive from 0, and replays are idempotent."""
        self.add_hashed(_hash_document_lines(batch), batch_id)

    def common_line_numbers(self, hashed_docs: DataFrame) -> DataFrame:
        """Return the ``numbers`` of the common lines in each ``document``, omitting documents that have none."""
        common_keys = (
            self._merged(self.runs())
            .filter(F.col("documents") >= self.min_documents)
            .select("line_hash")
        )
        lines = hashed_docs.select("document", F.posexplode("hashes")).filter(
            F.col("col").isNotNull()
        )
        lines = lines.select("document", "pos", F.unhex("col").alias("line_hash"))
        common_lines = lookup_join(lines, common_keys, ["line_hash"], "left_semi")
        return common_lines.groupBy("document").agg(
            F.collect_set("pos").alias("numbers")
        )

    def drop_common_lines(
        self, docs: DataFrame, *, with_counts: bool = True
    ) -> DataFrame:
        """Remove the lines that are currently common in the index. See :func:`drop_repeated_lines` for the output."""
        return _remove_lines(
            docs,
            checkpoint(
                self.common_line_numbers(_hash_document_lines(docs)), "common-lines"
            ),
            with_counts,
        )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int, *, batches: int = 5, with_counts: bool = True
) -> DataFrame:
    """Remove every line whose key appears in at least ``min_documents`` documents.

    The corpus is loaded into a new index in ``batches`` batches, which affects the size of each step but not the
    result. ``text`` keeps the remaining lines, unchanged and in order. ``with_counts`` adds ``n_lines`` and
    ``n_dropped``. Null or empty text counts as one blank line, and blank lines are never removed. A document that
    loses all its lines is kept with empty text. Every row counts as one document per key, however often it contains
    that key. This includes duplicate rows and rows with a null id.
    """

    def find_common_line_numbers() -> DataFrame:
        index = LineIndex(
            scratch_folder(docs.sparkSession, "line-index"), min_documents
        )
        hashed_docs = _hash_document_lines(docs).withColumn(
            "batch", F.pmod(F.xxhash64("document"), F.lit(batches))
        )
        hashed_docs = checkpoint(
            hashed_docs.sortWithinPartitions("batch"), "line-hashes"
        )
        for batch_id in range(batches):
            index.add_hashed(hashed_docs.filter(F.col("batch") == batch_id), batch_id)
        return index.common_line_numbers(hashed_docs)

    return _remove_lines(
        docs,
        checkpoint_result(docs.sparkSession, "common-lines", find_common_line_numbers),
        with_counts,
    )

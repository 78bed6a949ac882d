"""Directory operations and safe writes on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import secrets
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# The schema of Spark's ``binaryFile`` format.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class Location:
    """A file or directory, accessed through Hadoop so that ``hdfs://`` and ``s3a://`` work like local paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._handle).toString()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers treat paths as glob patterns."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._handle).getLen()

    def parquet_shape(self) -> tuple[int, int]:
        """Return a Parquet file's row count and row group count. A row group is never split across tasks."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._handle, self._system.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRecordCount(), reader.getRowGroups().size()

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_bytes(self, limit: int) -> bytes:
        """Read up to ``limit`` bytes from the start of the file."""
        with closing(self._system.open(self._handle)) as stream:
            return bytes(stream.readNBytes(limit))

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        with closing(self._system.create(temp_file._handle, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)


class OwnedFolder(Location):
    """A directory created by the current run, and therefore the only kind of location that can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._handle)
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._handle)


def listed_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including the empty files that it skips.

    The listing is parallelized directly from the JVM, so it is neither loaded into Python nor embedded in the plan.
    """
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uris_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.CollectionConverters.SeqHasAsJava(uris).asJava()
    )
    listing = spark._jsparkSession.createDataset(
        uris_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("uri")


def append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that does not commit leftover output from a killed job.

    Hadoop's output committer commits every completed task under the same application attempt ID, and Spark uses
    0 for all jobs. A random attempt ID ensures that a job commits only its own tasks.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def partition_overwrite_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in ``rows``."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )


def replace_dataset(
    rows: DataFrame, folder: Location, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the dataset at ``<folder>/<name>`` with ``rows`` and read it back."""
    dataset = folder / name
    rows.write.save(dataset.path, file_format, mode="overwrite")
    return folder.spark.read.load(dataset.pattern, file_format, rows.schema)

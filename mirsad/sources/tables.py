"""Readers for a directory of Parquet tables, each a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from mirsad import schemas
from mirsad.session import allow_repeated_json_keys
from mirsad.sources.files import Location

# Below this row count, processing in a single task is faster than shuffling.
_MIN_ROWS_TO_REPARTITION = 10_000


def _needs_repartition(table: Location, parallelism: int) -> bool:
    if table.is_folder():
        return False
    num_rows, num_row_groups = table.parquet_shape()
    return num_rows >= _MIN_ROWS_TO_REPARTITION and 2 * num_row_groups <= parallelism


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    spread: bool = False,
    missing_ok: bool = False,
) -> DataFrame:
    """Read a table with its declared schema. With ``missing_ok``, a missing table yields an empty DataFrame.

    Set ``spread`` before expensive per-row work: a single-file table with too few row groups to use most
    cores is then repartitioned across all of them. Other tables are not shuffled.
    """
    table = Location(allow_repeated_json_keys(spark), f"{data_dir}/{name}.parquet")
    if missing_ok and not table.exists():
        return create_literal_df(spark, [], schemas.TABLES[name])
    df = spark.read.schema(schemas.TABLES[name]).parquet(table.pattern)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if spread and _needs_repartition(table, parallelism)
        else df
    )


def read_staged_tables(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> dict[str, DataFrame]:
    """Read the staged table of every review source, keyed by source."""
    return {
        source: read_table(spark, data_dir, table, spread=spread)
        for source, table in schemas.STAGED_TABLES.items()
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read a table as a file stream, with reader options such as ``maxFilesPerTrigger``."""
    root = Location(allow_repeated_json_keys(spark), data_dir)
    # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
    pattern = f"{root.pattern}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schemas.TABLES[name])
        .options(**options)
        .parquet(pattern)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

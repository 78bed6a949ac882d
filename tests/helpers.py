"""Test helpers for creating small tables and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mirsad import schemas
from mirsad.sources.staging import StagingArea
from mirsad.sources.tables import create_literal_df


def _arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(_arrow_table(name, rows), schemas.TABLES[name])


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: Iterable[str | None],
    name: str = "value",
) -> list:
    """Evaluate an expression over a string column and return the results in input order."""
    df = create_literal_df(
        spark, enumerate(values), f"position int, {name} string"
    ).repartition(2)
    return [
        result
        for _, result in sorted(
            tuples(df.select("position", expression.alias("result")))
        )
    ]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every known table to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def stage_file(
    staging: StagingArea,
    name: str,
    rows: list[dict],
    encoding: str = "utf-8",
    **dialect: object,
) -> None:
    """Write a CSV file to a staging area, simulating a non-Spark producer."""
    path = Path(staging.root.path, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, **dialect).writerows(
            [rows[0].keys(), *(row.values() for row in rows)]
        )


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in columns
            )
        )
    )


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows, expected_rows = (
        sorted(tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""

    def get_dtypes(result: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in result.schema
        ]

    actual = df.toArrow()
    expected = run_duckdb_query(data_dir, query)
    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert_rows(tuples(actual), tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def executed_plan(result: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )

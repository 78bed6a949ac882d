"""Return rows from Python tasks in small Arrow batches to limit worker memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_ROWS_PER_BATCH = 512


def map_to_rows(
    df: DataFrame,
    generate_rows: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields tuples of bounded size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(generate_rows(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)

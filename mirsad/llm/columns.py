"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) / 2**52


def pack_row(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a ``row`` struct to avoid collisions with operator columns."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name not in excluded_cols
    )
    return F.struct(*(f"`{name}`" for name in escaped_names)).alias("row")


def row_key(docs: DataFrame) -> Column:
    """Build ``row_key``, a null-safe join key of ``doc_id`` and a content hash, shared only by duplicate rows."""
    content_hash = F.xxhash64("text", F.to_json(pack_row(docs, "text")))
    return F.struct("doc_id", content_hash.alias("content")).alias("row_key")


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the fields of the ``row`` struct plus ``added_cols``, which replace any fields of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(columns | {name.lower(): F.col(name) for name in added_cols}).values()
    )

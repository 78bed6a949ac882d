"""Readers for raw tender scraper output, where each file holds one JSON array of records.

A source is a file ``<root>/<source>.json``, or a directory ``<root>/<source>`` or ``<root>/source=<source>``
whose files are ordered by path. A JSON array is not splittable, so a large source should be delivered as many files.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import evaluate_once, or_zero
from mirsad.functions.notices import RecordLayout, notice_parts
from mirsad.functions.paths import relative_input_path, percent_decode
from mirsad.functions.strict_json import StrictDecoder
from mirsad.operators.relational import (
    broadcast_if_small,
    lookup_join,
    union_all,
    with_cumulative_offset,
)
from mirsad.sources.files import Location, listed_files
from mirsad.sources.scratch import materialize
from mirsad.sources.tables import create_literal_df

# Pickle these functions by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARRAY_START = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*")
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
_ARRAY_END = re.compile(r"[ \t\r\n]*\][ \t\r\n]*\Z")


def _split_json_array(content: bytes) -> list[str] | None:
    """Return the exact text of each element of a JSON array, or None if the content is not a valid array.

    Spark's JSON parser would reserialize the elements, altering numbers and dropping quotes.
    """
    decoder = StrictDecoder()
    elements = []
    try:
        text = content.decode()
        delimiter = _ARRAY_START.match(text)
        if delimiter and _ARRAY_END.match(text, delimiter.end()):
            return elements
        while delimiter:
            _, end = decoder.value_at(text, delimiter.end())
            elements.append(text[delimiter.end() : end])
            if _ARRAY_END.match(text, end):
                return elements
            delimiter = _COMMA.match(text, end)
    except ValueError:
        pass
    return None


def _source(path: Column) -> Column:
    entry = F.substring_index(path, "/", 1)
    partition_value = percent_decode(F.substr(entry, F.lit(len("source=") + 1)))
    return (
        F.when(entry == path, F.regexp_replace(entry, r"\.[^.]*\z", ""))
        .when(entry.startswith("source="), partition_value)
        .otherwise(entry)
    )


def read_tender_lists(
    root: Location, expected_sources: Collection[str] = ()
) -> DataFrame:
    """Read tender files into ``source``, ``record_index`` (zero-based across the source's files) and ``record``.

    A source fails if any of its files is not a JSON array, or if it is expected but has no files.
    A failed source yields a single row with a null index and record, and does not affect other sources.
    """

    @F.pandas_udf("array<string>")
    def split_json_arrays(contents: pd.Series) -> pd.Series:
        return contents.map(_split_json_array)

    binary_df = root.spark.read.format("binaryFile").load(
        root.pattern, recursiveFileLookup=True
    )
    arrays_df = binary_df.select(
        relative_input_path(root.uri).alias("path"),
        split_json_arrays("content").alias("records"),
    )
    elements_df = materialize(
        arrays_df.withColumn("length", F.array_size("records")).select(
            "path", "length", F.posexplode_outer("records").alias("position", "record")
        ),
        "list-elements",
    )

    # One row per file and per expected source without files. The length is null unless the file is a JSON array.
    lengths_df = elements_df.where(or_zero("position") == 0).select("path", "length")
    expected_df = create_literal_df(
        root.spark, [(source,) for source in set(expected_sources)], "source string"
    )
    paths_df = listed_files(binary_df).select(
        relative_input_path(root.uri, "uri").alias("path")
    )
    files_df = paths_df.join(lengths_df, "path", "left").withColumn(
        "source", _source(F.col("path"))
    )
    files_df = materialize(
        union_all([files_df, expected_df.subtract(files_df.select("source"))]),
        "list-files",
    )

    failed_sources_df = (
        files_df.where(F.col("length").isNull()).select("source").distinct()
    )
    valid_files_df = with_cumulative_offset(
        lookup_join(files_df, failed_sources_df, ["source"], "left_anti"),
        "source",
        ["path"],
        F.col("length"),
    )
    records_df = lookup_join(
        elements_df.drop("length").dropna(),
        broadcast_if_small(valid_files_df),
        ["path"],
    )
    record_index = (F.col("offset") + F.col("position")).alias("record_index")
    return union_all(
        [records_df.select("source", record_index, "record"), failed_sources_df]
    )


def with_record_metadata(records_df: DataFrame) -> DataFrame:
    """Add ``is_object`` for each ``record``, plus ``field_count`` and ``reference`` for JSON objects."""
    metadata = notice_parts(
        "record", RecordLayout([], [], {}), ["field_count", "reference"]
    )
    return (
        records_df.withColumn("inventory", evaluate_once(metadata))
        .select("*", "inventory.*")
        .drop("inventory")
    )


def describe_records(records_df: DataFrame) -> DataFrame:
    """Return the status, field count and ``Reference`` of each record from :func:`read_tender_lists`."""
    status = (
        F.when(F.col("record").isNull(), "failed")
        .when(F.col("is_object"), "object")
        .otherwise("not_object")
    )
    return with_record_metadata(records_df).select(
        "source", "record_index", status.alias("status"), "field_count", "reference"
    )

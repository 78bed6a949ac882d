"""Parsing of CSV files that may have different headers, different line endings and malformed records.

Spark's CSV reader maps columns by position, expects the same line separator in every file, and reads past
unclosed quotes. Instead, small files are distributed whole and large files in chunks. Each task parses its input
in strict mode as a stream of small byte slices, so the Python worker never holds a whole file in memory.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import batched, chain, islice, takewhile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import let
from mirsad.operators.relational import broadcast_if_small, lookup_join
from mirsad.schemas import text_schema
from mirsad.sources.scratch import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAMAGE_COLUMNS = ("damage", "damaged_text")

_ROWS_PER_BATCH = 4096
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")

# Spark sends 10,000 rows per Arrow batch, so the slice size determines the batch size in bytes.
_SLICE_BYTES = 512


class _SliceStream(io.BufferedIOBase):
    """A single-pass, file-like stream over the byte slices of one file or chunk."""

    def __init__(self, slices: Iterator[bytes]):
        self._slices = slices

    def readable(self) -> bool:
        return True

    def read1(self, size: int = -1) -> bytes:
        return next(self._slices, b"")


def _slices(content: Column) -> Column:
    """Split the content into byte slices, followed by one empty slice as an EOF marker."""
    offsets = F.sequence(
        F.lit(1), F.length(content) + _SLICE_BYTES, F.lit(_SLICE_BYTES)
    )
    return F.transform(
        offsets, lambda offset: F.substring(content, offset, _SLICE_BYTES)
    )


def _records(lines: Iterator[str]) -> Iterator[tuple[list[str] | None, str]]:
    """Yield the fields and raw text of each record.

    On a quoting error, yield the record's first line with None as its fields and resume at the next line.
    """
    csv.field_size_limit(2**31 - 1)
    record_lines, pushback = [], deque()

    def iter_lines() -> Iterator[str]:
        while line := pushback.popleft() if pushback else next(lines, ""):
            record_lines.append(line)
            yield line

    while True:
        try:
            for fields in csv.reader(iter_lines(), strict=True):
                if fields:
                    yield fields, "".join(record_lines)
                record_lines.clear()
            return
        except csv.Error:
            yield None, record_lines[0]
            pushback.extendleft(reversed(record_lines[1:]))
            record_lines.clear()


def _decode_lines(content: io.BufferedIOBase, *, starts_file: bool) -> Iterator[str]:
    encoding = "utf-8-sig" if starts_file else "utf-8"
    return io.TextIOWrapper(content, encoding, "surrogateescape", newline="")


def _read_header(records: Iterator[tuple[list[str] | None, str]]) -> list[str]:
    names = (name for fields, _ in islice(records, 1) for name in fields or ())
    return [_UNDECODED_BYTE.sub("\ufffd", name).strip().lower() for name in names]


def _parse_records(
    content: io.BufferedIOBase, names: Sequence[str], header: list[str] | None
) -> Iterator[list[str | None]]:
    """Yield each record's requested fields, followed by its error type and raw text (both None if it is valid).

    If ``header`` is None, the first record is used as the header.
    """
    lines = _decode_lines(content, starts_file=header is None)
    records = _records(lines)
    header = _read_header(records) if header is None else header
    field_indices = [header.index(name) if name in header else None for name in names]
    is_unknown_header = not set(header) & set(names)
    for fields, text in records:
        if is_unknown_header:
            error_type = "unknown_header"
        elif fields is None:
            error_type = "bad_quoting"
        elif len(fields) != len(header):
            error_type = "wrong_field_count"
        elif _UNDECODED_BYTE.search(text):
            error_type = "not_utf8"
        else:
            yield [
                *(
                    None if index is None else fields[index] or None
                    for index in field_indices
                ),
                None,
                None,
            ]
            continue
        yield [*[None] * len(names), error_type, _UNDECODED_BYTE.sub("\ufffd", text)]


def _parse(contents: DataFrame, names: Sequence[str]) -> DataFrame:
    columns = ("name", *names, *DAMAGE_COLUMNS)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str | None]]:
        slices = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for name, header, first_slice in slices:
            content = _SliceStream(
                takewhile(
                    len,
                    chain([first_slice], (next_slice for _, _, next_slice in slices)),
                )
            )
            yield from ([name, *row] for row in _parse_records(content, names, header))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_rows(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(column, pa.string()) for column in zip(*rows)], names=columns
            )

    slices_df = contents.select(
        "name",
        "header",
        F.posexplode(let("content", _slices)).alias("position", "slice"),
    )
    first_slice_metadata = (
        F.when(F.col("position") == 0, F.col(name)).alias(name)
        for name in ("name", "header")
    )
    return slices_df.select(*first_slice_metadata, "slice").mapInArrow(
        parse_batches, text_schema(columns)
    )


def parse_csv_files(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse a batch or streaming DataFrame of files (``name``, ``content``) into one row per CSV record.

    Each row has the ``name``, the requested fields as strings, and the :data:`DAMAGE_COLUMNS`. Fields are resolved
    against the file's full header, regardless of case or order; for duplicate column names the first is used.
    Empty or missing fields are null.
    """
    return _parse(files.withColumn("header", F.lit(None).cast("array<string>")), names)


def parse_csv_chunks(chunks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse chunks of large files like :func:`parse_csv_files`, using the header from each file's first chunk."""

    @F.arrow_udf("array<string>")
    def parse_header(contents: pa.Array) -> pa.Array:
        files = (io.BytesIO(content.as_py()) for content in contents)
        headers = [
            _read_header(_records(_decode_lines(file, starts_file=True)))
            for file in files
        ]
        return pa.array(headers, pa.list_(pa.string()))

    headers = materialize(
        chunks.filter("is_first").select(
            "file", parse_header("content").alias("header")
        ),
        "csv-headers",
    )
    chunks_with_header = lookup_join(chunks, broadcast_if_small(headers), ["file"])
    return _parse(
        chunks_with_header.withColumn(
            "header", F.when(~F.col("is_first"), F.col("header"))
        ),
        names,
    )

"""Splitting of large CSV files, which may contain multiline fields, into chunks of complete records.

A line alone does not show whether it starts inside a quoted field, so both cases are checked. If it ends outside
quotes in both, it marks a record boundary. If it could open a quoted field, the quote state is unknown until the
next definite boundary. Any other line, such as one without quotes, leaves the state unchanged. Files are split only
at known record boundaries, so the chunks parse exactly as the whole file would, including malformed records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirsad.sources.scratch import materialize

LINES_PER_PIECE = 20_000

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_OPEN_FIELD}"|(?!")[^,]*+),)*+{_OPEN_FIELD}\z'


def _record_boundary_flag(line: Column) -> Column:
    """Return true if the line definitely ends a record, false if it may open a quoted field, and null otherwise."""
    # A bare carriage return can also end a record, so any quote in such a line may open a field.
    may_open = line.contains("\r") | line.rlike(_ENDS_IN_QUOTES)
    may_stay_open = F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES)
    return F.when(
        line.contains('"'), F.when(may_open, False).when(~may_stay_open, True)
    )


def _find_split_points(lines: DataFrame) -> DataFrame:
    """Find the split point (``cut``) of each segment (``stretch``): its first line known to start a record, if any.

    Lines before it belong to the chunk of ``last_cut``, the nearest preceding segment with a split point. Leading
    blank lines do not start a record, so the header is in the chunk of ``opening``, the file's first segment with
    a split point.
    """
    segments = lines.groupBy("file", "stretch").agg(
        F.min(F.when(~F.col("is_blank"), F.col("number"))).alias("first"),
        F.min(F.when(F.col("settles"), F.col("number") + 1)).alias("first_settled"),
        F.max_by(
            "settles", F.when(F.col("settles").isNotNull(), F.col("number"))
        ).alias("ends_settled"),
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    may_start_in_quotes = ~F.last("ends_settled", ignorenulls=True).over(
        preceding_window
    )
    splits = segments.withColumn(
        "cut",
        F.when(may_start_in_quotes, F.col("first_settled")).otherwise(F.col("first")),
    )
    split_segment = F.when(F.col("cut").isNotNull(), F.col("stretch"))
    prev_split = F.max(split_segment).over(preceding_window)
    first_split = F.min(split_segment).over(Window.partitionBy("file"))
    return splits.select(
        "file",
        "stretch",
        "cut",
        prev_split.alias("last_cut"),
        first_split.alias("opening"),
    )


def split_into_chunks(scan: DataFrame) -> DataFrame:
    """Group a scan of LF-delimited text files into chunks of about :data:`LINES_PER_PIECE` lines.

    Each chunk has its ``content``, its source ``file`` URI, and ``is_first``, which is true if it contains the header.
    """
    line_id = F.monotonically_increasing_id().alias("number")
    lines = scan.select(
        F.col("_metadata.file_path").alias("file"),
        "_metadata.file_block_start",
        "value",
        line_id,
    )
    segment_id = F.struct(
        "file_block_start", F.expr(f"number div {LINES_PER_PIECE}").alias("part")
    ).alias("stretch")
    line = F.rtrim("value", F.lit("\r"))
    line_flags = _record_boundary_flag(line).alias("settles"), (line == "").alias(
        "is_blank"
    )
    lines = materialize(
        lines.select("file", segment_id, "number", "value", *line_flags), "csv-lines"
    )

    chunk_id = F.when(F.col("number") >= F.col("cut"), F.col("stretch")).otherwise(
        F.col("last_cut")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("stretch", "number", "value")))[
        "value"
    ]
    # Repartition before aggregating; otherwise each task would buffer the lines of its entire input split.
    return (
        lines.join(
            materialize(_find_split_points(lines), "csv-cuts"), ["file", "stretch"]
        )
        .withColumns({"piece": chunk_id, "is_first": chunk_id == F.col("opening")})
        .repartition("file", "piece")
        .groupBy("file", "piece", "is_first")
        .agg(
            F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n"))
            .cast("binary")
            .alias("content")
        )
        .drop("piece")
    )

"""Timestamp parsing and formatting. All values are UTC, regardless of the session time zone.

Only the first 19 characters are parsed, so fractional seconds are truncated and never roll a review over
to the next day. Invalid timestamps parse to null. The ``*_sql`` variants are for view definitions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1 January 2100. Larger values are assumed to be in milliseconds and treated as invalid.
_MAX_UNIX_SECONDS = 4_102_444_800
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _extract_timestamp_sql(column: str, separators: str = " ") -> str:
    return rf"regexp_extract({column}, r'\A(?!0000)\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d:\d\d', 0)"


def parse_timestamp_sql(column: str, separators: str = " ") -> str:
    """Return SQL that parses ``yyyy-MM-dd HH:mm:ss``, with any of ``separators`` between date and time."""
    return f"try_cast({_extract_timestamp_sql(column, separators)} || 'Z' AS TIMESTAMP)"


def parse_date_sql(column: str, separators: str = " ") -> str:
    """Return SQL for the date of the timestamp parsed by :func:`parse_timestamp_sql`."""
    return f"CAST(try_cast({_extract_timestamp_sql(column, separators)} AS TIMESTAMP_NTZ) AS DATE)"


def processed_timestamp() -> Column:
    """Parse a stored review's ``processed_at`` as a timestamp."""
    return F.expr(parse_timestamp_sql("processed_at"))


def processing_date() -> Column:
    """Parse a stored review's ``processed_at`` as a date."""
    return F.expr(parse_date_sql("processed_at"))


def created_timestamp() -> Column:
    """Parse ``created_at`` for a post or typed answer. These sources may use ``T`` as the separator."""
    return F.expr(parse_timestamp_sql("created_at", " T"))


def review_unix_seconds() -> Column:
    """Return ``time`` if it is in the valid range for Unix seconds, otherwise null."""
    return F.when(F.col("time").between(0, _MAX_UNIX_SECONDS), F.col("time"))


def review_date() -> Column:
    """Return the review date from ``time``, falling back to ``created_at`` and then ``processed_at``."""
    return F.coalesce(
        utc_date(F.timestamp_seconds(review_unix_seconds())),
        F.expr(parse_date_sql("created_at", " T")),
        processing_date(),
    )


def _to_utc_ntz(timestamp: Column | str) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH_SQL))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_timestamp_millis(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncated to milliseconds."""
    return F.concat(
        _to_utc_ntz(timestamp).cast("string").substr(1, 19),
        F.date_format(timestamp, ".SSS"),
    )


def format_run_time(run_time: datetime | None = None) -> str:
    """Format ``run_time`` (default: now) as ``yyyy-MM-dd HH:mm:ss.SSS``. Naive datetimes are treated as UTC."""
    run_time = run_time or datetime.now(timezone.utc)
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(timezone.utc).replace(tzinfo=None)
    return run_time.isoformat(sep=" ", timespec="milliseconds")

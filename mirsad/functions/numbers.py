"""Expressions for parsing and formatting numbers and computing percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_integer(text: Column | str) -> Column:
    """Parse an integer such as ``-3``, `` 4 `` or ``5.0``. Return null for anything else (``3.5``, ``1.2K``)."""
    return F.regexp_extract(text, r"\A *(-?[0-9]{1,18})(?:\.0+)? *\z", 1).try_cast(
        "long"
    )


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal such as ``4.3``. Return null for anything else (``4,3``, ``1e3``, ``NaN``)."""
    return F.regexp_substr(F.trim(text), F.lit(r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z")).cast(
        "double"
    )


def decimal_text(number: Column) -> Column:
    """Format a double without scientific notation, which :func:`parse_decimal` rejects."""
    text = number.cast("string")
    return F.when(text.contains("E"), F.format_string("%.40f", number)).otherwise(text)


def percentage_sql(numerator: str, denominator: str) -> str:
    """Build SQL for ``numerator`` as a percentage of ``denominator``, rounded half up to two decimal places.

    Uses integer arithmetic because a double cannot represent a tie such as 1.005 exactly.
    """
    return f"CAST((20000 * {numerator} + {denominator}) DIV (2 * {denominator}) AS DOUBLE) / 100"


def percentage_within(count_col: str, *partition_cols: str) -> Column:
    """Return each pre-aggregated count as a percentage of its window partition's total."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return F.expr(
        percentage_sql(count_col, f"sum({count_col}) OVER ({partition_clause})")
    )

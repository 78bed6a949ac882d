"""Readers for the collector's JSON inputs: the branch list and the landed search and detail responses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mirsad import schemas
from mirsad.functions.columns import evaluate_once
from mirsad.sources.files import Location

_BRANCH_LIST = "branches array<struct<id: long, name: string, city: string, district: string, query: string>>"


class ParsedResponses(NamedTuple):
    """The parsed valid responses, and the ``path`` and raw ``line`` of each invalid response."""

    readable: DataFrame
    unreadable: DataFrame


def read_branch_list(location: Location) -> DataFrame:
    """Read ``{"branches": [{"id", "name", "city", "district", "query"}, ...]}``.

    The list is maintained manually, so malformed input fails fast instead of being skipped.
    """
    raw_df = location.spark.read.json(
        location.pattern, _BRANCH_LIST, multiLine=True, mode="FAILFAST"
    )
    return raw_df.select(F.inline("branches")).withColumnRenamed("id", "branch_id")


def read_searches(location: Location) -> ParsedResponses:
    """Read JSON Lines with the ``place_searches`` schema."""
    return _read_responses(
        location, schemas.PLACE_SEARCHES, ("search_id", "run_at", "query")
    )


def read_details(location: Location) -> ParsedResponses:
    """Read JSON Lines with the ``place_details`` schema."""
    return _read_responses(
        location, schemas.PLACE_DETAILS, ("fetch_id", "run_at", "place_id")
    )


def _read_responses(
    location: Location, schema: StructType, required_fields: tuple[str, ...]
) -> ParsedResponses:
    """Parse responses, separating out lines with malformed JSON, a type mismatch or a missing required field."""
    parse_schema = StructType([*schema.fields, StructField("damaged", StringType())])
    response = F.from_json(
        "line",
        parse_schema,
        {"columnNameOfCorruptRecord": "damaged", "timeZone": "UTC"},
    )
    lines = (
        location.spark.read.text(location.pattern, recursiveFileLookup=True)
        .select(
            F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
        )
        .filter(F.trim("line") != "")
        .withColumn("response", evaluate_once(response))
    )
    is_valid = F.col("response.damaged").isNull()
    for name in required_fields:
        is_valid &= F.col("response")[name].isNotNull()
    return ParsedResponses(
        lines.filter(is_valid).select("response.*").drop("damaged"),
        lines.filter(~is_valid).select("path", "line"),
    )

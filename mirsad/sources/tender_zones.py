"""Tender storage: the raw zone, and the accepted and review outputs. Both are partitioned by source.

A partition uses its source's name only if that name is short and path-safe, so the original is stored in a column.
Neither write shuffles the records, so a skewed source is still written by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirsad.functions.paths import to_folder_name
from mirsad.sources.files import Location, partition_overwrite_writer
from mirsad.sources.tables import create_literal_df

WRITTEN_ROUTES = ("accepted", "review")

_RAW_SCHEMA = "tender_id long, record string, source_name string, source string"

# A wrapped output line holds these fields followed by the record, which is never parsed or reserialized.
_WRAPPER_SCHEMA = "tender_id long, source_name string, original string"
_WRAPPER_PATTERN = r'(?s)\A(.*?),"record":(.*)\}\z'


def write_raw_zone(tenders: DataFrame, zone: Location) -> None:
    """Write records unchanged to the raw zone, overwriting only the source partitions present in ``tenders``."""
    source_cols = F.col("source").alias("source_name"), to_folder_name("source").alias(
        "source"
    )
    partition_overwrite_writer(
        tenders.select("tender_id", "record", *source_cols), "source"
    ).parquet(zone.path)


def read_raw_zone(zone: Location) -> DataFrame:
    """Read ``tender_id``, ``source`` and ``record`` from the raw zone."""
    raw_df = zone.spark.read.schema(_RAW_SCHEMA).parquet(zone.pattern)
    return raw_df.select(
        "tender_id", F.coalesce("source_name", "source").alias("source"), "record"
    )


def write_routes(routed: DataFrame, output: Location, *, plain: bool = False) -> None:
    """Write JSON Lines under ``source=<source>/route=<route>``, overwriting both routes of each input source.

    Each line is ``{"tender_id", "source_name", "record"}``, plus the record's ``original`` text if queueing it
    overwrote any of its keys. With ``plain``, lines contain only the record, for export to downstream systems.

    Every source and route partition gets a blank line, which JSON readers skip. This ensures that a route
    that is now empty is still overwritten and retains no stale records.
    """
    # In valid JSON, a line break can only be whitespace between values.
    line = F.translate("record", "\r\n", "  ")
    if not plain:
        wrapper = F.to_json(
            F.struct("tender_id", F.col("source").alias("source_name"), "original")
        )
        line = F.concat(
            F.rtrim(wrapper, F.lit("}")), F.lit(',"record":'), line, F.lit("}")
        )
    records_df = routed.filter(F.col("route").isin(*WRITTEN_ROUTES)).select(
        "source", "route", line.alias("line")
    )
    blank_lines_df = (
        routed.select("source")
        .distinct()
        .select(
            "source",
            F.explode(F.lit(list(WRITTEN_ROUTES))).alias("route"),
            F.lit("").alias("line"),
        )
    )
    lines_df = records_df.unionByName(blank_lines_df).withColumn(
        "source", to_folder_name("source")
    )
    partition_overwrite_writer(lines_df, "source", "route").text(output.path)


def read_route_lines(output: Location) -> DataFrame:
    """Read each non-empty output ``line`` with its ``route`` and its source's partition value as ``folder``."""
    spark = output.spark
    schema = "line string, source string, route string"
    lines_df = (
        spark.read.schema(schema).text(output.pattern)
        if output.names()
        else create_literal_df(spark, [], schema)
    )
    return lines_df.filter(F.col("line") != "").withColumnRenamed("source", "folder")


def read_routes(output: Location) -> DataFrame:
    """Read ``tender_id``, ``source``, ``route``, ``record`` and ``original`` from wrapped output lines."""
    wrapper = F.from_json(
        F.concat(F.regexp_extract("line", _WRAPPER_PATTERN, 1), F.lit("}")),
        _WRAPPER_SCHEMA,
    )
    source = F.coalesce(
        wrapper["source_name"],
        F.raise_error("these outputs are plain records, without ids"),
    )
    return read_route_lines(output).select(
        wrapper["tender_id"].alias("tender_id"),
        source.alias("source"),
        "route",
        F.regexp_extract("line", _WRAPPER_PATTERN, 2).alias("record"),
        wrapper["original"].alias("original"),
    )

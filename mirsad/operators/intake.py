"""Cast staged rows to the review schema, assign IDs and deduplicate against the store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from mirsad import schemas
from mirsad.functions.columns import or_empty
from mirsad.functions.numbers import parse_decimal, parse_integer
from mirsad.functions.text import normalize_spelling
from mirsad.functions.times import created_timestamp
from mirsad.operators.relational import first_per_key, prefilter_by_keys, union_all
from mirsad.sources.csv_files import DAMAGE_COLUMNS
from mirsad.sources.scratch import materialize

_INGEST_COLUMNS = (
    "review_id",
    "data_source",
    "normalized_text",
    "result_json",
    "processed_at",
)
_STAGED_COLUMNS = [
    field for field in schemas.REVIEWS if field.name not in _INGEST_COLUMNS
]

# Maps each numeric type in the store to its parser and the reason reported when parsing fails.
_NUMERIC_PARSERS = {
    LongType(): (parse_integer, "not_integer"),
    DoubleType(): (parse_decimal, "not_number"),
}

_REVIEW_ID_COLUMNS = ("data_source", "raw_review", "author_name", "time")

# Sort order for picking a review's first occurrence. Files without a row_id fall back to the other two columns.
ARRIVAL_ORDER = ("row_id", "collected_at", "branch_id")


def _cast_to_review_schema(source: str, staged: DataFrame) -> DataFrame:
    def string_or_null(name: str) -> Column:
        return (
            F.nullif(name, F.lit(""))
            if name in staged.columns
            else F.lit(None).cast("string")
        )

    def parse_field(field: StructField) -> Column:
        if field.name == "time" and "time" not in staged.columns:
            return F.unix_seconds(created_timestamp())
        if field.name == "author_name" and "author_name" not in staged.columns:
            return string_or_null("author_username")
        if field.dataType in _NUMERIC_PARSERS:
            return _NUMERIC_PARSERS[field.dataType][0](string_or_null(field.name))
        return string_or_null(field.name)

    typed_columns = (parse_field(field).alias(field.name) for field in _STAGED_COLUMNS)
    corruption_columns = (name for name in DAMAGE_COLUMNS if name in staged.columns)
    return staged.select(
        F.lit(source).alias("data_source"),
        "row_id",
        "file_name",
        *typed_columns,
        *corruption_columns,
    )


def unify(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Cast each source's staged rows to the store schema and union them. No rows are dropped.

    ``data_source`` comes from the mapping key, overriding any staged value. Missing, empty and unparseable values
    become null. Sources without ``author_name`` or ``time`` fall back to ``author_username`` and
    ``created_at``, so that identical texts by different authors remain distinct reviews.
    """
    return union_all(
        _cast_to_review_schema(source, df) for source, df in staged.items()
    )


def with_review_id(reviews: DataFrame) -> DataFrame:
    """Add ``review_id``, an MD5 hash of source, text, author and time that is stable across runs and files."""
    parts = (or_empty(F.col(name).cast("string")) for name in _REVIEW_ID_COLUMNS)
    return reviews.withColumn("review_id", F.md5(F.concat_ws("\x1f", *parts)))


def with_normalized_text(reviews: DataFrame) -> DataFrame:
    """Add ``normalized_text``, the spelling-normalized ``raw_review`` used for labelling."""
    return reviews.withColumn("normalized_text", normalize_spelling("raw_review"))


def processed_ids(stored: DataFrame) -> DataFrame:
    """Return the distinct IDs of stored reviews, including those whose labelling failed."""
    return stored.select("review_id").dropna().distinct()


def get_new_reviews(
    batch: DataFrame,
    stored: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    *,
    ids_first: bool = False,
) -> DataFrame:
    """Return the first occurrence of each review not yet stored, with its occurrence count in ``sightings``.

    Stored IDs are prefiltered by the batch's keys before the shuffle. Most incoming reviews are already stored,
    so for wide rows whose IDs are cheap to read, ``ids_first`` drops those before sorting.
    Ties in ``order_by`` are broken by a content hash, so a retried task picks the same row.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(
            df,
            ["review_id"],
            [*order_by, F.xxhash64("*")],
            F.count("*").alias("sightings"),
        )

    stored_ids = processed_ids(prefilter_by_keys(stored, batch, "review_id"))
    if not ids_first:
        return deduplicate(batch).join(stored_ids, "review_id", "left_anti")
    new_ids = materialize(
        batch.select("review_id").distinct().join(stored_ids, "review_id", "left_anti"),
        "unseen-ids",
    )
    return deduplicate(prefilter_by_keys(batch, new_ids, "review_id")).join(
        new_ids, "review_id", "left_semi"
    )


def _invalid_reason(field: StructField) -> Column | None:
    """Return the validation failure reason for a non-empty staged value, or None if the field accepts any text."""
    if field.name == "created_at":
        return F.when(created_timestamp().isNull(), "not_timestamp")
    if field.dataType not in _NUMERIC_PARSERS:
        return None
    parse, parse_error = _NUMERIC_PARSERS[field.dataType]
    reason = F.when(parse(field.name).isNull(), parse_error)
    return (
        reason.when(~parse(field.name).between(0, 5), "out_of_range")
        if field.name == "rating"
        else reason
    )


def _find_invalid_source_values(source: str, staged: DataFrame) -> DataFrame:
    checks = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("raw_value"),
            reason.alias("reason"),
        )
        for field in _STAGED_COLUMNS
        if field.name in staged.columns
        and (reason := _invalid_reason(field)) is not None
    ]
    return (
        staged.select("row_id", "file_name", F.inline(F.array(*checks)))
        .filter((F.col("raw_value") != "") & F.col("reason").isNotNull())
        .select(
            F.lit(source).alias("data_source"),
            "row_id",
            "column_name",
            "file_name",
            "raw_value",
            "reason",
        )
    )


def find_invalid_values(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per staged value that :func:`unify` cannot parse, or that is a rating outside 0 to 5."""
    return union_all(
        _find_invalid_source_values(source, df) for source, df in staged.items()
    )

"""Explicit schemas for all tables and files. All columns are nullable, and schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def text_schema(column_names: tuple[str, ...]) -> StructType:
    """Build a schema in which every column is a string, as in a CSV file."""
    return StructType([StructField(name, _TEXT) for name in column_names])


# Review store schema. The three *_at columns are stored as strings, exactly as received.
REVIEWS = _struct(
    review_id=_TEXT,
    data_source=_TEXT,
    branch_id=_LONG,
    branch_name=_TEXT,
    place_name=_TEXT,
    place_id=_TEXT,
    address=_TEXT,
    phone=_TEXT,
    overall_rating=_DOUBLE,
    total_user_ratings=_LONG,
    author_name=_TEXT,
    author_url=_TEXT,
    author_id=_TEXT,
    author_username=_TEXT,
    rating=_LONG,
    raw_review=_TEXT,
    normalized_text=_TEXT,
    result_json=_TEXT,
    time=_LONG,
    relative_time=_TEXT,
    language=_TEXT,
    likes=_LONG,
    retweets=_LONG,
    replies=_LONG,
    collected_at=_TEXT,
    created_at=_TEXT,
    query=_TEXT,
    processed_at=_TEXT,
)

# The CSV fields of each review source, in file order.
STAGED_FIELDS = {
    "gmaps": (
        "data_source",
        "branch_id",
        "branch_name",
        "place_name",
        "place_id",
        "address",
        "phone",
        "overall_rating",
        "total_user_ratings",
        "author_name",
        "author_url",
        "rating",
        "raw_review",
        "time",
        "relative_time",
        "language",
        "collected_at",
    ),
    "twitter": (
        "data_source",
        "author_id",
        "author_username",
        "raw_review",
        "language",
        "likes",
        "retweets",
        "replies",
        "created_at",
        "query",
        "collected_at",
    ),
    "manual": (
        "data_source",
        "place_name",
        "author_name",
        "rating",
        "raw_review",
        "created_at",
    ),
}
SOURCES = tuple(STAGED_FIELDS)

# The staging table for each source's files.
STAGED_TABLES = {
    "gmaps": "staged_gmaps",
    "twitter": "staged_tweets",
    "manual": "staged_surveys",
}

BRANCHES = _struct(branch_id=_LONG, name=_TEXT, city=_TEXT, district=_TEXT, query=_TEXT)

PLACE_SEARCHES = _struct(
    search_id=_LONG,
    run_at=_TIMESTAMP,
    query=_TEXT,
    status=_TEXT,
    results=ArrayType(_struct(place_id=_TEXT, name=_TEXT)),
)

_PLACE_REVIEW = _struct(
    author_name=_TEXT,
    author_url=_TEXT,
    rating=_LONG,
    text=_TEXT,
    time=_LONG,
    relative_time_description=_TEXT,
    language=_TEXT,
)

PLACE_DETAILS = _struct(
    fetch_id=_LONG,
    run_at=_TIMESTAMP,
    place_id=_TEXT,
    status=_TEXT,
    result=_struct(
        name=_TEXT,
        formatted_address=_TEXT,
        formatted_phone_number=_TEXT,
        rating=_DOUBLE,
        user_ratings_total=_LONG,
        reviews=ArrayType(_PLACE_REVIEW),
    ),
)

MODEL_REPLIES = _struct(
    call_id=_LONG,
    review_id=_TEXT,
    called_at=_TIMESTAMP,
    latency_ms=_INT,
    status=_INT,
    error=_TEXT,
    body=_TEXT,
)

REVIEW_AUDITS = _struct(
    audit_id=_LONG,
    review_id=_TEXT,
    audited_at=_TIMESTAMP,
    sarcastic=BooleanType(),
    labels=ArrayType(_struct(aspect=_TEXT, polarity=_TEXT)),
)

ASPECT_TERMS = _struct(term_id=_LONG, kind=_TEXT, term=_TEXT, aspect=_TEXT)
TENDERS = _struct(tender_id=_LONG, source=_TEXT, record=_TEXT, audit_label=_INT)
TRIAGE_RULES = _struct(rule_id=_LONG, list_name=_TEXT, phrase=_TEXT)

TABLES = {
    "aspect_terms": ASPECT_TERMS,
    "branches": BRANCHES,
    "model_replies": MODEL_REPLIES,
    "place_details": PLACE_DETAILS,
    "place_searches": PLACE_SEARCHES,
    "review_audits": REVIEW_AUDITS,
    "reviews": REVIEWS,
    "tenders": TENDERS,
    "triage_rules": TRIAGE_RULES,
    **{
        table: _struct(
            row_id=_LONG, file_name=_TEXT, **dict.fromkeys(STAGED_FIELDS[source], _TEXT)
        )
        for source, table in STAGED_TABLES.items()
    },
}

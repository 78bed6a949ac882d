"""Check that every query with reference SQL returns the same result as running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from mirsad.queries import (
    collection,
    dashboard,
    ingest,
    insights,
    labeling,
    staging,
    streams,
    tenders,
    views,
)
from tests.helpers import assert_matches_sql

QUERY_SQL_CASES = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (
        views,
        dashboard,
        insights,
        collection,
        staging,
        labeling,
        ingest,
        tenders,
        streams,
    )
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_call_outcomes_match_reference_sql(spark, data_dir):
    outcomes = labeling.validate_annotations(spark, data_dir).drop("result_json")
    assert_matches_sql(outcomes, data_dir, labeling.CALL_OUTCOMES_SQL)


def test_streamed_reviews_match_reference_sql(spark, data_dir):
    new_reviews = streams.stream_review_ingest(spark, data_dir).drop(
        "place_name", "collected_at"
    )
    assert_matches_sql(new_reviews, data_dir, streams.UNSEEN_LABELLED_REVIEWS_SQL)

"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from mirsad.operators import estimates
from mirsad.queries import insights
from mirsad.queries.common_sql import timestamp
from tests.helpers import run_duckdb_query, tuples

_REACH_AGGREGATES_SQL = (
    "count(*), count(DISTINCT review_id), count(DISTINCT author_name)"
)
EXACT_REACH_SQL = f"""
SELECT place_name, {_REACH_AGGREGATES_SQL} FROM reviews WHERE place_name IS NOT NULL GROUP BY ALL
UNION ALL SELECT NULL, {_REACH_AGGREGATES_SQL} FROM reviews
"""
SORTED_LAGS_SQL = f"""
SELECT data_source, date_trunc('month', processed)::DATE, list_sort(list(epoch(processed)::BIGINT - time))
FROM (SELECT *, {timestamp("processed_at")} AS processed FROM reviews)
WHERE processed IS NOT NULL AND time BETWEEN 0 AND 4102444800
GROUP BY ALL
"""


def test_place_reach(spark, data_dir):
    exact_counts = {
        place: counts
        for place, *counts in tuples(run_duckdb_query(data_dir, EXACT_REACH_SQL))
    }
    rows = tuples(insights.approx_place_reach(spark, data_dir))
    assert len(rows) == len(exact_counts) and all(
        row[1] == exact_counts[row[0]][0] for row in rows
    )
    errors = [
        (abs(approx - exact), exact)
        for row in rows
        for approx, exact in zip(row[2:], exact_counts[row[0]][1:])
    ]
    assert all(
        error <= (max(0.15 * exact, 4) if exact else 0) for error, exact in errors
    )
    assert sum(error > max(0.05 * exact, 2) for error, exact in errors) <= math.ceil(
        len(errors) / 100
    )


def test_place_reach_at_high_cardinality(spark):
    reviews_df = spark.range(600_000).select(
        (F.col("id") % 3).cast("string").alias("place_name"),
        F.col("id").cast("string").alias("review_id"),
        (F.col("id") % 50_000).cast("string").alias("author_name"),
    )
    for _, row_count, approx_reviews, approx_authors in tuples(
        estimates.place_reach(reviews_df)
    ):
        assert math.isclose(approx_reviews, row_count, rel_tol=0.05) and math.isclose(
            approx_authors, 50_000, rel_tol=0.05
        )


def test_ingest_lag(spark, data_dir):
    exact_lags = {
        (source, month): lags
        for source, month, lags in tuples(run_duckdb_query(data_dir, SORTED_LAGS_SQL))
    }
    rows = tuples(insights.approx_ingest_lag(spark, data_dir))
    assert len(rows) == len(exact_lags)
    for source, month, count, *quantiles, max_lag in rows:
        lags = exact_lags[source, month]
        assert (count, max_lag) == (len(lags), lags[-1]) and quantiles == sorted(
            quantiles
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(bisect_left(lags, value) + 1, bisect_right(lags, value) + 1)
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )

"""Tests for exact top-k search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mirsad.llm import queries
from mirsad.llm.search import Shard, quantize, top_k
from mirsad.sources.tables import create_literal_df
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
SPARSE_VECTORS = st.dictionaries(st.integers(0, 15), st.integers(-4, 4))


def make_shard(vectors: list[dict[int, int]]) -> Shard:
    terms = [list(vector) for vector in vectors]
    weights = [list(vector.values()) for vector in vectors]
    arrays = (pa.array(column, pa.list_(pa.int64())) for column in (terms, weights))
    return Shard(
        pa.table(
            [pa.array(range(len(vectors))), *arrays],
            names=["vec_id", "terms", "weights"],
        )
    )


def best(shard: Shard, query: dict[int, int], k: int) -> list[tuple]:
    ids, scores = shard.best(
        np.array(list(query), np.int64), np.array(list(query.values()), np.int64), k
    )
    return list(zip(-scores, ids))


def brute_force_top_k(
    vectors: list[dict[int, int]], query: dict[int, int], k: int
) -> list[tuple]:
    scores = (
        sum(weight * vector.get(term, 0) for term, weight in query.items())
        for vector in vectors
    )
    return sorted((-score, vec_id) for vec_id, score in enumerate(scores))[:k]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(SPARSE_VECTORS, min_size=1, max_size=40), SPARSE_VECTORS, st.integers(1, 5)
)
def test_shard_search_matches_brute_force(vectors, query, k):
    assert best(make_shard(vectors), query, k) == brute_force_top_k(vectors, query, k)


def test_low_weight_terms_skip_full_postings_scan():
    common_terms = {term: 1 for term in range(6)}
    vectors = [
        common_terms | ({6: 50 + n % 7, 7: 40} if n % 100 == 0 else {})
        for n in range(5_000)
    ]
    shard = make_shard(vectors)
    query = dict.fromkeys(range(8), 1)
    assert best(shard, query, 5) == brute_force_top_k(vectors, query, 5)
    assert shard.postings_read < 500


def test_large_weights_score_exactly_or_raise_overflow():
    vectors = [{term: 2**30 + term} for term in range(100)]
    query = dict.fromkeys(range(100), 2**28 + 1)
    assert best(make_shard(vectors), query, 3) == brute_force_top_k(vectors, query, 3)
    with pytest.raises(OverflowError):
        best(make_shard(vectors), {0: 2**40}, 1)


def test_edge_cases_match_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.normal(0, 0.2, (120, 6)).tolist(),
        *[[0.5] * 6] * 60,
        [0.0] * 6,
        [],
        [-0.001],
        [0.25] * 900,
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf]]
    rows = [*enumerate(vectors + invalid_vectors), (3, vectors[3]), (None, [9.0] * 6)]
    quantized_df = quantize(
        with_conflicting_columns(
            create_literal_df(spark, rows, EMBEDDINGS_SCHEMA), "terms", "shard"
        ).repartition(3),
        256,
    )

    quantized_vectors = [
        dict(enumerate(math.floor(256 * x) for x in vector)) for vector in vectors
    ]
    expected = []
    for query_id in range(len(quantized_vectors)):
        neighbors = [
            hit
            for hit in brute_force_top_k(
                quantized_vectors, quantized_vectors[query_id], 6
            )
            if hit[1] != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        ]
    assert_rows(
        top_k(quantized_df, quantized_df, 5, shard_rows=50, block_queries=70), expected
    )


def test_fewer_than_k_candidates_and_empty_input(spark):
    quantized_df = quantize(
        create_literal_df(spark, [(0, [1.0]), (1, [-1.0])], EMBEDDINGS_SCHEMA), 2
    )
    assert_rows(top_k(quantized_df, quantized_df, 5), [(0, 1, 1, -4), (1, 1, 0, -4)])
    empty_df = quantized_df.filter(F.col("vec_id") < 0)
    assert (
        top_k(empty_df, quantized_df, 5).collect()
        == top_k(quantized_df, empty_df, 5).collect()
        == []
    )


def test_nearest_embeddings_match_reference_sql(spark, large_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, large_dir),
        large_dir,
        queries.NEAREST_EMBEDDINGS_SQL,
    )

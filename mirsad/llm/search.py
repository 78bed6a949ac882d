"""Exact top-k search by integer inner product, with MaxScore pruning inside shards.

Based on Turtle and Flood, "Query evaluation: strategies and optimizations" (Information Processing and Management,
1995). A vector is a list of ``terms`` with signed integer ``weights``, so the same job handles sparse term impacts
and quantized embeddings, whose terms are dimension indices. Each task searches one shard of rows for one block of
queries, both of bounded size, and only the top k results from each shard are merged.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirsad.llm.ordering import shuffle_partitions

# The leading query terms select this many candidates per result. Their exact scores set the initial threshold.
_LEADING_TERMS = 8
_TRIALS_PER_RESULT = 3

# A partial score plus an upper bound must fit in 64 bits.
_SCORE_LIMIT = 2**62 - 2**32


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` into ``terms`` (dimension indices) and ``weights`` (``floor(scale * x)``).

    Null vectors and vectors with a null or non-finite component are filtered out. Only ``vec_id`` is passed through.
    """
    vector = F.col("embedding").cast("array<double>")
    return embeddings.filter(F.forall(vector, lambda x: F.abs(x) < math.inf)).select(
        "vec_id",
        F.transform(vector, lambda _, dimension: dimension).alias("terms"),
        F.transform(vector, lambda x: F.floor(scale * x)).alias("weights"),
    )


def _to_coo(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero entries as COO arrays (rows, terms, weights) in row-major order."""
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    rows = terms.value_parent_indices().to_numpy()
    terms = terms.flatten().to_numpy()
    weights = weights.flatten().fill_null(0).to_numpy()
    return rows[weights != 0], terms[weights != 0], weights[weights != 0]


class Shard:
    """An inverted index over one shard of vectors, with rows numbered in id order."""

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("vec_id")
        self.ids = vectors["vec_id"].to_numpy()
        rows, terms, self._weights = _to_coo(vectors)
        self._vocabulary, self._terms = np.unique(terms, return_inverse=True)
        self._row_starts = np.searchsorted(rows, np.arange(len(self.ids) + 1))
        by_term = np.argsort(self._terms, kind="stable")
        ends = np.cumsum(np.bincount(self._terms))
        self._postings = list(
            zip(np.split(rows[by_term], ends), np.split(self._weights[by_term], ends))
        )[:-1]
        self._lowest = np.array(
            [min(impacts.min(), 0) for _, impacts in self._postings], np.int64
        )
        self._highest = np.array(
            [max(impacts.max(), 0) for _, impacts in self._postings], np.int64
        )
        self._longest = math.sqrt(
            np.bincount(rows, self._weights.astype(float) ** 2).max(initial=0)
        )
        self.postings_read = 0

    def _traverse(
        self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        for term, weight in zip(terms, weights):
            rows, impacts = self._postings[term]
            np.add.at(scores, rows, weight * impacts)
            self.postings_read += len(rows)

    def _probe(self, term: int, candidates: np.ndarray) -> np.ndarray:
        rows, impacts = self._postings[term]
        positions = np.minimum(np.searchsorted(rows, candidates), len(rows) - 1)
        self.postings_read += len(candidates)
        return np.where(rows[positions] == candidates, impacts[positions], 0)

    def _threshold(
        self, partial_scores: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> int:
        """Return a lower bound on the k-th highest score."""
        query = np.zeros(len(self._vocabulary), np.int64)
        np.add.at(query, terms, weights)
        top_n = min(_TRIALS_PER_RESULT * k, len(partial_scores))
        spans = (
            slice(*self._row_starts[row : row + 2])
            for row in np.argpartition(partial_scores, -top_n)[-top_n:]
        )
        return sorted(query[self._terms[span]] @ self._weights[span] for span in spans)[
            -k
        ]

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k rows for a query, breaking ties by ascending id."""
        k = min(k, len(self.ids))
        positions = np.searchsorted(self._vocabulary, terms)
        in_vocabulary = positions < np.searchsorted(self._vocabulary, terms, "right")
        terms = positions[in_vocabulary]
        weights = weights[in_vocabulary]
        if np.linalg.norm(weights) * self._longest >= _SCORE_LIMIT:
            raise OverflowError("these vectors are too long for exact 64-bit scores")
        bounds = np.maximum(
            weights * self._lowest[terms], weights * self._highest[terms]
        )
        by_bound_desc = np.argsort(-bounds)
        terms, weights, bounds = (
            terms[by_bound_desc],
            weights[by_bound_desc],
            bounds[by_bound_desc],
        )
        remaining = np.array(
            [
                min(total, _SCORE_LIMIT)
                for total in accumulate(bounds[::-1].tolist(), initial=0)
            ]
        )[::-1]

        scores = np.zeros(len(self.ids), np.int64)
        num_leading = min(_LEADING_TERMS, math.ceil(len(terms) / 4))
        self._traverse(scores, terms[:num_leading], weights[:num_leading])
        threshold = self._threshold(scores, terms, weights, k)
        # Trailing terms are non-essential if the sum of their upper bounds is below the threshold.
        num_essential = max(num_leading, np.count_nonzero(remaining[:-1] >= threshold))
        self._traverse(
            scores, terms[num_leading:num_essential], weights[num_leading:num_essential]
        )
        threshold = max(threshold, self._threshold(scores, terms, weights, k))

        candidates = np.flatnonzero(scores + remaining[num_essential] >= threshold)
        scores = scores[candidates]
        for i in range(num_essential, len(terms)):
            scores += weights[i] * self._probe(terms[i], candidates)
            competitive = scores + remaining[i + 1] >= threshold
            candidates = candidates[competitive]
            scores = scores[competitive]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]


def _hash_partition(
    vectors: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id and hash them into buckets of about ``bucket_size``. Also return the bucket count."""
    vectors = vectors.filter(
        F.col("vec_id").isNotNull() & (F.size("terms") == F.array_size("weights"))
    )
    buckets = max(1, math.ceil(vectors.count() / bucket_size))
    min_vector = F.min(
        F.struct("terms", F.col("weights").cast("array<long>").alias("weights"))
    )
    deduped = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        min_vector.alias("vector")
    )
    return (
        deduped.select(
            "vec_id",
            "vector.*",
            F.pmod(F.hash("vec_id"), F.lit(buckets)).alias(bucket_col),
        ),
        buckets,
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """Return up to k matches per query, ranked by inner product, as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id``, ``terms`` and ``weights``. Ranks start at 1 and ties are broken by ascending id.
    Missing terms have weight 0, so vectors may differ in length or be empty, and a row that shares no terms with
    a query is still ranked with score 0. Rows with a null id or vector are dropped, and duplicate ids keep only
    the minimum vector. A product of norms that reaches 2 ** 62 raises an error rather than overflowing silently.
    """

    def search_shard(block: pa.Table, vectors: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(block) and len(vectors):
            shard = Shard(vectors)
            query_rows, terms, weights = _to_coo(block)
            offsets = np.searchsorted(query_rows, np.arange(len(block) + 1))
            for query_id, start, end in zip(
                block["vec_id"].to_pylist(), offsets, offsets[1:]
            ):
                ids, scores = shard.best(
                    terms[start:end], weights[start:end], k + skip_own_id
                )
                query_hits = np.stack([np.full(len(ids), query_id), ids, scores])
                hits.append(
                    (query_hits[:, ids != query_id] if skip_own_id else query_hits)[
                        :, :k
                    ]
                )
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries, num_blocks = _hash_partition(queries, "block", block_queries)
    corpus, num_shards = _hash_partition(corpus, "shard", shard_rows)
    num_partitions = min(
        num_blocks * num_shards, shuffle_partitions(corpus.sparkSession)
    )
    dfs = queries.withColumn("shard", explode_range(num_shards)), corpus.withColumn(
        "block", explode_range(num_blocks)
    )
    left, right = (
        df.repartition(num_partitions, "block", "shard").groupBy("block", "shard")
        for df in dfs
    )
    hits = left.cogroup(right).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )

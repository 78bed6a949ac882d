"""Estimate how sentiment on each aspect affects the star rating, to prioritize what to fix."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirsad.functions.annotations import net_sentiment
from mirsad.functions.columns import collection_literal, evaluate_once
from mirsad.operators.mentions import with_mentions
from mirsad.sources.tables import create_literal_df
from mirsad.taxonomy import ASPECTS

_TERMS = (*ASPECTS, "intercept")
_WEIGHT_SCHEMA = "term string, weight double, support long"


def _cross_products(reviews: DataFrame) -> np.ndarray:
    """Compute the cross-product matrix of (aspect signs, 1, rating) over rated reviews with at least one mention."""
    rated = (
        reviews.filter(F.col("rating").between(1, 5))
        .groupBy("rating", "result_json")
        .count()
    )
    signs = F.transform(
        collection_literal(list(ASPECTS), "array<string>"),
        lambda aspect: F.signum(net_sentiment("mentions", aspect)).cast("long"),
    )
    size = len(_TERMS) + 1
    upper_triangle = list(combinations_with_replacement(range(size), 2))
    sums = (
        with_mentions(rated)
        .filter(F.size("mentions") > 0)
        .withColumn("x", evaluate_once(F.concat(signs, F.array(F.lit(1), "rating"))))
        .selectExpr(
            *(f"sum(count * x[{row}] * x[{column}])" for row, column in upper_triangle)
        )
        .first()
    )
    products = np.zeros((size, size))
    for (row, column), total in zip(upper_triangle, sums):
        products[row, column] = products[column, row] = total or 0
    return products


def aspect_weights(reviews: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of star rating on the sign of each aspect's net sentiment.

    A single aggregation builds the normal equations in exact integers. There are twelve equations regardless
    of the review count, so they are solved directly. The intercept is not penalized. ``support`` is the number
    of reviews in which a term is nonzero.
    """
    products = _cross_products(reviews)
    gram = products[:-1, :-1]
    moments = products[:-1, -1]
    if not gram.any():
        return create_literal_df(reviews.sparkSession, [], _WEIGHT_SCHEMA)
    weights = np.linalg.solve(gram + np.diag([penalty] * len(ASPECTS) + [0]), moments)
    support = gram.diagonal().astype(np.int64)
    return create_literal_df(
        reviews.sparkSession,
        zip(_TERMS, weights.tolist(), support.tolist()),
        _WEIGHT_SCHEMA,
    )

"""Parse, explode and count the mentions in stored reviews for reporting.

Each transformation parses an annotation once. Rows that already have a ``mentions`` column are not parsed again,
so several reports can share one parsed copy of the review store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.annotations import mentions, filter_by_polarity
from mirsad.functions.columns import evaluate_once
from mirsad.taxonomy import NEGATIVE, POSITIVE


def _resolve_annotation(reviews: DataFrame) -> tuple[str, Column]:
    """Return the name of the annotation column and an expression for its array of mentions."""
    return (
        ("mentions", F.col("mentions"))
        if "mentions" in reviews.columns
        else ("result_json", mentions())
    )


def with_mentions(reviews: DataFrame) -> DataFrame:
    """Add the parsed ``mentions`` array column if it is not already present."""
    return (
        reviews
        if "mentions" in reviews.columns
        else reviews.withColumn("mentions", evaluate_once(mentions()))
    )


def explode_mentions(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per mention, with the given review columns plus ``aspect`` and ``polarity``."""
    annotation_col, mentions_expr = _resolve_annotation(reviews)
    return (
        reviews.select(*columns, annotation_col)
        .select("*", F.inline(mentions_expr))
        .drop(annotation_col)
    )


def with_mention_counts(reviews: DataFrame) -> DataFrame:
    """Add ``mention_count``, ``positive_count`` and ``negative_count`` to each row."""
    return with_mentions(reviews).withColumns(
        {
            "mention_count": F.size("mentions").cast("long"),
            "positive_count": F.size(filter_by_polarity("mentions", POSITIVE)).cast(
                "long"
            ),
            "negative_count": F.size(filter_by_polarity("mentions", NEGATIVE)).cast(
                "long"
            ),
        }
    )


def label_counts(reviews: DataFrame) -> DataFrame:
    """Return partial mention counts by ``aspect`` and ``polarity``; sum ``copies`` to get each label's total.

    Annotations are short lists from a small vocabulary and repeat heavily, so identical ones are grouped
    first and parsed only once. The output of :func:`place_label_counts` is returned unchanged.
    """
    if "copies" in reviews.columns:
        return reviews
    annotation_col, _ = _resolve_annotation(reviews)
    return explode_mentions(
        reviews.groupBy(annotation_col).agg(F.count("*").alias("copies")), "copies"
    )


def place_label_counts(reviews: DataFrame) -> DataFrame:
    """Count mentions as ``copies`` by ``place_name``, ``aspect`` and ``polarity``, unless already aggregated."""
    if "copies" in reviews.columns:
        return reviews
    grouped_mentions = explode_mentions(reviews, "place_name").groupBy(
        "place_name", "aspect", "polarity"
    )
    return grouped_mentions.agg(F.count("*").alias("copies"))

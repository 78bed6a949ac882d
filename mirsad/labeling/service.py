"""Backend-agnostic labelling that assigns exactly one annotation or failure marker to each review."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad import taxonomy
from mirsad.functions.annotations import mentions
from mirsad.labeling.prompts import require_text
from mirsad.labeling.replies import annotation_or_marker
from mirsad.operators.relational import lookup_join, union_all


class Backend(Protocol):
    """Interface for labelling backends, such as a hosted model, recorded replies, a lexicon or a trained model."""

    def __call__(self, texts: DataFrame) -> DataFrame:
        """Label rows that have a unique ``text_id``, a ``review_id`` and a non-null ``normalized_text``.

        Returns ``text_id``, ``outcome`` and ``result_json``, with at most one row per text.
        """


def with_text_id(reviews: DataFrame) -> DataFrame:
    """Add ``text_id``, a hash of both review id and text, since an id may be null or map to several texts."""
    return reviews.withColumn(
        "text_id", F.md5(F.concat_ws(":", F.md5("normalized_text"), "review_id"))
    )


def label_reviews(
    reviews: DataFrame, backend: Backend, *, distinct: bool = False
) -> DataFrame:
    """Add ``outcome`` and ``result_json`` to every row, based on that row's text.

    Each (id, text) pair is sent to the backend once; set ``distinct`` if the pairs are already unique. Reviews
    with no backend result are marked as timeouts. Those with null text bypass the join and are marked as internal
    errors. ``reviews`` is scanned more than once, so materialize expensive inputs first.
    """
    require_text(reviews)
    reviews = reviews.drop("outcome", "result_json")
    has_text = F.col("normalized_text").isNotNull()
    texts = reviews.filter(has_text).select("review_id", "normalized_text")
    results = backend(with_text_id(texts if distinct else texts.distinct())).select(
        "text_id", "outcome", "result_json"
    )
    labelled = lookup_join(
        with_text_id(reviews.filter(has_text)), results, ["text_id"], "left"
    )
    outcome = F.when(
        has_text, F.coalesce("outcome", F.lit(taxonomy.TIMEOUT))
    ).otherwise(taxonomy.INTERNAL_ERROR)
    return (
        union_all([labelled, reviews.filter(~has_text)])
        .withColumn("outcome", outcome)
        .select(
            *reviews.columns,
            "outcome",
            annotation_or_marker(F.col("result_json")).alias("result_json"),
        )
    )


def answers_from_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate per-aspect rows of ``text_id``, ``aspect`` and ``polarity`` into one backend result per text."""
    pairs = F.sort_array(F.collect_list(F.struct("aspect", "polarity")))
    outcome = F.when(F.col("pairs").isNull(), taxonomy.NO_VALID_ASPECTS).otherwise(
        taxonomy.OK
    )
    return (
        texts.select("text_id")
        .join(labels.groupBy("text_id").agg(pairs.alias("pairs")), "text_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "text_id",
            "outcome",
            annotation_or_marker(F.to_json("pairs")).alias("result_json"),
        )
    )


def restrict_to_taxonomy(backend: Backend) -> Backend:
    """Wrap a backend to drop mentions whose aspect or polarity is not in the taxonomy."""

    def is_in_taxonomy(mention: Column) -> Column:
        return mention["aspect"].isin(*taxonomy.ASPECTS) & mention["polarity"].isin(
            *taxonomy.POLARITIES
        )

    def restricted_backend(texts: DataFrame) -> DataFrame:
        has_no_valid_mentions = (F.col("outcome") == taxonomy.OK) & (
            F.size("known") == 0
        )
        return (
            backend(texts)
            .withColumn("known", F.filter(mentions(), is_in_taxonomy))
            .withColumn(
                "outcome",
                F.when(has_no_valid_mentions, taxonomy.NO_VALID_ASPECTS).otherwise(
                    F.col("outcome")
                ),
            )
            .select(
                "text_id",
                "outcome",
                annotation_or_marker(F.to_json("known")).alias("result_json"),
            )
        )

    return restricted_backend

"""Reliability, accuracy and cost metrics for review labelling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirsad.functions.annotations import first_failure_code, mentions
from mirsad.functions.columns import or_zero
from mirsad.functions.json_text import integer_at, parse_json
from mirsad.functions.numbers import percentage_within
from mirsad.functions.times import processing_date, utc_date
from mirsad.operators.mentions import explode_mentions
from mirsad.operators.relational import last_per_key, prefilter_by_keys, union_all
from mirsad.taxonomy import ASPECTS, OK, POLARITIES

# Cost per model call in dollars, based on $15 per 100,000 reviews.
COST_PER_CALL = 0.00015


def label_failure_rates(reviews: DataFrame) -> DataFrame:
    """Return counts and percentages of labelled, failed (by code) and unlabelled reviews per day and source."""
    outcome = F.when(F.size(mentions()) > 0, OK).otherwise(
        F.coalesce(first_failure_code(), F.lit("UNLABELLED"))
    )
    return (
        reviews.groupBy(
            processing_date().alias("processing_date"),
            "data_source",
            outcome.alias("outcome"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "percentage",
            percentage_within("row_count", "processing_date", "data_source"),
        )
    )


def off_taxonomy_labels(reviews: DataFrame) -> DataFrame:
    """Count the aspect and polarity values in stored mentions that are null or outside the taxonomy."""
    value = F.col("value")
    is_allowed = F.when(F.col("field") == "aspect", value.isin(*ASPECTS)).otherwise(
        value.isin(*POLARITIES)
    )
    return (
        explode_mentions(reviews, "review_id")
        .unpivot("review_id", ["aspect", "polarity"], "field", "value")
        .filter(value.isNull() | ~is_allowed)
        .groupBy("field", "value")
        .agg(
            F.count("*").alias("mention_count"),
            F.count_distinct("review_id").alias("unique_reviews"),
        )
    )


def label_cost_report(
    calls: DataFrame, cost_per_call: float = COST_PER_CALL
) -> DataFrame:
    """Report daily model calls, token usage and cost, including the number of repeat calls for the same review."""
    # Extract the two token counts first to avoid shuffling response bodies.
    usage = (
        calls.withColumn("response", parse_json("body"))
        .select(
            "call_id",
            "review_id",
            utc_date("called_at").alias("call_date"),
            or_zero(integer_at("response", "$.usageMetadata.promptTokenCount")).alias(
                "prompt_tokens"
            ),
            or_zero(
                integer_at("response", "$.usageMetadata.candidatesTokenCount")
            ).alias("output_tokens"),
        )
        .distinct()
    )
    token_sums = [
        F.sum(name).alias(name) for name in ("prompt_tokens", "output_tokens")
    ]
    first_call_date = F.min("call_date").over(Window.partitionBy("review_id"))
    return (
        usage.groupBy("review_id", "call_date")
        .agg(F.count("*").alias("calls"), *token_sums)
        .withColumn("is_first_day", F.col("call_date") == first_call_date)
        .groupBy("call_date")
        .agg(
            F.sum("calls").alias("calls"),
            F.count("*").alias("unique_reviews"),
            (F.sum("calls") - F.count_if("is_first_day")).alias("repeat_calls"),
            *token_sums,
            (F.sum("calls") * cost_per_call).alias("estimated_cost"),
        )
    )


def get_latest_audits(audits: DataFrame, label_col: str) -> DataFrame:
    """Return each review's latest audit with a non-null ``label_col`` (``labels`` or ``sarcastic``)."""
    return last_per_key(
        audits.filter(F.col(label_col).isNotNull()).drop("audited_at"),
        ["review_id"],
        ["audit_id"],
    )


def audited_texts(reviews: DataFrame, audits: DataFrame, label_col: str) -> DataFrame:
    """Return the latest audit and minimum ``normalized_text`` for each audited review with non-null text."""
    stored = prefilter_by_keys(
        reviews.select("review_id", "normalized_text").dropna(), audits, "review_id"
    )
    texts = stored.groupBy("review_id").agg(
        F.min("normalized_text").alias("normalized_text")
    )
    return texts.join(get_latest_audits(audits, label_col), "review_id")


def _audited_mentions(reviews: DataFrame, audits: DataFrame) -> DataFrame:
    """Join each stored review's latest audit to ``found``, its distinct mentions across duplicate rows."""
    stored = reviews.select("review_id", "result_json").filter(
        F.col("review_id").isNotNull()
    )
    return (
        prefilter_by_keys(stored, audits, "review_id")
        .select("review_id", F.explode_outer(mentions()).alias("mention"))
        .groupBy("review_id")
        .agg(F.collect_set("mention").alias("found"))
        .join(get_latest_audits(audits, "labels"), "review_id")
    )


def aspect_accuracy(reviews: DataFrame, audits: DataFrame) -> DataFrame:
    """Compute the model's precision and recall per aspect, using human audits as ground truth."""
    predicted = F.col("found.aspect")
    actual = F.array_compact("labels.aspect")
    in_model, in_audit = (
        F.array_contains(aspects, F.col("aspect")) for aspects in (predicted, actual)
    )
    true_positives = F.count_if(in_model & in_audit)
    return (
        _audited_mentions(reviews, audits)
        .withColumn("aspect", F.explode(F.array_union(predicted, actual)))
        .groupBy("aspect")
        .agg(
            true_positives.alias("agreed"),
            F.count_if(~in_audit).alias("model_only"),
            F.count_if(~in_model).alias("audit_only"),
            F.try_divide(true_positives, F.count_if(in_model)).alias("precision"),
            F.try_divide(true_positives, F.count_if(in_audit)).alias("recall"),
        )
    )


def polarity_accuracy(reviews: DataFrame, audits: DataFrame) -> DataFrame:
    """Build the polarity confusion matrix for aspects found by both model and audit, grouped by ``sarcastic``."""
    matching_mentions = F.filter(
        "found", lambda mention: mention["aspect"] == F.col("label.aspect")
    )
    row_total = F.sum("pair_count").over(
        Window.partitionBy("sarcastic", "audit_polarity")
    )
    return (
        _audited_mentions(reviews, audits)
        .withColumn("label", F.explode(F.array_distinct("labels")))
        .withColumn("model_polarity", F.explode(matching_mentions["polarity"]))
        .groupBy(
            "sarcastic",
            F.col("label.polarity").alias("audit_polarity"),
            "model_polarity",
        )
        .agg(F.count("*").alias("pair_count"))
        .withColumn("share", F.col("pair_count") / row_total)
    )


def compare_labelers(
    annotations: Mapping[str, DataFrame], audits: DataFrame
) -> DataFrame:
    """Score each labeler's ``review_id`` and ``result_json`` table against human audits, one row per labeler.

    ``aspect_f1`` is the micro-averaged F1 for aspect detection; ``label_f1`` is the same for (aspect, polarity) pairs.
    """

    def micro_f1(predicted: Column, actual: Column) -> Column:
        true_positives = F.sum(F.size(F.array_intersect(predicted, actual)))
        return F.try_divide(
            2 * true_positives,
            true_positives + F.sum(F.size(F.array_union(predicted, actual))),
        )

    labels = F.filter("labels", lambda label: label["aspect"].isNotNull())
    audited = (
        _audited_mentions(df, audits).withColumn("labeler", F.lit(name))
        for name, df in annotations.items()
    )
    return (
        union_all(audited)
        .groupBy("labeler")
        .agg(
            F.count("*").alias("reviews"),
            micro_f1(F.col("found.aspect"), labels["aspect"]).alias("aspect_f1"),
            micro_f1(F.col("found"), labels).alias("label_f1"),
        )
    )

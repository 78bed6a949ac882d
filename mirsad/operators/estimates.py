"""Low-cost reports for frequent refreshes. Each scans its input once and shuffles only partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.annotations import negative_aspects
from mirsad.functions.columns import evaluate_once, or_empty, or_zero
from mirsad.functions.text import tokenize_words
from mirsad.functions.times import processed_timestamp, utc_date, review_unix_seconds
from mirsad.operators.relational import broadcast_if_small, lookup_join
from mirsad.sources.scratch import materialize

# 2^14 HyperLogLog buckets give a standard error of 0.8%. Sketches of small sets are sparse and nearly exact.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_LAG_QUANTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}


def place_reach(reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviews and authors per place. The row with a null place holds the grand total."""

    def build_sketch(name: str) -> Column:
        # Hash values first, because the sketch would otherwise skip empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), _SKETCH_BITS
        )

    sketches = reviews.groupBy("place_name").agg(
        F.count("*").alias("row_count"),
        build_sketch("review_id").alias("ids"),
        build_sketch("author_name").alias("authors"),
    )
    # A placeholder row ensures that empty input still produces a grand total.
    placeholder = reviews.sparkSession.range(1, numPartitions=1).drop("id")
    rollup_keys = F.array_distinct(F.array("place_name", F.lit(None)))
    return (
        sketches.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("place_name", F.explode(rollup_keys))
        .groupBy("place_name")
        .agg(
            or_zero(F.sum("row_count")).alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_reviews"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"),
        )
    )


def ingest_lag(reviews: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag in seconds from review creation to processing, per source and month."""
    quantiles = F.percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        reviews.filter(review_unix_seconds().isNotNull())
        .withColumn("processed", evaluate_once(processed_timestamp()))
        .filter(F.col("processed").isNotNull())
        .withColumn("lag", F.unix_seconds("processed") - F.col("time"))
        .groupBy("data_source", F.trunc(utc_date("processed"), "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ),
            F.max("lag").alias("max_lag"),
        )
    )


def complaint_terms(reviews: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return the words that occur in at least ``min_percent`` percent of the complaints about each aspect.

    Map-side aggregation makes the shuffle size scale with the vocabulary rather than the review count.
    This is as cheap as a sketch here, and the counts are exact.
    """
    # Add an empty-string sentinel to every complaint, so that its count is the aspect's complaint total.
    counts = materialize(
        reviews.select(
            or_empty("normalized_text").alias("text"),
            evaluate_once(negative_aspects()).alias("aspects"),
        )
        .filter(F.size("aspects") > 0)
        .select(
            "aspects",
            F.explode(F.array_union(tokenize_words("text"), F.array(F.lit("")))).alias(
                "word"
            ),
        )
        .select(F.explode("aspects").alias("aspect"), "word")
        .groupBy("aspect", "word")
        .count(),
        "complaint-words",
    )
    totals = counts.filter(F.col("word") == "").select(
        "aspect", F.col("count").alias("complaint_rows")
    )
    return (
        lookup_join(
            counts.filter(F.col("word") != ""), broadcast_if_small(totals), ["aspect"]
        )
        .filter(F.col("count") * 100 >= F.col("complaint_rows") * min_percent)
        .select("aspect", "word", "complaint_rows", F.col("count").alias("approx_rows"))
    )

"""Extract branch reviews and run summaries from the search and detail responses of collection runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import or_empty, or_zero
from mirsad.functions.text import collapse_whitespace
from mirsad.functions.times import format_timestamp_millis
from mirsad.operators.relational import lookup_join

# The Places API returns up to five reviews per listing, and each run applies the same limit.
REVIEWS_PER_BRANCH = 5
DEFAULT_LANGUAGE = "ar"

# A listing without reviews is "empty", which is neither a success nor a failure.
FAILED_STATUSES = ("not_found", "no_details")


def collection_runs(searches: DataFrame) -> DataFrame:
    """Return the distinct collection runs, identified by start time."""
    return searches.select("run_at").distinct()


def _cross_join_runs(branches: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per branch and run, since each run must report on every branch.

    Branches are hash-partitioned into one block per core, and the runs are replicated to every block.
    Neither side is assumed to be small, and rows are distributed across the cluster before the join fans out.
    """
    num_blocks = branches.sparkSession.sparkContext.defaultParallelism
    df = branches.withColumn(
        "block", F.pmod(F.hash("branch_id"), F.lit(num_blocks))
    ).repartitionById(num_blocks, "block")
    return df.join(
        runs.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        ),
        "block",
    )


def _match_listings(branches: DataFrame, searches: DataFrame) -> DataFrame:
    """Match each branch to the top result of the latest search for its query in each run, dropping non-matches."""
    top_results = searches.groupBy("run_at", "query").agg(
        F.max_by(F.get("results", 0)["place_id"], "search_id").alias("place_id")
    )
    branch_queries = branches.select(
        "branch_id", F.col("name").alias("branch_name"), "query"
    )
    return lookup_join(branch_queries, top_results.dropna(subset="place_id"), ["query"])


def fetched_branches(
    branches: DataFrame, searches: DataFrame, details: DataFrame
) -> DataFrame:
    """Return each run's matched branches with the latest details ``result`` and its review count, ``shown``."""
    # Aggregate the count separately so that callers who drop the result do not shuffle review texts.
    review_count = F.when(
        F.col("result").isNotNull(), or_zero(F.array_size("result.reviews"))
    )
    latest_details = details.groupBy("run_at", "place_id").agg(
        F.max_by(review_count, "fetch_id").alias("shown"),
        F.max_by("result", "fetch_id").alias("result"),
    )
    return lookup_join(
        _match_listings(branches, searches),
        latest_details,
        ["run_at", "place_id"],
        "left",
    )


def resolve_branches(
    branches: DataFrame, searches: DataFrame, details: DataFrame
) -> DataFrame:
    """Return one narrow row per run and branch with its listing and collection status.

    ``status`` is ``not_found``, ``no_details``, ``empty`` or ``ok``. Unmatched branches are joined only on run
    and branch, which avoids skew from a shared null join key.
    """
    status = (
        F.when(F.col("place_id").isNull(), "not_found")
        .when(F.col("shown").isNull(), "no_details")
        .when(F.col("shown") == 0, "empty")
        .otherwise("ok")
    )
    fetched = fetched_branches(branches, searches, details).select(
        "run_at", "branch_id", "place_id", "shown"
    )
    attempts = _cross_join_runs(
        branches.select("branch_id", "name"), collection_runs(searches)
    )
    return attempts.join(fetched, ["run_at", "branch_id"], "left").select(
        "run_at",
        "branch_id",
        F.col("name").alias("branch_name"),
        "place_id",
        status.alias("status"),
        F.least(or_zero("shown"), F.lit(REVIEWS_PER_BRANCH)).alias("reviews_taken"),
    )


def branch_reviews(fetched: DataFrame) -> DataFrame:
    """Explode the reviews from :func:`fetched_branches` into the ``gmaps`` staging schema."""

    def clean_text(name: str) -> Column:
        return collapse_whitespace(or_empty(name))

    return fetched.withColumn(
        "review", F.explode(F.slice("result.reviews", 1, REVIEWS_PER_BRANCH))
    ).select(
        F.lit("gmaps").alias("data_source"),
        "branch_id",
        "branch_name",
        F.coalesce("result.name", "branch_name").alias("place_name"),
        "place_id",
        clean_text("result.formatted_address").alias("address"),
        clean_text("result.formatted_phone_number").alias("phone"),
        or_zero("result.rating").alias("overall_rating"),
        or_zero("result.user_ratings_total").alias("total_user_ratings"),
        clean_text("review.author_name").alias("author_name"),
        or_empty("review.author_url").alias("author_url"),
        or_zero("review.rating").alias("rating"),
        clean_text("review.text").alias("raw_review"),
        F.col("review.time").alias("time"),
        clean_text("review.relative_time_description").alias("relative_time"),
        F.coalesce("review.language", F.lit(DEFAULT_LANGUAGE)).alias("language"),
        format_timestamp_millis("run_at").alias("collected_at"),
    )


def _has_failed() -> Column:
    return F.col("status").isin(*FAILED_STATUSES)


def run_counts(runs: DataFrame, resolved: DataFrame, *aggregates: Column) -> DataFrame:
    """Count the collected reviews and the successful, attempted and failed branches per run."""
    counts = resolved.groupBy("run_at").agg(
        F.sum("reviews_taken").alias("reviews_collected"),
        F.count_if(F.col("status") == "ok").alias("branches_successful"),
        F.count("*").alias("branches_total"),
        F.count_if(_has_failed()).alias("branches_failed"),
        *aggregates,
    )
    return runs.join(counts, "run_at", "left").fillna(0)


def failed_branches(resolved: DataFrame) -> DataFrame:
    """Return one row per run and failed branch, with the failure status."""
    return resolved.filter(_has_failed()).select(
        "run_at", "branch_id", "branch_name", "status"
    )


def run_summary(runs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return :func:`run_counts` with a pipe-delimited string of failed branch names, ordered by branch ID.

    The string is for display only. Downstream jobs should read :func:`failed_branches`.
    """
    failures = F.sort_array(
        F.collect_list(F.when(_has_failed(), F.struct("branch_id", "branch_name")))
    )
    return run_counts(
        runs,
        resolved,
        F.array_join(failures["branch_name"], "|").alias("failed_branches"),
    ).fillna("")


def cleaned_review_fields(details: DataFrame) -> DataFrame:
    """Return the text fields of every fetched review, with line breaks and extra whitespace collapsed."""
    fields = {
        "address": "result.formatted_address",
        "phone": "result.formatted_phone_number",
        "author_name": "review.author_name",
        "raw_review": "review.text",
        "relative_time": "review.relative_time_description",
    }
    reviews = details.select(
        "*", F.posexplode("result.reviews").alias("review_index", "review")
    )
    return reviews.select(
        "fetch_id",
        "review_index",
        *(collapse_whitespace(path).alias(name) for name, path in fields.items()),
    )

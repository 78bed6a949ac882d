"""Track map listings over time: profiles, review coverage gaps, and branches linked by shared listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirsad.operators.collection import REVIEWS_PER_BRANCH
from mirsad.operators.components import connected_components
from mirsad.operators.relational import last_per_key, lookup_join
from mirsad.sources.scratch import materialize

PROFILE_SCHEMA = (
    "place_id string, place_name string, address string, phone string, overall_rating double, "
    "total_user_ratings long, first_seen timestamp, last_seen timestamp, fetch_id long"
)


def merge_profiles(profiles: DataFrame, details: DataFrame) -> DataFrame:
    """Upsert detail responses into the profiles, keeping each listing's latest result and first/last seen times.

    Each profile records its source run and ``fetch_id``, so the merge is idempotent and independent of the
    order in which responses arrive.
    """
    updates = details.filter(F.col("result").isNotNull()).select(
        "place_id",
        F.col("result.name").alias("place_name"),
        F.col("result.formatted_address").alias("address"),
        F.col("result.formatted_phone_number").alias("phone"),
        F.col("result.rating").alias("overall_rating"),
        F.col("result.user_ratings_total").alias("total_user_ratings"),
        F.col("run_at").alias("first_seen"),
        F.col("run_at").alias("last_seen"),
        "fetch_id",
    )
    earliest = F.min("first_seen").alias("earliest")
    latest = last_per_key(
        profiles.unionByName(updates), ["place_id"], ["last_seen", "fetch_id"], earliest
    )
    return latest.withColumn("first_seen", F.col("earliest")).select(*updates.columns)


def coverage_gaps(details: DataFrame) -> DataFrame:
    """Count new ratings in excess of newly collected reviews, for each listing and each run after its first.

    A listing exposes only five reviews, so a busy one can gain more between two runs than a run can collect.
    The snapshots are repartitioned by listing once, and all later steps reuse that partitioning.
    """
    visible_reviews = F.transform(
        F.slice("result.reviews", 1, REVIEWS_PER_BRANCH),
        lambda review: F.struct(review["author_name"], review["time"], review["text"]),
    )
    responses = details.filter(F.col("result").isNotNull()).select(
        "place_id",
        "run_at",
        "fetch_id",
        "result.user_ratings_total",
        F.array_distinct(visible_reviews).alias("shown"),
    )
    first_seen_at = F.min("run_at").over(Window.partitionBy("place_id", "review"))
    run_window = Window.partitionBy("place_id").orderBy("run_at")
    missed_count = F.col("new_ratings") - F.col("unseen_reviews")
    return (
        last_per_key(responses, ["place_id", "run_at"], ["fetch_id"])
        .repartition("place_id")
        .withColumn("review", F.explode_outer("shown"))
        .withColumn(
            "is_unseen",
            F.col("review").isNotNull() & (F.col("run_at") == first_seen_at),
        )
        .groupBy("place_id", "run_at", "user_ratings_total")
        .agg(F.count_if("is_unseen").alias("unseen_reviews"))
        .withColumns(
            {
                "previous_run": F.lag("run_at").over(run_window),
                "new_ratings": F.col("user_ratings_total")
                - F.lag("user_ratings_total").over(run_window),
            }
        )
        .filter(F.col("previous_run").isNotNull())
        .withColumn("missed", F.when(missed_count < 0, 0).otherwise(missed_count))
        .select("place_id", "run_at", "new_ratings", "unseen_reviews", "missed")
    )


def group_linked_branches(reviews: DataFrame) -> DataFrame:
    """Group branches that are transitively connected by shared listings, since their reviews are mixed together.

    The group ID is the smallest branch ID in the group. Branches are linked only to each listing's anchor (its
    smallest branch ID) rather than pairwise, so a widely shared listing adds just one edge per branch.
    """
    linked_reviews = reviews.filter(
        F.col("branch_id").isNotNull() & F.col("place_id").isNotNull()
    )
    links = materialize(
        linked_reviews.groupBy("branch_id", "place_id").count(), "links"
    )
    anchors = links.groupBy("place_id").agg(F.min("branch_id").alias("anchor"))
    edges = lookup_join(links, anchors, ["place_id"])
    components = connected_components(
        edges.select("branch_id", "anchor")
    ).withColumnRenamed("node", "branch_id")

    # Count each listing only at its anchor, so summing over a group does not double count.
    branches = materialize(
        edges.groupBy("branch_id")
        .agg(
            F.count_if(F.col("branch_id") == F.col("anchor")).alias("listings"),
            F.sum("count").alias("rows"),
        )
        .join(components, "branch_id", "left")
        .withColumn("component", F.coalesce("component", "branch_id")),
        "linked-branches",
    )
    groups = branches.groupBy("component").agg(
        F.min("branch_id").alias("group_id"),
        F.count("*").alias("branch_count"),
        F.sum("listings").alias("listing_count"),
        F.sum("rows").alias("review_rows"),
    )
    return lookup_join(
        branches.select("branch_id", "component"), groups, ["component"]
    ).drop("component")

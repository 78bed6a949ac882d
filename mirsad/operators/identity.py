"""Entity resolution: match free-text place names to branches and link the versions of edited reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirsad.functions.columns import or_zero
from mirsad.functions.notices import match_keys
from mirsad.functions.times import review_unix_seconds
from mirsad.operators.relational import broadcast_if_small, lookup_join, union_all
from mirsad.sources.scratch import materialize


def match_branches(
    surveys: DataFrame, branches: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Match each survey's ``place_name`` to a branch by its current name or any name in its stored reviews.

    Names are compared by match key. ``status`` is ``no_name``, ``unknown``, ``matched`` or, when multiple
    ``candidates`` share the name, ``ambiguous``. Spellings are deduplicated so that each is looked up once.
    """
    aliases = (
        reviews.select("branch_id", "place_name")
        .dropna()
        .distinct()
        .join(branches, "branch_id", "left_semi")
    )
    names = aliases.union(branches.select("branch_id", "name")).select(
        "branch_id", match_keys("place_name")
    )
    by_key = names.toDF("branch_id", "key").groupBy("key")
    by_key = by_key.agg(
        F.count_distinct("branch_id").alias("candidates"),
        F.min("branch_id").alias("branch_id"),
    )
    branch_details = branches.select(
        "branch_id", F.struct("branch_id", "name", "city", "district").alias("branch")
    )

    spellings = (
        surveys.select("place_name")
        .dropna()
        .distinct()
        .withColumn("key", match_keys("place_name"))
    )
    spellings = lookup_join(
        spellings, by_key.join(branch_details, "branch_id"), ["key"], "left"
    )
    spellings = materialize(
        spellings.select("place_name", "key", "candidates", "branch"), "spellings"
    )

    inputs = surveys.select("row_id", "place_name")
    has_name = F.col("place_name").isNotNull()
    lookup = broadcast_if_small(spellings.filter(F.col("key") != ""))
    joined = union_all(
        [
            lookup_join(inputs.filter(has_name), lookup, ["place_name"], "left"),
            inputs.filter(~has_name),
        ]
    )
    candidates = or_zero("candidates")
    status = (
        F.when(F.col("key").isNull(), "no_name")
        .when(candidates == 0, "unknown")
        .when(candidates == 1, "matched")
    )
    branch = F.when(candidates == 1, F.col("branch"))
    return joined.select(
        "row_id",
        "place_name",
        status.otherwise("ambiguous").alias("status"),
        candidates.alias("candidates"),
        branch["branch_id"].alias("branch_id"),
        branch["name"].alias("branch_name"),
        branch["city"].alias("city"),
        branch["district"].alias("district"),
    )


def edit_history(reviews: DataFrame) -> DataFrame:
    """Return the chronological version history of every edited map review.

    An author has one review per listing, but editing its text produces a new ID. Distinct IDs with the same
    ``place_id`` and ``author_url`` are therefore versions of one review. Rows are deduplicated before sorting.
    """
    review_key = ["place_id", "author_url"]
    with_keys = reviews.filter(
        (F.col("place_id") != "")
        & (F.col("author_url") != "")
        & (F.col("review_id") != "")
    )
    valid_rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
    version_window = Window.partitionBy(*review_key).orderBy("time", "review_id")
    next_review_id = F.lead("review_id").over(version_window)
    return (
        with_keys.groupBy(*review_key, "review_id")
        .agg(
            F.max(review_unix_seconds()).alias("time"),
            F.max(valid_rating).alias("rating"),
        )
        .select(
            *review_key,
            F.row_number().over(version_window).cast("long").alias("version"),
            "review_id",
            "time",
            "rating",
            (F.col("rating") - F.lag("rating").over(version_window)).alias(
                "rating_change"
            ),
            next_review_id.isNull().alias("is_current"),
            next_review_id.alias("replaced_by"),
        )
        .filter((F.col("version") > 1) | ~F.col("is_current"))
    )

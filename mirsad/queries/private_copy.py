"""An isolated staging area and store for running jobs on exported tables without modifying them."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad.functions.annotations import labels_text
from mirsad.operators.intake import processed_ids
from mirsad.operators.relational import lookup_join, prefilter_by_keys
from mirsad.plans.concurrency import run_concurrently
from mirsad.sources.review_store import PARTITION_COLUMN, ReviewStore
from mirsad.sources.scratch import scratch_folder
from mirsad.sources.staging import StagingArea


class Sandbox:
    """An initially empty environment in the shared scratch folder, with its own namespace."""

    def __init__(self, spark: SparkSession):
        root = scratch_folder(spark, "installation")
        self.staging = StagingArea(root / "staging")
        self.store = ReviewStore(root / "store", f"mirsad_{uuid.uuid4().hex}")
        self.reports = root / "reports"

    def restore(
        self,
        reviews: DataFrame | None = None,
        staged: Mapping[str, DataFrame] | None = None,
    ) -> Sandbox:
        """Load exported rows unchanged: reviews into the store and staged rows into their files."""
        tasks = [
            partial(self.staging.write, source, df)
            for source, df in (staged or {}).items()
        ]
        if reviews is not None:
            tasks.append(lambda: self.store.open().load(reviews))
        run_concurrently(self.store.spark, tasks)
        return self

    def added_to(self, reviews: DataFrame, start_date: date) -> DataFrame:
        """Return rows stored on or after ``start_date``, with labels, excluding the restored ``reviews``."""
        recent = (
            self.store.read()
            .filter(F.col(PARTITION_COLUMN) >= start_date)
            .drop(PARTITION_COLUMN)
            .dropna(subset="review_id")
        )
        restored_ids = processed_ids(prefilter_by_keys(reviews, recent, "review_id"))
        return format_labels(
            lookup_join(recent, restored_ids, ["review_id"], "left_anti")
        )


def format_labels(reviews: DataFrame) -> DataFrame:
    """Replace ``result_json`` with a single-line text representation named ``labels``."""
    return reviews.withColumn("result_json", labels_text()).withColumnRenamed(
        "result_json", "labels"
    )

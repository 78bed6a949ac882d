"""Publish dashboard views and datasets from the review store."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from mirsad.operators import dashboard
from mirsad.operators.mentions import place_label_counts, with_mentions
from mirsad.operators.views import VIEWS
from mirsad.plans.concurrency import run_concurrently
from mirsad.sources.files import Location, replace_dataset
from mirsad.sources.review_store import ReviewStore
from mirsad.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


class ViewsNotPublished(RuntimeError):
    """Raised when one or more views fail to publish. ``failures`` maps view names to exceptions."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(f"views not published: {', '.join(failures)}")
        self.failures = failures


def publish_views(store: ReviewStore) -> None:
    """Create or replace the seven views in the namespace of an open store.

    A failed view does not block the others. Failures are collected and raised together at the end so that
    stale reports do not go unnoticed.
    """
    failures = {}
    for view in VIEWS:
        definition = view.definition(store.namespace, store.table)
        try:
            store.spark.sql(
                f"CREATE OR REPLACE VIEW {store.namespace}.{view.name} AS {definition}"
            )
        except PySparkException as error:
            logger.error("view %s was not published: %s", view.name, error)
            failures[view.name] = error
    if failures:
        raise ViewsNotPublished(failures)


def refresh_dashboard(
    reviews_df: DataFrame, output: Location
) -> dict[tuple[str, str], DataFrame]:
    """Overwrite all datasets at ``<output>/<page>/<dataset>`` and return them keyed by page and name.

    The store is read and its annotations are parsed once into a column-pruned snapshot. All datasets derive
    from this snapshot, five of them through shared label counts, so they stay consistent with each other even
    during concurrent writes to the store.
    """
    with scratch_scope():
        snapshot_df = materialize(
            with_mentions(reviews_df).select(*dashboard.INPUT_COLUMNS, "mentions"),
            "dashboard",
        )
        label_counts_df = materialize(
            place_label_counts(snapshot_df), "dashboard-labels"
        )
        write_tasks = {}
        for page, builders in dashboard.PAGES.items():
            for builder in builders:
                df = builder(
                    label_counts_df
                    if builder in dashboard.LABEL_COUNT_DATASETS
                    else snapshot_df
                )
                write_tasks[page, builder.__name__] = partial(
                    replace_dataset, df, output / page, builder.__name__
                )
        return dict(
            zip(
                write_tasks,
                run_concurrently(reviews_df.sparkSession, list(write_tasks.values())),
            )
        )

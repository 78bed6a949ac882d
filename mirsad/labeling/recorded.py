"""Labelling backend that replays logged model calls without making new ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from mirsad.labeling.replies import validate_replies
from mirsad.operators.relational import (
    first_per_key,
    last_per_key,
    lookup_join,
    prefilter_by_keys,
)


def answers_from_calls(
    calls: DataFrame, texts: DataFrame, key: str, latest: bool
) -> DataFrame:
    """Return the result of the first or latest call per ``key``, deduplicating before parsing response bodies.

    The result carries a sort-merge join hint. Spark estimates the parsed JSON output at a tiny fraction of the
    log's size, and would otherwise collect millions of rows on the driver to broadcast them.
    """
    calls = calls.select(key, "called_at", "call_id", "status", "error", "body")
    deduplicate = last_per_key if latest else first_per_key
    selected_calls = deduplicate(
        prefilter_by_keys(calls, texts, key), [key], ["called_at", "call_id"]
    )
    return (
        validate_replies(selected_calls)
        .select(key, "outcome", "result_json")
        .hint("merge")
    )


@dataclass(frozen=True)
class RecordedReplies:
    """Label each review from the first call logged for its id, or from the ``latest`` when failures are retried."""

    calls: DataFrame
    latest: bool = False

    def __call__(self, texts: DataFrame) -> DataFrame:
        text_keys = texts.select("text_id", "review_id").dropna(subset="review_id")
        return lookup_join(
            text_keys,
            answers_from_calls(self.calls, text_keys, "review_id", self.latest),
            ["review_id"],
        )

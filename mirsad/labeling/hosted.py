"""Labelling backend that calls the user's hosted language model once per review."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirsad.labeling.prompts import request_body
from mirsad.labeling.recorded import answers_from_calls
from mirsad.labeling.transport import LOG_SCHEMA, Send, send_and_log
from mirsad.operators.relational import prefilter_by_keys
from mirsad.sources.files import Location
from mirsad.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class HostedModel:
    """Label texts with a remote model, with at most ``concurrency`` calls in flight across the cluster.

    Calls are billed, so every response is persisted to the call ``log`` before it is parsed, and texts already
    in the log are skipped. To retry failures, set ``valid_since`` to a timezone-aware datetime: earlier calls
    are ignored when deciding which texts to skip.

    All calls run in a single job, and each task writes a log file after every ``calls_per_chunk`` calls.
    A lost executor or an interrupted run therefore repeats at most one chunk per task. Tasks write with
    PyArrow, so the log must be on a filesystem it can access. Keep speculative execution disabled, as it
    would duplicate calls.
    """

    send: Send
    log: Location
    concurrency: int = 2
    timeout: float = 180.0
    calls_per_chunk: int = 1_000
    valid_since: datetime | None = None

    def __post_init__(self) -> None:
        if self.concurrency < 1 or self.calls_per_chunk < 1:
            raise ValueError("concurrency and calls_per_chunk must be at least 1")

    def __call__(self, texts: DataFrame) -> DataFrame:
        self._ask(self._not_asked_yet(texts))
        return answers_from_calls(self.calls(), texts, "text_id", latest=True)

    def calls(self) -> DataFrame:
        """Read the current call log."""
        self.log.make_folder()
        return self.log.spark.read.schema(LOG_SCHEMA).parquet(self.log.pattern)

    def _not_asked_yet(self, texts: DataFrame) -> DataFrame:
        calls = (
            self.calls().filter(F.col("called_at") >= self.valid_since)
            if self.valid_since
            else self.calls()
        )
        logged_ids = prefilter_by_keys(
            calls.select("text_id"), texts, "text_id"
        ).distinct()
        return texts.join(logged_ids, "text_id", "left_anti")

    def _ask(self, texts: DataFrame) -> None:
        num_tasks = min(
            self.concurrency, texts.sparkSession.sparkContext.defaultParallelism
        )
        threads = [
            len(range(task_index, self.concurrency, num_tasks))
            for task_index in range(num_tasks)
        ]
        settings = {
            "send": self.send,
            "threads": threads,
            "timeout": self.timeout,
            "chunk_size": self.calls_per_chunk,
        }
        # Keep the row order deterministic so that a retried task can skip the chunks already logged.
        with scratch_scope():
            (
                materialize(texts, "pending-calls")
                .repartitionById(
                    num_tasks, F.pmod(F.hash("text_id"), F.lit(self.concurrency))
                )
                .sortWithinPartitions("text_id")
                .select(
                    "text_id",
                    "review_id",
                    request_body("normalized_text").alias("request"),
                )
                .mapInArrow(
                    partial(
                        send_and_log, log=self.log.uri, run=uuid.uuid4().hex, **settings
                    ),
                    "calls long",
                )
                .write.save(format="noop", mode="append")
            )

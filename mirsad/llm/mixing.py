"""Mix data sources to target weights using weighted fair queueing.

Based on Demers, Keshav and Shenker, "Analysis and simulation of a fair queueing algorithm" (SIGCOMM 1989). Each
source is a queue holding its documents in random order, once per epoch. A document's virtual finish time is the
cumulative queue size up to and including it, divided by the source's target. Sorting by finish time interleaves the
sources so that every prefix of the mix has the target proportions, and the mix is truncated at the budget. All
running totals are range-partitioned, so even a very large source is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import collection_literal, or_zero
from mirsad.llm.checkpoints import checkpoint, checkpoint_result
from mirsad.llm.columns import row_key, unpack_row, pack_row
from mirsad.llm.ordering import with_global_rank
from mirsad.operators.relational import broadcast_if_small, lookup_join

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    weight = F.try_element_at(
        collection_literal(dict(weights), "map<string, double>"), F.col("source")
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(default))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    weight = collection_literal(list(weights), "array<double>")[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return (
        lambda sources: with_global_rank(sources, [F.isnull("source"), "source"])
        .withColumn("weight", weight)
        .drop("rank")
    )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return or_zero(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for mixing ``docs``.

    ``sources`` holds each source's ``source_size``, ``weight`` and ``target``. ``sized`` assigns each input row an
    ``item`` id, and ``schedule`` holds the ``position`` and ``epoch`` of every sampled copy of an item.
    """

    docs: DataFrame
    sized: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each input row."""
        copy_counts = self.schedule.groupBy("item").agg(F.count("*").alias("copies"))
        targets = broadcast_if_small(
            self.sources.select("queue", "source_size", "target")
        )
        return lookup_join(
            self.sized.join(copy_counts, "item", "left"), targets, ["queue"]
        ).select(
            "row_key.doc_id",
            "queue.source",
            "size",
            "source_size",
            "target",
            or_zero("copies").alias("copies"),
        )

    def documents(self, *, with_order: bool = True) -> DataFrame:
        """Return the mixed dataset, with one row per sampled copy of a document.

        ``with_order`` adds the ``epoch`` and a consecutive, zero-based ``position``.
        """
        distinct_docs = self.docs.select(
            row_key(self.docs), pack_row(self.docs)
        ).dropDuplicates(["row_key"])
        samples = self.schedule.join(self.sized.select("item", "row_key"), "item")
        return unpack_row(
            samples.join(distinct_docs, "row_key"),
            *(("epoch", "position") if with_order else ()),
        )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, capping each source at its supply and redistributing the excess by weight."""
    sources = sources.withColumn("supply", F.col("source_size") * max_epochs)
    weighted_sources = sources.filter(F.col("weight") > 0)
    total_supply = weighted_sources.agg(or_zero(F.sum("supply"))).first()[0]
    # Water-filling: for each source, assume those that run out earlier are exhausted and the rest share the remaining
    # budget. No candidate overestimates the size per unit of weight and one is exact, so take the maximum.
    remaining_budget = budget - (
        total_supply - F.col("supply_before") - F.col("supply")
    )
    candidates = with_global_rank(
        weighted_sources,
        [-F.col("supply") / F.col("weight"), "queue"],
        ["supply", "weight"],
    )
    size_per_weight = (
        candidates.agg(
            F.max(remaining_budget / (F.col("weight_before") + F.col("weight")))
        ).first()[0]
        or 0.0
    )
    target = F.when(
        F.col("weight") > 0, F.least(F.col("weight") * size_per_weight, "supply")
    ).otherwise(0.0)
    return sources.withColumn("target", target).drop("supply")


def _build_schedule(
    doc_sizes: DataFrame, sources: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    queues = with_global_rank(
        sources.filter(F.col("target") > 0), ["queue"], ["source_size"]
    )
    queues = checkpoint(
        queues.select("queue", "target", "source_size_before"), "queues"
    )
    queued_docs = lookup_join(
        doc_sizes.filter(F.col("size") > 0), broadcast_if_small(queues), ["queue"]
    )
    queued_docs = queued_docs.withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    queued_docs = queued_docs.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "row_key")
    )
    cumulative_size = (
        F.col("size_before") + F.col("size") - max_epochs * F.col("source_size_before")
    )
    finish_times = with_global_rank(
        queued_docs, ["queue", "epoch", "lot", "item"], ["size"]
    ).select(
        "item",
        "epoch",
        "lot",
        "size",
        (cumulative_size / F.col("target")).alias("finish"),
    )
    ordered = with_global_rank(
        checkpoint(finish_times, "finish-times"), ["finish", "lot"], ["size"]
    )
    within_budget = ordered.filter(F.col("size_before") + F.col("size") <= budget)
    return within_budget.select("item", "epoch", F.col("rank").alias("position"))


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of whole documents, weighted by ``source``, with a budget of ``budget_share`` times the corpus size.

    ``size`` defaults to the word count. No document is sampled more than ``max_epochs`` times, so the mix is smaller
    than requested only if all weighted sources are exhausted. Each source falls short of its target by less than one
    document. The null source is treated like any other. Sources without a positive weight and documents of null or
    zero size are never sampled. Duplicate rows and rows with a null id are sampled normally. The result is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    size = (
        word_count("text") if size is None else F.greatest(size, F.lit(0)).cast("long")
    )
    # Wrap the source in a struct to make it a null-safe join key.
    keys = (
        row_key(docs),
        F.struct("source").alias("queue"),
        F.monotonically_increasing_id().alias("item"),
    )
    doc_sizes = checkpoint(docs.select(*keys, size.alias("size")), "sizes")
    sources = checkpoint(
        doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")), "sources"
    )
    budget = budget_share * sources.agg(or_zero(F.sum("source_size"))).first()[0]
    sources = checkpoint(
        weighting(sources.withColumn("source", F.col("queue.source"))), "weights"
    )
    sources = _with_targets(
        sources.withColumn("weight", F.col("weight").cast("double")), budget, max_epochs
    )
    schedule = checkpoint_result(
        docs.sparkSession,
        "mix",
        lambda: _build_schedule(doc_sizes, sources, budget, max_epochs, seed),
    )
    return Mixture(docs, doc_sizes, sources, schedule)

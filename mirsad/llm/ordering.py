"""Global ranks and running totals without moving all rows to a single partition.

Rows are range-partitioned on fixed boundary keys. Each range is sorted independently, and only one row of totals
per range is collected. The boundaries are literals in the query plan, so a retried task receives the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirsad.functions.columns import collection_literal, or_zero
from mirsad.llm.columns import deterministic_uniform

# Bounds the key sample and the boundary array. Past this limit ranges get larger, and their sorts can spill to disk.
_MAX_RANGES = 2**15
_SAMPLED_KEYS_PER_RANGE = 40


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class RangeBounds:
    """Consecutive ranges of a struct key, defined by a constant array of inclusive upper bounds."""

    ends: Column
    count: int

    @classmethod
    def ending_at(cls, bounds_df: DataFrame) -> RangeBounds:
        """Build ranges from a single row holding a sorted, size-limited array of upper bounds."""
        (field,) = bounds_df.schema
        bounds_json, num_ranges = bounds_df.select(
            F.to_json(field.name), F.size(field.name)
        ).first()
        return cls(F.from_json(F.lit(bounds_json), field.dataType), max(num_ranges, 1))

    @classmethod
    def balanced(
        cls, df: DataFrame, key: Column, size: Column | None = None
    ) -> RangeBounds:
        """Build about one range per shuffle partition. Each bound is an existing key, and the last is the maximum.

        Bounds come from a hash-based sample that gives equal weight to row count and ``size``.
        """
        size = F.lit(1) if size is None else size
        num_rows, total_size = df.agg(F.count("*"), F.sum(size)).first()
        num_ranges = min(
            shuffle_partitions(df.sparkSession),
            _MAX_RANGES,
            math.ceil(num_rows / _SAMPLED_KEYS_PER_RANGE),
        )
        weight = (1 / (num_rows or 1) + size / (total_size or 1)) / 2
        is_sampled = (
            deterministic_uniform(key) < weight * num_ranges * _SAMPLED_KEYS_PER_RANGE
        )
        keys = df.agg(
            F.sort_array(F.collect_set(F.when(is_sampled, key))).alias("sample"),
            F.max(key).alias("last"),
        )

        def is_boundary(candidate: Column, index: Column) -> Column:
            return ((index + 1) % _SAMPLED_KEYS_PER_RANGE == 0) & (
                candidate < F.col("last")
            )

        # Avoid ``array_union``, which takes quadratic time on structs.
        upper_bounds = F.concat(
            F.filter("sample", is_boundary), F.array_compact(F.array("last"))
        )
        return cls.ending_at(keys.select(upper_bounds.alias("ends")))

    def number_of(self, key: Column) -> Column:
        """Return the zero-based index of the range containing ``key``, using binary search."""
        steps = [2**power for power in reversed(range(self.count.bit_length()))]

        def advance(low: Column, step: Column) -> Column:
            return F.when(F.get(self.ends, low + step - 1) < key, low + step).otherwise(
                low
            )

        return F.least(
            F.aggregate(F.lit(steps), F.lit(0), advance), F.lit(self.count - 1)
        )


class GlobalOrder:
    """A global ordering by the struct column ``sort_key``, with per-range offsets for ranks and ``sum_columns``."""

    def __init__(self, keys: DataFrame, sum_columns: Sequence[str] = ()):
        key = F.col("sort_key")
        self._ranges = RangeBounds.balanced(
            keys, key, F.col(sum_columns[0]) if sum_columns else None
        )
        totals = keys.groupBy(self._ranges.number_of(key).alias("range")).agg(
            F.count("*").alias("rank"),
            *(or_zero(F.sum(name)).alias(name) for name in sum_columns),
        )
        by_range = {row["range"]: row for row in totals.collect()}
        self.totals, self._starts = {}, {}
        for name, dtype in totals.dtypes[1:]:
            sums = (
                by_range[index][name] if index in by_range else 0
                for index in range(self._ranges.count)
            )
            *offsets, self.totals[name] = accumulate(sums, initial=0)
            self._starts[name] = collection_literal(offsets, f"array<{dtype}>")[
                F.col("range")
            ]
        self.count = self.totals.pop("rank")

    def number(self, df: DataFrame) -> DataFrame:
        """Add a zero-based ``rank`` and ``<name>_before``, the sum over all preceding rows, in one shuffle.

        ``df`` must contain the same rows that were passed to the constructor, but may have extra columns.
        """
        range_window = Window.partitionBy("range").orderBy("sort_key")
        preceding = range_window.rowsBetween(Window.unboundedPreceding, -1)
        sums = {
            f"{name}_before": self._starts[name] + or_zero(F.sum(name).over(preceding))
            for name in self.totals
        }
        return (
            df.withColumn("range", self._ranges.number_of(F.col("sort_key")))
            .repartitionById(self._ranges.count, "range")
            .withColumns(
                {
                    "rank": self._starts["rank"]
                    + F.row_number().over(range_window)
                    - 1,
                    **sums,
                }
            )
            .drop("range")
        )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply :meth:`GlobalOrder.number` to a narrow DataFrame that is cheap to scan repeatedly. Nulls sort first."""
    keyed = df.withColumn("sort_key", F.struct(*order_by))
    return GlobalOrder(keyed, sum_columns).number(keyed).drop("sort_key")

"""Relational operators that stay distributed under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mirsad.functions.columns import evaluate_once, or_zero
from mirsad.sources.scratch import materialize

# Size limits for broadcast tables and Bloom filters.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 1024 * 1024
FILTER_WORDS = 2**21


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _deduplicate_by_key(
    agg_func: Callable[[Column, str], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    with_sort_key = rows.withColumn("sort_key", evaluate_once(F.struct(*order)))
    deduplicated = with_sort_key.groupBy(*keys).agg(
        agg_func(value_struct, "sort_key").alias("kept"), *aggregates
    )
    return deduplicated.select(
        *("kept.*" if name == "kept" else name for name in deduplicated.columns)
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key in sort order, with any additional aggregates over its group.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    return _deduplicate_by_key(F.min_by, rows, keys, order, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row per key. Nulls sort first."""
    return _deduplicate_by_key(F.max_by, rows, keys, order, aggregates)


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the rows to check whether their count and estimated size are within the broadcast limits."""
    # Spark uses eight bytes per field in addition to the field's content.
    row_bytes = sum(
        8 + or_zero(F.octet_length(F.col(name).cast("string"))) for name in rows.columns
    )
    row_count, total_bytes = rows.agg(F.count("*"), or_zero(F.sum(row_bytes))).first()
    return row_count <= BROADCAST_ROWS and total_bytes <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a :func:`lookup_join` table if its measured size is within the limits."""
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Adaptive query execution splits a hot key across tasks, but only if both sides come directly from a
    shuffle. A table just aggregated by the join keys does not: Spark would reuse its partitioning and
    process the hot key in one task. Adding a hash of the keys to the join keys forces the shuffle.
    """
    hash_column = {"key_hash": F.xxhash64(*keys)}
    joined = rows.withColumns(hash_column).join(
        lookup.withColumns(hash_column), [*keys, "key_hash"], how
    )
    return joined.drop("key_hash")


def prefilter_by_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop most history rows whose key is not in the batch, without shuffling the history.

    This is only an optimization for a subsequent exact join. The batch keys are stored in a blocked Bloom
    filter, a table of at most ``FILTER_WORDS`` 64-bit words, so the broadcast is bounded regardless of batch size.
    There are no false negatives; the false positive rate is about 1% at ten million keys and grows beyond that.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 24), F.lit(FILTER_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {n}) & 63))"
            for n in (0, 6, 12, 18)
        )
    )
    bloom_filter = batch.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        mask.bitwiseAND(F.col("filter_bits")) == mask
    )
    return history.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def with_cumulative_offset(
    rows: DataFrame, group_col: str, order: Sequence[str], size: Column
) -> DataFrame:
    """Add ``offset``, the cumulative ``size`` of the preceding rows in each group. Rows with a null group are dropped.

    A window over the group would process all of it in one task. Instead, the rows are range-partitioned and summed
    within each partition, and only the partition totals are combined. Only a partition's first group can start in an
    earlier partition, so at most one start offset per partition is broadcast, regardless of the number of groups.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = rows.repartitionByRange(group_col, *order).withColumns(
        {"range": F.spark_partition_id(), "size": size}
    )
    partitioned = materialize(partitioned, "ranges")

    def sum_preceding(window: WindowSpec) -> Column:
        return or_zero(
            F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    start_offsets = (
        partitioned.groupBy(group_col, "range")
        .agg(F.sum("size").alias("size"))
        .select(
            group_col,
            "range",
            sum_preceding(Window.partitionBy(group_col).orderBy("range")).alias(
                "start"
            ),
        )
        .filter(F.col("start") != 0)
    )
    local_offset = sum_preceding(Window.partitionBy(group_col, "range").orderBy(*order))
    return (
        partitioned.filter(F.col(group_col).isNotNull())
        .repartitionById(num_partitions, "range")
        .withColumn("offset", local_offset)
        .join(F.broadcast(start_offsets), [group_col, "range"], "left")
        .select(*rows.columns, (or_zero("start") + F.col("offset")).alias("offset"))
    )

"""Hilbert curve clustering over several columns, so that a filter on any of them skips most shard files.

The curve follows Hamilton, "Compact Hilbert indices" (Dalhousie University, 2006). All steps use built-in
functions. Full rows are scanned twice and shuffled once; all other steps operate on the keys only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import xor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import collection_literal, evaluate_once, let, or_zero
from mirsad.llm.checkpoints import checkpoint
from mirsad.llm.columns import unpack_row, pack_row
from mirsad.llm.ordering import GlobalOrder, RangeBounds, with_global_rank
from mirsad.sources.files import Location
from mirsad.sources.scratch import scratch_scope


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates are each ``bits`` bits wide."""
    ndim = len(coords)
    if ndim * bits > 63:
        raise ValueError(
            f"{ndim} dimensions of {bits} bits do not fit into a curve index"
        )

    # Lookup tables for the entry corner and exit axis of each subcube, in traversal order.
    children = range(2**ndim)
    visit_order = [
        reduce(xor, (corner >> shift for shift in range(ndim))) for corner in children
    ]
    previous_evens = [max(child - 1, 0) & ~1 for child in children]
    entry_corners = [even ^ even >> 1 for even in previous_evens]
    exit_axes = [0] + [
        ((even + 2 & -(even + 2)).bit_length() - 1) % ndim
        for even in previous_evens[1:]
    ]

    def look_up(table: list[int], index: Column) -> Column:
        return collection_literal(table, "array<int>")[index]

    def rotate_right(corner: Column, shift: Column) -> Column:
        return F.call_function("shiftright", corner * (2**ndim + 1), shift) % 2**ndim

    def descend(point: Column, cube: Column, level: Column) -> Column:
        corner = sum(F.getbit(point[axis], level) * 2**axis for axis in range(ndim))
        rotation = cube["axis"] + 1
        return let(
            look_up(
                visit_order, rotate_right(corner.bitwiseXOR(cube["entry"]), rotation)
            ),
            lambda child: F.struct(
                (cube["index"] * 2**ndim + child).alias("index"),
                cube["entry"]
                .bitwiseXOR(
                    rotate_right(look_up(entry_corners, child), ndim - rotation)
                )
                .alias("entry"),
                ((rotation + look_up(exit_axes, child)) % ndim).alias("axis"),
            ),
        )

    root = F.struct(
        F.lit(0).cast("long").alias("index"),
        F.lit(0).alias("entry"),
        F.lit(0).alias("axis"),
    )
    levels = F.lit(list(reversed(range(bits))))
    cube = let(
        F.array(*coords),
        lambda point: F.aggregate(
            levels, root, lambda acc, level: descend(point, acc, level)
        ),
    )
    return cube["index"]


def _quantize_by_rank(df: DataFrame, dimension: str, bits: int) -> Column:
    """Quantize a column by exact global rank, so that values span the axis regardless of skew or data type."""
    value = F.struct(F.col(dimension).alias("value"))
    counts = checkpoint(df.groupBy(value.alias("value")).count(), "values")
    total = counts.agg(F.sum("count")).first()[0] or 1
    quantile = (F.col("count_before") + F.col("count") / 2) / total
    cells = with_global_rank(counts, ["value"], ["count"]).groupBy(
        F.floor(quantile * 2**bits).alias("cell")
    )
    cells = checkpoint(cells.agg(F.max("value").alias("end")), "cells")
    ranges = RangeBounds.ending_at(
        cells.agg(F.sort_array(F.collect_list("end")).alias("ends"))
    )
    return collection_literal(
        sorted(row.cell for row in cells.select("cell").collect()), "array<int>"
    )[ranges.number_of(value)]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the zero-based row number within the shard.

    Shards are contiguous ranges of the curve. Their row counts differ by at most one or, if ``size`` is given,
    their sizes differ from the mean by at most the largest row's size. Null sizes count as 0 and null dimension
    values sort first. Ties on the curve are broken by ``doc_id``, so hot cells and groups of duplicates can be
    split across shards. Duplicate rows get adjacent positions. Some shards stay empty if there are fewer rows
    than shards or if rows are very large.
    """
    size = F.lit(1) if size is None else or_zero(size)
    with scratch_scope():
        index = hilbert_index(
            [_quantize_by_rank(docs, dimension, bits) for dimension in dimensions], bits
        )
        sort_key = evaluate_once(
            F.struct(
                index.alias("curve_index"), "doc_id", size.cast("long").alias("size")
            )
        )
        keyed = docs.select(pack_row(docs), sort_key.alias("sort_key")).withColumn(
            "size", F.col("sort_key.size")
        )
        keys = checkpoint(keyed.drop("row"), "curve-keys")
        order = GlobalOrder(keys, ["size"])
        # Assign each row to the shard containing its midpoint. Use decimals, as bytes * shards can overflow 64 bits.
        scaled_midpoint = (2 * F.col("size_before") + F.col("size")).cast(
            "decimal(20)"
        ) * num_shards
        shard = F.call_function(
            "div", scaled_midpoint, F.lit(max(2 * order.totals["size"], 1))
        )
        shard = F.least(shard, F.lit(num_shards - 1)).cast("int")
        first_ranks = dict(
            order.number(keys).groupBy(shard).agg(F.min("rank")).collect()
        )
    first_rank = collection_literal(
        [first_ranks.get(i) for i in range(num_shards)], "array<long>"
    )[F.col("shard")]
    sharded = order.number(keyed).select(
        "row", "rank", "sort_key.curve_index", shard.alias("shard")
    )
    return unpack_row(
        sharded.withColumn("slot", F.col("rank") - first_rank),
        "curve_index",
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, folder: Location) -> None:
    """Write to a new folder, partitioned by shard and in curve order. Data skipping relies on Parquet statistics."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder.path
    )


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the ``min`` and ``max`` of each dimension per shard. Filters outside these bounds can skip the shard."""
    bounds = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(*bounds)

"""Tests for global ranks and running totals."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from mirsad.llm.checkpoints import checkpoint, checkpoint_result
from mirsad.llm.ordering import RangeBounds, with_global_rank
from mirsad.sources.files import Location
from mirsad.sources.scratch import shared_root
from mirsad.sources.tables import create_literal_df
from tests.helpers import settings, tuples


def test_running_totals_follow_sort_order_and_hot_key_spans_partitions(spark):
    rows = [
        ("hot" if n % 3 else None if n % 2 else f"é{n % 7}", n, n % 11)
        for n in range(3_000)
    ]
    df = create_literal_df(spark, rows, "name string, n long, size long").repartition(5)
    result = sorted(
        tuples(
            with_global_rank(df, ["name", "n"], ["size"]).select(
                "rank", "*", F.spark_partition_id()
            )
        )
    )

    expected = sorted(rows, key=lambda row: (row[0] is not None, row[0] or "", row[1]))
    assert [row[1:4] for row in result] == expected
    assert [row[0] for row in result] == list(range(3_000))
    assert [row[5] for row in result] == list(
        accumulate((row[2] for row in expected), initial=0)
    )[:-1]
    assert max(Counter(row[6] for row in result).values()) < 1_300


def test_range_bounds_are_capped_to_limit_plan_size(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1000000"}):
        assert (
            30_000
            < RangeBounds.balanced(spark.range(2_000_000), F.struct("id")).count
            < 35_000
        )


def test_empty_input(spark):
    assert (
        with_global_rank(create_literal_df(spark, [], "n long"), ["n"], ["n"]).collect()
        == []
    )


def test_result_is_readable_after_intermediate_checkpoint_cleanup(spark):
    result = checkpoint_result(
        spark, "outer", lambda: checkpoint(spark.range(5), "on-the-way")
    )
    assert result.count() == 5
    assert not [
        name
        for name in Location(spark, shared_root(spark)).names()
        if name.startswith("on-the-way")
    ]

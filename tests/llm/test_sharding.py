"""Tests for Hilbert curve sharding."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from mirsad.llm import queries
from mirsad.llm.sharding import assign_shards, hilbert_index, shard_bounds, write_shards
from mirsad.sources.tables import create_literal_df
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    documents,
    generate_text,
    collect_records,
    uses_python_workers,
    with_conflicting_columns,
)


def assert_shards_follow_curve_order(rows: list[dict], num_shards: int) -> None:
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    counts = Counter(row["shard"] for row in sorted_rows)
    assert set(counts) <= set(range(num_shards))
    assert [row["slot"] for row in sorted_rows] == [
        slot for count in counts.values() for slot in range(count)
    ]
    assert all(
        prev["curve_index"] <= curr["curve_index"]
        for prev, curr in pairwise(sorted_rows)
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    grid_df = create_literal_df(
        spark,
        [(list(cell),) for cell in product(range(2**bits), repeat=axes)],
        "cell array<int>",
    )
    traversal = sorted(
        grid_df.select(
            hilbert_index([F.col("cell")[axis] for axis in range(axes)], bits), "cell"
        ).collect()
    )
    assert [index for index, _ in traversal] == list(range(2 ** (axes * bits)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev, curr)) == 1
        for (_, prev), (_, curr) in pairwise(traversal)
    )


def test_row_counts_are_balanced_with_edge_cases_and_skew(spark):
    rows = [
        (n, text, None if n % 2 else "é", None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)])
    ]
    rows += (
        [(n, "copy", "hot", "en") for n in range(100, 300)]
        + [(7, "same", "a", "de")] * 30
        + [(None, None)] * 2
    )
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "shard", "slot"),
        ["source", "lang", "n_chars"],
        7,
    )
    actual = collect_records(sharded_df)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        row[:2] for row in rows
    )
    assert set(Counter(row["shard"] for row in actual).values()) <= {
        len(rows) // 7,
        len(rows) // 7 + 1,
    }
    assert_shards_follow_curve_order(actual, 7)
    assert preserves_conflicting_columns(actual) and not uses_python_workers(sharded_df)


def test_filter_on_either_dimension_prunes_most_shards(spark, folder):
    rng = random.Random(0)
    points = [(n, rng.random(), rng.expovariate(1)) for n in range(4_000)]
    write_shards(
        assign_shards(
            create_literal_df(spark, points, "doc_id long, x double, y double"),
            "xy",
            64,
        ),
        folder / "out",
    )
    written_df = spark.read.parquet((folder / "out").path)
    bounds = collect_records(shard_bounds(written_df, "xy"))
    assert written_df.count() == 4_000 and len(bounds) == 64
    for dimension, value in (("x", 0.3), ("y", 1.2)):
        assert (
            sum(
                row[dimension]["min"] <= value <= row[dimension]["max"]
                for row in bounds
            )
            <= 16
        )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), ["source", "n_chars"], 4).collect() == []


def test_corpus_shards_are_balanced_by_byte_size(spark, medium_dir):
    rows = collect_records(queries.hilbert_shards(spark, medium_dir))
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(medium_dir, "documents")
    }
    doc_metadata = sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    )
    assert doc_metadata == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_shards_follow_curve_order(rows, 40)
    sizes = [
        sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(40)
    ]
    assert max(abs(size - sum(sizes) / 40) for size in sizes) <= max(
        row["size"] for row in rows
    )

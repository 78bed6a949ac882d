"""Tests for line deduplication and its leveled index."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from mirsad.llm import queries
from mirsad.llm.line_dedup import LineIndex, _hash_document_lines, drop_repeated_lines
from tests.helpers import assert_matches_sql, executed_plan, settings, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    documents,
    collect_records,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows: list[tuple], min_documents: int) -> Counter:
    def normalize_line(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_frequencies = Counter(
        key for _, lines in doc_lines for key in set(map(normalize_line, lines)) if key
    )
    retained_lines = [
        [
            line
            for line in lines
            if doc_frequencies[normalize_line(line)] < min_documents
        ]
        for _, lines in doc_lines
    ]
    return Counter(
        (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        for (doc_id, lines), retained in zip(doc_lines, retained_lines)
    )


def test_edge_cases_match_brute_force(spark):
    footers = ["Footer É", " \tFOOTER É\r", "footer É\x0b", "footer é", "footer É "]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"own {n}\n{footers[n % 5]}\n\n \nshared by two {n // 2}" for n in range(10)),
    ]
    texts += [
        "echo\n" * 50,
        "Footer É",
        "\n".join(f"line {n}\nfooter É" for n in range(20_000)),
    ]
    rows = [
        *enumerate(texts),
        *[(500, "a repeated row")] * 3,
        (None, "x\nfooter É"),
        (None, "footer É\ny"),
        (10, "z"),
    ]
    actual = collect_records(
        drop_repeated_lines(
            with_conflicting_columns(
                documents(spark, rows), "n_lines", "numbers", "document"
            ),
            3,
        )
    )
    assert Counter(
        (r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in actual
    ) == brute_force_line_dedup(rows, 3)
    assert preserves_conflicting_columns(actual)


def test_runs_are_compacted_by_level_and_replay_is_idempotent(spark, folder):
    index = LineIndex(folder / "index", min_documents=5, runs_per_level=2)
    batches = [documents(spark, [(n, f"everywhere\nonly {n}")]) for n in range(5)]
    for batch_id, batch in enumerate(batches[:4]):
        index.add(batch, batch_id)
    assert [(run.level, run.first, run.last) for run in index.runs()] == [(2, 0, 3)]
    (compacted_run,) = index.root.names()
    assert sorted(
        row.documents
        for row in spark.read.parquet((index.root / compacted_run).path).collect()
    ) == [1, 1, 1, 1, 4]

    # Simulate an incomplete run left by a job interrupted mid-write.
    Path(index.root.path, "0-4-4-4-unfinished").mkdir()
    reopened = LineIndex(folder / "index", min_documents=5, runs_per_level=2)
    reopened.add(batches[3], 3)
    with pytest.raises(ValueError, match="batch 4 has to be added"):
        reopened.add(batches[4], 5)
    assert tuples(reopened.drop_common_lines(batches[0]).select("text")) == [
        ("everywhere\nonly 0",)
    ]
    reopened.add(batches[4], 4)
    assert tuples(reopened.drop_common_lines(batches[0]).select("text")) == [
        ("only 0",)
    ]


def test_batch_join_does_not_shuffle_bucketed_runs(spark, folder):
    index = LineIndex(folder / "index", min_documents=1)
    index.add(documents(spark, [(1, "first\nsecond")]), 0)
    index.add(documents(spark, [(2, "second\nthird")]), 1)
    new_batch = documents(spark, [(3, "First\nfourth\nthird")])
    assert tuples(index.drop_common_lines(new_batch).select("text")) == [("fourth",)]
    assert [index._read(run).count() for run in index.runs()] == [2, 1]

    plan = executed_plan(index._new_counts(_hash_document_lines(new_batch)))
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    # The batch is shuffled twice: once for the count aggregation and once to match the bucketing.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.rindex("Exchange hashpartitioning") < plan.index("partial_count")


def test_shuffle_partitions_can_exceed_max_buckets(spark, folder):
    index = LineIndex(folder / "index", min_documents=2)
    docs = documents(spark, [(1, "both\none"), (2, "both\ntwo")])
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.sources.bucketing.maxBuckets": "2",
        },
    ):
        index.add(docs, 0)
        assert sorted(tuples(index.drop_common_lines(docs).select("text"))) == [
            ("one",),
            ("two",),
        ]


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, []), 2).collect() == []


def test_corpus_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, medium_dir),
        medium_dir,
        queries.DEDUPLICATED_LINES_SQL,
    )

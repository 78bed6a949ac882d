"""Tests for source mixing with weighted fair queueing."""

from __future__ import annotations

from collections import Counter

import pytest

from mirsad.llm import queries
from mirsad.llm.mixing import mix_sources, named_weights, cyclic_weights
from tests.helpers import assert_rows, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_target_sizes(sizes: Counter) -> dict:
    """Allocate targets by weight, capping each at 3x its source size and iteratively redistributing the excess."""
    weights = {
        source: n % 3 + 1
        for n, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        size_per_weight = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def assert_near_targets(usage: list[dict], rows: list[tuple]) -> None:
    actual = Counter((row["doc_id"], row["size"], row["source"]) for row in usage)
    assert actual == Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in rows
    )
    sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    targets = compute_target_sizes(sizes)
    max_doc_size = max(row["size"] for row in usage)
    for row in usage:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["copies"] <= 3 * (row["size"] > 0)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_size
        for source, target in targets.items()
    )
    assert sizes.total() - max_doc_size < sampled_sizes.total() <= sizes.total()


def test_edge_cases_with_skewed_and_exhausted_sources(spark):
    rows = [
        (
            n,
            generate_text(n, 5 + n % 30),
            "hot" if n % 3 else ["Z", "é", "😀", "￿"][n % 4],
        )
        for n in range(600)
    ]
    rows += [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS, 1000)] + [
        (2000, "tiny", "b"),
        (2001, None, "empty"),
    ]
    rows += [rows[0], rows[0], (None, "no id", "Z"), (None, "no id either", "Z")]
    docs = with_conflicting_columns(documents(spark, rows), "epoch", "queue", "target")
    mixture = mix_sources(docs, cyclic_weights([1, 2, 3]))
    usage = collect_records(mixture.usage())
    mixed = collect_records(mixture.documents())
    assert_near_targets(usage, rows)
    assert [row["copies"] for row in usage if row["source"] == "b"] == [3]

    assert Counter(row["doc_id"] for row in mixed) == Counter(
        r["doc_id"] for r in usage for _ in range(r["copies"])
    )
    assert sorted(row["position"] for row in mixed) == list(
        range(len(mixed))
    ) and preserves_conflicting_columns(mixed)
    remixed = mix_sources(
        docs.repartition(2, "text"), cyclic_weights([1, 2, 3])
    ).documents()
    assert_rows(
        remixed.select("position", "text"),
        [(row["position"], row["text"]) for row in mixed],
    )


def test_every_prefix_matches_target_proportions(spark):
    rows = [(n, "word " * 10, "abc"[n % 3]) for n in range(900)] + [
        (900, generate_text(0, 100_000), "c")
    ]
    mixture = mix_sources(
        documents(spark, rows), named_weights({"a": 3, "b": 1}), budget_share=0.06
    )
    source_order = [
        row["source"]
        for row in sorted(
            collect_records(mixture.documents()), key=lambda row: row["position"]
        )
    ]
    assert len(source_order) == 654 and "c" not in source_order
    assert all(
        abs(source_order[:end].count("a") - 0.75 * end) <= 1
        for end in range(len(source_order))
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input(spark, rows):
    mixture = mix_sources(documents(spark, rows), cyclic_weights([1, 2, 3]))
    assert [(row.target, row.copies) for row in mixture.usage().collect()] == [
        (0.0, 0)
    ] * len(rows)
    assert mixture.documents().collect() == []


def test_corpus_mix_approximates_target_sizes(spark, medium_dir):
    usage = collect_records(queries.source_mix(spark, medium_dir))
    assert all(row["taken"] == row["size"] * row["copies"] for row in usage)
    assert_near_targets(
        usage,
        [
            (r["doc_id"], r["text"], r["source"])
            for r in read_rows(medium_dir, "documents")
        ],
    )

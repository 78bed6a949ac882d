"""Tests for BagMinHash signatures and near-duplicate clustering."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from mirsad.llm import near_dedup, queries
from mirsad.llm.bag_minhash import (
    parity_bitmap,
    shingle_bag,
    signatures,
    weighted_jaccard,
)
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_near_dedup(rows: list[tuple]) -> Counter:
    bags = [count_shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        smaller, larger = sorted((bags[i], bags[j]), key=len)
        overlap = (smaller & larger).total()
        if overlap and overlap / (smaller.total() + larger.total() - overlap) >= 0.8:
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    min_doc_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in clusters
    ]
    return Counter(
        (doc_id, text, class_id) for (doc_id, text), class_id in zip(rows, min_doc_ids)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("scale", [1, 7, 1_000])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(scale)
    shingles = np.sort(rng.integers(2**63, size=60).astype(np.uint64))
    left, right = (
        (subset, rng.integers(1, scale + 1, size=50))
        for subset in (shingles[:50], shingles[10:])
    )
    sigs = signatures([left, right], 20_000)
    assert np.mean(sigs[0] == sigs[1]) == pytest.approx(
        weighted_jaccard(left, right), abs=0.012
    )


def test_signatures_are_independent_of_batching():
    bags = [
        shingle_bag(text, 5)
        for text in (
            generate_text(1, 30_000),
            "short",
            "again " * 999,
            generate_text(2, 40),
        )
    ]
    assert np.array_equal(
        signatures(bags, 252), np.vstack([signatures([bag], 252) for bag in bags])
    )


def test_bitmap_hamming_distance_is_lower_bound_on_symmetric_difference():
    texts = [
        *(apply_random_edits(generate_text(1, 150), seed, seed) for seed in range(8)),
        "again " * 20,
        "again " * 31,
        generate_text(2, 5_000),
    ]
    for left, right in combinations(texts, 2):
        bitmaps = [
            parity_bitmap(shingle_bag(text, 5), 16).view(np.uint64)
            for text in (left, right)
        ]
        difference = (count_shingles(left) - count_shingles(right)).total() + (
            count_shingles(right) - count_shingles(left)
        ).total()
        assert (
            min(difference, 200) / 2
            < np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum()
            <= difference
        )


def test_edge_cases_match_brute_force(spark):
    long_text = generate_text(1, 40_000)
    base = generate_text(2, 200)
    passage = generate_text(3, 120)
    words = generate_text(4, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        apply_random_edits(long_text, 0, 300),
        long_text[: len(long_text) // 2] + generate_text(5, 20_000),
    ]
    texts += [apply_random_edits(base, seed, seed % 7) for seed in range(40)]
    texts += [f"{passage} {generate_text(seed, seed - 95)}" for seed in range(100, 140)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += ["again " * count for count in (50, 60, 100, 84, 400)]
    rows = [
        *enumerate(texts),
        (20, texts[20]),
        (None, base),
        (None, "only without an id"),
        (3_000, base.upper()),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "class_id", "keeper")
    expected = brute_force_near_dedup(rows)

    actual = collect_records(near_dedup.near_duplicate_classes(docs))
    assert (
        Counter((row["doc_id"], row["text"], row["class_id"]) for row in actual)
        == expected
    )
    deduplicated = collect_records(near_dedup.drop_near_duplicates(docs))
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        {class_id for _, _, class_id in expected}
    )
    assert (
        preserves_conflicting_columns(actual + deduplicated)
        and list(deduplicated[0]) == docs.columns
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each text verification call."""
    pair_counts = []
    original_verify = near_dedup._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    return pair_counts


def test_comparison_count_is_linear_for_skewed_groups(spark, compared):
    base = generate_text(1, 200)
    passage = generate_text(2, 150)
    texts = [*[base] * 300, *(apply_random_edits(base, n, 3) for n in range(400))]
    texts += [f"{passage} {generate_text(n, 50, 10**6)}" for n in range(10, 410)]
    actual = near_dedup.near_duplicate_classes(
        documents(spark, enumerate(texts))
    ).select("doc_id", "class_id")
    assert dict(actual.collect()) == {n: 0 if n < 700 else n for n in range(1_100)}
    assert sum(compared) < 12 * len(texts)


def test_sparse_cluster_without_hub_matches_brute_force(spark, compared, monkeypatch):
    monkeypatch.setattr(near_dedup, "_FIRST_LANE_WIDTH", 4)
    rows = [(n, apply_random_edits(generate_text(1, 120), n, 2)) for n in range(300)]
    actual = near_dedup.near_duplicate_classes(documents(spark, rows)).select(
        "doc_id", "text", "class_id"
    )
    assert Counter(map(tuple, actual.collect())) == brute_force_near_dedup(rows)
    assert len(compared) > 2 and sum(compared[1:]) < 10 * len(rows)


def test_empty_input(spark):
    assert near_dedup.near_duplicate_classes(documents(spark, [])).collect() == []


def test_corpus_matches_brute_force(spark, small_dir):
    expected = brute_force_near_dedup(
        [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    )
    actual = queries.near_duplicate_classes(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, class_id) for doc_id, _, class_id in expected
    )

"""Tests for I-Match fingerprints."""

from __future__ import annotations

import math
import random
from collections import Counter
from statistics import mean

import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mirsad.llm import queries
from mirsad.llm.fingerprints import (
    FAMILIES,
    SUBSETS_PER_FAMILY,
    build_lexicon,
    fingerprint,
    estimate_similarity,
)
from mirsad.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    documents,
    generate_text,
    collect_records,
    uses_python_workers,
    with_conflicting_columns,
)

TEXTS = [f"the {generate_text(seed, 300)}" for seed in range(120)]


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


def terms(text: str | None) -> set[int]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {to_signed_int64(xxh64_intdigest(word.encode(), 42)) for word in words}


def digest(subset: list[int]) -> int | None:
    state = 42
    for term in sorted(subset):
        state = xxh64_intdigest(term.to_bytes(8, "little", signed=True), state)
    return to_signed_int64(state) if subset else None


def brute_force_signatures(
    text: str | None, lexicon_terms: set[int]
) -> list[int | None]:
    selected_terms = list(terms(text) & lexicon_terms)
    selected_terms = selected_terms if len(selected_terms) >= 5 else list(terms(text))
    signatures = [
        (
            digest(selected_terms)
            if selected_terms
            else to_signed_int64(xxh64_intdigest((text or "").encode(), 42))
        )
    ]
    for family in range(FAMILIES):
        for level in range(SUBSETS_PER_FAMILY):
            subset = [
                term
                for term in selected_terms
                if (term >> family * SUBSETS_PER_FAMILY) % 2 ** (level + 1) == 2**level
            ]
            signatures.append(digest(subset))
    return signatures


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, enumerate(TEXTS)))


@pytest.fixture(scope="module")
def known(lexicon):
    return {row.term for row in lexicon.collect()}


def test_lexicon_selects_terms_within_idf_range(known):
    doc_frequencies = Counter(term for text in TEXTS for term in terms(text))
    assert known == {
        term
        for term, count in doc_frequencies.items()
        if count > 1 and math.log(len(TEXTS) / count) >= 1.5
    }
    assert known and not known & terms("the")


def test_signatures_match_brute_force_on_edge_cases(spark, lexicon, known):
    rows = [
        *enumerate([*TEXTS[:5], *EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (0, TEXTS[0]),
        (None, TEXTS[1]),
        (None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "signatures", "terms"
    ).withColumn("copy", F.col("text"))
    result = fingerprint(docs, lexicon)
    actual = collect_records(result)
    assert Counter((row["doc_id"], row["copy"]) for row in actual) == Counter(rows)
    assert all(
        row["signatures"] == brute_force_signatures(row["copy"], known)
        for row in actual
    )
    assert preserves_conflicting_columns(actual) and not uses_python_workers(result)


def test_similarity_ignores_noise_and_approximates_jaccard(spark, known):
    def compute_similarities(other_texts: list[str]) -> list[float]:
        pairs = [
            (brute_force_signatures(text, known), brute_force_signatures(other, known))
            for text, other in zip(TEXTS, other_texts)
        ]
        pairs_df = create_literal_df(
            spark, pairs, "left array<long>, right array<long>"
        )
        return [
            value
            for (value,) in pairs_df.select(
                estimate_similarity("left", "right")
            ).collect()
        ]

    assert set(
        compute_similarities(
            [f"{' '.join(reversed(text.upper().split()))} the typoo!" for text in TEXTS]
        )
    ) == {1.0}
    edited = [
        text[: len(text) * 2 // 3] + " " + generate_text(-n - 1000, 100)
        for n, text in enumerate(TEXTS)
    ]
    jaccard_scores = [
        len(terms(a) & terms(b) & known) / len((terms(a) | terms(b)) & known)
        for a, b in zip(TEXTS, edited)
    ]
    assert mean(compute_similarities(edited)) == pytest.approx(
        mean(jaccard_scores), abs=0.08
    )
    assert mean(compute_similarities(TEXTS[1:])) < 0.12


def test_exact_duplicates_do_not_change_lexicon(spark, known):
    docs = documents(spark, enumerate([*TEXTS, *[TEXTS[0]] * 60]))
    assert {row.term for row in build_lexicon(docs).collect()} == known


@pytest.mark.parametrize(("near", "exact"), [(60, 0), (120, 120), (480, 0)])
def test_lexicon_retains_terms_of_large_near_duplicate_cluster(spark, near, exact):
    # The typos and the edit are synthetic test data.
    duplicates = [
        f"{TEXTS[0].upper() if n % 2 else TEXTS[0]} typo{n}" for n in range(near)
    ]
    edited = f"{TEXTS[0][: len(TEXTS[0]) * 2 // 3]} {generate_text(1000, 100)}"
    lexicon = build_lexicon(
        documents(spark, enumerate([*TEXTS, *duplicates, *[TEXTS[1]] * exact]))
    )
    result = fingerprint(
        documents(spark, enumerate([TEXTS[0], edited, TEXTS[2], *duplicates])), lexicon
    )
    original_sigs, edited_sigs, unrelated_sigs, *duplicate_sigs = (
        row.signatures for row in result.orderBy("doc_id").collect()
    )
    assert duplicate_sigs == [original_sigs] * near
    signatures_df = create_literal_df(
        spark,
        [(original_sigs, edited_sigs, unrelated_sigs)],
        "own array<long>, edited array<long>, other array<long>",
    )
    edited_similarity, unrelated_similarity = signatures_df.select(
        estimate_similarity("own", "edited"), estimate_similarity("own", "other")
    ).first()
    assert edited_similarity > 0.25 > unrelated_similarity


def test_lexicon_retains_terms_of_heavily_edited_near_duplicates(spark, known):
    # Synthetic test data: each duplicate has typos in about 10% of its words.
    rng = random.Random(0)
    duplicates = [
        " ".join(
            f"{word}{n}" if rng.random() < 0.1 else word for word in TEXTS[0].split()
        )
        for n in range(120)
    ]
    actual_terms = {
        row.term
        for row in build_lexicon(
            documents(spark, enumerate([*TEXTS, *duplicates]))
        ).collect()
    }
    expected_terms = terms(TEXTS[0]) & known
    assert len(expected_terms & actual_terms) > 0.95 * len(
        expected_terms
    ) and not actual_terms & terms("the")


def test_falls_back_to_document_terms_when_few_are_in_lexicon(spark, lexicon):
    # The words and the typo are synthetic test data.
    text = " ".join(f"unseen{n}" for n in range(100))
    docs = documents(
        spark,
        enumerate(
            [text, text.upper(), f"{text} typoo", "other unseen words", "?!", "..."]
        ),
    )
    original, uppercase, mistyped, unrelated, punctuation, dots = (
        row.signatures for row in fingerprint(docs, lexicon).orderBy("doc_id").collect()
    )
    pairs = [
        (original, uppercase),
        (original, mistyped),
        (original, unrelated),
        (punctuation, dots),
    ]
    pairs_df = create_literal_df(spark, pairs, "left array<long>, right array<long>")
    similarities = [
        value
        for (value,) in pairs_df.select(estimate_similarity("left", "right")).collect()
    ]
    assert similarities == [1, pytest.approx(1, abs=0.1), 0, 0]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert fingerprint(docs, build_lexicon(docs)).collect() == []


def test_identical_documents_have_identical_fingerprints(spark, small_dir):
    texts = dict(
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    )
    fingerprints = dict(queries.document_fingerprints(spark, small_dir).collect())
    assert len({(texts[doc_id], fingerprints[doc_id]) for doc_id in texts}) == len(
        set(texts.values())
    )
    assert len(set(fingerprints.values())) > 0.9 * len(set(texts.values()))

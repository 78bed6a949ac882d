"""Tests for the co-trained quality classifier."""

from __future__ import annotations

from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from mirsad.llm import queries
from mirsad.llm.quality import CoTrainingConfig, co_train
from mirsad.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
FAST_CO_TRAINING = CoTrainingConfig(exchanges=1)


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return (
        generate_text(seed, 80).upper().replace(" ", "!! ")
        if seed % 2
        else f"{generate_text(seed, 1)} " * 90
    )


def test_classifies_held_out_documents_with_few_labels(spark, medium_dir):
    docs, labels = (
        queries.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    model = co_train(
        docs, labels.filter(~is_held_out), CoTrainingConfig(max_labelled=120)
    )
    predictions = collect_records(
        model.score(docs).join(labels.filter(is_held_out), "doc_id")
    )

    assert min(model.pseudo_labelled) > 100
    assert mean(row["keep"] for row in predictions if row["quality"] == 1) >= 0.98
    assert mean(not row["keep"] for row in predictions if row["quality"] == 0) >= 0.9
    assert mean((row["score"] - row["quality"]) ** 2 for row in predictions) < 0.02
    assert (
        mean((row["metadata_score"] >= 0.5) == row["quality"] for row in predictions)
        > 0.88
    )


def test_edge_case_documents_and_labels(spark):
    rows = [
        (
            n,
            generate_corrupted_text(n) if n % 3 == 0 else generate_text(n, 80),
            f"source{n % 4}",
            "en",
        )
        for n in range(150)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, generate_text(5, 200_000)),
        (2001, generate_text(5, 50) + generate_corrupted_text(1) * 400),
    ]
    edge_cases += [rows[1], rows[1], (None, generate_corrupted_text(999)), (None, None)]
    labels = [(n, int(n % 3 > 0)) for n in range(60)]
    labels += [(1, 1), (2, 0), (61, None), (None, 0), (5_000, 0), (1000, 1), (62, 7)]
    docs = with_conflicting_columns(
        documents(spark, rows + edge_cases), "score", "keep", "label", "scores"
    )
    model = co_train(
        docs,
        with_conflicting_columns(
            create_literal_df(spark, labels, LABELS_SCHEMA), "label"
        ),
        FAST_CO_TRAINING,
    )

    scored = collect_records(model.score(docs))
    assert Counter((row["doc_id"], row["text"]) for row in scored) == Counter(
        row[:2] for row in rows + edge_cases
    )
    assert preserves_conflicting_columns(scored) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    retained_ids = [row["doc_id"] for row in scored if row["keep"]]
    assert {n for n in retained_ids if n < 150} == {n for n in range(150) if n % 3}
    assert retained_ids.count(1) == 3 and 2001 not in retained_ids
    assert {row["score"] for row in scored if not (row["text"] or "").strip()} == {0}

    filtered = model.keep_good(docs)
    assert (
        filtered.schema.simpleString() == docs.schema.simpleString()
        and filtered.count() == len(retained_ids)
    )
    retrained_model = co_train(
        docs.repartition(2),
        create_literal_df(spark, labels[::-1], LABELS_SCHEMA),
        FAST_CO_TRAINING,
    )
    assert retrained_model.combination.weights == pytest.approx(
        model.combination.weights
    )


@pytest.mark.parametrize(
    "verdicts", [[], [(0, 1), (1, 1)]], ids=["no labels", "one class"]
)
def test_keeps_all_documents_without_negative_labels(spark, verdicts):
    docs = documents(spark, [(n, generate_text(n, 30)) for n in range(10)]).select(
        "doc_id", "text"
    )
    assert (
        co_train(
            docs, create_literal_df(spark, verdicts, LABELS_SCHEMA), FAST_CO_TRAINING
        )
        .keep_good(docs)
        .count()
        == 10
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        co_train(
            docs, create_literal_df(spark, [(1, 0)], LABELS_SCHEMA), FAST_CO_TRAINING
        )
        .score(docs)
        .collect()
        == []
    )

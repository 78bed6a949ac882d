"""End-to-end tests for the pipeline from raw documents to packed sequences."""

from __future__ import annotations

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from mirsad.llm import queries
from mirsad.llm.checkpoints import checkpoint
from mirsad.sources.tables import create_literal_df
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


def write_corpus(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "keep", "n_lines", "position"
    )
    docs.write.parquet((folder / "documents.parquet").path)
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        (folder / "labels.parquet").path
    )
    return folder.path


def test_each_stage_produces_expected_output(spark, folder):
    high_quality = {n: generate_text(n, 150) for n in range(90)} | {
        90: generate_text(90, 3_000)
    }
    # Synthetic texts, deliberately corrupted for the test.
    low_quality = {
        n: generate_text(n, 150).upper().replace(" ", "!! ") for n in range(100, 130)
    }
    duplicates = {
        200: high_quality[0],
        201: f"{high_quality[1]} more",
        202: high_quality[2],
    }
    texts = high_quality | low_quality | duplicates
    rows = [
        (n, f"{text}\nshared footer", ["a", "a", "a", "b", None][n % 5])
        for n, text in texts.items()
    ]
    rows += [rows[5], (300, None), (301, ""), (None, None)]
    data_dir = write_corpus(
        spark,
        folder,
        rows,
        [(n, int(n in high_quality)) for n in [*high_quality, *low_quality][::2]],
    )

    docs = raw_docs = queries.read_corpus_table(spark, data_dir)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == raw_docs.dtypes
        docs = checkpoint(stage(spark, docs, data_dir), "stage")
        results.append(collect_records(docs))
    filtered, cleaned, deduplicated, mixed, pieces = results

    assert sorted(row["doc_id"] for row in filtered) == sorted(
        [*high_quality, *duplicates, 5]
    )
    assert all(
        row["text"] == texts[row["doc_id"]] and row["n_chars"] == len(row["text"])
        for row in cleaned
    )
    assert len(cleaned) == len(filtered) and sorted(
        row["doc_id"] for row in deduplicated
    ) == list(high_quality)
    word_counts = Counter()
    for row in mixed:
        word_counts[row["source"]] += len(row["text"].split())
    assert word_counts["a"] < word_counts["b"] <= word_counts[
        None
    ] and preserves_conflicting_columns(mixed)

    tokenizer = Tokenizer.from_str(queries.training_vocabulary().definition)
    expected = Counter(
        (row["doc_id"], *indexed_token)
        for row in mixed
        for indexed_token in enumerate([*tokenizer.encode(row["text"]).ids, 2])
    )
    assert expected == Counter(
        (piece["doc_id"], *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )


def test_empty_input(spark, folder):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, folder, [], [])).collect() == []
    )

"""Tests for tokenization, document splitting and sequence packing."""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mirsad.llm import queries
from mirsad.llm.genetic import Island
from mirsad.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from mirsad.llm.tokens import Encoder, Vocabulary
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

VOCABULARY = queries.training_vocabulary()
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
ENCODER = Encoder(VOCABULARY)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "The",
    "'s",
    "7",
    ".",
    "é",
    " ",
    " ",
    "　",
    "😀",
    "<|endoftext|>",
]


def encode_token_ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def expected_pieces(rows: list[tuple], capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = encode_token_ids(text)
        starts = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids), capacity),
        ]
        for piece_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)])
        ):
            pieces[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(np.array(token_ids[start:end], "<u4").tobytes()),
            ] += 1
    return pieces


def validate_and_group_sequences(pieces: list[dict], capacity: int) -> list[list[dict]]:
    """Group pieces by sequence, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for parts in sequences.values():
        *offsets, total = accumulate((part["length"] for part in parts), initial=0)
        assert [part["offset"] for part in parts] == offsets and total <= capacity
    return list(sequences.values())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_fast_encoder_matches_tokenizer(text):
    assert VOCABULARY.merge_ranks and ENCODER.encode(text).tolist() == encode_token_ids(
        text
    )


def test_fast_encoder_matches_tokenizer_on_all_assigned_characters():
    assigned_chars = (
        chr(code_point)
        for code_point in range(0x110000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Co", "Cs")
    )
    for batch in batched(assigned_chars, 5_000):
        text = " ".join(f"{character}'s\n\n{character}1" for character in batch)
        assert ENCODER.encode(text).tolist() == encode_token_ids(text)


@pytest.mark.parametrize("unit", ["a", " ", "\n", "中"])
def test_encodes_long_runs_of_repeated_characters(unit):
    assert ENCODER.encode(unit * 200_000 + "x").tolist() == encode_token_ids(
        unit * 200_000 + "x"
    )


def test_encoder_falls_back_to_tokenizer_without_merge_ranks():
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=49407)
    expected_ids = (
        Tokenizer.from_str(vocabulary.definition)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert vocabulary.merge_ranks is None and Encoder(vocabulary).encode(
        "Two  Words"
    ).tolist() == [*expected_ids, 49407]


def test_genetic_algorithm_outperforms_best_fit_decreasing_on_triplets():
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, 40)
    second = rng.integers(251, 260, 40)
    island = Island(
        -np.sort(-np.concatenate([first, second, 1000 - first - second])), 1000, rng
    )
    initial_population = island.founders(4)
    best = island.evolve(initial_population, 4, 1_500)[0]
    assert np.bincount(best, island.lengths).max() <= 1000
    assert 40 <= island.cost(best)[0] < min(map(island.cost, initial_population))[0]


def test_edge_cases_are_split_packed_and_assembled(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        "a" + " a" * 62,
        *(generate_text(n, n % 40) for n in range(150)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id"), (None, None)]
    config = EvolutionConfig(pool_size=64, islands=2, epochs=2, children=10)
    pieces = split_into_pieces(
        with_conflicting_columns(documents(spark, rows), "ids", "length"),
        VOCABULARY,
        64,
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces, "offset", "piece_id"), 64, config
    )

    actual = collect_records(packed)
    piece_counts = Counter(
        (p["doc_id"], p["piece"], p["start"], p["length"], zlib.crc32(p["ids"]))
        for p in actual
    )
    assert piece_counts == expected_pieces(rows, 64) and preserves_conflicting_columns(
        actual
    )
    sequences = sorted(
        b"".join(part["ids"] for part in parts)
        for parts in validate_and_group_sequences(actual, 64)
    )
    assert (
        sorted(row["ids"] for row in collect_records(assemble_sequences(packed)))
        == sequences
    )
    assert (
        len(sequences) <= math.ceil(sum(piece["length"] for piece in actual) / 64) + 6
    )

    repacked = pack_pieces(
        split_into_pieces(documents(spark, rows[::-1], 2), VOCABULARY, 64), 64, config
    )
    assert (
        sorted(row["ids"] for row in collect_records(assemble_sequences(repacked)))
        == sequences
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a" + " a" * 6)]], ids=["no rows", "only full pieces"]
)
def test_input_without_partial_pieces(spark, rows):
    assert pack_pieces(
        split_into_pieces(documents(spark, rows), VOCABULARY, 4), 4
    ).count() == 2 * len(rows)


def test_corpus_sequence_count_is_near_lower_bound(spark, medium_dir):
    pieces = collect_records(queries.packed_pieces(spark, medium_dir))
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected_pieces(
        rows, 1024
    )
    lengths = [piece["length"] for piece in pieces]
    assert len(validate_and_group_sequences(pieces, 1024)) <= 1.02 * max(
        sum(lengths) / 1024, sum(length > 512 for length in lengths)
    )

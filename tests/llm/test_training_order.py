"""Tests for the keyed permutation and binary training shards."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from mirsad.llm import queries, training_order
from mirsad.llm.training_order import (
    RECORD_END,
    TokenShards,
    permute,
    write_training_shards,
)
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

VOCABULARY = queries.training_vocabulary()
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
SMALL_SHARD_OPTIONS = {"sequence_length": 32, "sequences_per_shard": 100}


def encode_token_ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def read_record(shards: TokenShards, slot: int) -> bytes:
    """Read one record without Spark, as a training data loader would."""
    shard, offset = shards.layout.locate(slot)
    (path,) = Path(shards.folder.path, "shards", f"shard={shard}").glob("part-*")
    record = np.fromfile(path, np.uint8, shards.layout.stride, offset=offset).tobytes()
    assert record.endswith(RECORD_END.encode())
    return record[: -len(RECORD_END)]


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 17, 1_000, 4_097])
def test_permutation_is_bijective(count):
    assert sorted(permute(np.arange(count), count, key=-5)) == list(range(count))


def test_permutation_is_deterministic_per_key_and_uncorrelated():
    indices = np.arange(20_000)
    first = permute(indices, 20_000, 1)
    second = permute(indices, 20_000, 2)
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    assert np.array_equal(permute(indices[500:600], 20_000, 1), first[500:600])
    assert len(set(permute(indices, 10**15, 1))) == 20_000


def test_edge_cases_round_trip_through_shard_files(spark, folder, monkeypatch):
    monkeypatch.setattr(training_order, "_BLOCK_BYTES", 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 10_000),
        *(generate_text(n, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (30, texts[30]), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows), "block", "slot", "ids")
    write_training_shards(
        docs_df, VOCABULARY, folder / "one", key=7, **SMALL_SHARD_OPTIONS
    )
    shards = TokenShards.open(folder / "one")
    records = [read_record(shards, slot) for slot in range(shards.layout.sequences)]

    actual_tokens = Counter()
    index = collect_records(shards.index())
    for entry in index:
        token_ids = iter(np.frombuffer(records[entry["slot"]], "<u2").tolist())
        start_offsets = defaultdict(int, {0: entry["start"]})
        for segment, (doc_id, length) in enumerate(
            zip(entry["doc_ids"], entry["lengths"])
        ):
            actual_tokens.update(
                (doc_id, start_offsets[segment] + offset, next(token_ids))
                for offset in range(length)
            )
        assert set(token_ids) <= {2}
    assert actual_tokens == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(encode_token_ids(text))
    )
    assert len(index) == len(records) and shards.layout.shards > 4

    resumed = sorted(
        (row["slot"], row["ids"])
        for row in collect_records(shards.read(first_slot=250))
    )
    assert resumed == list(enumerate(records))[250:]
    rerun_shards = write_training_shards(
        documents(spark, rows[::-1], 2),
        VOCABULARY,
        folder / "two",
        key=7,
        passes=1,
        **SMALL_SHARD_OPTIONS,
    )
    assert [
        read_record(rerun_shards, slot) for slot in range(rerun_shards.layout.sequences)
    ] == records
    with pytest.raises(FileExistsError):
        write_training_shards(docs_df, VOCABULARY, folder / "one")


def test_empty_input(spark, folder):
    shards = write_training_shards(documents(spark, []), VOCABULARY, folder / "none")
    assert (
        shards.layout.shards,
        shards.read().collect(),
        shards.index().collect(),
    ) == (0, [], [])


def test_training_shards_cover_entire_corpus(spark, small_dir):
    rows = collect_records(queries.training_shards(spark, small_dir))
    assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    texts = [row["text"] for row in read_rows(small_dir, "documents")]
    assert sum(row["n_tokens"] for row in rows) == sum(
        len(encode_token_ids(text)) for text in texts
    )

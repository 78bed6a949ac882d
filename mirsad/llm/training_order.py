"""Binary shards of token ids, pre-shuffled into training order.

Documents are hash-partitioned into blocks, and each block is tokenized into one stream and split into sequences. A
keyed Feistel permutation then assigns each sequence a global slot, and consecutive slots form a shard. A record holds
one sequence's token ids as little-endian unsigned integers, followed by the four bytes of ``RECORD_END``. Records
are fixed-size, so a trainer can resume from any slot with one division and one seek::

    <folder>/manifest.json             shard layout; written last as the completion marker
    <folder>/shards/shard=<n>/part-*   one file per shard
    <folder>/index                     Parquet index of the documents in each slot
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import evaluate_once, let, or_zero
from mirsad.llm.bag_minhash import mix64
from mirsad.llm.batches import map_to_rows
from mirsad.llm.checkpoints import checkpoint, releasing_shuffles
from mirsad.llm.ordering import shuffle_partitions
from mirsad.llm.tokens import Encoder, Vocabulary
from mirsad.sources.files import Location, append_writer
from mirsad.sources.scratch import scratch_scope
from mirsad.sources.tables import create_literal_df

RECORD_END = "SEQ\n"

# Cap the block count to bound the offsets table. Past the cap blocks grow, but they are streamed, not held in memory.
_MOST_BLOCKS = 2**18
_BLOCK_BYTES = 4 * 2**20
_FEISTEL_STEPS = 8
_SEQUENCE_SCHEMA = "block int, number long, doc_ids array<long>, start long, lengths array<int>, ids binary"


def permute(indices: np.ndarray, count: int, key: int) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(count)`` determined by ``key``.

    A Feistel network permutes the range rounded up to a power of four. Out-of-range values are permuted again until
    in range (cycle walking). See Black and Rogaway, "Ciphers with arbitrary finite domains" (CT-RSA 2002).
    """
    half_bits = max(1, math.ceil((count - 1).bit_length() / 2))
    mask = np.uint64(2**half_bits - 1)
    subkeys = mix64(
        mix64(np.array([key % 2**64], np.uint64))
        + np.arange(1, _FEISTEL_STEPS + 1, dtype=np.uint64)
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (mix64(right + subkey) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= count]
    return permuted.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Layout metadata for mapping a slot to its shard and byte offset."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    end_id: int
    key: int

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes + len(RECORD_END)

    @property
    def shards(self) -> int:
        return math.ceil(self.sequences / self.sequences_per_shard)

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard number and byte offset of a slot's record."""
        shard, record_index = divmod(slot, self.sequences_per_shard)
        return shard, record_index * self.stride


@dataclass(frozen=True)
class TokenShards:
    """A complete set of shards."""

    folder: Location
    layout: ShardLayout

    @classmethod
    def open(cls, folder: Location) -> TokenShards:
        manifest = folder / "manifest.json"
        return cls(
            folder, ShardLayout(**json.loads(manifest.read_bytes(manifest.size())))
        )

    def index(self) -> DataFrame:
        """Read the ``doc_ids`` in each ``slot``, their ``lengths``, and the first document's ``start`` offset."""
        return self.folder.spark.read.parquet((self.folder / "index").pattern)

    def read(self, first_slot: int = 0) -> DataFrame:
        """Read records starting at ``first_slot`` as ``slot``, ``shard``, ``byte_offset`` and ``ids``."""
        spark, layout = self.folder.spark, self.layout
        files = create_literal_df(spark, [], "content binary, shard long")
        if layout.shards:
            files = spark.read.load((self.folder / "shards").pattern, "binaryFile")
            files = files.withColumn("shard", F.col("shard").cast("long"))

        def split_records(content: Column) -> Column:
            starts = F.sequence(F.lit(1), F.length(content), F.lit(layout.stride))
            return F.transform(
                starts,
                lambda start: F.substring(
                    content, start, layout.stride - len(RECORD_END)
                ),
            )

        return (
            files.filter(F.col("shard") >= layout.locate(first_slot)[0])
            .select(
                "shard",
                F.posexplode(let(F.col("content"), split_records)).alias(
                    "place", "ids"
                ),
            )
            .withColumn(
                "slot", F.col("shard") * layout.sequences_per_shard + F.col("place")
            )
            .filter(F.col("slot") >= first_slot)
            .select(
                "slot",
                "shard",
                (F.col("place").cast("long") * layout.stride).alias("byte_offset"),
                "ids",
            )
        )


def _chunk_token_stream(
    documents: Iterable[tuple], length: int
) -> Iterator[list[tuple]]:
    """Split the token ids of consecutive documents into sequences, each a list of (doc_id, start, ids) segments."""
    segments, remaining = [], length
    for _, doc_id, ids in documents:
        start = 0
        while start < len(ids):
            segment = ids[start : start + remaining]
            segments.append((doc_id, start, segment))
            start = start + len(segment)
            remaining = remaining - len(segment)
            if not remaining:
                yield segments
                segments, remaining = [], length
    if segments:
        yield segments


def _build_sequences(
    docs: DataFrame, vocabulary: Vocabulary, length: int, id_bytes: int, key: int
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block, documents in groupby(
            Encoder(vocabulary).encode_rows(batches, "block", "doc_id"), itemgetter(0)
        ):
            for sequence_index, segments in enumerate(
                _chunk_token_stream(documents, length)
            ):
                doc_ids, starts, ids = zip(*segments)
                lengths = [len(segment) for segment in ids]
                padding = vocabulary.end_id.to_bytes(id_bytes, "little") * (
                    length - sum(lengths)
                )
                content = np.concatenate(ids).astype(f"<u{id_bytes}").tobytes()
                yield block, sequence_index, doc_ids, starts[
                    0
                ], lengths, content + padding

    total_bytes = docs.agg(or_zero(F.sum(or_zero(F.octet_length("text")) + 1))).first()[
        0
    ]
    num_blocks = min(max(1, math.ceil(total_bytes / _BLOCK_BYTES)), _MOST_BLOCKS)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    sorted_texts = (
        texts.withColumn("lot", F.xxhash64(F.lit(key), "doc_id", "text"))
        .withColumn("block", F.pmod("lot", F.lit(num_blocks)).cast("int"))
        .repartitionById(
            min(num_blocks, shuffle_partitions(docs.sparkSession)), "block"
        )
        .sortWithinPartitions("block", "lot", "doc_id")
    )
    return map_to_rows(sorted_texts, encode_partition, _SEQUENCE_SCHEMA)


def _with_slots(sequences: DataFrame, key: int) -> tuple[DataFrame, int]:
    """Add ``slot`` by indexing sequences in block order and permuting the indices. Also return the sequence count."""
    block_sizes = dict(sorted(sequences.groupBy("block").count().collect()))
    *offsets, num_sequences = accumulate(block_sizes.values(), initial=0)
    block_offsets = create_literal_df(
        sequences.sparkSession, zip(block_sizes, offsets), "block int, first long"
    )

    @F.arrow_udf("long")
    def compute_slots(indices: pa.Array) -> pa.Array:
        return pa.array(permute(indices.to_numpy(), num_sequences, key))

    slot = evaluate_once(compute_slots(F.col("first") + F.col("number")))
    return (
        sequences.join(F.broadcast(block_offsets), "block").withColumn("slot", slot),
        num_sequences,
    )


def _write_shards(
    slotted: DataFrame, folder: Location, layout: ShardLayout, shards: range
) -> None:
    """Write shards with Spark's text writer, which preserves bytes and commits each file once on any file system."""
    num_partitions = min(len(shards), shuffle_partitions(folder.spark))
    records = (
        slotted.withColumn("shard", F.expr(f"slot div {layout.sequences_per_shard}"))
        .filter(F.col("shard").between(shards[0], shards[-1]))
        .repartitionById(num_partitions, (F.col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("ids").cast("string"))
    )
    with releasing_shuffles(folder.spark):
        append_writer(records).partitionBy("shard").text(
            folder.path, compression="none", lineSep=RECORD_END
        )


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: Location,
    *,
    sequence_length: int = 1024,
    sequences_per_shard: int = 8192,
    key: int = 0,
    passes: int = 4,
) -> TokenShards:
    """Tokenize all documents without truncation and write them to an empty folder, shuffled by ``key``.

    Every document ends with the end-of-document id, so a null or empty text yields only that id. The same id pads
    the last sequence of each block. Long documents span multiple sequences. Duplicate rows are kept, null document
    ids are indexed as null, and extra columns are ignored. The output bytes depend only on the rows and arguments,
    not on the partitioning. Shards are written in ``passes``, each of which shuffles only its own shards' tokens.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    id_bytes = 2 if vocabulary.size <= 2**16 else 4
    with scratch_scope():
        sequences = checkpoint(
            _build_sequences(docs, vocabulary, sequence_length, id_bytes, key),
            "sequences",
        )
        slotted, num_sequences = _with_slots(sequences, key)
        layout = ShardLayout(
            num_sequences,
            sequence_length,
            sequences_per_shard,
            id_bytes,
            vocabulary.end_id,
            key,
        )
        (folder / "shards").make_folder()
        shards_per_pass = max(1, math.ceil(layout.shards / passes))
        for start in range(0, layout.shards, shards_per_pass):
            _write_shards(
                slotted,
                folder / "shards",
                layout,
                range(layout.shards)[start : start + shards_per_pass],
            )
        slotted.select("slot", "doc_ids", "start", "lengths").write.parquet(
            (folder / "index").path
        )
    (folder / "manifest.json").write_text(json.dumps(asdict(layout), indent=2))
    return TokenShards(folder, layout)

"""Best-fit packing of documents into training sequences, using an island-model grouping genetic algorithm.

Only documents longer than a sequence are split. Pieces shorter than a sequence are ranked by length and assigned
to pools round-robin, so every pool has a similar length distribution. Several islands evolve packings for each
pool in parallel tasks. Between epochs, a shuffle migrates each island's best packing to its neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirsad.llm.batches import map_to_rows
from mirsad.llm.checkpoints import checkpoint, checkpoint_result
from mirsad.llm.columns import unpack_row, pack_row
from mirsad.llm.genetic import Island
from mirsad.llm.ordering import GlobalOrder, shuffle_partitions
from mirsad.llm.tokens import Encoder, Vocabulary

_ISLAND_SCHEMA = (
    "pool long, island int, lengths array<int>, population array<binary>, bins int"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``pool_size`` caps the pieces per island; ``children`` is offspring per epoch."""

    pool_size: int = 4096
    islands: int = 4
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize whole documents and split them into pieces of ``capacity`` tokens. The first piece may be shorter.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` within the document, ``length``, and
    ``ids`` as little-endian 32-bit integers. Empty or null text yields one piece holding only the end token.
    Duplicate rows yield duplicate pieces, a null ``doc_id`` is preserved, and other columns are dropped.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, ids in Encoder(vocabulary).encode_rows(batches, "doc_id"):
            for piece, (start, end) in enumerate(
                pairwise([0, *reversed(range(len(ids), 0, -capacity))])
            ):
                yield doc_id, piece, start, end - start, ids[start:end].astype(
                    "<u4"
                ).tobytes()

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return map_to_rows(
        texts,
        split_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _run_epoch(
    islands: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve every island for one epoch. The RNG is seeded per pool, island and epoch, so retries are deterministic."""

    def evolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            (row,) = state.to_pylist()
            rng = np.random.default_rng(
                [config.seed, row["pool"], row["island"], epoch]
            )
            island = Island(np.array(row["lengths"]), capacity, rng)
            parents = [
                np.frombuffer(packing, np.int32) for packing in row["population"]
            ]
            parents = parents or island.founders(config.population)
            survivors = island.evolve(parents, config.population, config.children)
            row |= {
                "population": [packing.tobytes() for packing in survivors],
                "bins": island.cost(survivors[0])[0],
            }
            yield pa.RecordBatch.from_pylist(
                [row], state.schema.append(pa.field("bins", pa.int32()))
            )

    return islands.select("pool", "island", "lengths", "population").mapInArrow(
        evolve_batches, _ISLAND_SCHEMA
    )


def _migrate(islands: DataFrame, num_islands: int, num_partitions: int) -> DataFrame:
    """Copy each island's best packing into the population of the next island in its pool (ring topology)."""
    residents = F.struct("island", "population")
    elite = F.struct(
        ((F.col("island") + 1) % num_islands).alias("island"),
        F.slice("population", 1, 1).alias("population"),
    )
    return (
        islands.select("pool", "lengths", F.inline(F.array(residents, elite)))
        .repartition(num_partitions, "pool", "island")
        .groupBy("pool", "island")
        .agg(
            F.first("lengths").alias("lengths"),
            F.sort_array(F.flatten(F.collect_list("population"))).alias("population"),
        )
    )


def _compute_placements(
    pieces: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` for each ``piece_id``."""
    order = GlobalOrder(pieces)
    num_pools = max(1, math.ceil(order.count / config.pool_size))
    pools = checkpoint(
        order.number(pieces)
        .groupBy((F.col("rank") % num_pools).alias("pool"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "piece_id", "length"))).alias(
                "pieces"
            )
        )
        .select(
            "pool",
            "pieces.piece_id",
            F.col("pieces.length").cast("array<int>").alias("lengths"),
        ),
        "pools",
    )

    num_partitions = min(
        shuffle_partitions(pieces.sparkSession), num_pools * config.islands
    )
    islands = pools.select(
        "pool", "lengths", F.explode(F.lit(list(range(config.islands)))).alias("island")
    )
    islands = islands.repartition(num_partitions, "pool", "island").withColumn(
        "population", F.array().cast("array<binary>")
    )
    islands = _run_epoch(islands, 0, capacity, config)
    for epoch in range(1, config.epochs):
        islands = _run_epoch(
            _migrate(islands, config.islands, num_partitions), epoch, capacity, config
        )

    @F.arrow_udf("array<int>")
    def decode_bins(packings: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(packing, np.int32) for packing in packings.to_pylist()],
            pa.list_(pa.int32()),
        )

    best_packing = F.min_by(F.col("population")[0], F.struct("bins", "island"))
    best_by_pool = (
        islands.groupBy("pool")
        .agg(best_packing.alias("packing"))
        .select("pool", decode_bins("packing").alias("bin"))
    )
    assignments = pools.join(best_by_pool, "pool").select(
        "pool", F.posexplode(F.arrays_zip("piece_id", "lengths", "bin"))
    )
    sequence_window = Window.partitionBy("pool", "col.bin").orderBy("pos")
    return assignments.select(
        "col.piece_id",
        F.first("col.piece_id").over(sequence_window).alias("sequence_id"),
        (F.sum("col.lengths").over(sequence_window) - F.col("col.lengths")).alias(
            "offset"
        ),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` within that sequence to rows from :func:`split_into_pieces`.

    Every row, including duplicates, is placed exactly once. Ties in length are broken by ``doc_id`` and ``piece``.
    The grouping into sequences does not depend on input partitioning, but the sequence ids are arbitrary.
    Full-length pieces form their own sequences and are never shuffled.
    """
    pieces = checkpoint(
        pieces.select(
            pack_row(pieces),
            "length",
            F.struct((-F.col("length")).alias("room"), "doc_id", "piece").alias(
                "sort_key"
            ),
            F.monotonically_increasing_id().alias("piece_id"),
        ),
        "pieces",
    )
    is_full = F.col("length") >= capacity
    full_pieces = pieces.filter(is_full).withColumns(
        {"sequence_id": F.col("piece_id"), "offset": F.lit(0).cast("long")}
    )
    short_pieces = pieces.filter(~is_full)
    placements = checkpoint_result(
        pieces.sparkSession,
        "places",
        lambda: _compute_placements(short_pieces.drop("row"), capacity, config),
    )
    return unpack_row(
        full_pieces.unionByName(short_pieces.join(placements, "piece_id")),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )

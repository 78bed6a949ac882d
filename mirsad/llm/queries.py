"""Queries that run each corpus operator with production settings, given a session and a directory of Parquet tables.

When an operator outputs text, token ids or files, the query returns their digests.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad.functions.columns import or_empty
from mirsad.llm import (
    fingerprints,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
    search,
    sharding,
)
from mirsad.llm.tokens import Vocabulary
from mirsad.llm.training_order import write_training_shards
from mirsad.sources.files import Location
from mirsad.sources.scratch import scratch_folder

SEQUENCE_LENGTH = 1024
COMMON_LINE_DOCUMENTS = 10
SOURCE_WEIGHTS = (1, 2, 3)
PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(Location(spark, f"{data_dir}/{name}.parquet").pattern)


@cache
def training_vocabulary() -> Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary from ``TOKENIZER_DIR``, with end-of-document id 2."""
    return Vocabulary.load("byte_bpe_50k.json", end_id=2)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the I-Match fingerprint of every document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    fingerprinted = fingerprints.fingerprint(docs, fingerprints.build_lexicon(docs))
    return fingerprinted.select(
        "doc_id", fingerprints.format_signatures("signatures").alias("fingerprint")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's placement with a checksum of its token ids."""
    pieces = packing.split_into_pieces(
        read_corpus_table(spark, data_dir), training_vocabulary(), SEQUENCE_LENGTH
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, SEQUENCE_LENGTH).select(*PIECE_COLUMNS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality scores and ``keep`` flag from a classifier co-trained on ``labels``."""
    docs = read_corpus_table(spark, data_dir)
    model = quality.co_train(docs, read_corpus_table(spark, data_dir, "labels"))
    return model.score(docs).select(
        "doc_id", "keep", "score", "text_score", "metadata_score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a digest of the remaining text."""
    cleaned = line_dedup.drop_repeated_lines(
        read_corpus_table(spark, data_dir), COMMON_LINE_DOCUMENTS
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
),
judged AS (SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, clustered by source, language and length."""
    size = (F.octet_length(or_empty("text")) + 16).cast("long")
    sharded = sharding.assign_shards(
        read_corpus_table(spark, data_dir), ["source", "lang", "n_chars"], 40, size
    )
    return sharded.select(
        "doc_id",
        size.alias("size"),
        F.crc32(or_empty("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id among its exact and near duplicates (5-word shingles, similarity 0.8)."""
    docs = read_corpus_table(spark, data_dir)
    return near_dedup.near_duplicate_classes(docs).select("doc_id", "class_id")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to scratch space as shuffled binary shards, then read back every record."""
    docs = read_corpus_table(spark, data_dir)
    output_dir = scratch_folder(spark, "token-shards")
    shards = write_training_shards(
        docs, training_vocabulary(), output_dir, sequence_length=SEQUENCE_LENGTH
    )
    records = shards.read().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    n_tokens = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda total, length: total + length
    )
    return records.join(shards.index(), "slot").withColumn("n_tokens", n_tokens)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 50, return the top five other quantized embeddings by inner product."""
    vectors = search.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), scale=256
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling 1, 2, 3 and at most three epochs per source."""
    mixture = mixing.mix_sources(
        read_corpus_table(spark, data_dir), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixture.usage().select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base PII kind, a digest of those spans, and all spans as a string."""
    base_kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return personal_data.find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

"""Pipeline from raw documents to packed training sequences: filter, deduplicate lines and documents, mix, pack.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad.llm import line_dedup, mixing, near_dedup, packing, quality, queries
from mirsad.llm.checkpoints import checkpoint_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on the documents and the ``labels`` table."""
    model = quality.co_train(docs, queries.read_corpus_table(spark, sf_dir, "labels"))
    return model.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``."""
    cleaned = line_dedup.drop_repeated_lines(
        docs, queries.COMMON_LINE_DOCUMENTS, with_counts=False
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting one row each time a document is sampled."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS)
    ).documents(with_order=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence."""
    chunks = packing.split_into_pieces(
        docs, queries.training_vocabulary(), queries.SEQUENCE_LENGTH
    )
    packed = packing.pack_pieces(chunks, queries.SEQUENCE_LENGTH)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        *queries.PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory.

    The first stage drops null and blank texts, the third drops duplicate rows, and the fourth drops documents with
    no remaining lines. Null sources, languages and IDs are treated as ordinary values. Extra columns pass through
    every stage except the last, and empty input produces empty output.
    """
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs

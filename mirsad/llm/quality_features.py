"""Fixed-length feature vectors for the text and metadata views used by the quality classifiers."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from mirsad.functions.columns import or_empty

_TRIGRAM_BITS = 7
_TAG_SLOTS = 32

# Unlisted bytes fall into an extra "other" class. Non-ASCII bytes are grouped with the lowercase letters.
_BYTE_CLASSES = (
    bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)]),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t\r\n",
    b".,;:'\"()-",
    b"!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES) if byte in members),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)

# Page metrics are scaled to about [0, 1] and encoded as linear splines on these knots to allow non-linear effects.
_KNOTS = np.linspace(0, 1, 16)
_NUM_PAGE_METRICS = 6

TEXT_FEATURE_DIM = 2**_TRIGRAM_BITS + _NUM_BYTE_CLASSES**2 + 2
METADATA_FEATURE_DIM = _TAG_SLOTS + _NUM_PAGE_METRICS * len(_KNOTS)


def _sqrt_frequencies(codes: np.ndarray, num_buckets: int) -> np.ndarray:
    return np.sqrt(np.bincount(codes, minlength=num_buckets) / max(len(codes), 1))


def _text_view(text: bytes, words: list[bytes]) -> np.ndarray:
    """Compute content features: hashed byte trigrams, byte-class bigrams and word repetition rates."""
    byte_values = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    trigrams = (
        byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    ) * np.uint32(2654435761) >> 32 - _TRIGRAM_BITS
    byte_classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    repeat_counts = len(words) - len(set(words)), sum(
        map(bytes.__eq__, words, words[1:])
    )
    return np.concatenate(
        [
            _sqrt_frequencies(trigrams, 2**_TRIGRAM_BITS) / 2,
            _sqrt_frequencies(
                byte_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes[1:],
                _NUM_BYTE_CLASSES**2,
            ),
            np.array(repeat_counts) / max(len(words), 1),
        ]
    )


def _metadata_view(
    text: bytes, num_words: int, compressed_size: int, tags: list[str]
) -> np.ndarray:
    """Compute crawl metadata features from a page's tags, its byte, word and line counts, and its compressed size."""
    size = len(text) + 1
    num_words = num_words + 1
    num_lines = text.count(b"\n") + 1
    scaled_counts = np.log2([size, num_lines, size / num_lines, size / num_words]) / [
        20,
        12,
        14,
        5,
    ]
    metrics = np.clip(
        [*scaled_counts, compressed_size / size, compressed_size / num_words / 8], 0, 1
    )
    knot_weights = np.maximum(0, 1 - np.abs(metrics[:, None] - _KNOTS) / _KNOTS[1])
    tag_buckets = [
        zlib.crc32(f"{index}:{tag}".encode()) % _TAG_SLOTS
        for index, tag in enumerate(tags)
    ]
    return (
        np.concatenate(
            [
                np.bincount(np.array(tag_buckets, int), minlength=_TAG_SLOTS),
                knot_weights.ravel(),
            ]
        )
        / 4
    )


def extract_features(tag_columns: list[str]) -> Column:
    """Return the text view of the full ``text`` followed by the metadata view, serialized as float16 bytes."""

    @F.arrow_udf("binary")
    def featurize(texts: pa.Array, tags: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        vectors = []
        for value, doc_tags in zip(texts, tags.to_pylist()):
            text = value.as_py()
            words = text.split()
            metadata = _metadata_view(
                text, len(words), len(compressor.compress(text)), doc_tags
            )
            vectors.append(
                np.concatenate([_text_view(text, words), metadata])
                .astype(np.float16)
                .tobytes()
            )
        return pa.array(vectors, pa.binary())

    tags = F.array(*(F.col(name).cast("string") for name in tag_columns)).cast(
        "array<string>"
    )
    return featurize(or_empty("text").cast("binary"), tags)


def decode_views(vectors: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Decode the output of :func:`extract_features` into the text and metadata feature matrices."""
    matrix = np.frombuffer(b"".join(vectors.to_pylist()), np.float16).reshape(
        -1, TEXT_FEATURE_DIM + METADATA_FEATURE_DIM
    )
    return np.split(matrix.astype(float), [TEXT_FEATURE_DIM], axis=1)

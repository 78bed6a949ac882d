"""Tokenization of full documents for the packing and shard-writing jobs.

The ``tokenizers`` library is the reference implementation. For a plain byte-level BPE, ``tiktoken`` computes the
same ids from the same merges ten times faster, so it is used whenever the two are guaranteed to agree on a text.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# The regex that the byte-level pre-tokenizer uses to split text into words.
_PRETOKENIZE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)

_NON_LATIN = re.compile(r"[^\x00-ɏ]")
_LONG_RUN = 2_000


def _merge_ranks(config: dict, tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is a plain BPE that merges lowest id first."""
    model = config["model"]
    required_options = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    if (
        config["normalizer"]
        or not required_options.items() <= (config["pre_tokenizer"] or {}).items()
    ):
        return None
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    ):
        return None
    merged = ("".join(pair).replace(" ", "") for pair in model["merges"])
    tokens = [*map(chr, [*_PRINTABLE_BYTES, *_CHAR_TO_BYTE]), *merged]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[0x100:] != sorted(set(ids[0x100:])):
        return None
    if any(len(tokenizer.model.tokenize(token)) != 1 for token in tokens):
        return None
    return {
        token.translate(_CHAR_TO_BYTE).encode("latin-1"): token_id
        for token, token_id in zip(tokens, ids)
    }


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in the ``tokenizers`` JSON format, plus the end-of-document token id.

    It is serialized with the tasks, so only the submitting machine needs the tokenizer file.
    """

    definition: str
    end_id: int
    size: int
    added_tokens: tuple[str, ...]
    merge_ranks: dict[bytes, int] | None

    @classmethod
    def load(cls, file_name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
            encoding="utf-8"
        )
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        added_tokens = tuple(token["content"] for token in config["added_tokens"])
        size = max(end_id, *tokenizer.get_vocab().values()) + 1
        return cls(
            definition, end_id, size, added_tokens, _merge_ranks(config, tokenizer)
        )


class Encoder:
    """Encodes texts to token ids within a single task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._vocabulary.merge_ranks,
            special_tokens={},
        )

    def _is_ordinary(self, text: str) -> bool:
        """Check whether a text is safe for the ``tiktoken`` fast path.

        It must have no added tokens, no unassigned code points (which the libraries may classify differently),
        and no very long words or whitespace runs.
        """
        chunks = (
            text[end - _LONG_RUN : end]
            for end in range(_LONG_RUN, len(text), _LONG_RUN)
        )
        non_latin_chars = () if text.isascii() else set(_NON_LATIN.findall(text))
        return (
            not any(token in text for token in self._vocabulary.added_tokens)
            and all(
                unicodedata.category(character) != "Cn" for character in non_latin_chars
            )
            and all(" " in chunk and not chunk.isspace() for chunk in chunks)
        )

    def encode(self, text: str | None) -> np.ndarray:
        """Encode the full text as uint32 token ids and append the end-of-document id."""
        text = text or ""
        if self._vocabulary.merge_ranks and self._is_ordinary(text):
            ids = self._fast.encode_to_numpy(text, disallowed_special=())
        else:
            ids = np.array(
                self._general.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            )
        return np.append(ids, np.uint32(self._vocabulary.end_id))

    def encode_rows(
        self, batches: Iterable[pa.RecordBatch], *columns: str
    ) -> Iterator[tuple]:
        """Yield each row's values for ``columns``, followed by the token ids of its ``text``."""
        for batch in batches:
            texts = (text.as_py() for text in batch["text"])
            yield from zip(
                *(batch[name].to_pylist() for name in columns), map(self.encode, texts)
            )

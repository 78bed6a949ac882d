"""Extract and normalize tender notice text from schemaless JSON records.

These are the only Python UDFs in tender triage. Spark has no Unicode normalization or case folding, and its
JSON functions cannot traverse arbitrarily nested values in document order or preserve number formatting.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from mirsad.functions.json_text import is_json_object
from mirsad.functions.strict_json import StrictDecoder

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Record keys shared by all scrapers: source portal, reference number and unmapped fields.
PORTAL_FIELD = "_source"
REFERENCE_FIELD = "Reference"
RAW_FIELDS = "Raw Fields"

# Punctuation that separates words in a match key. Periods and ampersands remain part of the word.
_SEPARATORS = "_-/\\|(),:;"
_ALEF_MAQSURA = "\u0649"
_YA = "\u064a"
_TATWEEL = "\u0640"

# Candidate combining marks. Skips ASCII and Arabic letters, which make up most text and are never combining.
_MAYBE_COMBINING = re.compile(r"[^\x00-\x7f\u0620-\u064a]")

# JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
_SURROGATE = re.compile(r"[\ud800-\udfff]")
_UNICODE_ESCAPES = re.compile(r"\\\\|(?:\\u[0-9a-fA-F]{4})+")

_PART_TYPES = {
    "title": "string",
    "title_field": "string",
    "title_key": "string",
    "context": "string",
    "context_key": "string",
    "piece_count": "int",
    "text_key": "string",
    "portal": "string",
    "evidence": "string",
    "evidence_key": "string",
    "unescaped": "string",
    "open_context_key": "string",
    "has_text": "boolean",
    "field_count": "int",
    "reference": "string",
}


def match_key(text: str) -> str:
    """Normalize case, accents, ligatures, hamza and separators for text matching."""
    if not text.isascii():
        text = (
            unicodedata.normalize("NFKD", text)
            .replace(_ALEF_MAQSURA, _YA)
            .replace(_TATWEEL, "")
        )
        for mark in filter(unicodedata.combining, set(_MAYBE_COMBINING.findall(text))):
            text = text.replace(mark, "")
    for separator in _SEPARATORS:
        text = text.replace(separator, " ")
    return " ".join(text.casefold().split())


def match_keys(text: Column | str) -> Column:
    """Apply :func:`match_key` to a column, treating null as an empty string."""

    @F.pandas_udf("string")
    def normalize_texts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: match_key(value or ""))

    return normalize_texts(text)


def _decode_unicode_escapes(escapes: re.Match) -> str:
    decoded = json.dumps(json.loads(f'"{escapes[0]}"'), ensure_ascii=False)[1:-1]
    return escapes[0] if _SURROGATE.search(decoded) else decoded


def _flatten_scalars(values: Iterable[object]) -> list[str]:
    """Flatten nested values into trimmed, non-blank strings, depth first in document order."""
    texts = []
    stack = list(values)[::-1]
    while stack:
        value = stack.pop()
        if isinstance(value, (str, bool)):
            texts.append(str(value).strip())
        elif value:
            stack.extend(reversed(value.values() if isinstance(value, dict) else value))
    return [text for text in texts if text]


@dataclass(frozen=True)
class RecordLayout:
    """Field mapping for a record's title, its context, and the evidence supporting each portal's prior."""

    title_fields: Sequence[str]
    context_fields: Sequence[str]
    evidence_fields: Mapping[str, str | None]


class _Notice:
    """A parsed tender notice with lazily computed derived fields."""

    def __init__(self, record: str, fields: dict, layout: RecordLayout):
        self.record = record
        self.fields = fields
        self.layout = layout
        self.title_field, self.title = None, ""
        for name in filter(fields.__contains__, layout.title_fields):
            if isinstance(fields[name], (str, bool)) and (
                text := str(fields[name]).strip()
            ):
                self.title_field, self.title = name, text
                break

    def _string(self, name: str | None) -> str:
        value = self.fields.get(name)
        return value if type(value) is str else ""

    @cached_property
    def pieces(self) -> list[str]:
        raw_fields = self.fields.get(RAW_FIELDS)
        context_values = (
            self.fields[name]
            for name in self.layout.context_fields
            if name in self.fields
        )
        return _flatten_scalars(
            [
                self.title,
                *context_values,
                raw_fields if isinstance(raw_fields, dict) else None,
            ]
        )

    @property
    def piece_count(self) -> int:
        return len(self.pieces)

    @property
    def context(self) -> str:
        return " | ".join(self.pieces)

    @property
    def title_key(self) -> str:
        return match_key(self.title)

    @property
    def context_key(self) -> str:
        return match_key(self.context)

    @property
    def open_context_key(self) -> str | None:
        return None if self.portal in self.layout.evidence_fields else self.context_key

    @property
    def has_text(self) -> bool:
        return bool(self.title or self.pieces)

    @property
    def field_count(self) -> int:
        return len(self.fields)

    @property
    def reference(self) -> str | None:
        value = self.fields.get(REFERENCE_FIELD)
        return value if type(value) is str else None

    @property
    def text_key(self) -> str | None:
        text = self.title or self.context
        return match_key(text) if text else None

    @property
    def portal(self) -> str:
        return self._string(PORTAL_FIELD).strip().casefold()

    @property
    def evidence(self) -> str:
        return self._string(self.layout.evidence_fields.get(self.portal))

    @property
    def evidence_key(self) -> str:
        return match_key(self.evidence)

    @property
    def unescaped(self) -> str | None:
        return (
            _UNICODE_ESCAPES.sub(_decode_unicode_escapes, self.record)
            if "\\u" in self.record
            else None
        )


def notice_parts(
    record: Column | str, layout: RecordLayout, field_names: Sequence[str]
) -> Column:
    """Return a struct of ``is_object`` and the requested fields, which are null unless the record is a JSON object.

    * ``title``: the first non-blank scalar in a title field, or ''; ``title_field`` is that field's name.
    * ``context``: the title and all scalars under the context and raw fields; ``piece_count`` counts them.
    * ``portal``: the case-folded portal name; ``evidence`` is the value of that portal's evidence field.
    * ``title_key``, ``context_key``, ``evidence_key``: the corresponding values normalized by :func:`match_key`.
    * ``text_key``: the normalized title, falling back to the context. Used as classifier input.
    * ``open_context_key``: ``context_key``, or null for portals in the layout, whose context is never read.
    * ``has_text``: whether the context is non-empty.
    * ``field_count``: the number of distinct top-level keys.
    * ``reference``: the notice's reference number.
    * ``unescaped``: the record with Unicode escapes decoded, or null if it has none.
    """

    def parse_record(decoder: StrictDecoder, text: str | None) -> tuple:
        try:
            fields = decoder.decode(text or "")
        except ValueError:
            fields = None
        if not isinstance(fields, dict):
            return (False, *[None] * len(field_names))
        notice = _Notice(text, fields, layout)
        values = [getattr(notice, name) for name in field_names]
        if "\\ud" in text or "\\uD" in text:
            values = [
                _SURROGATE.sub("\ufffd", value) if type(value) is str else value
                for value in values
            ]
        return (True, *values)

    @F.pandas_udf(
        ", ".join(
            [
                "is_object boolean",
                *(f"{name} {_PART_TYPES[name]}" for name in field_names),
            ]
        )
    )
    def read_notices(records: pd.Series) -> pd.DataFrame:
        decoder = StrictDecoder()
        return pd.DataFrame(
            [parse_record(decoder, text) for text in records],
            columns=["is_object", *field_names],
            dtype=object,
        )

    return read_notices(record)


def is_object(column: str) -> Column:
    """Check whether the text is a JSON object.

    Python only reparses records that Spark rejects, since they may be valid but exceed its nesting limit.
    """
    fallback_input = F.when(is_json_object(column), "{}").otherwise(F.col(column))
    return notice_parts(fallback_input, RecordLayout([], [], {}), [])["is_object"]

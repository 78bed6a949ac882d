"""Column functions for whitespace cleanup, Arabic spelling normalization and tokenization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirsad.functions.columns import or_empty

# Unicode whitespace and the four ASCII separators. Java's \s alone would miss no-break spaces.
WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Letters used interchangeably (alef forms, alef maqsura, ta marbuta) and their normalized forms.
_VARIANT_LETTERS = "\u0622\u0623\u0625\u0649\u0629"
_PLAIN_LETTERS = "\u0627\u0627\u0627\u064a\u0647"

# Tatweel and diacritics, which can be removed without changing the word.
_DIACRITICS_AND_TATWEEL = "\u0640\u064b\u064c\u064d\u064e\u064f\u0650\u0651\u0652"

# Latin and Arabic punctuation that ends a clause.
CLAUSE_PUNCTUATION = ".,!?;:\u060c\u061b\u061f\n"


def collapse_whitespace(text: Column | str) -> Column:
    """Replace consecutive whitespace with a single space and trim both ends. Nulls are preserved."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE}+", " "))


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    non_whitespace = f"[^{WHITESPACE}]"
    return F.regexp_extract(text, f"(?s){non_whitespace}(?:.*{non_whitespace})?", 0)


def normalize_spelling(text: Column | str) -> Column:
    """Replace Arabic letter variants with their normalized forms. Returns an empty string for null."""
    return F.translate(or_empty(text), _VARIANT_LETTERS, _PLAIN_LETTERS)


def normalize_for_lookup(text: Column | str) -> Column:
    """Normalize spelling, lowercase ASCII and remove diacritics and tatweel for lexicon lookups."""
    return F.translate(
        text,
        string.ascii_uppercase + _VARIANT_LETTERS + _DIACRITICS_AND_TATWEEL,
        string.ascii_lowercase + _PLAIN_LETTERS,
    )


def tokenize_words(text: Column | str) -> Column:
    """Split text into an ordered array of words (maximal sequences of letters)."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def tokenize_with_punctuation(text: Column | str) -> Column:
    """Split text into an ordered array of words and clause-ending punctuation."""
    return F.regexp_extract_all(text, F.lit(rf"\p{{L}}+|[{CLAUSE_PUNCTUATION}]"), 0)


def word_ngrams(text: Column | str, n: int) -> Column:
    """Return all n-grams of ``n`` consecutive words. Words must be separated by single spaces."""
    ngram_pattern = " ".join(["[^ ]+"] * n)
    return F.regexp_extract_all(
        F.concat(F.lit(" "), text), F.lit(f" (?=({ngram_pattern}))"), 1
    )

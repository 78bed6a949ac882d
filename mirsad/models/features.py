"""Feature extraction for the text models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirsad.functions.text import CLAUSE_PUNCTUATION, normalize_for_lookup


def text_terms(text: Column | str) -> Column:
    """Extract the distinct unigrams and within-clause bigrams from the full text.

    Bigrams capture negation. Letters repeated for emphasis are collapsed, and the Arabic conjunction prefix
    (waw) is stripped when it precedes the definite article.
    """
    normalized = F.regexp_replace(
        normalize_for_lookup(text), rf"[^\p{{L}}{CLAUSE_PUNCTUATION}]+", " "
    )
    normalized = F.regexp_replace(normalized, r"(\p{L})(?=\1)|(?<!\p{L})و(?=ال)", "")
    ngrams = F.regexp_extract_all(normalized, F.lit(r"(?=(\p{L}+(?: \p{L}+)?))\p{L}+"))
    return F.array_distinct(
        F.flatten(
            F.transform(
                ngrams, lambda term: F.array(F.substring_index(term, " ", 1), term)
            )
        )
    )

"""Single-pass text matching against a priority-ordered list of phrases."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirsad.functions.columns import collection_literal
from mirsad.functions.notices import match_key


def _build_trie_pattern(keys: Sequence[str]) -> str:
    """Build a longest-match regex from sorted, distinct keys.

    The regex is structured as a trie, so matching cost depends on key length rather than the number of keys.
    """
    prefix = commonprefix(keys)
    suffixes = [key[len(prefix) :] for key in keys]
    groups = [list(group) for _, group in groupby(suffixes, lambda suffix: suffix[:1])]
    branches = (
        f"(?:{'|'.join(map(_build_trie_pattern, reversed(groups)))})"
        if len(keys) > 1
        else ""
    )
    return (rf"\Q{prefix}\E" if prefix else "") + branches


def first_phrase(text_key: Column | str, phrases: Sequence[str]) -> Column:
    """Return the first listed phrase whose match key occurs in ``text_key`` as whole words, or null.

    Priority follows list order, regardless of position in the text. The phrase is returned in its original form.
    """
    index_by_key = {}
    for index, phrase in enumerate(phrases):
        index_by_key.setdefault(match_key(phrase), index)
    index_by_key.pop("", None)
    if not index_by_key:
        return F.lit(None).cast("string")

    # The regex captures only the longest key at each word, so use the lowest index among its whole-word prefixes.
    def get_min_prefix_index(key: str) -> int:
        prefixes = accumulate(key.split(" "), "{} {}".format)
        return min(
            index_by_key[prefix] for prefix in prefixes if prefix in index_by_key
        )

    priorities = collection_literal(
        {f"{key} ": get_min_prefix_index(key) for key in index_by_key},
        "map<string,int>",
    )
    longest_match_pattern = (
        f" (?=({_build_trie_pattern(sorted(f'{key} ' for key in index_by_key))}))"
    )
    matches = F.regexp_extract_all(
        F.concat(F.lit(" "), text_key, F.lit(" ")), F.lit(longest_match_pattern)
    )
    return F.get(
        collection_literal(list(phrases), "array<string>"),
        F.array_min(F.transform(matches, lambda key: priorities[key])),
    )

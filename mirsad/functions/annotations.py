"""Parse and serialize review annotations stored in ``result_json``.

An annotation is a JSON array of ``{"aspect", "polarity"}`` objects. A *mention* is an object in that array
whose aspect is a scalar other than null or a failure marker. Scalars are read as strings, and a missing or
nested polarity is null. Text that is not a valid JSON array yields no mentions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirsad.functions.json_text import (
    elements_at,
    parse_json,
    parse_json_sql,
    string_at,
    value_at,
)
from mirsad.taxonomy import FAILURE_MARKER, FAILURE_MARKERS, NEGATIVE, POSITIVE

# Fast path: nearly all annotations are plain pairs of unescaped strings, which a regex extracts in half
# the time of the JSON parser. Anything else falls back to full parsing.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*"'
_PLAIN_PAIR = rf'\{{"aspect": ?{_PLAIN_STRING}, ?"polarity": ?{_PLAIN_STRING}\}}'
_PLAIN_ANNOTATION = rf"\A\[{_PLAIN_PAIR}(?:, ?{_PLAIN_PAIR})*+\]\z"

_NUMERIC_LABEL = (
    r'("(?:aspect|polarity)"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
)


def is_plain_annotation(column: str) -> Column:
    """Check whether the annotation matches the fast-path pattern, which guarantees validity without parsing."""
    return F.col(column).rlike(_PLAIN_ANNOTATION)


def _plain_pairs_sql() -> str:
    aspects, polarities = (
        f"""regexp_extract_all(result_json, r'"{key}": ?"([^"]*)')"""
        for key in ("aspect", "polarity")
    )
    return f"CAST(arrays_zip({aspects}, {polarities}) AS ARRAY<STRUCT<aspect: STRING, polarity: STRING>>)"


def _scalar_sql(key: str) -> str:
    def variant_get_sql(data_type: str) -> str:
        return f"try_variant_get(element, '$.{key}', '{data_type}')"

    is_scalar = f"{variant_get_sql('array<variant>')} IS NULL AND {variant_get_sql('map<string,variant>')} IS NULL"
    return f"CASE WHEN {is_scalar} THEN {variant_get_sql('string')} END AS {key}"


def _parsed_pairs_sql() -> str:
    # Quote numeric labels before parsing to preserve their formatting, so 1.0 does not become 1.
    quoted = f"""regexp_replace(result_json, r'{_NUMERIC_LABEL}', '$1"$2"')"""
    elements = f"try_variant_get({parse_json_sql(quoted)}, '$', 'array<variant>')"
    return f"transform({elements}, element -> struct({_scalar_sql('aspect')}, {_scalar_sql('polarity')}))"


def mentions_sql() -> str:
    """Build SQL that extracts mentions in order as a non-null ``array<struct<aspect, polarity>>``."""
    pairs = f"if(result_json RLIKE r'{_PLAIN_ANNOTATION}', {_plain_pairs_sql()}, {_parsed_pairs_sql()})"
    return f"coalesce(filter({pairs}, pair -> pair.aspect NOT IN {FAILURE_MARKERS}), array())"


def mentions() -> Column:
    """Extract mentions in order as a non-null ``array<struct<aspect, polarity>>``."""
    return F.expr(mentions_sql())


def filter_by_polarity(mention_list: Column | str, polarity: str) -> Column:
    """Return the mentions that exactly match the given polarity."""
    return F.filter(mention_list, lambda mention: mention["polarity"] == polarity)


def negative_aspects() -> Column:
    """Return the distinct aspects with a negative mention in each row."""
    return F.array_distinct(filter_by_polarity(mentions(), NEGATIVE)["aspect"])


def polarity_sign(polarity: Column) -> Column:
    """Map positive polarity to 1, negative to -1 and anything else to 0."""
    return F.when(polarity == POSITIVE, 1).when(polarity == NEGATIVE, -1).otherwise(0)


def net_sentiment(mention_list: Column | str, aspect: Column) -> Column:
    """Return an aspect's positive mention count minus its negative mention count."""
    return F.aggregate(
        F.filter(mention_list, lambda mention: mention["aspect"] == aspect),
        F.lit(0),
        lambda acc, mention: acc + polarity_sign(mention["polarity"]),
    )


def _may_contain_failure_marker() -> Column:
    """Build a cheap prefilter so most rows skip parsing. Also matches Unicode escapes, which may encode a marker."""
    return reduce(
        or_,
        (F.col("result_json").contains(text) for text in (*FAILURE_MARKERS, "\\u00")),
    )


def _parse_first_failure_code() -> Column:
    def extract_code(element: Column) -> Column:
        return F.when(
            string_at(element, "$.aspect").isin(*FAILURE_MARKERS),
            string_at(element, "$.polarity"),
        )

    return F.get(
        F.array_compact(
            F.transform(elements_at(parse_json("result_json"), "$"), extract_code)
        ),
        0,
    )


def first_failure_code() -> Column:
    """Return the first failure code in the annotation, or null if there is none."""
    return F.when(_may_contain_failure_marker(), _parse_first_failure_code())


def sole_failure_code() -> Column:
    """Return the failure code if the annotation's only element is a failure marker, otherwise null."""
    return F.when(
        _may_contain_failure_marker() & (F.json_array_length("result_json") == 1),
        _parse_first_failure_code(),
    )


def failure_annotation(code: Column) -> Column:
    """Build the JSON annotation for a labeling failure."""
    return F.to_json(
        F.array(F.struct(F.lit(FAILURE_MARKER).alias("aspect"), code.alias("polarity")))
    )


def labels_text() -> Column:
    """A validated annotation on one line, such as ``السعر:سلبي|الموقع:إيجابي`` or ``System:HTTP_429``."""

    def format_field(element: Column, path: str) -> Column:
        return F.coalesce(string_at(element, path), F.to_json(value_at(element, path)))

    plain = F.transform(
        F.expr(_plain_pairs_sql()),
        lambda pair: F.concat_ws(":", pair["aspect"], pair["polarity"]),
    )
    parsed = F.transform(
        elements_at(F.try_parse_json("result_json"), "$"),
        lambda element: F.concat_ws(
            ":", format_field(element, "$.aspect"), format_field(element, "$.polarity")
        ),
    )
    return F.array_join(
        F.when(is_plain_annotation("result_json"), plain).otherwise(parsed), "|"
    )

"""Strict JSON parsing using built-in Spark expressions.

Spark's parsers stop after the first value, so they accept trailing content such as ``[1] and more``. To reject
it, the text is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as the
second element only if the text is exactly one complete value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mirsad.functions.columns import let

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a string literal, a single bracket, brace or comma, or a run of other characters.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},]++'


def parse_json_sql(column: str) -> str:
    """Build SQL that parses a column as a variant, returning null unless it is exactly one valid JSON value."""
    wrapped = f"try_parse_json(concat('[', {column}, ',', xxhash64({column}), ']'))"
    validated = f"filter(array({wrapped}), pair -> try_variant_get(pair, '$[1]', 'long') = xxhash64({column}))"
    return f"try_variant_get(get({validated}, 0), '$[0]')"


def parse_json(column: str) -> Column:
    """Parse a column as a variant, returning null unless it is exactly one valid JSON value."""
    return F.expr(parse_json_sql(column))


def is_json_object(column: str) -> Column:
    """Check whether the text is exactly one JSON object within Spark's parser limits (e.g. nesting depth 1,000)."""
    sentinel = F.xxhash64(column).cast("string")
    wrapped = F.concat(F.lit("["), column, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<struct<seal:string>>", _STANDARD_JSON)
    return F.col(column).rlike(r"\A[ \t\r\n]*\{") & F.get(parsed, 1)["seal"].eqNullSafe(
        sentinel
    )


def value_at(document: Column | str, path: str) -> Column:
    """Extract the variant at a path. A missing path yields SQL null; a JSON null remains a variant value."""
    return F.try_variant_get(document, path, "variant")


def string_at(document: Column | str, path: str) -> Column:
    """Extract the JSON string at a path, or null for any other type."""
    is_string = F.schema_of_variant(value_at(document, path)) == "STRING"
    return F.when(is_string, F.try_variant_get(document, path, "string"))


def integer_at(document: Column | str, path: str) -> Column:
    """Extract the JSON integer at a path, or null for any other type."""
    is_integer = F.schema_of_variant(value_at(document, path)) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(document, path, "long"))


def elements_at(document: Column | str, path: str) -> Column:
    """Extract the elements of the JSON array at a path, or null for any other type."""
    return F.try_variant_get(document, path, "array<variant>")


def has_object_at(document: Column | str, path: str) -> Column:
    """Check whether the value at a path is a JSON object."""
    return F.try_variant_get(document, path, "map<string,variant>").isNotNull()


def split_top_level(text: Column | str) -> Column:
    """Split a valid JSON array or object of any depth into the raw text of its top-level elements or members.

    Round-tripping through a variant would reformat numbers and sort keys.
    """

    def scan_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("[", "{"), 1)
            .when(token.isin("]", "}"), -1)
            .when(token == ",", 0)
        )
        depth = acc["depth"] + F.coalesce(depth_delta, F.lit(0))
        end = acc["end"] + F.length(token)
        is_boundary = depth_delta.isNotNull() & (F.greatest(depth, acc["depth"]) == 1)
        offsets = F.when(is_boundary, F.array_append(acc["cuts"], end)).otherwise(
            acc["cuts"]
        )
        return F.struct(depth.alias("depth"), end.alias("end"), offsets.alias("cuts"))

    def split_elements(json_str: Column) -> Column:
        initial_state = F.expr(
            "named_struct('depth', 0, 'end', 0, 'cuts', CAST(array() AS ARRAY<INT>))"
        )
        boundaries = F.aggregate(
            F.regexp_extract_all(json_str, F.lit(_TOKEN), 0), initial_state, scan_token
        )["cuts"]
        parts = let(
            boundaries,
            lambda offsets: F.transform(
                offsets,
                lambda pos, i: json_str.substr(
                    pos + 1, F.get(offsets, i + 1) - pos - 1
                ),
            ),
        )
        return F.filter(
            F.transform(parts, lambda part: F.btrim(part, F.lit(" \t\r\n"))),
            lambda part: part != "",
        )

    return let(text, split_elements)

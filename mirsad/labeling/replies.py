"""Parse logged model replies into validated annotations. Errors are recorded per row and never fail the batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad import taxonomy
from mirsad.functions.annotations import (
    failure_annotation,
    is_plain_annotation,
    labels_text,
)
from mirsad.functions.columns import evaluate_once, let
from mirsad.functions.json_text import (
    elements_at,
    has_object_at,
    parse_json,
    string_at,
    split_top_level,
    value_at,
)
from mirsad.functions.text import WHITESPACE, strip_whitespace

_TEXT_PATH = "$.candidates[0].content.parts[0].text"
_EMPTY_JSON = ("null", "[]", "{}", '""')

# Code fence patterns, in removal order. With (?d), only LF is a line terminator.
_FENCES = (
    rf"(?mdiu)^```json{WHITESPACE}*",
    rf"(?md)^```{WHITESPACE}*",
    rf"(?md)(?=[`{WHITESPACE}])(?:\G|(?<!{WHITESPACE})){WHITESPACE}*```{WHITESPACE}*$",
)
_QUOTED = r'(?s)\A"(?:(.*)")?\z'
_ESCAPES = (('\\"', '"'), ("\\n", "\n"), ("\\\\", "\\"))
_OUTERMOST_BRACKETS = r"(?s)\A[^\[]*(\[.*\]).*\z"


def deduplicate_calls(results: DataFrame) -> DataFrame:
    """Return one row per ``call_id``. Repeated calls in the log are always exact duplicates.

    Apply this to the parsed results rather than the raw log to avoid shuffling response bodies.
    """
    return results.distinct()


def clean_reply_text(reply: Column | str) -> Column:
    """Strip code fences, quoting and surrounding prose from a model reply. The result may not be valid JSON."""
    text = strip_whitespace(reply)
    for fence_pattern in _FENCES:
        text = F.regexp_replace(text, fence_pattern, "")
    text = F.regexp_replace(text, _QUOTED, "$1")
    for escaped, unescaped in _ESCAPES:
        text = F.replace(text, F.lit(escaped), F.lit(unescaped))
    return strip_whitespace(F.regexp_replace(text, _OUTERMOST_BRACKETS, "$1"))


def extract_reply_text(calls: DataFrame) -> DataFrame:
    """Add ``reply_text`` from the first candidate, and an error ``code`` where the text is missing."""
    error, status = F.col("error"), F.col("status")
    candidates = value_at("response", "$.candidates")
    is_content_missing = value_at("response", "$.candidates[0].content").isNull()
    error_code = (
        F.when(F.col("reply_text").isNotNull(), F.lit(None))
        .when(error == "timeout", taxonomy.TIMEOUT)
        .when(error.isNotNull() | status.isNull(), taxonomy.INTERNAL_ERROR)
        .when(status != 200, F.concat(F.lit("HTTP_"), status.cast("string")))
        .when(~has_object_at("response", "$"), taxonomy.INTERNAL_ERROR)
        .when(
            candidates.isNull() | F.to_json(candidates).isin(*_EMPTY_JSON),
            taxonomy.NO_CANDIDATES,
        )
        .when(
            has_object_at("response", "$.candidates[0]") & is_content_missing,
            taxonomy.NO_CONTENT,
        )
        .otherwise(taxonomy.INTERNAL_ERROR)
    )
    return (
        calls.withColumn(
            "response",
            evaluate_once(F.when(error.isNull() & (status == 200), parse_json("body"))),
        )
        .withColumn("reply_text", string_at("response", _TEXT_PATH))
        .withColumn("code", error_code)
        .drop("response")
    )


def validate_replies(calls: DataFrame) -> DataFrame:
    """Add each call's ``outcome`` and ``result_json`` (its annotation or failure marker).

    An array element is kept verbatim if it is an object with both ``aspect`` and ``polarity``. Values are not
    validated here; the off-taxonomy label report catches hallucinated ones.
    """

    def has_required_keys(element: Column) -> Column:
        return (
            value_at(element, "$.aspect").isNotNull()
            & value_at(element, "$.polarity").isNotNull()
        )

    def filter_valid_elements(elements: Column) -> Column:
        raw_elements = F.when(elements.isNotNull(), split_top_level("repaired"))
        return F.filter(
            raw_elements, lambda _, index: has_required_keys(elements[index])
        )

    outcome = (
        F.when(F.col("is_plain"), taxonomy.OK)
        .when(F.col("parsed").isNull(), taxonomy.JSON_ERROR)
        .when(F.col("kept").isNull(), taxonomy.NOT_ARRAY)
        .when(F.size("kept") == 0, taxonomy.NO_VALID_ASPECTS)
        .otherwise(taxonomy.OK)
    )
    filtered_json = F.concat(F.lit("["), F.array_join("kept", ","), F.lit("]"))
    annotation = F.when(F.col("is_plain"), F.col("repaired")).otherwise(filtered_json)
    return (
        extract_reply_text(calls)
        .withColumn("repaired", clean_reply_text("reply_text"))
        .withColumn("is_plain", is_plain_annotation("repaired"))
        .withColumn("parsed", F.when(~F.col("is_plain"), parse_json("repaired")))
        .withColumn("kept", let(elements_at("parsed", "$"), filter_valid_elements))
        .withColumn("outcome", F.coalesce("code", outcome))
        .select(
            *calls.columns,
            "outcome",
            annotation_or_marker(annotation).alias("result_json"),
        )
    )


def annotation_or_marker(annotation: Column) -> Column:
    """Return the annotation if the row's ``outcome`` is OK, otherwise the failure marker for that outcome."""
    outcome = F.col("outcome")
    return F.when(outcome == taxonomy.OK, annotation).otherwise(
        failure_annotation(outcome)
    )


def with_label_summary(labelled: DataFrame) -> DataFrame:
    """Add ``label_count`` (0 for a failure) and ``labels``, a single-line summary of the annotation."""
    label_count = F.when(
        F.col("outcome") == taxonomy.OK, F.json_array_length("result_json")
    ).otherwise(0)
    return labelled.withColumns({"label_count": label_count, "labels": labels_text()})

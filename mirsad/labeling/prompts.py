"""Prompt template and request payloads for labelling reviews with a hosted language model."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.sources.files import Location
from mirsad.taxonomy import ASPECT_MEANINGS, INTERNAL_ERROR, NEGATIVE, NEUTRAL, POSITIVE

READY = "READY"

# Near-deterministic sampling, with enough output tokens for a long list of aspects.
GENERATION_CONFIG = {
    "temperature": 0.2,
    "topP": 0.8,
    "topK": 40,
    "maxOutputTokens": 2048,
}

# Few-shot examples: one mixed, one sarcastic and one indifferent review.
_EXAMPLES = {
    "المدربين فاهمين شغلهم لكن الاشتراك غالي": {
        "الموظفين": POSITIVE,
        "السعر": NEGATIVE,
    },
    "ما شاء الله، ساعه كامله انتظر دوري علي الجهاز": {"الزحام": NEGATIVE},
    "الفرع جنب البيت والمواقف عاديه": {"الموقع": POSITIVE, "المرافق": NEUTRAL},
}


def _format_example(text: str, labels: dict[str, str]) -> str:
    answer = [
        {"aspect": aspect, "polarity": polarity} for aspect, polarity in labels.items()
    ]
    return f"Review: {text}\nAnswer: {json.dumps(answer, ensure_ascii=False)}"


PROMPT_PREFIX = "\n".join(
    [
        "Read the customer review at the end. Say which aspects it talks about and how it feels about each.",
        "Choose among these aspects, spelled as here, and leave out any that the review does not bring up:",
        *(
            f"- {aspect}: {description}"
            for aspect, description in ASPECT_MEANINGS.items()
        ),
        f"The polarity is {POSITIVE} for praise, {NEGATIVE} for criticism and {NEUTRAL} for neither.",
        "Expect Arabic dialect and slang. Watch for sarcasm: praise that mocks a bad experience is criticism.",
        'Reply with only a JSON array of objects that have the keys "aspect" and "polarity".',
        "",
        *(_format_example(text, labels) for text, labels in _EXAMPLES.items()),
        "",
        "Review: ",
    ]
)
PROMPT_SUFFIX = "\nAnswer (the JSON array and nothing else):"


def require_text(reviews: DataFrame) -> None:
    """Raise ``ValueError`` if the ``normalized_text`` column is missing, before any billable call is made."""
    if "normalized_text" not in reviews.columns:
        raise ValueError("reviews to be labelled need a normalized_text column")


def request_body(text: Column | str) -> Column:
    """Build the JSON request body for one text, without truncating it."""
    prompt = F.concat(F.lit(PROMPT_PREFIX), text, F.lit(PROMPT_SUFFIX))
    contents = F.array(F.struct(F.array(F.struct(prompt.alias("text"))).alias("parts")))
    config = F.struct(
        *(F.lit(value).alias(name) for name, value in GENERATION_CONFIG.items())
    )
    return F.to_json(
        F.struct(contents.alias("contents"), config.alias("generationConfig"))
    )


def build_requests(reviews: DataFrame) -> DataFrame:
    """Build a request for each review with non-null text, even if empty. Null texts get a failure status."""
    require_text(reviews)
    has_text = F.col("normalized_text").isNotNull()
    return reviews.select(
        "review_id",
        "normalized_text",
        F.when(has_text, READY).otherwise(INTERNAL_ERROR).alias("status"),
        F.length("normalized_text").alias("text_length"),
        F.when(has_text, request_body("normalized_text")).alias("request"),
    )


def write_requests(requests: DataFrame, output: Location) -> None:
    """Write JSON Lines of ``key`` and ``request`` to ``ready/`` for batch inference, and failures to ``rejected/``."""
    is_ready = F.col("status") == READY
    key_json = F.to_json(
        F.struct(F.col("review_id").alias("key")), {"ignoreNullFields": "false"}
    )
    line = F.concat(
        F.rtrim(key_json, F.lit("}")), F.lit(',"request":'), "request", F.lit("}")
    )
    requests.filter(is_ready).select(line).write.mode("overwrite").text(
        (output / "ready").path, "gzip"
    )
    requests.filter(~is_ready).select("review_id", "status").write.json(
        (output / "rejected").path, "overwrite"
    )

"""Fuzz tests comparing text processing with reference SQL on thousands of randomly mutated synthetic inputs."""

from __future__ import annotations

import random

import pytest

from mirsad.queries import labeling, staging, views
from tests import odd_tables
from tests.helpers import assert_matches_sql, write_tables

NUM_ROWS = 4_000
JSON_FUZZ_TOKENS = [
    "```",
    "```json",
    "\n",
    "\r",
    " ",
    "\N{NO-BREAK SPACE}",
    '"',
    "\\",
    "\\n",
    "[",
    "]",
    "{",
    "}",
    ",",
    "x",
]
NUMBER_FUZZ_TOKENS = [*"0123456789-.: T+\n"]


@pytest.fixture(scope="module")
def random_dir(tmp_path_factory) -> str:
    rng = random.Random(11)

    def fuzz_text(samples: list, tokens: list[str]) -> str:
        text = rng.choice(samples) or ""
        for _ in range(rng.randint(0, 3)):
            position = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:position]
                + rng.choice(["", *tokens])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    bodies = [
        odd_tables.reply_body(fuzz_text(odd_tables.REPLY_TEXTS, JSON_FUZZ_TOKENS))
        for _ in range(NUM_ROWS)
    ]
    bodies += [fuzz_text(odd_tables.BODIES, JSON_FUZZ_TOKENS) for _ in range(NUM_ROWS)]
    vocabulary = [
        *(term["term"] for term in odd_tables.ASPECT_TERMS),
        "other",
        "42",
        "،",
        ".",
        "\n",
        "-",
    ]
    tables = {
        "reviews": [
            {
                "review_id": str(i),
                "result_json": fuzz_text(odd_tables.ANNOTATIONS, JSON_FUZZ_TOKENS),
                "processed_at": fuzz_text(
                    odd_tables.TIMESTAMP_TEXTS, NUMBER_FUZZ_TOKENS
                ),
            }
            for i in range(NUM_ROWS)
        ],
        "model_replies": [
            {"call_id": i, "status": 200, "body": body} for i, body in enumerate(bodies)
        ],
        "staged_surveys": [
            {
                "row_id": i,
                "raw_review": " ".join(rng.choices(vocabulary, k=rng.randint(0, 15))),
                "rating": fuzz_text(odd_tables.NUMBER_TEXTS, NUMBER_FUZZ_TOKENS),
                "created_at": fuzz_text(odd_tables.TIMESTAMP_TEXTS, NUMBER_FUZZ_TOKENS),
            }
            for i in range(NUM_ROWS)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("random"), tables)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (views.reviews_parsed, views.REVIEWS_PARSED_SQL),
        (labeling.label_failure_rates, labeling.LABEL_FAILURE_RATES_SQL),
        (labeling.unwrap_model_replies, labeling.UNWRAP_MODEL_REPLIES_SQL),
        (labeling.repair_reply_text, labeling.REPAIR_REPLY_TEXT_SQL),
        (labeling.lexicon_label_reviews, labeling.LEXICON_LABEL_REVIEWS_SQL),
        (staging.unify_staged_reviews, staging.UNIFY_STAGED_REVIEWS_SQL),
        (staging.quarantine_staged_values, staging.QUARANTINE_STAGED_VALUES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, random_dir, query, statement):
    assert_matches_sql(query(spark, random_dir), random_dir, statement)


def test_call_outcomes_match_reference_sql(spark, random_dir):
    outcomes = labeling.validate_annotations(spark, random_dir).drop("result_json")
    assert_matches_sql(outcomes, random_dir, labeling.CALL_OUTCOMES_SQL)

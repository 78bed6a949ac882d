"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from mirsad.llm import queries
from mirsad.llm.personal_data import find_personal_data, redact
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    documents,
    collect_records,
    uses_python_workers,
    with_conflicting_columns,
)


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(match)))
    )
    return 13 <= len(digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}

FRAGMENTS = [
    *(
        "a",
        "B",
        "@",
        ".",
        "-",
        "+",
        " ",
        "(",
        ")",
        "_",
        "%",
        "0",
        "1",
        "25",
        "256",
        "😀",
        "é",
        "\n",
        " order ",
    ),
    *(
        "jo@example.org",
        "192.0.2.1",
        "0001.2.3.4",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (202) 555-0100",
    ),
]


def brute_force_pii_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_matches(spark, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(
        collect_records(find_personal_data(documents(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]], span["score"])
            for span in row["spans"]
        ]
        for row in rows
    ]


def test_base_spans_match_reference_rules_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(2_000)),
    ]
    texts += [
        "a@b.c+d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "😀 jo@example.org, " * 20_000,
    ]
    rows = [*enumerate(texts), (None, "jo@example.org"), (None, "jo@example.org")]
    result = find_personal_data(
        with_conflicting_columns(documents(spark, rows), "spans")
    )
    actual = collect_records(result)
    assert (
        len(actual) == len(rows)
        and preserves_conflicting_columns(actual)
        and not uses_python_workers(result)
    )
    for row in actual:
        base_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["kind"] in REFERENCE_RULES
        ]
        assert base_spans == brute_force_pii_spans(row["text"])


def test_long_runs_avoid_stack_overflow_and_quadratic_backtracking(spark):
    texts = [
        f"{unit * 200_000} / jo@example.org"
        for unit in ("7", "1 ", "x", "A1", "(1", "+1", "x.")
    ]
    assert collect_pii_matches(spark, texts) == [
        [("email", "jo@example.org", 0.9)]
    ] * len(texts)


def test_extended_pii_detection_uses_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN: DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN: DE89370400440532013001.": [],
        "my SSN is 078-05-1120": [("ssn", "078-05-1120", 0.65)],
        "my SSN is 000-05-1120": [],
        "ticket 078-05-1120": [],
        "Tel. (202) 555-0100, evenings": [("local_phone", "(202) 555-0100", 0.65)],
        "hotel (202) 555-0100": [],
        "call +1 202 555 0100": [("phone", "+1 202 555 0100", 1.0)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        f"version {'x' * 60} 1.2.3.4": [("ip", "1.2.3.4", 0.75)],
    }
    assert collect_pii_matches(spark, list(cases)) == list(cases.values())


def test_redaction(spark):
    cases = {
        "😀 jo@example.org﻿ or 192.0.2.1": "😀 [email]﻿ or [ip]",
        "x 4111111111111111@192.0.2.1.example.org y": "x [card] y",
        "﻿nothing é": "﻿nothing é",
        None: "",
    }
    redacted = find_personal_data(documents(spark, enumerate(cases))).select(
        "text", redact("text", "spans")
    )
    assert dict(redacted.collect()) == cases


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_corpus_matches_brute_force(spark, medium_dir):
    expected = []
    for row in read_rows(medium_dir, "documents"):
        spans = brute_force_pii_spans(row["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(
        map(tuple, queries.personal_data_spans(spark, medium_dir).collect())
    ) == sorted(expected)

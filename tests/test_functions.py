"""Tests for column expressions on hand-picked values. All malformed JSON is synthetic test data."""

from __future__ import annotations

import random
import sys
from datetime import date, datetime, timedelta, timezone

import pytest

from mirsad.functions import annotations, json_text, numbers, text, times
from mirsad.functions.notices import RecordLayout, match_key, notice_parts
from mirsad.functions.phrases import first_phrase
from mirsad.functions.strict_json import StrictDecoder
from tests import brute_force_triage
from tests.helpers import evaluate_expression
from tests.odd_tables import MALFORMED_RECORDS, RECORDS, annotation

ALL_WHITESPACE = "".join(
    chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
)


def assert_cases(spark, expression, cases: dict, column_name: str = "value") -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, column_name)))
        == cases
    )


def test_collapse_whitespace(spark):
    cases = {
        "warm\npool,\r\n cold\tshower": "warm pool, cold shower",
        f"{ALL_WHITESPACE}a{ALL_WHITESPACE}b{ALL_WHITESPACE}": "a b",
        "zero\u200bwidth\u200f": "zero\u200bwidth\u200f",
        ALL_WHITESPACE: "",
        "": "",
        None: None,
    }
    assert_cases(spark, text.collapse_whitespace("value"), cases)
    assert_cases(
        spark, text.collapse_whitespace(text.collapse_whitespace("value")), cases
    )


def test_strip_whitespace_preserves_long_inner_whitespace(spark):
    inner = "a" + " " * 200_000 + "b"
    assert_cases(
        spark,
        text.strip_whitespace("value"),
        {f"{ALL_WHITESPACE}{inner}{ALL_WHITESPACE}": inner, " \n": ""},
    )


def test_normalize_spelling_preserves_other_characters(spark):
    cases = {
        "أحمد إلى آخر صالة": "احمد الي اخر صاله",
        " Ａbc ـمُؤ ٤ 😀\n": " Ａbc ـمُؤ ٤ 😀\n",
        None: "",
    }
    assert_cases(spark, text.normalize_spelling("value"), cases)


def test_word_ngrams(spark):
    assert_cases(
        spark,
        text.word_ngrams("value", 2),
        {"a b. c": ["a b.", "b. c"], "a": [], "": []},
    )


def test_parse_numbers(spark):
    integers = {"5": 5, " -07.00 ": -7, "9" * 18: int("9" * 18)}
    invalid = dict.fromkeys(
        ["9" * 19, "5.", "+5", "1e3", "4,3", "٤", "5\n", "\t5", "NaN", "", None]
    )
    assert_cases(
        spark, numbers.parse_integer("value"), {**integers, "3.5": None, **invalid}
    )
    assert_cases(
        spark, numbers.parse_decimal("value"), {" 4.30 ": 4.3, "-2": -2.0, **invalid}
    )


@pytest.mark.parametrize(
    ("part", "whole", "expected"), [(201, 20_000, 1.01), (1, 3, 33.33), (2, 3, 66.67)]
)
def test_percentage_rounds_half_up(spark, part, whole, expected):
    assert (
        spark.sql(f"SELECT {numbers.percentage_sql(str(part), str(whole))}").first()[0]
        == expected
    )


def test_processed_timestamp_truncates_to_seconds_and_ignores_session_timezone(spark):
    invalid = dict.fromkeys(
        [
            "2025-02-30 00:00:00",
            "2025-01-01T00:00:00",
            "2025-1-1 00:00:00",
            "2025-01-01",
            "",
            None,
        ]
    )
    cases = {
        "2025-01-31 23:59:59.999": datetime(2025, 1, 31, 23, 59, 59),
        "2025-03-09 02:30:00+03:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-01 23:59:60": None,
        **invalid,
    }
    assert_cases(spark, times.processed_timestamp(), cases, "processed_at")
    date_cases = {"2025-02-01 00:00:00": date(2025, 2, 1), **invalid}
    assert_cases(spark, times.processing_date(), date_cases, "processed_at")


def test_format_run_time_uses_utc():
    riyadh = timezone(timedelta(hours=3))
    assert (
        times.format_run_time(datetime(2025, 7, 1, 1, 0, 0, 999_999, riyadh))
        == "2025-06-30 22:00:00.999"
    )
    assert times.format_run_time(datetime(2025, 7, 1)) == "2025-07-01 00:00:00.000"


def test_mentions(spark):
    pair = '{"aspect": "a", "polarity": "p"}'
    single_mention = [{"aspect": "a", "polarity": "p"}]
    cases = {
        f"[{pair}]": single_mention,
        f"[{', '.join([pair] * 20_000)}]": single_mention * 20_000,
        f'[1, null, "x", [{pair}], {pair}]': single_mention,
        '[{"\\u0061spect": "\\u0061", "polarity": "x", "polarity": "p"}]': single_mention,
        '[{"aspect": 1.50, "polarity": false}]': [
            {"aspect": "1.50", "polarity": "false"}
        ],
        '[{"aspect": "[x]", "polarity": ["p"]}, {"aspect": {}}]': [
            {"aspect": "[x]", "polarity": None}
        ],
        '[{"aspect": "polarity", "polarity": "aspect"}]': [
            {"aspect": "polarity", "polarity": "aspect"}
        ],
        '[{"aspect": "System", "polarity": "TIMEOUT"}, {"Aspect": "a"}]': [],
        '[{"aspect": 01}]': [],
        '[{"aspect": "line\nbreak", "polarity": "p"}]': [],
        **{
            malformed: []
            for malformed in (
                pair,
                f"[{pair}] x",
                f"[{pair}]]",
                f"[{pair}],[{pair}]",
                f"[{pair}, NaN]",
                None,
            )
        },
    }
    assert_cases(spark, annotations.mentions(), cases, "result_json")


def test_failure_codes(spark):
    marker = annotation(("Error", "X"))
    mixed = annotation(("a", "p"), ("System", 5), ("System", "Y"))
    escaped = '[{"aspect": "\\u0053ystem", "polarity": "Z"}]'
    common_cases = {
        marker: "X",
        escaped: "Z",
        marker + "x": None,
        annotation(("a", "System")): None,
        None: None,
    }
    assert_cases(
        spark,
        annotations.first_failure_code(),
        {**common_cases, mixed: "Y"},
        "result_json",
    )
    assert_cases(
        spark,
        annotations.sole_failure_code(),
        {**common_cases, mixed: None},
        "result_json",
    )


def test_labels_text_renders_non_strings_as_compact_json(spark):
    cases = {
        annotation(("a", "p"), ("", "")): "a:p|:",
        annotation((None, ["x", 1]), ('"', -1)): 'null:["x",1]|":-1',
    }
    assert_cases(spark, annotations.labels_text(), cases, "result_json")


def test_native_and_python_parsers_agree_on_json_object_validation(spark):
    cases = {
        **dict.fromkeys([*RECORDS, '{"seal": {"a": 1}}'], True),
        **dict.fromkeys([*MALFORMED_RECORDS, None], False),
    }
    assert_cases(spark, json_text.is_json_object("value"), cases)
    assert_cases(
        spark, notice_parts("value", RecordLayout([], [], {}), [])["is_object"], cases
    )


def test_notice_parts_handles_deep_nesting_and_unpaired_surrogates(spark):
    nested_json = '{"Raw Fields": {"a": ' + "[" * 900 + '"leaf"' + "]" * 900 + "}}"
    context = notice_parts("value", RecordLayout(["Title"], [], {}), ["context"])[
        "context"
    ]
    assert_cases(
        spark,
        context,
        {nested_json: "leaf", '{"Title": "\\ud83d \\ud83d\\ude00"}': "\ufffd 😀"},
    )


def test_iterative_parser_matches_recursive_parser():
    def try_parse(parse, text: str) -> object:
        try:
            return parse(text, 0)
        except ValueError:
            return "invalid"

    rng, decoder = random.Random(2), StrictDecoder()
    valid_json = (
        '{"a": [1.50, {}, [], {"b": null, "b": [true, "x"]}], "": { "c" : [ [ ] ] } }'
    )
    for _ in range(5_000):
        offset = rng.randrange(1, len(valid_json))
        text = (
            valid_json[:offset]
            + rng.choice(["", *'[]{},:" 1'])
            + valid_json[offset + rng.randint(0, 2) :]
        )
        assert try_parse(decoder._without_recursion, text) == try_parse(
            decoder.value_at, text
        ), text


def test_match_key():
    assert match_key("  Maßtek_ＣＡＦÉ/ﬁre (R&D). ") == "masstek cafe fire r&d ."
    assert match_key("إلى مُؤسسـة، رئيس") == "الي موسسة، رييس"
    all_characters = "".join(
        chr(code) for code in range(0x20000) if not 0xD800 <= code <= 0xDFFF
    )
    assert match_key(all_characters) == brute_force_triage.key(all_characters)


def test_first_phrase_matches_brute_force(spark):
    rng = random.Random(7)

    def generate_words(max_words: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "ab", "b", "a.", "*", "😀", "شبكة"], k=rng.randint(0, max_words)
            )
        )

    phrases = [generate_words(2) + " " + generate_words(3) for _ in range(40)]
    texts = [generate_words(8) for _ in range(500)]
    expected = [
        next((p for p in phrases if p.strip() and f" {p.strip()} " in f" {t} "), None)
        for t in texts
    ]
    assert evaluate_expression(spark, first_phrase("value", phrases), texts) == expected
    assert evaluate_expression(spark, first_phrase("value", []), ["a"]) == [None]

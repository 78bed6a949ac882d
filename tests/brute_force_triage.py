"""Brute-force reference implementation of tender triage, used to verify the Spark version."""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass

from tests.helpers import read_rows

IT_PORTALS = ("central_bids", "coastal_board", "open_market")


@dataclass(frozen=True)
class RawJsonNumber:
    """A JSON number that preserves its original text."""

    digits: str

    def __str__(self) -> str:
        return self.digits


def parse(text: str) -> object:
    """Parse strict JSON. On invalid input, return the ValueError instead of raising it."""
    try:
        return json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError as error:
        return error


def tokenize(text: str) -> list[str]:
    replacements = {"ى": "ي", "ـ": "", **dict.fromkeys("_-/\\|(),:;", " ")}
    chars = [
        char
        for char in unicodedata.normalize("NFKD", text)
        if unicodedata.combining(char) == 0
    ]
    return "".join(replacements.get(char, char).casefold() for char in chars).split()


def key(text: str) -> str:
    return " ".join(tokenize(text))


def scalars(value: object) -> list[str]:
    match value:
        case dict():
            return scalars(list(value.values()))
        case list():
            return [text for item in value for text in scalars(item)]
        case None:
            return []
    return [str(value).strip()] if str(value).strip() else []


class Rules:
    def __init__(self, rows: list[dict]):
        self.rows = sorted(
            ({**row, "words": tokenize(row["phrase"])} for row in rows),
            key=lambda row: row["rule_id"],
        )

    def listed(self, list_name: str) -> list[str]:
        return [row["phrase"] for row in self.rows if row["list_name"] == list_name]

    def hits(self, text: str) -> list[dict]:
        """Return every rule whose tokens appear consecutively in the text."""
        tokens = tokenize(text)
        max_ngram_size = max((len(row["words"]) for row in self.rows), default=0)
        ngrams = {
            tuple(tokens[start : start + size])
            for start in range(len(tokens))
            for size in range(1, max_ngram_size + 1)
        }
        return [row for row in self.rows if tuple(row["words"]) in ngrams]


class Tender:
    def __init__(self, row: dict, rules: Rules):
        self.id = row["tender_id"]
        self.source = row["source"]
        self.record = row["record"]
        self.audit_label = row["audit_label"]
        self.fields = parse(self.record)
        self.is_object = isinstance(self.fields, dict)
        if not self.is_object:
            return
        scalar_fields = {
            name: value
            for name, value in self.fields.items()
            if not isinstance(value, (dict, list))
        }
        titles = [
            (text, name)
            for name in rules.listed("title_field")
            for text in scalars(scalar_fields.get(name))
        ]
        self.title, self.title_field = (titles or [("", None)])[0]
        raw_fields = [
            value
            for name, value in self.fields.items()
            if name == "Raw Fields" and isinstance(value, dict)
        ]
        self.pieces = scalars(
            [
                self.title,
                [self.fields.get(name) for name in rules.listed("context_field")],
                raw_fields,
            ]
        )
        self.context = " | ".join(self.pieces)
        self.hits = {
            "title": rules.hits(self.title),
            "context": rules.hits(self.context),
        }
        self.exact_title = key(self.title) in map(key, rules.listed("exact_title"))
        self.portal = self.string("_source").strip().casefold()

    def string(self, field_name: str) -> str:
        return (
            self.fields[field_name]
            if isinstance(self.fields.get(field_name), str)
            else ""
        )

    def match(self, text: str, list_name: str) -> str | None:
        return next(
            (row["phrase"] for row in self.hits[text] if row["list_name"] == list_name),
            None,
        )

    def _phrase_cases(self, text: str) -> list[tuple]:
        tech = self.match(text, "tech")
        nontech = self.match(text, "nontech")
        return [
            (tech and nontech, 2, "rule_conflict", f"TECH={tech} | NONTECH={nontech}"),
            (tech, 1, "tech_rule", tech),
            (nontech, 0, "nontech_rule", nontech),
        ]

    def _title_case(self, list_name: str, label: int, method: str) -> tuple:
        return (
            self.match("title", list_name),
            label,
            method,
            self.match("title", list_name),
        )

    def decision(self) -> tuple:
        """Return the label, method and reason of the first matching case."""
        activity = self.string("Activity")
        category = self.string("المجال_والدرجة")
        is_non_it_activity = key(activity) and "تقنية المعلومات" not in key(activity)
        it_portal_cases = [
            (self.exact_title, 2, "source_review", "ambiguous_exact_title"),
            self._title_case("mixed", 2, "source_review"),
            self._title_case("nontech", 0, "source_guard"),
            self._title_case("tech", 1, "source_tech_rule"),
            (
                self.portal == "open_market",
                1,
                "source_rule",
                "it_category_after_guards",
            ),
            (
                self.portal == "central_bids" and is_non_it_activity,
                2,
                "source_review",
                f"activity={activity}",
            ),
            (self.portal == "central_bids", 1, "source_rule", "it_activity"),
            ("خدمات تقنية المعلومات" in key(category), 1, "source_rule", "it_category"),
            (True, 2, "source_review", "category_not_confirmed"),
        ]
        general_cases = [
            *self._phrase_cases("title"),
            self._title_case("global_review", 2, "review_rule"),
            *self._phrase_cases("context"),
            (True, None, "undecided", ""),
        ]
        cases = [
            (not self.context, 2, "missing_text", ""),
            *(it_portal_cases if self.portal in IT_PORTALS else general_cases),
        ]
        return next(case[1:] for case in cases if case[0])

    def route(self) -> str:
        return (
            {1: "accepted", 0: "rejected"}.get(self.decision()[0], "review")
            if self.is_object
            else "quarantine"
        )


class Triage:
    """All tenders in a dataset: ``objects`` parse as JSON objects, and ``sound`` come from sources that did not fail."""

    def __init__(self, data_dir: str, rule_rows: list[dict] | None = None):
        self.rules = Rules(
            read_rows(data_dir, "triage_rules") if rule_rows is None else rule_rows
        )
        self.tenders = [
            Tender(row, self.rules) for row in read_rows(data_dir, "tenders")
        ]
        self.objects = [tender for tender in self.tenders if tender.is_object]
        self.failed_sources = {
            tender.source for tender in self.tenders if not tender.is_object
        }
        self.sound = [
            tender
            for tender in self.tenders
            if tender.source not in self.failed_sources
        ]

"""Tests that compare the tender queries with a brute-force reference implementation."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest

from mirsad.operators import triage
from mirsad.operators.triage_rules import TriageRules
from mirsad.queries import streams, tenders
from mirsad.sources.tables import read_table
from tests.brute_force_triage import IT_PORTALS, Triage, key
from tests.helpers import assert_rows, tuples


@pytest.fixture(scope="module")
def expected(data_dir) -> Triage:
    return Triage(data_dir)


def test_titles(spark, data_dir, expected):
    rows = [
        (tender.id, tender.title, tender.title_field) for tender in expected.objects
    ]
    assert_rows(tenders.resolve_tender_titles(spark, data_dir), rows)


def test_contexts(spark, data_dir, expected):
    rows = [
        (tender.id, tender.context, len(tender.pieces)) for tender in expected.objects
    ]
    assert_rows(tenders.tender_context_text(spark, data_dir), rows)


def test_match_keys(spark, data_dir, expected):
    rows = [(tender.id, key(tender.title)) for tender in expected.objects]
    assert_rows(tenders.tender_match_keys(spark, data_dir), rows)


def test_phrase_matches(spark, data_dir, expected):
    searches = [
        ("title", name) for name in ("tech", "nontech", "mixed", "global_review")
    ]
    searches += [("context", "tech"), ("context", "nontech")]
    rows = [
        (tender.id, *(tender.match(*search) for search in searches), tender.exact_title)
        for tender in expected.objects
    ]
    assert_rows(tenders.match_tender_phrases(spark, data_dir), rows)


@pytest.mark.parametrize(
    ("query", "narrowed"),
    [(tenders.classify_general_tenders, False), (tenders.classify_prior_tenders, True)],
)
def test_rule_decisions(spark, data_dir, expected, query, narrowed):
    selected_tenders = [
        tender
        for tender in expected.objects
        if (tender.portal in IT_PORTALS) == narrowed
    ]
    assert_rows(
        query(spark, data_dir),
        [(tender.id, *tender.decision()) for tender in selected_tenders],
    )


def test_thousands_of_non_matching_rules_do_not_change_decisions(
    spark, data_dir, expected
):
    list_name_expr = "if(id < 2001, if(id % 2 = 0, 'title_field', 'context_field'), if(id % 2 = 0, 'tech', 'nontech'))"
    extra_rules_df = spark.range(5_000).selectExpr(
        "-1 - id", list_name_expr, "concat('unheard ', id, ' of')"
    )
    rules = TriageRules(
        read_table(spark, data_dir, "triage_rules").union(extra_rules_df)
    )
    decisions_df = triage.decide_by_rules(
        read_table(spark, data_dir, "tenders"), rules
    ).filter("is_object")
    rows = [(tender.id, *tender.decision()) for tender in expected.objects]
    assert_rows(decisions_df.select("tender_id", "label", "method", "reason"), rows)


def test_summary(spark, data_dir, expected):
    def summarize(group: list) -> list[int]:
        labels = [tender.decision()[0] for tender in group]
        methods = [tender.decision()[1] for tender in group]
        untitled = sum(not tender.title for tender in group)
        return [
            len(group),
            *map(labels.count, (1, 2, 0, None)),
            untitled,
            *map(methods.count, triage.RULE_METHODS),
        ]

    rows = [(None, "total", *summarize(expected.sound))]
    rows += [(source, "failed", *[None] * 15) for source in expected.failed_sources]
    for source in {tender.source for tender in expected.sound}:
        rows.append(
            (
                source,
                "ok",
                *summarize(
                    [tender for tender in expected.sound if tender.source == source]
                ),
            )
        )
    assert_rows(tenders.triage_summary(spark, data_dir), rows)


def test_phrase_audit(spark, data_dir, expected):
    rows = []
    for rule in expected.rules.rows:
        if rule["list_name"] in ("tech", "nontech"):
            matched = [
                tender for tender in expected.objects if rule in tender.hits["title"]
            ]
            first_hits = [
                next(
                    row
                    for row in t.hits["title"]
                    if row["list_name"] == rule["list_name"]
                )
                for t in matched
            ]
            audit_labels = [
                tender.audit_label for tender in matched if tender.audit_label in (0, 1)
            ]
            precision = (
                audit_labels.count(rule["list_name"] == "tech") / len(audit_labels)
                if audit_labels
                else None
            )
            metrics = (
                len(matched),
                first_hits.count(rule),
                len(audit_labels),
                precision,
            )
            rows.append((rule["rule_id"], rule["list_name"], rule["phrase"], *metrics))
    assert_rows(tenders.phrase_rule_audit(spark, data_dir), rows)


def test_routed_records(spark, data_dir, expected):
    rows = []
    for tender in expected.sound:
        _, method, reason = tender.decision()
        record = json.loads(tender.record)
        if tender.route() == "accepted":
            rows.append((tender.id, tender.source, "accepted", None, None, record))
        elif tender.route() == "review":
            annotated_record = {
                **record,
                "_review_method": method,
                "_review_reason": reason,
            }
            rows.append(
                (tender.id, tender.source, "review", method, reason, annotated_record)
            )
    actual = tuples(tenders.route_tenders(spark, data_dir))
    assert_rows([(*row[:-1], json.loads(row[-1])) for row in actual], rows)


def test_streamed_routes(spark, data_dir, expected):
    rows = [
        (
            tender.id,
            tender.source,
            tender.route(),
            *(tender.decision()[1:] if tender.is_object else (None, None)),
        )
        for tender in expected.tenders
    ]
    assert_rows(streams.stream_tender_triage(spark, data_dir), rows)


def test_classifier_labels_exactly_the_tenders_undecided_by_rules(
    spark, data_dir, expected
):
    actual = tenders.triage_tenders(spark, data_dir).collect()
    rule_decisions = [
        (tender.id, tender.source, *tender.decision()) for tender in expected.sound
    ]
    assert_rows([row[:5] for row in actual], rule_decisions)
    for row in actual:
        if row.rule_method != "undecided":
            assert (row.label, row.method, row.score) == (
                row.rule_label,
                row.rule_method,
                None,
            )
        else:
            expected_decision = (
                (2, "model_review")
                if abs(row.score) < 0.15
                else (row.score > 0, "model")
            )
            assert (
                math.isfinite(row.score)
                and (row.label, row.method) == expected_decision
            )


def test_hybrid_report_redistributes_only_undecided_counts(spark, data_dir):
    rule_summary_df = tenders.triage_summary(spark, data_dir)
    hybrid_df = tenders.hybrid_triage_report(spark, data_dir)
    unchanged_cols = (
        "source",
        "status",
        "total",
        "missing_title",
        *triage.RULE_METHODS,
    )
    assert_rows(
        hybrid_df.selectExpr(
            *unchanged_cols,
            "model + model_review",
            "technology + review + nontechnology",
        ),
        rule_summary_df.select(*unchanged_cols, "undecided", "total"),
    )


def test_verdicts_reroute_only_records_queued_for_review(spark, data_dir, expected):
    rows = []
    for tender in expected.sound:
        record, (_, method, reason) = json.loads(tender.record), tender.decision()
        queued = (
            "review",
            None,
            {**record, "_review_method": method, "_review_reason": reason},
        )
        reviewed = {
            1: ("accepted", "person", record),
            0: ("rejected", "person", None),
        }.get(tender.audit_label, queued)
        if outcome := {
            "accepted": ("accepted", "rule", record),
            "review": reviewed,
        }.get(tender.route()):
            rows.append((tender.id, tender.source, *outcome))
    actual = tuples(tenders.apply_tender_verdicts(spark, data_dir))
    assert_rows([(*row[:-1], json.loads(row[-1] or "null")) for row in actual], rows)


def test_suggested_phrases(spark, data_dir, expected):
    phrase_labels = defaultdict(list)
    for tender in expected.objects:
        words = key(tender.title).split() if tender.decision()[1] == "undecided" else []
        for phrase in {
            " ".join(words[start : start + size])
            for start in range(len(words))
            for size in (1, 2, 3)
        }:
            phrase_labels[phrase].append(tender.audit_label)
    counts = [
        (phrase, len(labels), labels.count(1), labels.count(0))
        for phrase, labels in phrase_labels.items()
    ]
    rows = [
        (
            phrase,
            "tech" if tech > nontech else "nontech",
            hits,
            tech,
            nontech,
            max(tech, nontech) / (tech + nontech),
        )
        for phrase, hits, tech, nontech in counts
        if tech + nontech >= 5 and 10 * max(tech, nontech) >= 9 * (tech + nontech)
    ]
    assert_rows(tenders.suggest_triage_phrases(spark, data_dir), rows)

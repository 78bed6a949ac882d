"""Tests for reading, landing and routing tenders. All records, valid or malformed, are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mirsad.operators.triage_rules import PortalPrior, TriageRules
from mirsad.plans.tenders import (
    apply_verdicts,
    land_and_triage,
    land_tenders,
    retriage,
    run_triage,
    verdict_log,
)
from mirsad.sources.tables import create_literal_df
from mirsad.sources.tender_files import describe_records, read_tender_lists
from mirsad.sources.tender_zones import read_raw_zone, read_routes
from tests.helpers import assert_rows, table, tuples
from tests.odd_tables import TRIAGE_RULES


def make_tender_record(title: str) -> str:
    return json.dumps({"Title": title})


def tenders(spark, **records_by_source: list):
    rows = [
        {"tender_id": tender_id, "source": source, "record": record}
        for source, records in records_by_source.items()
        for tender_id, record in enumerate(records)
    ]
    return table(spark, "tenders", rows)


@pytest.fixture(scope="module")
def rules(spark) -> TriageRules:
    return TriageRules(table(spark, "triage_rules", TRIAGE_RULES))


def test_malformed_file_fails_only_its_own_source(folder, tmp_path):
    record = '{"b": 1.50, "B": null,\n "Reference": "\\u0052", "b": 2}'
    files = {
        "one file.json": f' [ {record} , "text",[1] ]\n'.encode(),
        "paged/1.json": b'[{"Reference": 5}]',
        "paged/2.json": b"[ ]",
        "paged/3.json": b"[{}]",
        "cut/1.json": b"[{}]",
        "cut/2.json": b"[{},",
        "object.json": b"{}",
        "trailing.json": b"[1,]",
        "two.json": b"[1] [2]",
        "latin.json": b'["\xe9"]',
        "no bytes.json": b"",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)

    records_df = read_tender_lists(folder, expected_sources=["paged", "absent"])
    failed_sources = ["cut", "object", "trailing", "two", "latin", "no bytes", "absent"]
    assert_rows(
        records_df.filter("source = 'one file'").drop("source"),
        [(0, record), (1, '"text"'), (2, "[1]")],
    )
    assert_rows(
        describe_records(records_df),
        [
            ("one file", 0, "object", 3, "R"),
            ("one file", 1, "not_object", None, None),
            ("one file", 2, "not_object", None, None),
            ("paged", 0, "object", 1, None),
            ("paged", 1, "object", 0, None),
            *((source, None, "failed", None, None) for source in failed_sources),
        ],
    )


def test_landing_overwrites_only_successfully_read_sources(spark, folder):
    raw_zone = folder / "raw"
    reports = folder / "reports"
    assert not land_tenders(
        tenders(spark, a=["{}", "{}"], b=["{}"], c=["{}"]), raw_zone, reports
    ).with_warnings

    result = land_tenders(tenders(spark, a=['{"cut'], b=[None]), raw_zone, reports)
    assert result.with_warnings
    assert_rows(result.report, [("a", "damaged", 1, 1), ("b", "failed", 0, 0)])
    assert_rows(
        read_raw_zone(raw_zone), [(0, "a", '{"cut'), (0, "b", "{}"), (0, "c", "{}")]
    )


def test_triage_clears_empty_routes_and_preserves_failed_source_output(
    spark, folder, rules
):
    output = folder / "routes"
    reports = folder / "reports"
    records = [make_tender_record("خوادم"), make_tender_record("meeting room")]
    run_triage(
        tenders(spark, shrinks=records, empties=records, fails=records),
        rules,
        output,
        reports,
    )
    second_batch_df = tenders(
        spark,
        shrinks=records[:1],
        empties=[make_tender_record("toner")],
        fails=["null"],
    )
    summary_df = run_triage(second_batch_df, rules, output, reports).summary

    expected = [("shrinks", "accepted"), ("fails", "accepted"), ("fails", "review")]
    assert_rows(read_routes(output).select("source", "route"), expected)
    assert_rows(spark.read.json(output.path).select("source", "route"), expected)
    assert tuples(summary_df.filter("status = 'failed'").select("source")) == [
        ("fails",)
    ]
    assert "خوادم" in "".join(
        path.read_text("utf-8")
        for path in Path(output.path).glob("source=shrinks/*/part-*")
    )


class TitleScoreClassifier:
    """Stub classifier that parses a title such as "minus 0.2" as its score and fails on non-numeric titles."""

    def __init__(self, has_margins: bool):
        self.has_margins = has_margins

    def score(self, df, text_col):
        score = F.replace(text_col, F.lit("minus "), F.lit("-")).cast("double")
        return df.withColumns(
            {
                "score": F.when(F.lit(self.has_margins), score),
                "predicted": (score > 0).cast("int"),
            }
        )


def test_scores_within_margin_are_routed_to_review(spark, folder, rules):
    tenders_df = tenders(
        spark,
        a=[
            make_tender_record(title)
            for title in ("0.15", "minus 0.15", "0.14999949", "laptop")
        ],
    )
    run = run_triage(
        tenders_df,
        rules,
        folder / "routes",
        folder / "reports",
        TitleScoreClassifier(has_margins=True),
    )
    expected = [
        (1, "model", 0.15),
        (0, "model", -0.15),
        (2, "model_review", 0.14999949),
        (1, "tech_rule", None),
    ]
    assert_rows(run.decisions.select("label", "method", "score"), expected)
    assert_rows(
        run.summary.select("total", "undecided", "model", "model_review"),
        [(4, 0, 2, 1)] * 2,
    )

    queued_record = (
        read_routes(folder / "routes").filter("route = 'review'").first().record
    )
    review_metadata = {
        "_review_method": "model_review",
        "_review_reason": "",
        "_model_score": 0.149999,
    }
    assert json.loads(queued_record) == {"Title": "0.14999949", **review_metadata}


def test_classifier_without_margins_never_routes_to_review(spark, folder, rules):
    tenders_df = tenders(
        spark, a=[make_tender_record("0.01"), make_tender_record("minus 0.01")]
    )
    run = run_triage(
        tenders_df,
        rules,
        folder / "routes",
        folder / "reports",
        TitleScoreClassifier(has_margins=False),
    )
    assert_rows(
        run.decisions.select("label", "method", "score"),
        [(1, "model", None), (0, "model", None)],
    )


def test_portal_priors_are_configurable(spark, folder):
    prior = PortalPrior(
        "my_portal", "listed", "Sector", "Information Technology", "sector was {value}"
    )
    rules = TriageRules(table(spark, "triage_rules", TRIAGE_RULES), [prior])
    records = [
        json.dumps({"_source": portal, "Title": "Order", "Sector": sector})
        for portal, sector in [
            ("My_Portal", "INFORMATION-technology"),
            ("my_portal", "Food"),
            ("open_market", ""),
        ]
    ]
    run = run_triage(
        tenders(spark, a=records), rules, folder / "routes", folder / "reports"
    )
    assert_rows(
        run.decisions.select("label", "reason"),
        [(1, "listed"), (2, "sector was Food"), (None, "")],
    )


def test_retriage_reports_changes_and_overwrites_outputs(spark, folder, rules):
    raw_zone = folder / "raw"
    output = folder / "routes"
    reports = folder / "reports"
    land_tenders(
        tenders(
            spark,
            a=[make_tender_record("laptop"), make_tender_record("other")],
            b=[make_tender_record("toner")],
        ),
        raw_zone,
        reports,
    )
    run_triage(read_raw_zone(raw_zone), rules, output, reports)

    changes_df = retriage(
        raw_zone, TriageRules(rules.table.filter("phrase != 'laptop'")), output, reports
    )
    assert tuples(changes_df) == [
        (0, "a", 1, "tech_rule", "laptop", None, "undecided", "")
    ]
    assert_rows(
        read_routes(output).select("tender_id", "route"), [(0, "review"), (1, "review")]
    )


def test_retriage_reports_changes_for_source_that_failed_in_previous_run(
    spark, folder, rules
):
    raw_zone = folder / "raw"
    output = folder / "routes"
    reports = folder / "reports"
    land_tenders(tenders(spark, a=[make_tender_record("laptop")]), raw_zone, reports)
    run_triage(read_raw_zone(raw_zone), rules, output, reports)
    run_triage(tenders(spark, a=['{"cut'], b=["{}"]), rules, output, reports)
    changes_df = retriage(
        raw_zone, TriageRules(rules.table.filter("phrase != 'laptop'")), output, reports
    )
    assert tuples(changes_df.select("source", "old_method", "new_method")) == [
        ("a", "tech_rule", "undecided")
    ]


def test_long_source_name_and_deeply_nested_record_are_landed_and_routed(
    spark, folder, rules, tmp_path
):
    raw_zone = folder / "raw"
    output = folder / "routes"
    reports = folder / "reports"
    source = "وزارة الاتصالات " * 20
    nested_record = (
        '{"Raw Fields": ' + '{"a": [' * 20_000 + '"laptop"' + "]}" * 20_000 + "}"
    )
    assert not land_tenders(
        tenders(spark, **{source: [nested_record], "": ["{}"]}), raw_zone, reports
    ).with_warnings
    run_triage(read_raw_zone(raw_zone), rules, output, reports)
    assert_rows(read_raw_zone(raw_zone), [(0, source, nested_record), (0, "", "{}")])
    assert_rows(
        read_routes(output).filter("route = 'accepted'").select("source", "record"),
        [(source, nested_record)],
    )

    (tmp_path / "scraped").mkdir()
    (tmp_path / "scraped/a.json").write_text(f"[{nested_record}]")
    assert tuples(describe_records(read_tender_lists(folder / "scraped"))) == [
        ("a", 0, "object", 1, None)
    ]


def test_run_falls_back_to_previous_raw_data_and_writes_plain_records(
    spark, folder, rules
):
    locations = folder / "raw", folder / "routes", folder / "reports"
    sources_df = create_literal_df(
        spark, zip(["stale", "broken", "fresh", "silent"]), "source string"
    )
    laptop = make_tender_record("laptop")
    servers = make_tender_record("خوادم")
    land_and_triage(
        sources_df,
        tenders(spark, stale=[laptop], broken=[laptop], fresh=[laptop]),
        rules,
        *locations,
    )
    run = land_and_triage(
        sources_df,
        tenders(spark, stale=[None], broken=["[]"], fresh=[servers]),
        rules,
        *locations,
    )

    statuses = [
        ("stale", "stale", False),
        ("broken", "failed", True),
        ("silent", "missing", False),
    ]
    assert_rows(run.report.drop("folder"), [("fresh", "ok", True), *statuses])
    part_files = Path(locations[1].path).glob("*/route=accepted/part-*")
    lines = [
        (path.parts[-3], line)
        for path in part_files
        for line in path.read_text("utf-8").split("\n")
        if line
    ]
    assert_rows(
        lines,
        [
            ("source=broken", laptop),
            ("source=fresh", '{"Title": "خوادم"}'),
            ("source=stale", laptop),
        ],
    )
    assert run.with_warnings


def test_review_metadata_overwrites_existing_keys_and_verdicts_apply_incrementally(
    spark, folder, rules
):
    output = folder / "routes"
    reports = folder / "reports"
    annotated_record = '{"_review_method": [1, "x"], "n": 1.50, "_review_re\\u0061son": 2, "in": {"_review_method":3}}'
    run_triage(
        tenders(
            spark, a=[annotated_record, "{}", make_tender_record("laptop")], b=["{}"]
        ),
        rules,
        output,
        reports,
    )
    queued_record = '{"n": 1.50, "in": {"_review_method":3}, "_review_method":"missing_text","_review_reason":""}'
    assert tuples(
        read_routes(output).filter("source = 'a' AND tender_id = 0").select("record")
    ) == [(queued_record,)]

    files_before = sorted(Path(output.path).glob("source=b/*/part-*"))
    for batch in (
        [(0, "a", 1), (2, "a", 0), (0, "b", 0), (0, "b", 1)],
        [(0, "a", 1), (1, "a", 0), (0, "b", 7)],
    ):
        apply_verdicts(
            create_literal_df(
                spark, batch, "tender_id long, source string, verdict int"
            ),
            output,
            reports,
        )
    accepted_rows = [
        ("accepted", annotated_record.replace("\\u0061", "a")),
        ("accepted", make_tender_record("laptop")),
    ]
    assert_rows(
        read_routes(output).filter("source = 'a'").select("route", "record"),
        accepted_rows,
    )
    assert_rows(verdict_log(reports).read(), [(0, "a", 1), (1, "a", 0)])
    assert sorted(Path(output.path).glob("source=b/*/part-*")) == files_before

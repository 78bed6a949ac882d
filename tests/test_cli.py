"""End-to-end tests that run the CLI commands in the order a deployment would."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mirsad.cli import main
from tests.odd_tables import RECORDS, write_collector_input


@pytest.fixture
def run(spark, capsys):
    """Run a command with ``--name=value`` options and return its stdout with spaces removed."""

    def run_command(*args: str, **options: object) -> str:
        main([*args, *(f"--{name}={value}" for name, value in options.items())], spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_review_pipeline_end_to_end(run, tmp_path, store, odd_dir):
    branches, searches, details = write_collector_input(tmp_path)
    staging = tmp_path / "staging"
    reports = tmp_path / "reports"
    store_options = {"store": store.root.path, "namespace": store.namespace}
    terms = f"{odd_dir}/aspect_terms.parquet"
    calls = f"{odd_dir}/model_replies.parquet"

    assert "2025-02-01" in run(
        "load", reviews=f"{odd_dir}/reviews.parquet", **store_options
    )
    run("train-labeler", output=tmp_path / "labeler", **store_options)
    run(
        "collect",
        branches=branches,
        searches=searches,
        details=details,
        staging=staging,
        reports=reports,
    )
    assert "last_seen" in run("profiles", details=details, output=tmp_path / "profiles")
    assert "|gmaps|overall_rating|not_number|" not in run(
        "quarantine", staging=staging, reports=reports
    )
    assert "|gmaps|success|5|" in run(
        "ingest", "--strict", staging=staging, terms=terms, **store_options
    )
    assert "|gmaps|20250309_023000|1|13|success|4|" in run(
        "backfill",
        staging=staging,
        labeler=tmp_path / "labeler",
        reports=reports,
        **store_options,
    )
    stored_count = store.read().count()
    run(
        "stream",
        staging=staging,
        calls=calls,
        progress=tmp_path / "progress",
        **store_options,
    )
    assert "TIMEOUT" in run("retry", calls=calls, **store_options)
    assert store.read().count() == stored_count

    run("compact", **store_options)
    assert store.read().count() < stored_count
    assert "percentage_overall" in run("view", "aspect_summary", **store_options)
    run("dashboard", output=tmp_path / "dashboard", **store_options)
    assert len(list(tmp_path.glob("dashboard/*/*/_SUCCESS"))) == 8


def test_tender_pipeline_end_to_end(run, tmp_path, odd_dir):
    (tmp_path / "scraped").mkdir()
    (tmp_path / "scraped/city.json").write_text(
        json.dumps([json.loads(record) for record in RECORDS])
    )
    folders = {"raw": tmp_path / "raw", "reports": tmp_path / "reports"}
    rules = f"{odd_dir}/triage_rules.parquet"
    model = tmp_path / "model"

    assert "|port|failed|" in run(
        "land-tenders", scraped=tmp_path / "scraped", expect="port", **folders
    )
    with pytest.raises(FileNotFoundError):
        run(
            "triage",
            rules=rules,
            classifier=model,
            output=tmp_path / "routes",
            **folders,
        )
    run(
        "train-classifier",
        tenders=f"{odd_dir}/tenders.parquet",
        rules=rules,
        output=model,
    )
    priors = tmp_path / "priors.json"
    priors.write_text(
        json.dumps([{"portal": "open_market", "accept_reason": "trusted"}])
    )
    report = run(
        "triage",
        rules=rules,
        priors=priors,
        classifier=model,
        output=tmp_path / "routes",
        **folders,
    )
    assert f"|city|ok|{len(RECORDS)}|" in report
    assert "|NULL|undecided|" in run(
        "retriage", rules=rules, output=tmp_path / "routes", **folders
    )

    verdicts = [
        {"tender_id": tender_id, "source": "city", "verdict": 1}
        for tender_id in range(len(RECORDS))
    ]
    pq.write_table(pa.Table.from_pylist(verdicts), tmp_path / "verdicts")
    output_options = {"output": tmp_path / "routes", "reports": folders["reports"]}
    assert "|city|1|" in run(
        "apply-verdicts", verdicts=tmp_path / "verdicts", **output_options
    )
    report = run(
        "run-tenders",
        "--plain",
        scraped=tmp_path / "scraped",
        expect="port",
        rules=rules,
        **folders | output_options,
    )
    assert "|port|missing|false|" in report and "|city|ok|true|" in report


def test_runs_query_by_name(run, odd_dir):
    assert "|place_name|rank|aspect|" in run(
        "query", "insights.top_complaints_per_place", tables=odd_dir
    )
    with pytest.raises(SystemExit):
        run("query", "insights.no_such_query", tables=odd_dir)

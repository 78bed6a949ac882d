"""Tender jobs: land scraped records unchanged in the raw zone, then triage them."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirsad.functions.notices import is_object
from mirsad.functions.paths import to_folder_name
from mirsad.operators import triage
from mirsad.operators.relational import broadcast_if_small, last_per_key, lookup_join
from mirsad.operators.triage_rules import TENDER_KEY, TriageRules
from mirsad.plans.concurrency import run_concurrently
from mirsad.sources import tender_zones
from mirsad.sources.files import Location, replace_dataset
from mirsad.sources.scratch import materialize, scratch_scope
from mirsad.sources.snapshots import SnapshotTable

logger = logging.getLogger(__name__)

_DECISION_SCHEMA = (
    "tender_id long, source string, label int, method string, reason string"
)


class RunReport(NamedTuple):
    """A per-source status report and a flag that is set if any status is not ``ok``."""

    report: DataFrame
    with_warnings: bool


def _write_run_report(
    report_df: DataFrame, status_col: str, reports: Location, name: str
) -> RunReport:
    report_df = replace_dataset(report_df, reports, name, "json")
    has_warnings = not report_df.filter(F.col(status_col) != "ok").isEmpty()
    if has_warnings:
        logger.warning("the job ended with warnings; see %s", (reports / name).path)
    return RunReport(report_df, has_warnings)


def land_tenders(
    tenders_df: DataFrame, raw_zone: Location, reports: Location
) -> RunReport:
    """Write all records to the raw zone unfiltered, and a per-source report to ``<reports>/landing``.

    A source is marked ``damaged`` if any record is not a JSON object, but is still written. An unreadable
    source (only null records) is marked ``failed`` and retains its existing raw data.
    """
    has_record = F.col("record").isNotNull()
    tender_zones.write_raw_zone(tenders_df.filter(has_record), raw_zone)

    record_count = F.count("record")
    malformed_count = F.count_if(has_record & ~F.col("is_object"))
    status = (
        F.when(record_count == 0, "failed")
        .when(malformed_count > 0, "damaged")
        .otherwise("ok")
    )
    report_df = (
        tenders_df.withColumn("is_object", is_object("record"))
        .groupBy("source")
        .agg(
            status.alias("source_status"),
            record_count.alias("records"),
            malformed_count.alias("broken_records"),
        )
    )
    return _write_run_report(report_df, "source_status", reports, "landing")


class TriageResult(NamedTuple):
    """Per-tender decisions, excluding failed sources, and summary counts for all sources."""

    decisions: DataFrame
    summary: DataFrame


def decision_log(reports: Location) -> SnapshotTable:
    """Return the table of each source's latest triage decisions and reasons, including rejections."""
    return SnapshotTable(reports / "decisions", _DECISION_SCHEMA)


def run_triage(
    tenders_df: DataFrame,
    rules: TriageRules,
    output: Location,
    reports: Location,
    classifier: triage.Classifier | None = None,
    margin: float = triage.REVIEW_MARGIN,
    plain: bool = False,
) -> TriageResult:
    """Triage all tenders, overwrite the accepted and review outputs, and write a summary to ``<reports>/triage``.

    Without a classifier, tenders left undecided by the rules are routed to review. A source fails if any record is
    not a JSON object: it is reported, retains its previous output and logged decisions, and does not block other
    sources. If ``plain`` is set, records are written without a wrapper.
    """
    rule_results_df = triage.decide_by_rules(
        tenders_df.select("tender_id", "source", "record"), rules, "unescaped"
    )
    # Decode Arabic text that scrapers wrote as Unicode escapes so the outputs are human-readable.
    rule_results_df = rule_results_df.withColumn(
        "record", F.coalesce("unescaped", "record")
    ).drop("unescaped")
    triaged_df = materialize(rule_results_df, "rule-decisions")
    methods = triage.RULE_METHODS
    if classifier is not None:
        triaged_df = triage.decide_by_classifier(triaged_df, classifier, margin)
        methods = methods + triage.MODEL_METHODS

    decisions_df = triage.exclude_failed_sources(triaged_df)
    log = decision_log(reports)
    retained_df = lookup_join(
        log.read(), decisions_df.select("source").distinct(), ["source"], "left_anti"
    )
    write_tasks = [
        partial(
            replace_dataset,
            triage.summarize_decisions(triaged_df, methods),
            reports,
            "triage",
            "json",
        ),
        partial(
            tender_zones.write_routes,
            triage.route_records(decisions_df),
            output,
            plain=plain,
        ),
        partial(
            log.replace, decisions_df.select(retained_df.columns).union(retained_df)
        ),
    ]
    summary_df, *_ = run_concurrently(tenders_df.sparkSession, write_tasks)
    return TriageResult(decisions_df, summary_df)


def land_and_triage(
    expected_sources_df: DataFrame,
    incoming_df: DataFrame,
    rules: TriageRules,
    raw_zone: Location,
    output: Location,
    reports: Location,
    classifier: triage.Classifier | None = None,
    margin: float = triage.REVIEW_MARGIN,
    plain: bool = True,
) -> RunReport:
    """Land incoming records, triage the entire raw zone, and write a per-source report to ``<reports>/run``.

    An expected source with no incoming records (``delivered`` is false) retains its existing raw data. A source's
    ``status`` is ``missing`` if it has no raw data, ``failed`` if a raw record is not a JSON object, ``stale`` if it
    was triaged from earlier data, and ``ok`` otherwise. Missing and failed sources retain their previous outputs
    and do not fail the job.
    """
    landing_report_df = land_tenders(incoming_df, raw_zone, reports).report
    raw_df = tender_zones.read_raw_zone(raw_zone)
    with scratch_scope():
        summary_df = run_triage(
            raw_df, rules, output, reports, classifier, margin, plain
        ).summary

    delivered = F.coalesce(F.col("records") > 0, F.lit(False))
    status = F.when((F.col("status") == "ok") & ~delivered, "stale").otherwise(
        F.coalesce("status", F.lit("missing"))
    )
    report_df = (
        expected_sources_df.select("source")
        .distinct()
        .join(landing_report_df, "source", "full")
        .join(summary_df.filter(F.col("status") != "total"), "source", "full")
        .select("source", status.alias("status"), delivered.alias("delivered"))
        .withColumn("folder", to_folder_name("source"))
    )
    return _write_run_report(report_df, "status", reports, "run")


def verdict_log(reports: Location) -> SnapshotTable:
    """Return the table of applied verdicts. Use it to reapply them after a new triage run."""
    return SnapshotTable(
        reports / "verdicts", "tender_id long, source string, verdict int"
    )


def apply_verdicts(verdicts_df: DataFrame, output: Location, reports: Location) -> None:
    """Apply manual verdicts to the review queue without reclassifying; see :func:`triage.with_verdicts`.

    Only sources whose queue changes are rewritten. Verdicts are logged first so that none are lost if the job is
    interrupted. Applying them repeatedly or in separate batches produces the same outputs.
    """
    with scratch_scope():
        # A job interrupted between writing a source's two routes may have left the same record in both.
        merged_df = triage.with_verdicts(tender_zones.read_routes(output), verdicts_df)
        merged_df = materialize(
            last_per_key(merged_df, TENDER_KEY, ["verdict"]), "judged"
        )
        log = verdict_log(reports)
        applied_df = merged_df.select(*TENDER_KEY, "verdict").dropna()
        log.replace(
            log.read().join(applied_df, TENDER_KEY, "left_anti").unionByName(applied_df)
        )
        changed_sources_df = broadcast_if_small(applied_df.select("source").distinct())
        tender_zones.write_routes(
            lookup_join(merged_df, changed_sources_df, ["source"], "left_semi"), output
        )


def retriage(
    raw_zone: Location,
    rules: TriageRules,
    output: Location,
    reports: Location,
    classifier: triage.Classifier | None = None,
    margin: float = triage.REVIEW_MARGIN,
    plain: bool = False,
) -> DataFrame:
    """Rerun triage on the raw zone and return the decisions that changed since the previous run."""
    previous_df = decision_log(reports).read()
    run_triage(
        tender_zones.read_raw_zone(raw_zone),
        rules,
        output,
        reports,
        classifier,
        margin,
        plain,
    )
    return triage.diff_decisions(previous_df, decision_log(reports).read())

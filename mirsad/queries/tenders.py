"""Ingestion and triage of tender notices.

DuckDB does not support Unicode decomposition, so queries that need match keys have no SQL equivalent. The tests
compare those queries against a brute-force implementation instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad.models import tender_classifier
from mirsad.models.text_classifier import TextClassifier
from mirsad.operators import triage
from mirsad.operators.relational import broadcast_if_small
from mirsad.operators.triage_rules import MATCHES, TENDER_KEY, TriageRules
from mirsad.plans.concurrency import run_concurrently
from mirsad.plans.tenders import (
    TriageResult,
    apply_verdicts,
    land_tenders,
    run_triage,
    verdict_log,
)
from mirsad.queries.common_sql import strict_json
from mirsad.sources import tender_zones
from mirsad.sources.scratch import scratch_folder
from mirsad.sources.tables import read_table


def read_triage_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TriageRules]:
    """Read the tenders and the triage rules."""
    rules = TriageRules(read_table(spark, data_dir, "triage_rules"))
    return read_table(spark, data_dir, "tenders", spread=True), rules


def land_raw_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all records in the raw zone and return them with their source status."""
    root = scratch_folder(spark, "tenders")
    landing = land_tenders(
        read_table(spark, data_dir, "tenders"), root / "raw", root / "reports"
    )
    statuses = broadcast_if_small(landing.report.select("source", "source_status"))
    raw_tenders = tender_zones.read_raw_zone(root / "raw")
    return raw_tenders.join(statuses, "source").select(
        *raw_tenders.columns, "source_status"
    )


LAND_RAW_TENDERS_SQL = f"""
SELECT tender_id, source, record,
       if(bool_and(json_type({strict_json("record")}) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY source),
          'ok', 'damaged') AS source_status
FROM tenders
"""


def resolve_tender_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each tender's title from whichever configured title field its source uses."""
    tenders, rules = read_triage_inputs(spark, data_dir)
    return rules.notices(tenders, "title", "title_field").select(
        "tender_id", "title", "title_field"
    )


def tender_context_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each tender's title, descriptive fields and nested raw fields into one searchable string."""
    tenders, rules = read_triage_inputs(spark, data_dir)
    return rules.notices(tenders, "context", "piece_count").select(
        "tender_id", "context", "piece_count"
    )


def tender_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each tender's title into a match key that ignores case, accents and separators."""
    tenders, rules = read_triage_inputs(spark, data_dir)
    return rules.notices(tenders, "title_key").select(
        "tender_id", F.col("title_key").alias("match_key")
    )


def match_tender_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first phrase from each list that matches a tender's title or context."""
    tenders, rules = read_triage_inputs(spark, data_dir)
    notices = rules.notices(tenders, "title_key", "context_key").drop("record")
    return rules.with_matches(notices).select("tender_id", *MATCHES, "exact_title")


def classify_general_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based decision for each tender from a general-purpose portal."""
    decisions = triage.decide_by_rules(*read_triage_inputs(spark, data_dir))
    return decisions.filter(~F.col("has_prior")).select(
        "tender_id", "label", "method", "reason"
    )


def classify_prior_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based decision for each tender from a portal that is prefiltered to IT."""
    decisions = triage.decide_by_rules(*read_triage_inputs(spark, data_dir))
    return decisions.filter("has_prior").select(
        "tender_id", "label", "method", "reason"
    )


def triage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule-based decisions by label and method, per source and overall."""
    return triage.summarize_decisions(
        triage.decide_by_rules(*read_triage_inputs(spark, data_dir))
    )


def phrase_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each phrase matches, is the first match and agrees with the audit labels."""
    return triage.audit_phrases(*read_triage_inputs(spark, data_dir))


def route_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule-based triage and read back the records that were accepted or queued for review."""
    root = scratch_folder(spark, "tenders")
    run_triage(*read_triage_inputs(spark, data_dir), root / "routes", root / "reports")
    routed_tenders = tender_zones.read_routes(root / "routes").withColumns(
        triage.extract_review_metadata()
    )
    return routed_tenders.select(
        "tender_id", "source", "route", "review_method", "review_reason", "record"
    )


def apply_tender_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule-based triage, apply audit labels to the review queue and return each routed tender's final route."""
    root = scratch_folder(spark, "tenders")
    tenders, rules = read_triage_inputs(spark, data_dir)
    run_triage(tenders, rules, root / "routes", root / "reports")
    apply_verdicts(
        tenders.withColumnRenamed("audit_label", "verdict"),
        root / "routes",
        root / "reports",
    )
    decided_by = F.when(F.col("verdict").isNotNull(), "person").when(
        F.col("route") == "accepted", "rule"
    )
    return (
        tender_zones.read_routes(root / "routes")
        .join(verdict_log(root / "reports").read(), TENDER_KEY, "full")
        .fillna("rejected", ["route"])
        .select(*TENDER_KEY, "route", decided_by.alias("decided_by"), "record")
    )


def suggest_triage_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new tech and nontech phrases from the audits, with the number of undecided tenders each would match."""
    return triage.suggest_phrases(*read_triage_inputs(spark, data_dir))


def _run_hybrid_triage(spark: SparkSession, data_dir: str) -> TriageResult:
    """Train and save a classifier, land the tenders, and triage them with the rules followed by the classifier."""
    tenders, rules = read_triage_inputs(spark, data_dir)
    root = scratch_folder(spark, "tenders")
    setup_tasks = [
        partial(
            tender_classifier.train,
            tender_classifier.build_examples(tenders, rules),
            root / "classifier",
        ),
        partial(tender_zones.write_raw_zone, tenders, root / "raw"),
    ]
    run_concurrently(spark, setup_tasks)
    classifier = TextClassifier.load(root / "classifier")
    return run_triage(
        tender_zones.read_raw_zone(root / "raw"),
        rules,
        root / "routes",
        root / "reports",
        classifier,
    )


def triage_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route tenders with the rules followed by a trained classifier, and return the decision for each."""
    columns = (
        "tender_id",
        "source",
        "rule_label",
        "rule_method",
        "reason",
        "label",
        "method",
        "score",
    )
    return _run_hybrid_triage(spark, data_dir).decisions.select(*columns)


def hybrid_triage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a hybrid triage run by label and by each of the eleven methods, per source and overall."""
    return _run_hybrid_triage(spark, data_dir).summary

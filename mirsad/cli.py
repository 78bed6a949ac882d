"""Command-line interface with one subcommand per job. Prints the job's report, if any."""

from __future__ import annotations

import argparse
import json
import logging
import os
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad import schemas
from mirsad.labeling.hosted import HostedModel
from mirsad.labeling.lexicon import Lexicon
from mirsad.labeling.recorded import RecordedReplies
from mirsad.labeling.service import Backend, restrict_to_taxonomy
from mirsad.labeling.transport import http_endpoint
from mirsad.models import tender_classifier
from mirsad.models.review_labeler import LearnedLabeler
from mirsad.models.text_classifier import TextClassifier
from mirsad.operators.intake import unify
from mirsad.operators.relational import union_all
from mirsad.operators.triage import REVIEW_MARGIN
from mirsad.operators.triage_rules import DEFAULT_PRIORS, PortalPrior, TriageRules
from mirsad.operators.views import VIEWS
from mirsad.plans import collect, ingest, publish, tenders, upkeep
from mirsad.session import build_session
from mirsad.sources.files import Location
from mirsad.sources.place_responses import read_details
from mirsad.sources.review_store import PARTITION_COLUMN, ReviewStore
from mirsad.sources.staging import StagingArea
from mirsad.sources.tender_files import read_tender_lists
from mirsad.sources.tender_zones import read_raw_zone
from mirsad.streaming.progress import StreamCheckpoint
from mirsad.streaming.reviews import stream_ingest

# Environment variable with the hosted model's HTTP headers as a JSON object. Keeps the API key off the command line.
HEADERS_VARIABLE = "MIRSAD_MODEL_HEADERS"

_REPORT_ROWS = 100


def _read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def _open_review_store(spark: SparkSession, args: Namespace) -> ReviewStore:
    return ReviewStore(Location(spark, args.store), args.namespace, args.table)


def _open_staging_area(spark: SparkSession, args: Namespace) -> StagingArea:
    return StagingArea(Location(spark, args.staging))


def _load_triage_rules(spark: SparkSession, args: Namespace) -> TriageRules:
    priors = (
        [PortalPrior(**prior) for prior in json.loads(args.priors.read_bytes())]
        if args.priors
        else DEFAULT_PRIORS
    )
    return TriageRules(_read_table(spark, args.rules, "triage_rules"), priors)


def _create_base_backend(
    spark: SparkSession, args: Namespace, retrying: bool
) -> Backend:
    if args.model_url:
        if not args.calls:
            raise SystemExit("--model-url needs --calls, the folder of the call log")
        send = http_endpoint(
            args.model_url, json.loads(os.environ.get(HEADERS_VARIABLE, "{}"))
        )
        valid_since = (
            datetime.now(timezone.utc) - timedelta(hours=args.after_hours)
            if retrying
            else None
        )
        return HostedModel(
            send,
            Location(spark, args.calls),
            args.concurrency,
            args.timeout,
            valid_since=valid_since,
        )
    if args.terms:
        return Lexicon(_read_table(spark, args.terms, "aspect_terms"))
    if args.labeler:
        return LearnedLabeler.load(Location(spark, args.labeler))
    return RecordedReplies(
        _read_table(spark, args.calls, "model_replies"), latest=retrying
    )


def _create_backend(
    spark: SparkSession, args: Namespace, retrying: bool = False
) -> Backend:
    backend = _create_base_backend(spark, args, retrying)
    return restrict_to_taxonomy(backend) if args.strict else backend


def _collect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage reviews from landed search and detail responses."""
    paths = {
        "branches": args.branches,
        "place_searches": args.searches,
        "place_details": args.details,
    }
    outputs = (_open_staging_area(spark, args), Location(spark, args.reports))
    if args.parquet:
        return collect.run_collection(
            *(_read_table(spark, path, name) for name, path in paths.items()), *outputs
        )
    return collect.run_collection_from_json(
        *(Location(spark, path) for path in paths.values()), *outputs
    )


def _merge_profiles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert detail responses into the place profiles table."""
    if args.parquet:
        details = _read_table(spark, args.details, "place_details")
    else:
        details = read_details(Location(spark, args.details)).readable
    profiles = upkeep.place_profiles(Location(spark, args.output))
    upkeep.upsert_place_profiles(profiles, details)
    return profiles.read().groupBy("last_seen").count().orderBy(F.desc("last_seen"))


def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine corrupt staged records, and values that are out of range or would be lost when stored."""
    staging = _open_staging_area(spark, args)
    staged = {
        source: staging.read(source, staging.batches(source), with_damaged=True)
        for source in schemas.SOURCES
    }
    staging.quarantine(unify(staged).dropna(subset="damage"))
    invalid_values = ingest.quarantine_invalid_values(
        staged, Location(spark, args.reports)
    )
    issues = union_all(
        [invalid_values, staging.quarantined().withColumnRenamed("damage", "reason")]
    )
    return issues.groupBy("data_source", "column_name", "reason").count()


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the daily ingest: label and store new reviews from the latest staged batches."""
    staging = _open_staging_area(spark, args)
    store = _open_review_store(spark, args)
    backend = _create_backend(spark, args)
    return ingest.run_daily_ingest(staging, store, backend, args.source, args.run_time)


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label and store new reviews from all staged batches."""
    staging = _open_staging_area(spark, args)
    store = _open_review_store(spark, args)
    backend = _create_backend(spark, args)
    return ingest.run_backfill(
        staging,
        store,
        backend,
        Location(spark, args.reports),
        args.source,
        args.run_time,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Label and store new reviews as staged files arrive."""
    staging = _open_staging_area(spark, args)
    store = _open_review_store(spark, args)
    backend = _create_backend(spark, args)
    checkpoint = StreamCheckpoint(Location(spark, args.progress), args.interval)
    stream_ingest(staging, store, backend, checkpoint, args.source).awaitTermination()


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a flat Parquet table of reviews into the store and publish the views."""
    store = _open_review_store(spark, args)
    ingest.import_table(Location(spark, args.reviews), store, dict(args.rename))
    return (
        store.read().groupBy(PARTITION_COLUMN).count().orderBy(F.desc(PARTITION_COLUMN))
    )


def _retry(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retry stored reviews whose labeling failed."""
    report = upkeep.retry_failed_labels(
        _open_review_store(spark, args).open(),
        _create_backend(spark, args, retrying=True),
    )
    return (
        report.groupBy("old_code", "retried", "outcome")
        .count()
        .orderBy(F.desc("count"))
    )


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate the review store."""
    duplicates = upkeep.compact_store(_open_review_store(spark, args).open())
    return duplicates.agg(
        F.count("*").alias("reviews"), F.sum("removed").alias("removed")
    )


def _show_view(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the views and show the first rows of the selected view."""
    store = _open_review_store(spark, args).open(as_writer=False)
    publish.publish_views(store)
    return spark.table(f"{store.namespace}.{args.name}")


def _rebuild_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dashboard datasets."""
    publish.refresh_dashboard(
        _open_review_store(spark, args).open(as_writer=False).read(),
        Location(spark, args.output),
    )


def _train_labeler(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a labeling backend on the stored annotations."""
    labeler = LearnedLabeler.train(
        _open_review_store(spark, args).open(as_writer=False).read(),
        Location(spark, args.output),
    )
    return labeler.cues.groupBy("aspect").agg(F.count("*").alias("cues"))


def _read_scraped_tenders(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_tender_lists(
        Location(spark, args.scraped), args.expect
    ).withColumnRenamed("record_index", "tender_id")


def _land_tenders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land scraped JSON lists in the raw zone."""
    raw_zone = Location(spark, args.raw)
    reports = Location(spark, args.reports)
    return tenders.land_tenders(
        _read_scraped_tenders(spark, args), raw_zone, reports
    ).report


def _train_classifier(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the tender classifier and show its held-out accuracy at each review margin."""
    audited = _read_table(spark, args.tenders, "tenders")
    model_dir = Location(spark, args.output)
    return tender_classifier.margin_sweep(
        tender_classifier.train_and_evaluate(
            audited, _load_triage_rules(spark, args), model_dir
        )
    )


def _load_triage_settings(spark: SparkSession, args: Namespace) -> tuple:
    classifier = (
        TextClassifier.load(Location(spark, args.classifier))
        if args.classifier
        else None
    )
    output_dirs = Location(spark, args.output), Location(spark, args.reports)
    return (
        _load_triage_rules(spark, args),
        *output_dirs,
        classifier,
        args.margin,
        args.plain,
    )


def _triage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify landed tenders as accepted, needing review or rejected."""
    return tenders.run_triage(
        read_raw_zone(Location(spark, args.raw)), *_load_triage_settings(spark, args)
    ).summary


def _retriage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rerun triage after a rule or classifier update and count the changed decisions."""
    changed = tenders.retriage(
        Location(spark, args.raw), *_load_triage_settings(spark, args)
    )
    return (
        changed.groupBy("old_label", "old_method", "new_label", "new_method")
        .count()
        .orderBy(F.desc("count"))
    )


def _run_tenders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land and triage scraped JSON lists, falling back to earlier raw data for failed deliveries."""
    deliveries, (rules, *settings) = _read_scraped_tenders(
        spark, args
    ), _load_triage_settings(spark, args)
    return tenders.land_and_triage(
        deliveries, deliveries, rules, Location(spark, args.raw), *settings
    ).report


def _apply_verdicts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge manual review verdicts for queued tenders into the outputs."""
    reports = Location(spark, args.reports)
    tenders.apply_verdicts(
        spark.read.parquet(args.verdicts), Location(spark, args.output), reports
    )
    return tenders.verdict_log(reports).read().groupBy("source", "verdict").count()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a function from mirsad.queries on a directory of Parquet tables and show the first rows."""
    return args.query(spark, args.tables)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"mirsad.queries.{name}")
    except (AttributeError, ImportError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


_PATH_OPTIONS = {
    "tables": "folder of Parquet tables",
    "branches": "JSON file that lists the branches",
    "searches": "search responses as JSON lines",
    "details": "detail responses as JSON lines",
    "staging": "staging area, with one folder per source",
    "store": "folder of the review store",
    "reports": "folder for the job's reports",
    "progress": "folder in which the stream saves its progress",
    "reviews": "Parquet table of reviews",
    "output": "folder to write to",
    "scraped": "folder of scraped JSON lists",
    "raw": "raw zone of the tenders",
    "tenders": "Parquet table of tenders with audit_label",
    "rules": "Parquet table of triage rules",
    "verdicts": "Parquet table of tender_id, source and verdict (1 for technology, else 0)",
}


def _add_backend_options(command: argparse.ArgumentParser) -> None:
    backend_group = command.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--calls", help="call log: replayed, or with --model-url added to"
    )
    backend_group.add_argument("--terms", help="label from this Parquet word list")
    backend_group.add_argument(
        "--labeler", help="label with the learned labeller in this folder"
    )
    command.add_argument(
        "--model-url",
        help=f"hosted model to call; its headers are JSON in {HEADERS_VARIABLE}",
    )
    command.add_argument(
        "--concurrency",
        type=int,
        default=HostedModel.concurrency,
        help="calls in flight",
    )
    command.add_argument(
        "--timeout",
        type=float,
        default=HostedModel.timeout,
        help="seconds for one call",
    )
    command.add_argument(
        "--strict", action="store_true", help="drop labels that are not in the taxonomy"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "mirsad", description="Review analytics and tender triage on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in path_options:
            command.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        if "store" in path_options:
            command.add_argument(
                "--namespace",
                default="mirsad",
                help="catalog namespace of the table and views",
            )
            command.add_argument(
                "--table", default=ReviewStore.table, help="name of the review table"
            )
        if "rules" in path_options:
            command.add_argument(
                "--priors",
                type=Path,
                help="local JSON list with the fields of each PortalPrior",
            )
        return command

    collect_cmd = add_command(
        "collect", _collect, "branches", "searches", "details", "staging", "reports"
    )
    for command in (
        collect_cmd,
        add_command("profiles", _merge_profiles, "details", "output"),
    ):
        command.add_argument(
            "--parquet",
            action="store_true",
            help="the input is Parquet tables and not JSON",
        )
    add_command("quarantine", _quarantine, "staging", "reports")

    ingest_cmd = add_command("ingest", _ingest, "staging", "store")
    backfill_cmd = add_command("backfill", _backfill, "staging", "store", "reports")
    stream_cmd = add_command("stream", _stream, "staging", "store", "progress")
    stream_cmd.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    for command in (ingest_cmd, backfill_cmd):
        command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="processing time; now by default",
        )
    for command in (ingest_cmd, backfill_cmd, stream_cmd):
        command.add_argument(
            "--source",
            default=ingest.ALL_SOURCES,
            choices=[ingest.ALL_SOURCES, *schemas.SOURCES],
        )
        _add_backend_options(command)

    load_cmd = add_command("load", _load, "reviews", "store")
    load_cmd.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("FROM", "TO"),
        help="rename a column",
    )
    retry_cmd = add_command("retry", _retry, "store")
    retry_cmd.add_argument(
        "--after-hours",
        type=float,
        default=12,
        help="do not call again for a review any sooner",
    )
    _add_backend_options(retry_cmd)
    add_command("compact", _compact, "store")
    add_command("view", _show_view, "store").add_argument(
        "name", choices=[view.name for view in VIEWS]
    )
    add_command("dashboard", _rebuild_dashboard, "store", "output")
    add_command("train-labeler", _train_labeler, "store", "output")

    run_tenders_cmd = add_command(
        "run-tenders", _run_tenders, "scraped", "raw", "rules", "output", "reports"
    )
    for command in (
        run_tenders_cmd,
        add_command("land-tenders", _land_tenders, "scraped", "raw", "reports"),
    ):
        command.add_argument(
            "--expect",
            nargs="*",
            default=[],
            help="sources that fail if they have no file",
        )
    add_command("train-classifier", _train_classifier, "tenders", "rules", "output")
    paths = ("raw", "rules", "output", "reports")
    for command in (
        run_tenders_cmd,
        add_command("triage", _triage, *paths),
        add_command("retriage", _retriage, *paths),
    ):
        command.add_argument(
            "--classifier",
            help="saved classifier; without one, undecided tenders go to review",
        )
        command.add_argument(
            "--margin",
            type=float,
            default=REVIEW_MARGIN,
            help="scores nearer to 0 go to review",
        )
        command.add_argument(
            "--plain",
            action="store_true",
            help="write the records alone, without their ids",
        )
    add_command("apply-verdicts", _apply_verdicts, "verdicts", "output", "reports")

    add_command("query", _run_query, "tables").add_argument(
        "query", type=_find_query, help="such as insights.complaint_pairs"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    report = args.run(spark or build_session(), args)
    if report is not None:
        report.show(_REPORT_ROWS, truncate=False)

"""Classify tender notices as technology, non-technology or manual review, using rules and then a classifier."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirsad.functions.columns import evaluate_once, let
from mirsad.functions.json_text import split_top_level
from mirsad.functions.notices import match_key
from mirsad.functions.text import word_ngrams
from mirsad.operators.relational import broadcast_if_small, lookup_join, union_all
from mirsad.operators.triage_rules import (
    TENDER_KEY,
    PortalPrior,
    TriageRules,
    find_phrase_matches,
)
from mirsad.sources.scratch import materialize
from mirsad.sources.tables import create_literal_df

NONTECHNOLOGY, TECHNOLOGY, REVIEW = 0, 1, 2

# Predictions with an absolute score below this margin are low confidence and go to manual review.
REVIEW_MARGIN = 0.15

UNDECIDED = "undecided"
RULE_METHODS = (
    "source_rule",
    "source_guard",
    "source_tech_rule",
    "source_review",
    "tech_rule",
    "nontech_rule",
    "rule_conflict",
    "review_rule",
    "missing_text",
)
MODEL_METHODS = ("model", "model_review")

# JSON keys that tell reviewers why a record is in the review queue.
_REVIEW_METADATA_KEYS = ("_review_method", "_review_reason", "_model_score")


class Classifier(Protocol):
    """Interface for scoring the notices that the rules leave undecided."""

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Score a text column, adding ``predicted`` (0 or 1) and ``score`` (a signed margin or null)."""


def _build_decision(
    label: int | None, method: str, reason: Column | str = ""
) -> Column:
    return F.struct(
        F.lit(label).cast("int").alias("label"),
        F.lit(method).alias("method"),
        F.lit(reason).alias("reason"),
    )


def _decide_on_match(match_col: str, label: int, method: str) -> Column:
    """Return a decision with the matched phrase as its reason, or null if there is no match."""
    return F.when(
        F.col(match_col).isNotNull(), _build_decision(label, method, F.col(match_col))
    )


def _decide_by_phrases(tech_col: str, nontech_col: str) -> Column:
    conflict_reason = F.concat(
        F.lit("TECH="), tech_col, F.lit(" | NONTECH="), nontech_col
    )
    return F.coalesce(
        F.when(
            conflict_reason.isNotNull(),
            _build_decision(REVIEW, "rule_conflict", conflict_reason),
        ),
        _decide_on_match(tech_col, TECHNOLOGY, "tech_rule"),
        _decide_on_match(nontech_col, NONTECHNOLOGY, "nontech_rule"),
    )


def _decide_for_general_portal() -> Column:
    """Apply title rules before context rules, since the context is full of portal boilerplate."""
    return F.coalesce(
        _decide_by_phrases("title_tech", "title_nontech"),
        _decide_on_match("title_review", REVIEW, "review_rule"),
        _decide_by_phrases("context_tech", "context_nontech"),
        _build_decision(None, UNDECIDED),
    )


def _decide_by_prior(prior: PortalPrior) -> Column:
    evidence = F.col("evidence_key")
    is_confirmed = evidence.contains(match_key(prior.evidence_term)) | (
        F.lit(prior.trust_blank) & (evidence == "")
    )
    accept = _build_decision(TECHNOLOGY, "source_rule", prior.accept_reason)
    review = _build_decision(
        REVIEW,
        "source_review",
        F.replace(F.lit(prior.doubt_reason), F.lit("{value}"), "evidence"),
    )
    return F.when(
        F.col("portal") == prior.portal, F.when(is_confirmed, accept).otherwise(review)
    )


def _decide_for_it_portal(priors: Sequence[PortalPrior]) -> Column:
    """Apply the title rules that could override the portal's prior, then fall back to the prior."""
    return F.coalesce(
        F.when(
            F.col("exact_title"),
            _build_decision(REVIEW, "source_review", "ambiguous_exact_title"),
        ),
        _decide_on_match("title_mixed", REVIEW, "source_review"),
        _decide_on_match("title_nontech", NONTECHNOLOGY, "source_guard"),
        _decide_on_match("title_tech", TECHNOLOGY, "source_tech_rule"),
        *map(_decide_by_prior, priors),
    )


def decide_by_rules(
    tenders: DataFrame, rules: TriageRules, *extra_parts: str
) -> DataFrame:
    """Apply the rules to each tender, adding ``label``, ``method`` and ``reason``.

    Unmatched tenders get a null label and the method ``undecided``, and keep their ``text_key`` for a
    classifier. All three columns are null where ``is_object`` is false. Also adds ``has_prior`` and
    ``missing_title`` for reporting, and any record parts named in ``extra_parts``.
    """
    parts = (
        "title_field",
        "title_key",
        "open_context_key",
        "has_text",
        "portal",
        "evidence",
        "evidence_key",
    )
    has_prior = F.col("portal").isin([prior.portal for prior in rules.priors])
    needs_context = (
        ~has_prior & F.coalesce("title_tech", "title_nontech", "title_review").isNull()
    )
    decision = F.coalesce(
        F.when(~F.col("has_text"), _build_decision(REVIEW, "missing_text")),
        F.when(has_prior, _decide_for_it_portal(rules.priors)),
        _decide_for_general_portal(),
    )
    missing_title = F.col("title_field").isNull()
    text_key = F.when(missing_title, F.col("context_key")).otherwise(F.col("title_key"))
    notices = rules.read(
        tenders, *parts, *(part for part in extra_parts if part not in parts)
    )
    return (
        rules.with_matches(
            notices.withColumnRenamed("open_context_key", "context_key"), needs_context
        )
        .withColumn("verdict", evaluate_once(F.when(F.col("is_object"), decision)))
        .select(
            *tenders.columns,
            *extra_parts,
            "is_object",
            "verdict.*",
            has_prior.alias("has_prior"),
            missing_title.alias("missing_title"),
            F.when(F.col("verdict.method") == UNDECIDED, text_key).alias("text_key"),
        )
    )


def decide_by_classifier(
    decisions: DataFrame, classifier: Classifier, margin: float = REVIEW_MARGIN
) -> DataFrame:
    """Run the classifier on only the undecided tenders, adding their ``score``.

    The rule-based decision is preserved in ``rule_label`` and ``rule_method``. If the classifier returns null
    scores, the margin does not apply and its prediction is always used.
    """
    rule_decisions = decisions.withColumns(
        {"rule_label": F.col("label"), "rule_method": F.col("method")}
    )
    is_undecided = F.col("rule_method").eqNullSafe(UNDECIDED)
    is_low_confidence = F.abs("score") < margin
    scored = classifier.score(
        rule_decisions.filter(is_undecided), "text_key"
    ).withColumns(
        {
            "label": F.when(is_low_confidence, REVIEW).otherwise(F.col("predicted")),
            "method": F.when(is_low_confidence, "model_review").otherwise("model"),
        }
    )
    return union_all(
        [
            materialize(scored.drop("predicted"), "scored-tenders"),
            rule_decisions.filter(~is_undecided),
        ]
    )


def failed_sources(decisions: DataFrame) -> DataFrame:
    """Return the sources with any record that is not a JSON object, which indicates a failed scrape."""
    return decisions.filter(~F.col("is_object")).select("source").distinct()


def exclude_failed_sources(decisions: DataFrame) -> DataFrame:
    """Keep only tenders from sources whose records are all JSON objects. Scans ``decisions`` more than once."""
    return lookup_join(
        decisions,
        broadcast_if_small(failed_sources(decisions)),
        ["source"],
        "left_anti",
    )


def route() -> Column:
    """Return the output route for a tender. Undecided tenders go to manual review."""
    return (
        F.when(~F.col("is_object"), "quarantine")
        .when(F.col("label") == TECHNOLOGY, "accepted")
        .when(F.col("label") == NONTECHNOLOGY, "rejected")
        .otherwise("review")
    )


def _drop_json_keys(record: Column, keys: Column) -> Column:
    """Remove the given top-level keys from a JSON object string. Return null if none of them are present."""

    def should_drop(member: Column) -> Column:
        key = F.regexp_extract(member, r'\A"(?:[^"\\]++|\\.)*+"', 0)
        return F.array_contains(
            keys, F.from_json(F.concat(F.lit("["), key, F.lit("]")), "array<string>")[0]
        )

    def rebuild_object(members: Column) -> Column:
        remaining_json = F.array_join(
            F.filter(members, lambda member: ~should_drop(member)), ", "
        )
        return F.when(
            F.exists(members, should_drop),
            F.concat(F.lit("{"), remaining_json, F.lit("}")),
        )

    return let(split_top_level(record), rebuild_object)


def route_records(decisions: DataFrame) -> DataFrame:
    """Return each tender's ``route`` and ``record``, appending review metadata to records queued for review.

    The metadata is spliced into the JSON string to preserve key order and number formatting. It overwrites
    existing keys of the same name, and only in that case is the input text saved in ``original``.
    """
    score = (
        F.round("score", 6)
        if "score" in decisions.columns
        else F.lit(None).cast("double")
    )
    values = F.col("method"), F.col("reason"), score
    metadata_json = F.to_json(
        F.struct(
            *(value.alias(key) for key, value in zip(_REVIEW_METADATA_KEYS, values))
        )
    )
    needs_review = route() == "review"
    may_collide = needs_review & F.col("record").rlike(
        "|".join([*_REVIEW_METADATA_KEYS, r"\\u00[5-7]"])
    )
    stripped_record = F.when(
        may_collide, _drop_json_keys(F.col("record"), F.json_object_keys(metadata_json))
    )

    base_record = F.coalesce("cleared", "record")
    separator = F.when(base_record.rlike(r"\A\s*\{\s*\}"), "").otherwise(", ")
    annotated = F.concat(
        F.regexp_replace(base_record, r"\}\s*\z", ""),
        separator,
        F.substr(metadata_json, F.lit(2)),
    )
    return decisions.withColumn("cleared", stripped_record).select(
        "tender_id",
        "source",
        route().alias("route"),
        F.when(needs_review, annotated).otherwise(F.col("record")).alias("record"),
        F.when(F.col("cleared").isNotNull(), F.col("record")).alias("original"),
    )


def _review_metadata_text() -> Column:
    """Return the suffix of a queued record, starting at its first review metadata key."""
    delimiter = f'"{_REVIEW_METADATA_KEYS[0]}":'
    return F.concat(F.lit(delimiter), F.substring_index("record", delimiter, -1))


def extract_review_metadata() -> dict[str, Column]:
    """Extract ``review_method`` and ``review_reason`` from a queued record. Both are null on other routes."""
    metadata_json = F.when(
        F.col("route") == "review", F.concat(F.lit("{"), _review_metadata_text())
    )
    return {
        key.lstrip("_"): F.from_json(metadata_json, "map<string,string>")[key]
        for key in _REVIEW_METADATA_KEYS[:2]
    }


def with_verdicts(routed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Reroute manually reviewed records to ``accepted`` or ``rejected``, restoring their original JSON.

    ``verdicts`` has ``tender_id``, ``source`` and ``verdict`` (1 for technology, 0 for non-technology). Other values,
    conflicting verdicts and verdicts for records outside the review queue are ignored. Adds the applied ``verdict``.
    """
    grouped = verdicts.filter(F.col("verdict").isin(NONTECHNOLOGY, TECHNOLOGY)).groupBy(
        TENDER_KEY
    )
    consensus = grouped.agg(
        F.when(F.min("verdict") == F.max("verdict"), F.min("verdict"))
        .cast("int")
        .alias("verdict")
    )
    verdict = F.col("verdict")
    record_prefix = F.left(
        "record", F.length("record") - F.length(_review_metadata_text())
    )
    restored = F.coalesce(
        "original", F.concat(F.regexp_replace(record_prefix, r", \z", ""), F.lit("}"))
    )
    new_route = F.when(verdict == TECHNOLOGY, "accepted").when(
        verdict == NONTECHNOLOGY, "rejected"
    )
    return (
        routed.join(consensus, TENDER_KEY, "left")
        .withColumn("verdict", F.when(F.col("route") == "review", verdict))
        .select(
            *TENDER_KEY,
            F.coalesce(new_route, "route").alias("route"),
            F.when(verdict.isNull(), F.col("record"))
            .otherwise(restored)
            .alias("record"),
            F.when(verdict.isNull(), F.col("original")).alias("original"),
            verdict,
        )
    )


def summarize_decisions(
    decisions: DataFrame, methods: Sequence[str] = RULE_METHODS
) -> DataFrame:
    """Count decisions by label and method per source, plus a total row (null source) that excludes failed sources."""
    conditions = {
        "total": F.lit(True),
        "technology": F.col("label") == TECHNOLOGY,
        "review": F.col("label") == REVIEW,
        "nontechnology": F.col("label") == NONTECHNOLOGY,
        UNDECIDED: F.col("label").isNull(),
        "missing_title": F.col("missing_title"),
        **{method: F.col("method") == method for method in methods},
    }
    is_valid_source = F.bool_and("is_object")
    per_source = decisions.groupBy("source").agg(
        F.when(is_valid_source, F.lit(["ok", "total"]))
        .otherwise(F.lit(["failed"]))
        .alias("counts_under"),
        *(
            F.when(is_valid_source, F.count_if(condition)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    # Add a row of zeros so the total row exists even when every source has failed.
    zero_totals = create_literal_df(
        decisions.sparkSession, [("total",)], "status string"
    )
    zero_totals = zero_totals.withColumns(dict.fromkeys(conditions, F.lit(0)))
    return (
        union_all(
            [per_source.withColumn("status", F.explode("counts_under")), zero_totals]
        )
        .groupBy(
            F.when(F.col("status") != "total", F.col("source")).alias("source"),
            "status",
        )
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def diff_decisions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the tenders whose decision differs between two runs, with the old and new label, method and reason."""
    columns = ("label", "method", "reason")
    old_cols, new_cols = (
        [F.col(name).alias(f"{run}_{name}") for name in columns]
        for run in ("old", "new")
    )
    is_unchanged = F.struct(*(f"old_{name}" for name in columns)) == F.struct(
        *(f"new_{name}" for name in columns)
    )
    joined = old_df.select(*TENDER_KEY, *old_cols).join(
        new_df.select(*TENDER_KEY, *new_cols), TENDER_KEY
    )
    return joined.filter(~is_unchanged)


def audit_phrases(tenders: DataFrame, rules: TriageRules) -> DataFrame:
    """Compute title match statistics for each tech and nontech phrase, to identify rules to remove.

    An unused rule has no ``title_hits``, and a shadowed rule has hits but no ``first_hits``. ``precision`` is
    the fraction of a rule's audited hits whose audit label agrees with the rule's list.
    """
    phrases = rules.keyed_phrases("tech", "nontech")
    titles = rules.notices(tenders, "title_key").select(
        *TENDER_KEY, "audit_label", "title_key"
    )
    first_rule_id = F.min("rule_id").over(Window.partitionBy(*TENDER_KEY, "list_name"))
    rule_label = F.when(F.col("list_name") == "tech", TECHNOLOGY).otherwise(
        NONTECHNOLOGY
    )
    audited_hits = F.count_if(F.col("audit_label").isin(TECHNOLOGY, NONTECHNOLOGY))
    stats = (
        find_phrase_matches(titles, "title_key", phrases)
        .withColumn("is_first", F.col("rule_id") == first_rule_id)
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("title_hits"),
            F.count_if("is_first").alias("first_hits"),
            audited_hits.alias("audited_hits"),
            F.try_divide(
                F.count_if(F.col("audit_label") == rule_label), audited_hits
            ).alias("precision"),
        )
    )
    return (
        phrases.drop("key")
        .join(stats, "rule_id", "left")
        .fillna(0, ["title_hits", "first_hits", "audited_hits"])
    )


def suggest_phrases(
    tenders: DataFrame,
    rules: TriageRules,
    max_words: int = 3,
    min_audits: int = 5,
    min_precision: float = 0.9,
) -> DataFrame:
    """Suggest new rule phrases: word n-grams from undecided titles whose audit labels nearly all agree.

    Each is a candidate for the list ``list_name``; ``undecided_hits`` counts the undecided tenders it would match.
    """
    undecided = decide_by_rules(tenders, rules, "title_key").filter(
        F.col("method") == UNDECIDED
    )
    ngrams = F.array_distinct(
        F.concat(
            *(word_ngrams("title_key", length) for length in range(1, max_words + 1))
        )
    )
    tech_hits, nontech_hits = (
        F.count_if(F.col("audit_label") == label)
        for label in (TECHNOLOGY, NONTECHNOLOGY)
    )
    return (
        undecided.select("audit_label", F.explode(ngrams).alias("phrase"))
        .groupBy("phrase")
        .agg(
            F.when(tech_hits > nontech_hits, "tech")
            .otherwise("nontech")
            .alias("list_name"),
            F.count("*").alias("undecided_hits"),
            tech_hits.alias("tech_hits"),
            nontech_hits.alias("nontech_hits"),
            F.try_divide(
                F.greatest(tech_hits, nontech_hits), tech_hits + nontech_hits
            ).alias("precision"),
        )
        .filter(
            (F.col("tech_hits") + F.col("nontech_hits") >= min_audits)
            & (F.col("precision") >= min_precision)
        )
    )

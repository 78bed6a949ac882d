"""Manually maintained tender triage rules, and the logic for matching notices against them.

The rules are a table of ``rule_id``, ``list_name`` and ``phrase``; within a list, the lowest ID takes
precedence. The lists ``title_field`` and ``context_field`` name record keys, ``exact_title`` holds titles too
ambiguous to classify, and ``tech``, ``nontech``, ``mixed`` and ``global_review`` hold phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirsad.functions.columns import collection_literal, evaluate_once
from mirsad.functions.notices import RecordLayout, match_key, match_keys, notice_parts
from mirsad.functions.phrases import first_phrase
from mirsad.functions.text import word_ngrams
from mirsad.operators.relational import broadcast_if_small, lookup_join
from mirsad.sources.scratch import materialize

# A tender_id need only be unique within its source.
TENDER_KEY = ["tender_id", "source"]

# Maps each match column to the text column it searches and the phrase list it uses.
MATCHES = {
    "title_tech": ("title_key", "tech"),
    "title_nontech": ("title_key", "nontech"),
    "title_mixed": ("title_key", "mixed"),
    "title_review": ("title_key", "global_review"),
    "context_tech": ("context_key", "tech"),
    "context_nontech": ("context_key", "nontech"),
}


@dataclass(frozen=True)
class PortalPrior:
    """Fallback rule for a portal that applies its own imperfect IT-only filter. ``portal`` must be lowercase.

    A notice that no phrase rule decides is accepted with ``accept_reason``. If ``evidence_field`` is set,
    that field must contain ``evidence_term``, or be blank when ``trust_blank`` is true; otherwise the
    notice goes to review with ``doubt_reason``, where ``{value}`` is replaced by the field's value.
    """

    portal: str
    accept_reason: str
    evidence_field: str | None = None
    evidence_term: str = ""
    doubt_reason: str = ""
    trust_blank: bool = False


DEFAULT_PRIORS = (
    PortalPrior(
        "central_bids",
        accept_reason="it_activity",
        evidence_field="Activity",
        evidence_term="تقنية المعلومات",
        doubt_reason="activity={value}",
        trust_blank=True,
    ),
    PortalPrior(
        "coastal_board",
        accept_reason="it_category",
        evidence_field="المجال_والدرجة",
        evidence_term="خدمات تقنية المعلومات",
        doubt_reason="category_not_confirmed",
    ),
    PortalPrior("open_market", accept_reason="it_category_after_guards"),
)


class TriageRules:
    """A table of triage rules, together with the priors for IT-only portals.

    The rules are treated as job configuration rather than data: all of them are compiled into the query plan.
    """

    def __init__(
        self, table: DataFrame, priors: Sequence[PortalPrior] = DEFAULT_PRIORS
    ):
        self.table = table.select("rule_id", "list_name", "phrase")
        self.priors = tuple(priors)
        self._lists = defaultdict(list)
        for _, list_name, phrase in sorted(self.table.collect()):
            self._lists[list_name].append(phrase)

    def read(self, tenders: DataFrame, *parts: str) -> DataFrame:
        """Parse each ``record``, adding ``is_object`` and the requested parts; see :func:`notice_parts`."""
        evidence_fields = {prior.portal: prior.evidence_field for prior in self.priors}
        layout = RecordLayout(
            self._lists["title_field"], self._lists["context_field"], evidence_fields
        )
        return (
            tenders.withColumn(
                "notice", evaluate_once(notice_parts("record", layout, parts))
            )
            .select("*", "notice.*")
            .drop("notice")
        )

    def notices(self, tenders: DataFrame, *parts: str) -> DataFrame:
        """Like :meth:`read`, but keep only the tenders whose record is a JSON object."""
        return self.read(tenders, *parts).filter("is_object").drop("is_object")

    def with_matches(
        self, notices: DataFrame, needs_context: Column | None = None
    ) -> DataFrame:
        """Add the :data:`MATCHES` columns and ``exact_title``. Requires ``title_key`` and ``context_key``.

        Contexts are long, so the context search is skipped where ``needs_context`` is false. That
        condition may reference the title match columns.
        """
        vague_titles = collection_literal(
            [match_key(title) for title in self._lists["exact_title"]], "array<string>"
        )
        with_title_matches = notices.withColumns(self._first_phrases("title_key"))
        if needs_context is not None:
            with_title_matches = with_title_matches.withColumn(
                "context_key", F.when(needs_context, F.col("context_key"))
            )
        exact_title = F.array_contains(vague_titles, F.col("title_key"))
        return with_title_matches.withColumns(
            {**self._first_phrases("context_key"), "exact_title": exact_title}
        )

    def _first_phrases(self, text_col: str) -> dict[str, Column]:
        searches = (
            (name, list_name)
            for name, (search_col, list_name) in MATCHES.items()
            if search_col == text_col
        )
        return {
            name: first_phrase(text_col, self._lists[list_name])
            for name, list_name in searches
        }

    def keyed_phrases(self, *list_names: str) -> DataFrame:
        """Return the rules in the given lists, with each phrase's match ``key``."""
        selected_rules = self.table.filter(F.col("list_name").isin(*list_names))
        return materialize(
            selected_rules.withColumn("key", match_keys("phrase")), "phrases"
        )


def find_phrase_matches(df: DataFrame, text_col: str, phrases: DataFrame) -> DataFrame:
    """Return one row per input row and phrase whose ``key`` matches on whole words, dropping the text column.

    The text is exploded into word n-grams of each phrase length, which turns the search into an equi-join.
    """
    lengths = phrases.agg(F.collect_set(F.size(F.split("key", " ")))).first()[0] or [1]
    ngrams = F.array_distinct(
        F.concat(*(word_ngrams(text_col, length) for length in sorted(lengths)))
    )
    return lookup_join(
        df.withColumn("key", F.explode(ngrams)).drop(text_col),
        broadcast_if_small(phrases),
        ["key"],
    )

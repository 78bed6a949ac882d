"""Queries for review labeling, label quality and labeling cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad.labeling import lexicon, prompts, replies
from mirsad.labeling.recorded import RecordedReplies
from mirsad.labeling.service import label_reviews
from mirsad.operators import intake, label_quality
from mirsad.queries.common_sql import MENTIONS, REPLIES, STAGED, percentage
from mirsad.sources.files import replace_dataset
from mirsad.sources.scratch import materialize, scratch_folder
from mirsad.sources.tables import read_staged_tables, read_table
from mirsad.taxonomy import ASPECTS, POLARITIES


def build_label_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a model request for every stored review, for bulk relabeling."""
    requests = prompts.build_requests(
        read_table(spark, data_dir, "reviews", spread=True)
    )
    prompts.write_requests(requests, scratch_folder(spark, "requests"))
    return requests


def unwrap_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reply text or failure code from each recorded response."""
    calls = read_table(spark, data_dir, "model_replies", spread=True)
    return replies.deduplicate_calls(
        replies.extract_reply_text(calls).select(
            "call_id", "review_id", "code", "reply_text"
        )
    )


UNWRAP_MODEL_REPLIES_SQL = (
    f"WITH {REPLIES} SELECT call_id, review_id, code, reply_text FROM unwrapped"
)


def repair_reply_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip code fences, quoting and surrounding prose from each model reply."""
    extracted = replies.extract_reply_text(
        read_table(spark, data_dir, "model_replies", spread=True)
    )
    calls_with_text = extracted.filter(F.col("reply_text").isNotNull())
    return replies.deduplicate_calls(
        calls_with_text.select(
            "call_id", replies.clean_reply_text("reply_text").alias("repaired")
        )
    )


REPAIR_REPLY_TEXT_SQL = (
    f"WITH {REPLIES} SELECT call_id, repaired FROM repaired WHERE code IS NULL"
)


def validate_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each recorded call and return its annotation or failure marker."""
    validated = replies.validate_replies(
        read_table(spark, data_dir, "model_replies", spread=True)
    )
    columns = (
        "call_id",
        "review_id",
        "outcome",
        "label_count",
        "labels",
        "result_json",
    )
    return replies.deduplicate_calls(
        replies.with_label_summary(validated).select(*columns)
    )


# Omits result_json because its whitespace and key order are unspecified.
CALL_OUTCOMES_SQL = f"WITH {REPLIES} SELECT call_id, review_id, outcome, label_count, labels FROM validated"


def label_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the recorded calls to label staged reviews that are not yet stored, and write the annotations."""
    staged = intake.with_review_id(intake.unify(read_staged_tables(spark, data_dir)))
    new_reviews = intake.get_new_reviews(
        staged.select("review_id", "row_id", "raw_review"),
        read_table(spark, data_dir, "reviews"),
        ["row_id"],
    )
    texts = materialize(
        intake.with_normalized_text(new_reviews).select("review_id", "normalized_text"),
        "unseen",
    )
    labeled = label_reviews(
        texts,
        RecordedReplies(read_table(spark, data_dir, "model_replies")),
        distinct=True,
    )
    written = replace_dataset(labeled, scratch_folder(spark, "labels"), "annotations")
    return replies.with_label_summary(written).drop("result_json")


LABEL_NEW_REVIEWS_SQL = f"""
WITH {STAGED}, {REPLIES}
SELECT DISTINCT review_id, normalized_text, coalesce(outcome, 'TIMEOUT') AS outcome,
       coalesce(label_count, 0) AS label_count, coalesce(labels, 'System:TIMEOUT') AS labels
FROM sighted ANTI JOIN reviews USING (review_id) LEFT JOIN first_answers USING (review_id)
"""


def lexicon_label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label staged rows with aspects and polarities using the lexicon."""
    staged = intake.unify(read_staged_tables(spark, data_dir, spread=True))
    terms = read_table(spark, data_dir, "aspect_terms")
    return lexicon.score_aspects(staged, terms, ["data_source", "row_id"], "raw_review")


def _normalize_arabic_sql(text: str) -> str:
    translated = f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZآأإىة', 'abcdefghijklmnopqrstuvwxyzااايه')"
    return rf"regexp_replace({translated}, '[\x{{640}}\x{{64b}}-\x{{652}}]', '', 'g')"


LEXICON_LABEL_REVIEWS_SQL = rf"""
WITH {STAGED},
terms AS (SELECT DISTINCT kind, {_normalize_arabic_sql("term")} AS word, aspect FROM aspect_terms),
kinds AS (SELECT word, list(kind) AS kinds FROM terms GROUP BY word),
tokens AS (
    SELECT data_source, row_id, unnest(found) AS word, generate_subscripts(found, 1) AS position
    FROM (SELECT *, regexp_extract_all({_normalize_arabic_sql("raw_review")}, '\p{{L}}+|[.,!?;:،؛؟\n]') AS found FROM staged)
),
words AS (
    SELECT data_source, row_id, word, position, coalesce(kinds, []) AS listed,
           NOT regexp_matches(word, '\p{{L}}') OR 'break' IN listed AS ends,
           sum(ends::INT) OVER (PARTITION BY data_source, row_id ORDER BY position) AS clause
    FROM tokens LEFT JOIN kinds USING (word)
),
scored AS (
    SELECT *, (('positive' IN listed)::INT - ('negative' IN listed)::INT)
              * if(lag('negator' IN listed) OVER (PARTITION BY data_source, row_id, clause ORDER BY position), -1, 1)
              AS opinion
    FROM words
    WHERE NOT ends
),
totals AS (SELECT data_source, row_id, clause, sum(opinion) AS total FROM scored GROUP BY ALL),
named AS (
    SELECT DISTINCT data_source, row_id, clause, aspect
    FROM scored JOIN terms USING (word)
    WHERE kind = 'aspect' AND aspect IS NOT NULL
)
SELECT data_source, row_id, aspect, sum(total)::BIGINT AS score,
       CASE WHEN score > 0 THEN 'إيجابي' WHEN score < 0 THEN 'سلبي' ELSE 'محايد' END AS polarity
FROM named JOIN totals USING (data_source, row_id, clause)
GROUP BY 1, 2, 3
"""


def label_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labeling success and failure rates per day, source and failure code."""
    return label_quality.label_failure_rates(
        read_table(spark, data_dir, "reviews", spread=True)
    )


LABEL_FAILURE_RATES_SQL = f"""
WITH {MENTIONS},
counts AS (
    SELECT processed::DATE AS processing_date, data_source,
           if(len(found) > 0, 'OK', coalesce(code, 'UNLABELLED')) AS outcome, count(*) AS row_count
    FROM stored
    GROUP BY ALL
)
SELECT *, {percentage("row_count", "sum(row_count) OVER (PARTITION BY processing_date, data_source)")} AS percentage
FROM counts
"""


def off_taxonomy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored aspects and polarities that are not in the taxonomy."""
    return label_quality.off_taxonomy_labels(
        read_table(spark, data_dir, "reviews", spread=True)
    )


OFF_TAXONOMY_LABELS_SQL = f"""
WITH {MENTIONS}
SELECT field, value, count(*) AS mention_count, count(DISTINCT review_id) AS unique_reviews
FROM (
    SELECT 'aspect' AS field, aspect AS value, review_id FROM mentions WHERE aspect NOT IN {ASPECTS}
    UNION ALL
    SELECT 'polarity', polarity, review_id FROM mentions WHERE polarity IS NULL OR polarity NOT IN {POLARITIES}
)
GROUP BY ALL
"""


def label_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily model usage and estimated cost."""
    return label_quality.label_cost_report(
        read_table(spark, data_dir, "model_replies", spread=True)
    )


def _sum_tokens_sql(key: str) -> str:
    path = f"'$.usageMetadata.{key}'"
    return f"sum(if(json_type(response, {path}) LIKE '%BIGINT', (response ->> {path})::BIGINT, 0))::BIGINT"


LABEL_COST_REPORT_SQL = f"""
WITH {REPLIES}
SELECT (called_at AT TIME ZONE 'UTC')::DATE AS call_date, count(*) AS calls,
       count(DISTINCT review_id) AS unique_reviews, count(*) FILTER (attempt > 1) AS repeat_calls,
       {_sum_tokens_sql("promptTokenCount")} AS prompt_tokens, {_sum_tokens_sql("candidatesTokenCount")} AS output_tokens,
       count(*) * 0.00015::DOUBLE AS estimated_cost
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY called_at, call_id) AS attempt FROM calls)
GROUP BY ALL
"""

_AUDITS = """
audits AS (
    SELECT DISTINCT ON (review_id) * FROM review_audits SEMI JOIN reviews USING (review_id)
    WHERE labels IS NOT NULL
    ORDER BY audit_id DESC
),
by_people AS (SELECT DISTINCT * FROM (SELECT review_id, sarcastic, unnest(labels, recursive := true) FROM audits)),
by_model AS (SELECT DISTINCT review_id, aspect, polarity FROM mentions SEMI JOIN audits USING (review_id))"""


def aspect_accuracy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's precision and recall per aspect against human labels."""
    audits = read_table(spark, data_dir, "review_audits")
    return label_quality.aspect_accuracy(read_table(spark, data_dir, "reviews"), audits)


ASPECT_ACCURACY_AUDIT_SQL = f"""
WITH {MENTIONS}, {_AUDITS}
SELECT aspect, count(*) FILTER (by_us AND by_them) AS agreed, count(*) FILTER (by_them IS NULL) AS model_only,
       count(*) FILTER (by_us IS NULL) AS audit_only,
       agreed / nullif(agreed + model_only, 0) AS precision, agreed / nullif(agreed + audit_only, 0) AS recall
FROM (SELECT DISTINCT review_id, aspect, true AS by_us FROM by_model)
FULL JOIN (SELECT DISTINCT review_id, aspect, true AS by_them FROM by_people) USING (review_id, aspect)
WHERE aspect IS NOT NULL
GROUP BY aspect
"""


def polarity_accuracy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's polarity confusion matrix separately for sarcastic and non-sarcastic reviews."""
    audits = read_table(spark, data_dir, "review_audits")
    return label_quality.polarity_accuracy(
        read_table(spark, data_dir, "reviews"), audits
    )


POLARITY_ACCURACY_AUDIT_SQL = f"""
WITH {MENTIONS}, {_AUDITS}
SELECT sarcastic, p.polarity AS audit_polarity, m.polarity AS model_polarity, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY sarcastic, p.polarity) AS share
FROM by_people p JOIN by_model m USING (review_id, aspect)
GROUP BY 1, 2, 3
"""

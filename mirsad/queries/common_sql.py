"""DuckDB SQL that the statements beside the queries share. None of it is used to compute a result."""

from __future__ import annotations

from mirsad.schemas import REVIEWS

WHITESPACE = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]"


def strip_whitespace_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def collapse_whitespace_sql(text: str) -> str:
    return f"trim(regexp_replace({text}, '{WHITESPACE}+', ' ', 'g'), ' ')"


def normalize_text_sql(text: str) -> str:
    return f"translate(coalesce({text}, ''), 'آأإىة', 'ااايه')"


def timestamp(text: str, separators: str = " ") -> str:
    shape = rf"^\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d:\d\d"
    parsed = f"try_strptime(replace({text}[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN regexp_matches({text}, '{shape}') AND {text}[:4] <> '0000' THEN {parsed} END"


def integer(text: str) -> str:
    shape = r" *-?[0-9]{1,18}(\.0+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN split_part({text}, '.', 1)::BIGINT END"


def decimal(text: str) -> str:
    shape = r" *-?[0-9]{1,18}(\.[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN {text}::DOUBLE END"


def percentage(part: str, whole: str) -> str:
    return f"((20000 * {part} + {whole}) // (2 * {whole}))::DOUBLE / 100"


def strict_json(text: str) -> str:
    """The text as JSON, or null. DuckDB alone would also take trailing commas, NaN and Infinity."""
    outside_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    lenient = rf"regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({text}) AND NOT {lenient} THEN {text}::JSON END"


def _json_scalar_sql(key: str) -> str:
    return f"CASE WHEN json_type(e, '$.{key}') NOT IN ('OBJECT', 'ARRAY') THEN e ->> '$.{key}' END"


def _json_text_sql(key: str) -> str:
    return f"if(json_type(e, '$.{key}') = 'VARCHAR', e ->> '$.{key}', json_extract(e, '$.{key}')::VARCHAR)"


# "stored" has a row per stored review, and "mentions" a row per mention.
MENTIONS = f"""
elements AS (
    SELECT row_number() OVER () AS row_no, *,
           coalesce(json_extract({strict_json("result_json")}, '$[*]'), []) AS elements
    FROM reviews
),
stored AS MATERIALIZED (
    SELECT *, {timestamp("processed_at")} AS processed,
           coalesce(CASE WHEN time BETWEEN 0 AND 4102444800 THEN make_timestamp(time * 1000000) END,
                    {timestamp("created_at", " T")}, processed) AS moment,
           list_filter([{{aspect: {_json_scalar_sql("aspect")}, polarity: {_json_scalar_sql("polarity")}}} FOR e IN elements],
                       lambda m: m.aspect NOT IN ('System', 'Error')) AS found,
           len([m FOR m IN found IF m.polarity = 'إيجابي']) AS positives,
           len([m FOR m IN found IF m.polarity = 'سلبي']) AS negatives,
           [e ->> '$.polarity' FOR e IN elements
            IF (e ->> '$.aspect') IN ('System', 'Error') AND json_type(e, '$.polarity') = 'VARCHAR'][1] AS code
    FROM elements
),
mentions AS (
    SELECT *, CASE polarity WHEN 'إيجابي' THEN 1 WHEN 'سلبي' THEN -1 ELSE 0 END AS sign
    FROM (SELECT *, unnest(found, recursive := true) FROM stored)
)"""

_TEXT_PATH = "$.candidates[0].content.parts[0].text"

# "unwrapped", "repaired" and "validated" have a row per call, and "first_answers" a row per review.
REPLIES = rf"""
calls AS (SELECT *, {strict_json("body")} AS response FROM (SELECT DISTINCT * FROM model_replies)),
unwrapped AS (
    SELECT *,
           CASE WHEN error = 'timeout' THEN 'TIMEOUT'
                WHEN error IS NOT NULL OR status IS NULL THEN 'INTERNAL_ERROR'
                WHEN status <> 200 THEN 'HTTP_' || status
                WHEN json_type(response) IS DISTINCT FROM 'OBJECT' THEN 'INTERNAL_ERROR'
                WHEN coalesce(response ->> '$.candidates', '') IN ('', '[]', '{{}}') THEN 'NO_CANDIDATES'
                WHEN json_type(response, '$.candidates[0]') = 'OBJECT'
                     AND NOT json_exists(response, '$.candidates[0].content') THEN 'NO_CONTENT'
                WHEN json_type(response, '{_TEXT_PATH}') IS DISTINCT FROM 'VARCHAR' THEN 'INTERNAL_ERROR'
           END AS code,
           CASE WHEN code IS NULL THEN response ->> '{_TEXT_PATH}' END AS reply_text
    FROM calls
),
repaired AS (
    SELECT *,
           {strip_whitespace_sql("reply_text")}
               .regexp_replace('(?mi)^```json{WHITESPACE}*', '', 'g')
               .regexp_replace('(?m)^```{WHITESPACE}*', '', 'g')
               .regexp_replace('(?m){WHITESPACE}*```{WHITESPACE}*$', '', 'g') AS unfenced,
           if(unfenced LIKE '"%' AND unfenced LIKE '%"', unfenced[2:-2], unfenced)
               .replace('\"', '"').replace('\n', chr(10)).replace('\\', '\') AS unescaped,
           coalesce(nullif(regexp_extract(unescaped, '(?s)\[.*\]'), ''), {strip_whitespace_sql("unescaped")}) AS repaired
    FROM unwrapped
),
validated AS (
    SELECT *,
           [e FOR e IN json_extract(parsed, '$[*]')
            IF json_exists(e, '$.aspect') AND json_exists(e, '$.polarity')] AS kept,
           CASE WHEN code IS NOT NULL THEN code
                WHEN parsed IS NULL THEN 'JSON_ERROR'
                WHEN json_type(parsed) <> 'ARRAY' THEN 'NOT_ARRAY'
                WHEN len(kept) = 0 THEN 'NO_VALID_ASPECTS'
                ELSE 'OK'
           END AS outcome,
           if(outcome = 'OK', len(kept), 0)::INT AS label_count,
           if(outcome = 'OK',
              array_to_string([{_json_text_sql("aspect")} || ':' || {_json_text_sql("polarity")} FOR e IN kept], '|'),
              'System:' || outcome) AS labels
    FROM (SELECT *, {strict_json("repaired")} AS parsed FROM repaired)
),
first_answers AS (
    SELECT DISTINCT ON (review_id) review_id, outcome, label_count, labels
    FROM validated
    ORDER BY called_at, call_id
)"""

_PARSERS = {"long": integer, "double": decimal, "string": "nullif({}, '')".format}
_DERIVED_COLUMNS = (
    "review_id",
    "data_source",
    "author_name",
    "time",
    "normalized_text",
    "result_json",
    "processed_at",
)
_TYPED_COLUMNS = ", ".join(
    f"{_PARSERS[field.dataType.typeName()](field.name)} AS {field.name}"
    for field in REVIEWS
    if field.name not in _DERIVED_COLUMNS
)

# "staged" has the staged rows as text, and "sighted" has them typed, with their ids and stamps.
STAGED = rf"""
staged AS (
    SELECT * REPLACE ('gmaps' AS data_source) FROM staged_gmaps
    UNION ALL BY NAME SELECT * REPLACE ('twitter' AS data_source) FROM staged_tweets
    UNION ALL BY NAME SELECT * REPLACE ('manual' AS data_source) FROM staged_surveys
),
typed AS (
    SELECT data_source, row_id, file_name, {_TYPED_COLUMNS},
           nullif(if(data_source = 'twitter', author_username, author_name), '') AS author_name,
           if(data_source = 'gmaps', {integer("time")}, epoch({timestamp("created_at", " T")})::BIGINT) AS time
    FROM staged
),
sighted AS (
    SELECT *, nullif(regexp_extract(file_name, '_([0-9]{{8}}_[0-9]{{6}})\.csv$', 1), '') AS stamp,
           md5(concat(data_source, chr(31), raw_review, chr(31), author_name, chr(31), time)) AS review_id,
           {normalize_text_sql("raw_review")} AS normalized_text
    FROM typed
),
latest AS (SELECT * FROM sighted QUALIFY stamp = max(stamp) OVER (PARTITION BY data_source))"""

# "resolved" has a row per run and branch, and "collected" a row per review taken.
COLLECTED = f"""
runs AS (SELECT DISTINCT run_at FROM place_searches),
hits AS (
    SELECT DISTINCT ON (run_at, query) run_at, query, results[1].place_id AS place_id
    FROM place_searches
    ORDER BY search_id DESC
),
fetched AS (
    SELECT DISTINCT ON (run_at, place_id) run_at, place_id, result FROM place_details ORDER BY fetch_id DESC
),
resolved AS (
    SELECT run_at, branch_id, name, place_id, result,
           least(coalesce(len(result.reviews), 0), 5)::INT AS reviews_taken,
           CASE WHEN place_id IS NULL THEN 'not_found' WHEN result IS NULL THEN 'no_details'
                WHEN reviews_taken = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM (SELECT *, unnest((SELECT list(run_at) FROM runs)) AS run_at FROM branches)
    LEFT JOIN hits USING (run_at, query)
    LEFT JOIN fetched USING (run_at, place_id)
),
collected AS (
    SELECT 'gmaps' AS data_source, branch_id, name AS branch_name, coalesce(result.name, name) AS place_name,
           place_id,
           coalesce({collapse_whitespace_sql("result.formatted_address")}, '') AS address,
           coalesce({collapse_whitespace_sql("result.formatted_phone_number")}, '') AS phone,
           coalesce(result.rating, 0) AS overall_rating,
           coalesce(result.user_ratings_total, 0) AS total_user_ratings,
           coalesce({collapse_whitespace_sql("review.author_name")}, '') AS author_name,
           coalesce(review.author_url, '') AS author_url,
           coalesce(review.rating, 0) AS rating,
           coalesce({collapse_whitespace_sql("review.text")}, '') AS raw_review,
           review.time AS time,
           coalesce({collapse_whitespace_sql("review.relative_time_description")}, '') AS relative_time,
           coalesce(review.language, 'ar') AS language,
           strftime(run_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS collected_at
    FROM (SELECT *, unnest(result.reviews[:5]) AS review FROM resolved)
)"""

"""Edge-case rows for every table. All names, texts, replies and malformed JSON are synthetic test data."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timedelta, timezone
from itertools import cycle, islice
from pathlib import Path

from mirsad.taxonomy import NEGATIVE, NEUTRAL, POSITIVE

CLEANLINESS = "النظافة"
STAFF = "الموظفين"
PRICE = "السعر"


def annotation(*pairs: tuple[object, object]) -> str:
    return json.dumps(
        [{"aspect": aspect, "polarity": polarity} for aspect, polarity in pairs],
        ensure_ascii=False,
    )


def reply_body(text: object, **extra: object) -> str:
    return json.dumps(
        {"candidates": [{"content": {"parts": [{"text": text}]}}], **extra}
    )


def review_id(source: str, text: str = "", author: str = "", time: object = "") -> str:
    return hashlib.md5(f"{source}\x1f{text}\x1f{author}\x1f{time}".encode()).hexdigest()


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def _generate_rows(num_rows: int, **columns: list | range) -> list[dict]:
    """Generate rows by cycling through each column's values. Different list lengths yield many combinations."""
    return [
        dict(zip(columns, row))
        for row in islice(zip(*map(cycle, columns.values())), num_rows)
    ]


VALID_ANNOTATION = annotation((PRICE, NEGATIVE))

ANNOTATIONS = [
    VALID_ANNOTATION,
    annotation((CLEANLINESS, POSITIVE), (STAFF, NEGATIVE), (PRICE, NEGATIVE)),
    annotation((STAFF, POSITIVE), (STAFF, POSITIVE)),
    annotation((STAFF, POSITIVE), (STAFF, NEGATIVE), (CLEANLINESS, NEUTRAL)),
    annotation(
        (CLEANLINESS, NEGATIVE), ("", NEGATIVE), ("system", NEGATIVE), ("😀", NEGATIVE)
    ),
    annotation(
        (PRICE, None),
        (None, POSITIVE),
        (7, -1),
        (True, [NEGATIVE]),
        ([PRICE], NEGATIVE),
    ),
    annotation((PRICE, f" {NEGATIVE}"), ("Error", "JSON_ERROR")),
    annotation(("System", "TIMEOUT")),
    annotation(("Error", "HTTP_429")),
    annotation(("System", 500), ("Error", "SECOND")),
    json.dumps(
        [
            1,
            {"polarity": POSITIVE, "aspect": PRICE, "note": {}},
            "x",
            None,
            [{"aspect": STAFF}],
        ]
    ),
    json.dumps([VALID_ANNOTATION[1:-1]]),
    VALID_ANNOTATION[1:-1],
    VALID_ANNOTATION[:-5],
    VALID_ANNOTATION + " and more",
    VALID_ANNOTATION + "]",
    VALID_ANNOTATION[:-1] + ",]",
    VALID_ANNOTATION.replace('"', "'"),
    f" {VALID_ANNOTATION}\n",
    "[]",
    "null",
    "",
    None,
]

TEXTS = [
    "الأرضية نظيفة لكن المدرب غير متعاون",
    'He said "no", twice\\\r\nand left\r',
    " السعر غالٍ،\u00a0والمدرب   ممتاز ",
    "null",
    "",
    "The FLOOR is not clean but price floor fine. not, clean floor",
    None,
]

TIMESTAMP_TEXTS = [
    "2025-03-09 02:30:00.123",
    "2025-01-31 23:59:59.999999",
    "2025-02-01 00:00:00",
    "2025-05-04T10:00:00Z",
    "2025-02-30 10:00:00",
    "2025-06-01",
    "2025-06-01 24:00:00",
    " 2025-06-01 10:00:00",
    "2025-06-30 08:30:00.000",
    "",
    None,
]

NUMBER_TEXTS = [
    "5",
    "5.0",
    " 4 ",
    "-1",
    "007",
    "3.5",
    "4,3",
    "1.2K",
    "٤",
    "10",
    "1" * 19,
    "",
    None,
]

STAGED_GMAPS = _generate_rows(
    60,
    row_id=range(60, 0, -1),
    file_name=[
        "gmaps/a_20250629_080000.csv",
        "gmaps/b_20250630_080000.csv",
        "gmaps/a_20250630_080000.csv",
        "gmaps/z_20250701_080000.csv.bak",
    ],
    data_source=["gmaps", "twitter", None],
    branch_id=["2", "1", "x"],
    place_name=["North", "", None],
    overall_rating=NUMBER_TEXTS,
    rating=NUMBER_TEXTS[1:],
    author_name=["Sam", ""],
    raw_review=TEXTS,
    time=["100", "100.0", "soon"],
)
STAGED_TWEETS = _generate_rows(
    30,
    row_id=range(30),
    file_name=[
        "twitter/t_20250629_070000.csv",
        "elsewhere/تغريدات [1]+%_20250630_070000.csv",
    ],
    author_username=["sam", "kim", None],
    raw_review=TEXTS,
    likes=NUMBER_TEXTS,
    created_at=TIMESTAMP_TEXTS,
)
STAGED_SURVEYS = _generate_rows(
    30,
    row_id=range(30),
    file_name=["manual/draft.csv", "manual/_hidden.csv", ""],
    author_name=["Sam", None],
    rating=NUMBER_TEXTS,
    raw_review=[*TEXTS, "كلمة " * 5_000],
    created_at=TIMESTAMP_TEXTS,
)

_STAGED_IDS = [
    review_id("gmaps", text or "", author, 100)
    for author in ("Sam", "")
    for text in TEXTS
]
_STORED_IDS = [
    _STAGED_IDS[0],
    "",
    "A",
    "a",
    *(review_id("manual", str(i)) for i in range(32)),
]

REVIEWS = _generate_rows(
    140,
    review_id=[None, *_STORED_IDS],
    data_source=["gmaps", "twitter", "manual", None],
    branch_id=[1, 2, 3, 4, 99, None, 5, 6, 7, 8],
    place_id=["p1", "p1", "p2", None, "p3", "p3", "p4", "p5", "p6", "p6"] * 3
    + ["p2"]
    + [None] * 9,
    place_name=["North", "north", "", None, "North"],
    author_name=["Sam", "", None],
    rating=[5, 1, 0, None, 4, 2, 10, 3, 5],
    raw_review=TEXTS,
    normalized_text=TEXTS,
    result_json=ANNOTATIONS,
    time=[
        1_735_689_600,
        1_735_689_599,
        None,
        1_735_689_600_000,
        -5,
        None,
        4_102_444_800,
        0,
    ],
    likes=[3, None, -2],
    retweets=[0, 10, None, 1, 2],
    created_at=[*TIMESTAMP_TEXTS, None, None],
    query=["gym", None, "gym"],
    processed_at=TIMESTAMP_TEXTS,
)
REVIEWS += REVIEWS[:12] + [{"review_id": "only", "place_name": "Quiet"}]

REPLY_TEXTS = [
    VALID_ANNOTATION,
    f"```json\n{VALID_ANNOTATION}\n```",
    f"```JSON\r\n{VALID_ANNOTATION}\r\n```\u00a0",
    f"Here it is:\n```\n{VALID_ANNOTATION}\n```  \n\nAnything else?",
    json.dumps(VALID_ANNOTATION, ensure_ascii=False),
    f'{{"items": {VALID_ANNOTATION}}}',
    f"{VALID_ANNOTATION} see [1]",
    '[{"aspect": "a \\"b\\"", "polarity": "p"}]',
    '[{"Aspect": "a", "polarity": "p"}]',
    '"',
    " \n",
    *ANNOTATIONS,
]
_USAGE = [
    {"promptTokenCount": 700, "candidatesTokenCount": 30},
    {"promptTokenCount": "9", "candidatesTokenCount": 1.5},
]
BODIES = [
    *(
        reply_body(text, usageMetadata=usage)
        for text, usage in zip(REPLY_TEXTS, cycle(_USAGE))
    ),
    reply_body(5),
    reply_body(VALID_ANNOTATION) + "}",
    "{}",
    '{"candidates": null}',
    '{"candidates": []}',
    '{"candidates": [{}]}',
    '{"candidates": [{"content": null}]}',
    '{"candidates": ["text"]}',
    "[]",
    "<html>Sign in</html>",
    None,
]
MODEL_REPLIES = _generate_rows(
    len(BODIES),
    call_id=range(100),
    review_id=_STAGED_IDS + _STORED_IDS[:23],
    called_at=[
        utc(2025, 6, 30, 23, 50) + timedelta(minutes=5 * (step * 7 % 5))
        for step in range(5)
    ],
    latency_ms=[100, None, 9_000],
    status=[200],
    body=BODIES,
) + _generate_rows(
    10,
    call_id=range(100, 200),
    review_id=_STORED_IDS[20:],
    called_at=[utc(2025, 7, 2, 1)],
    status=[429, None, 200, 500, 200],
    error=[None, "timeout", "connection reset"],
    body=[reply_body(VALID_ANNOTATION)],
)
MODEL_REPLIES += MODEL_REPLIES[::4]


def _parsed_labels(*pairs: tuple) -> list[dict]:
    return json.loads(annotation(*pairs))


REVIEW_AUDITS = _generate_rows(
    50,
    audit_id=range(50),
    review_id=["unknown", *_STORED_IDS[:25], "only"],
    audited_at=[utc(2025, 7, 1)],
    sarcastic=[False, True, None, False],
    labels=[
        _parsed_labels((PRICE, NEGATIVE), (PRICE, NEGATIVE), (STAFF, POSITIVE)),
        _parsed_labels((STAFF, None), (STAFF, NEGATIVE), (None, POSITIVE)),
        [],
        None,
        [None, *_parsed_labels(("other", NEUTRAL), (CLEANLINESS, POSITIVE))],
    ],
)

RUN_TIMESTAMPS = [
    utc(2025, 3, 9, 2, 30, 0, 999_999),
    utc(2025, 3, 10, 8),
    utc(2025, 3, 11, 8),
    utc(2025, 3, 12, 8),
]

BRANCHES = [
    {"branch_id": 2, "name": "North", "city": "A", "district": "Old", "query": "north"},
    {"branch_id": 1, "name": "North", "city": "A", "district": None, "query": "north"},
    {"branch_id": 3, "name": "Bare", "city": None, "district": "Old", "query": "bare"},
    {"branch_id": 4, "name": "Empty", "city": "B", "district": "Old", "query": "empty"},
    {
        "branch_id": 5,
        "name": "No result",
        "city": "B",
        "district": "Old",
        "query": "no result",
    },
    {"branch_id": 6, "name": "No id", "query": "no id"},
    {"branch_id": -7, "name": "Never searched", "query": "NORTH"},
]


def _make_search_row(
    search_id: int, run: int, query: str, *place_ids: str | None
) -> dict:
    hits = [{"place_id": place_id} for place_id in place_ids]
    return {
        "search_id": search_id,
        "run_at": RUN_TIMESTAMPS[run],
        "query": query,
        "status": "OK",
        "results": hits,
    }


def _make_details_row(
    fetch_id: int, run: int, place_id: str, result: dict | None
) -> dict:
    return {
        "fetch_id": fetch_id,
        "run_at": RUN_TIMESTAMPS[run],
        "place_id": place_id,
        "status": "OK",
        "result": result,
    }


def _make_place_result(total_ratings: int | None, review_indices: range) -> dict:
    reviews = [
        {
            "author_name": f" Sam\u2003{i}",
            "text": f"Warm\n\x1fpool\u200b {i} ",
            "time": i,
            "rating": 4,
        }
        for i in review_indices
    ]
    return {
        "name": "Gym",
        "formatted_address": "1\tMain\r\nRoad",
        "user_ratings_total": total_ratings,
        "reviews": reviews,
    }


PLACE_SEARCHES = [
    _make_search_row(2, 0, "north", "p1", "p2"),
    _make_search_row(1, 0, "north", "p9"),
    _make_search_row(3, 0, "bare", "p2"),
    _make_search_row(4, 0, "empty", "p3"),
    _make_search_row(5, 0, "no result", "p4"),
    _make_search_row(6, 0, "no id", None, "p1"),
    _make_search_row(7, 1, "north", "p1"),
    _make_search_row(8, 1, "bare", "p2"),
    _make_search_row(9, 1, "bare"),
    _make_search_row(10, 2, "unlisted", "p1"),
]
PLACE_DETAILS = [
    _make_details_row(9, 0, "p1", _make_place_result(10, range(7))),
    _make_details_row(1, 0, "p1", _make_place_result(1, range(1))),
    _make_details_row(
        2,
        0,
        "p2",
        {"rating": 0.0001, "reviews": [{}, None, {"language": "", "text": "\u00a0"}]},
    ),
    _make_details_row(3, 0, "p3", {"name": "Empty", "reviews": []}),
    _make_details_row(4, 0, "p4", _make_place_result(3, range(2))),
    _make_details_row(5, 0, "p4", None),
    _make_details_row(6, 1, "p1", _make_place_result(30, range(3, 9))),
    _make_details_row(7, 1, "p2", {"reviews": None, "user_ratings_total": 4}),
    _make_details_row(8, 3, "p1", _make_place_result(29, range(2))),
]

ASPECT_TERMS = [
    {"term_id": term_id, "kind": kind, "term": term, "aspect": aspect}
    for term_id, (kind, term, aspect) in enumerate(
        [
            ("aspect", "الأرضية", CLEANLINESS),
            ("aspect", "الارضيه", CLEANLINESS),
            ("aspect", "Floor", CLEANLINESS),
            ("aspect", "floor", STAFF),
            ("aspect", "المدرب", STAFF),
            ("aspect", "السعر", PRICE),
            ("aspect", "price", None),
            ("positive", "نظيفة", PRICE),
            ("positive", "متعاون", None),
            ("positive", "clean", None),
            ("positive", "clean", None),
            ("positive", "fine", None),
            ("negative", "fine", None),
            ("negative", "غال", None),
            ("negator", "غير", None),
            ("negator", "not", None),
            ("break", "لكن", None),
            ("break", "but", None),
        ]
    )
]

RULE_LISTS = {
    "title_field": ["Title", "title", "اسم المناقصة"],
    "context_field": ["Description", "Activity", "Description"],
    "tech": [
        "data center",
        "software",
        "software license",
        "network",
        "Cendrô suite",
        "laptop",
        "خوادم",
        " - ",
    ],
    "nontech": [
        "cleaning services",
        "stormwater network",
        "toner",
        "cctv",
        "x-ray",
        "أحبار",
        "c++ (a.k.a.)",
    ],
    "mixed": ["attendance system"],
    "global_review": ["meeting room"],
    "exact_title": ["RFQ", " Phase_2.1"],
}
TRIAGE_RULES = [
    {"rule_id": rule_id, "list_name": name, "phrase": phrase}
    for rule_id, (name, phrase) in enumerate(
        (name, phrase) for name, phrases in RULE_LISTS.items() for phrase in phrases
    )
][::-1]

RECORDS = [
    '{"Title": "Software License Renewal"}',
    '{"Title": "Cleaning\\u00a0Services 2026", "Description": "laptop"}',
    '{"title": "x", "Title": " Stormwater Network "}',
    '{"Title": "Meeting-Room fit-out", "Description": "laptop"}',
    '{"Title": "Annual data", "Description": "center lease"}',
    '{"Title": "Yearly order", "Description": ["laptop", {"a": "toner", "b": null, "a2": 1.50}]}',
    '{"Title": null, "title": {"a": "laptop"}, "Raw Fields": {"z": [["X_RAY"]], "a": true, "z": "cctv"}}',
    '{"Title": "new laptop.", "Raw Fields": ["software"]}',
    '{"Title": "first", "Title": "ＣＥＮＤＲＯ Suite"}',
    '{"\\u0627\\u0633\\u0645 المناقصة": "توريد خـوادمَ وإحبار", "Reference": "R-\\u0031"}',
    '{"Title": "laptop", "Note": "\\\\u0627 \\u0022\\u000a \\ud83d\\ude00"}',
    '{"Title": 1e3, "Reference": 12}',
    '{"Title": false,\n "Description": "C++ a.k.a."}',
    '{"Title": " -- "}',
    '{"Title": "  "}',
    " { } ",
    '{"_source": " OPEN_MARKET ", "Title": "rfq"}',
    '{"_source": "open_market", "Title": "phase 2.1"}',
    '{"_source": "open_market", "Title": "Attendance system software"}',
    '{"_source": "open_market", "Title": "CCTV network"}',
    '{"_source": "open_market", "Title": "Laptop supply"}',
    '{"_source": "open_market", "Title": "Yearly order", "Description": "toner"}',
    '{"_source": "open_market"}',
    '{"_source": "central_bids", "Title": "Yearly order", "Activity": " - "}',
    '{"_source": "central_bids", "Title": "Yearly order", "Activity": " Catering "}',
    '{"_source": "central_bids", "Title": "Yearly order", "Activity": "وتقنية-المعلومات"}',
    '{"_source": "central_bids", "Title": "Yearly order", "Activity": 7}',
    '{"_source": "coastal_board", "Title": "Yearly order"}',
    '{"_source": "coastal_board", "Title": "Yearly order", "المجال_والدرجة": "خدمات تقنية المعلومات (1)"}',
    '{"_source": ["open_market"], "Title": "Yearly order"}',
]
MALFORMED_RECORDS = [
    '{"Title": "cut',
    '[{"Title": "x"}]',
    "null",
    '{"a": NaN}',
    "{} {}",
    '{}, {"a": 1}',
    "{'a': 1}",
    "",
]

TENDERS = [
    {
        "tender_id": tender_id,
        "source": source,
        "record": record,
        "audit_label": [1, 0, None][tender_id % 3],
    }
    for tender_id, (source, record) in enumerate(
        [
            *zip(cycle(["city", "City", "وزارة/1 %+", "007"]), RECORDS),
            *((f"broken_{i}", record) for i, record in enumerate(MALFORMED_RECORDS)),
            ("broken_0", RECORDS[0]),
        ]
    )
]

TABLES = {
    "aspect_terms": ASPECT_TERMS,
    "branches": BRANCHES,
    "model_replies": MODEL_REPLIES,
    "place_details": PLACE_DETAILS,
    "place_searches": PLACE_SEARCHES,
    "review_audits": REVIEW_AUDITS,
    "reviews": REVIEWS,
    "staged_gmaps": STAGED_GMAPS,
    "staged_surveys": STAGED_SURVEYS,
    "staged_tweets": STAGED_TWEETS,
    "tenders": TENDERS,
    "triage_rules": TRIAGE_RULES,
}

MALFORMED_JSON_LINES = [
    '{"search_id": 1, "run_at"',
    '{"search_id": "one", "fetch_id": "one"}',
    "{}",
    "<html>",
]


def write_collector_input(folder: Path) -> list[Path]:
    """Write the edge-case branches and responses as JSON files, appending malformed lines to the responses."""
    paths = [
        folder / name for name in ("branches.json", "searches.jsonl", "details.jsonl")
    ]
    branches = [{**branch, "id": branch["branch_id"]} for branch in BRANCHES]
    paths[0].write_text(
        json.dumps({"branches": branches, "note": "kept by hand"}, indent=2)
    )
    for path, responses in zip(paths[1:], (PLACE_SEARCHES, PLACE_DETAILS)):
        lines = [
            json.dumps(response, default=datetime.isoformat) for response in responses
        ]
        path.write_text("\n".join([*lines, "", *MALFORMED_JSON_LINES]))
    return paths

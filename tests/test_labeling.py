"""Tests for labeling requests, replies and backends. All replies, URLs and keys are synthetic."""

from __future__ import annotations

import io
import json
import re
import time
import urllib.error
import urllib.request
import uuid
from datetime import datetime, timezone
from pathlib import Path

import pytest

from mirsad.labeling import prompts, replies
from mirsad.labeling.hosted import HostedModel
from mirsad.labeling.lexicon import Lexicon
from mirsad.labeling.recorded import RecordedReplies
from mirsad.labeling.service import label_reviews, restrict_to_taxonomy
from mirsad.labeling.transport import http_endpoint
from mirsad.queries import labeling
from mirsad.taxonomy import ASPECTS, NEGATIVE, NEUTRAL, POLARITIES, POSITIVE
from tests.helpers import (
    evaluate_expression,
    assert_rows,
    executed_plan,
    read_rows,
    settings,
    table,
    tuples,
)
from tests.odd_tables import (
    ASPECT_TERMS,
    CLEANLINESS,
    PRICE,
    STAFF,
    annotation,
    reply_body,
    utc,
)

SINGLE_LABEL_ANNOTATION = annotation(("a", "p"))


def make_reviews_df(spark, **texts_by_id):
    return table(
        spark,
        "reviews",
        [
            {"review_id": key, "normalized_text": text}
            for key, text in texts_by_id.items()
        ],
    )


def select_labels(labeled_df):
    return replies.with_label_summary(labeled_df).select("review_id", "labels")


def test_requests_contain_full_review_text(spark, odd_dir):
    rows = labeling.build_label_requests(spark, odd_dir).collect()
    expected = [
        (row["review_id"], row["normalized_text"])
        for row in read_rows(odd_dir, "reviews")
    ]
    assert_rows([row[:2] for row in rows], expected)
    for row in rows:
        if row.normalized_text is None:
            assert row[2:] == ("INTERNAL_ERROR", None, None)
            continue
        prompt = prompts.PROMPT_PREFIX + row.normalized_text + prompts.PROMPT_SUFFIX
        config = {"temperature": 0.2, "topP": 0.8, "topK": 40, "maxOutputTokens": 2048}
        assert json.loads(row.request) == {
            "contents": [{"parts": [{"text": prompt}]}],
            "generationConfig": config,
        }
        assert (row.status, row.text_length) == ("READY", len(row.normalized_text))
    assert all(
        word in prompts.PROMPT_PREFIX
        for word in (*ASPECTS, *POLARITIES, "dialect", "sarcasm")
    )


def test_ready_and_rejected_requests_are_written_separately(spark, folder):
    requests = prompts.build_requests(
        make_reviews_df(spark, **{"a}": 'say "hi"\n', "b": None})
    )
    for _ in range(2):
        prompts.write_requests(requests, folder)
    (record,) = [
        json.loads(row.value)
        for row in spark.read.text((folder / "ready").path).collect()
    ]
    assert (
        record["key"] == "a}"
        and 'say "hi"\n' in record["request"]["contents"][0]["parts"][0]["text"]
    )
    assert tuples(spark.read.json((folder / "rejected").path)) == [
        ("b", "INTERNAL_ERROR")
    ]


def test_missing_text_column_raises(spark):
    reviews = make_reviews_df(spark, a="x").drop("normalized_text")
    with pytest.raises(ValueError, match="normalized_text"):
        prompts.build_requests(reviews)
    with pytest.raises(ValueError, match="normalized_text"):
        label_reviews(reviews, RecordedReplies(table(spark, "model_replies", [])))


def test_clean_reply_text(spark):
    cases = {
        f"```JSON \n{SINGLE_LABEL_ANNOTATION}\n```\u00a0": SINGLE_LABEL_ANNOTATION,
        json.dumps(SINGLE_LABEL_ANNOTATION): SINGLE_LABEL_ANNOTATION,
        f"Result: {SINGLE_LABEL_ANNOTATION} see [1].": f"{SINGLE_LABEL_ANNOTATION} see [1]",
        "a ```  \n\nb": "a\nb",
        "a\r```b": "a\r```b",
        "a\\\\nb": "a\\\nb",
        "] then [": "] then [",
        '"': "",
        '"a': '"a',
    }
    assert evaluate_expression(spark, replies.clean_reply_text("value"), cases) == list(
        cases.values()
    )


def test_validate_replies_classifies_each_failure(spark):
    def make_response(text):
        return {"status": 200, "body": reply_body(text)}

    cases = [
        ({**make_response(SINGLE_LABEL_ANNOTATION), "error": "timeout"}, "TIMEOUT"),
        (
            {**make_response(SINGLE_LABEL_ANNOTATION), "error": "Timeout"},
            "INTERNAL_ERROR",
        ),
        ({**make_response(SINGLE_LABEL_ANNOTATION), "status": 500}, "HTTP_500"),
        ({"status": 200, "body": "<html>"}, "INTERNAL_ERROR"),
        ({"status": 200, "body": '{"Candidates": [1]}'}, "NO_CANDIDATES"),
        ({"status": 200, "body": '{"candidates": [{}]}'}, "NO_CONTENT"),
        (
            {"status": 200, "body": '{"candidates": [{"content": {}}]}'},
            "INTERNAL_ERROR",
        ),
        (make_response(""), "JSON_ERROR"),
        (make_response(SINGLE_LABEL_ANNOTATION + " [1]"), "JSON_ERROR"),
        (make_response("null"), "NOT_ARRAY"),
        (make_response("[]"), "NO_VALID_ASPECTS"),
        (make_response('[{"aspect": "a"}]'), "NO_VALID_ASPECTS"),
    ]
    calls = table(
        spark,
        "model_replies",
        [{"call_id": index, **call} for index, (call, _) in enumerate(cases)],
    )
    for row in replies.validate_replies(calls).collect():
        assert row.outcome == cases[row.call_id][1]
        assert json.loads(row.result_json) == [
            {"aspect": "System", "polarity": row.outcome}
        ]


def test_valid_elements_preserve_all_fields(spark):
    valid_elements = [
        {"polarity": None, "aspect": "new", "note": {"sure": 0.5}},
        {"aspect": PRICE, "polarity": NEGATIVE},
    ]
    body = reply_body(
        json.dumps([valid_elements[0], 7, {"aspect": "x"}, valid_elements[1]])
    )
    row = replies.validate_replies(
        table(spark, "model_replies", [{"status": 200, "body": body}])
    ).first()
    assert (row.outcome, json.loads(row.result_json)) == ("OK", valid_elements)


def test_valid_elements_preserve_numeric_literals(spark):
    valid_element = (
        '{"polarity": "a, [b]", "aspect": "}", "sure": 1.0, "odds": [1e400]}'
    )
    body = reply_body(f'[ 7, {valid_element} ,\n{{"aspect": 1}}, {valid_element}]')
    row = replies.validate_replies(
        table(spark, "model_replies", [{"status": 200, "body": body}])
    ).first()
    assert row.result_json == f"[{valid_element},{valid_element}]"


def test_recorded_replies_return_one_result_per_row(spark):
    first_call = {
        "call_id": 9,
        "review_id": "a",
        "called_at": utc(2025, 1, 1),
        "status": 429,
    }
    latest_call = {
        "call_id": 1,
        "review_id": "a",
        "called_at": utc(2025, 1, 2),
        "status": 200,
        "body": reply_body(SINGLE_LABEL_ANNOTATION),
    }
    calls = table(spark, "model_replies", [first_call, first_call, latest_call])
    reviews = make_reviews_df(spark, a="", b="never asked", c=None).union(
        make_reviews_df(spark, a="")
    )
    failures = [("b", "System:TIMEOUT"), ("c", "System:INTERNAL_ERROR")]
    assert_rows(
        select_labels(label_reviews(reviews, RecordedReplies(calls))),
        [("a", "System:HTTP_429")] * 2 + failures,
    )
    assert_rows(
        select_labels(label_reviews(reviews, RecordedReplies(calls, latest=True))),
        [("a", "a:p")] * 2 + failures,
    )


def test_restrict_to_taxonomy_drops_unknown_labels(spark):
    reply_texts = {
        "a": annotation((PRICE, NEGATIVE), (PRICE, "bad"), ("Price", NEGATIVE)),
        "b": SINGLE_LABEL_ANNOTATION,
        "c": "not JSON",
    }
    calls = [
        {"review_id": key, "status": 200, "body": reply_body(text)}
        for key, text in reply_texts.items()
    ]
    strict_backend = restrict_to_taxonomy(
        RecordedReplies(table(spark, "model_replies", calls))
    )
    expected = [
        ("a", f"{PRICE}:{NEGATIVE}"),
        ("b", "System:NO_VALID_ASPECTS"),
        ("c", "System:JSON_ERROR"),
    ]
    assert_rows(
        select_labels(
            label_reviews(make_reviews_df(spark, a="", b="", c=""), strict_backend)
        ),
        expected,
    )


def test_lexicon_backend(spark):
    reviews = make_reviews_df(
        spark, a="الأرضية نظيفة لكن المدرب غير متعاون", b="السعر غير. نظيفة", c="مرحبا"
    )
    expected = [
        ("a", f"{STAFF}:{NEGATIVE}|{CLEANLINESS}:{POSITIVE}"),
        ("b", f"{PRICE}:{NEUTRAL}"),
        ("c", "System:NO_VALID_ASPECTS"),
    ]
    assert_rows(
        select_labels(
            label_reviews(reviews, Lexicon(table(spark, "aspect_terms", ASPECT_TERMS)))
        ),
        expected,
    )


def make_fake_model(trace_dir: Path):
    """Return a fake endpoint driven by prompt keywords that writes each call's timing to a trace file."""
    trace_dir.mkdir()
    body = reply_body(SINGLE_LABEL_ANNOTATION)

    def send(request: str, timeout: float) -> tuple[int, str]:
        start_time = time.time()
        time.sleep(0.05)
        (trace_dir / uuid.uuid4().hex).write_text(
            json.dumps([start_time, time.time(), timeout])
        )
        if "SLOW" in request:
            raise urllib.error.URLError(TimeoutError())
        if "BROKEN" in request:
            raise ConnectionResetError("https://model.example/?key=not-a-real-key")
        return (503, "busy") if "BUSY" in request else (200, body)

    return send


def read_traced_calls(trace_dir: Path) -> list[list[float]]:
    return [json.loads(path.read_text()) for path in trace_dir.iterdir()]


def test_hosted_model_maps_failures_to_error_labels_and_calls_once_per_review(
    spark, folder, tmp_path
):
    model = HostedModel(make_fake_model(tmp_path / "trace"), folder / "calls")
    reviews = make_reviews_df(
        spark, a="", b="SLOW", c="BROKEN", d="BUSY", e=None
    ).union(make_reviews_df(spark, a=""))
    failures = zip("bcde", ("TIMEOUT", "INTERNAL_ERROR", "HTTP_503", "INTERNAL_ERROR"))
    expected = [("a", "a:p")] * 2 + [(key, f"System:{code}") for key, code in failures]
    for _ in range(2):
        assert_rows(select_labels(label_reviews(reviews, model)), expected)
    assert [timeout for _, _, timeout in read_traced_calls(tmp_path / "trace")] == [
        180
    ] * 4
    assert "key" not in str(tuples(model.calls().select("error")))


def test_hosted_model_retries_expired_calls_once(spark, folder, tmp_path):
    send = make_fake_model(tmp_path / "trace")
    label_reviews(make_reviews_df(spark, a="BUSY"), HostedModel(send, folder / "calls"))
    retry_model = HostedModel(
        send, folder / "calls", valid_since=datetime.now(timezone.utc)
    )
    for _ in range(2):
        assert_rows(
            select_labels(label_reviews(make_reviews_df(spark, a="fine"), retry_model)),
            [("a", "a:p")],
        )
    assert len(read_traced_calls(tmp_path / "trace")) == 2


@pytest.mark.parametrize("concurrency", [2, 7])
def test_hosted_model_peak_concurrency_equals_limit(
    spark, folder, tmp_path, concurrency
):
    model = HostedModel(
        make_fake_model(tmp_path / "trace"),
        folder / "call log 100%",
        concurrency,
        calls_per_chunk=10,
    )
    count = 30 * concurrency
    assert (
        label_reviews(
            make_reviews_df(spark, **{str(i): "x" for i in range(count)}), model
        ).count()
        == count
    )
    calls = read_traced_calls(tmp_path / "trace")
    in_flight = [
        sum(start <= timestamp < end for start, end, _ in calls)
        for timestamp, _, _ in calls
    ]
    assert (
        len(calls) == count
        and max(in_flight) == concurrency
        and len(model.log.names()) >= count / 10
    )


def test_hosted_model_reuses_logged_chunks_after_crash(spark, folder, tmp_path):
    trace_dir = tmp_path / "trace"
    reviews = make_reviews_df(spark, **{str(i): "x" for i in range(10)})
    send = make_fake_model(trace_dir)

    def send_until_crash(request: str, timeout: float) -> tuple[int, str]:
        if len(list(trace_dir.iterdir())) >= 7:
            raise SystemExit
        return send(request, timeout)

    with pytest.raises(Exception):
        label_reviews(
            reviews,
            HostedModel(send_until_crash, folder / "calls", 1, calls_per_chunk=3),
        )
    labeled_df = label_reviews(
        reviews, HostedModel(send, folder / "calls", 1, calls_per_chunk=3)
    )
    assert (
        labeled_df.filter("outcome = 'OK'").count() == 10
        and len(read_traced_calls(trace_dir)) == 11
    )


def test_rows_with_null_or_duplicate_ids_are_labeled_from_their_own_text(
    spark, folder, tmp_path
):
    pairs = [
        ("a", "fine"),
        ("a", "BUSY"),
        (None, "fine"),
        (None, "fine"),
        (None, "SLOW"),
        (None, None),
    ]
    reviews = table(
        spark,
        "reviews",
        [{"review_id": key, "normalized_text": text} for key, text in pairs],
    )
    labeled_df = label_reviews(
        reviews, HostedModel(make_fake_model(tmp_path / "trace"), folder / "calls")
    )
    outcomes = {
        "fine": "OK",
        "BUSY": "HTTP_503",
        "SLOW": "TIMEOUT",
        None: "INTERNAL_ERROR",
    }
    assert_rows(
        labeled_df.select("review_id", "outcome"),
        [(key, outcomes[text]) for key, text in pairs],
    )
    assert len(read_traced_calls(tmp_path / "trace")) == 4


@pytest.mark.parametrize("replayed", [False, True])
def test_replies_above_broadcast_threshold_are_not_broadcast(spark, folder, replayed):
    body = reply_body(SINGLE_LABEL_ANNOTATION)
    ids = [f"{i:032}" for i in range(3_000)]
    reviews = make_reviews_df(spark, **dict.fromkeys(ids, "x")).select(
        "review_id", "normalized_text"
    )
    model = HostedModel(lambda request, timeout: (200, body), folder / "calls")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        labeled_df = label_reviews(reviews, model)
        if replayed:
            labeled_df = label_reviews(reviews, RecordedReplies(model.calls()))
        broadcast_joins = re.findall("Broadcast.*Join .*", executed_plan(labeled_df))
        assert_rows(select_labels(labeled_df), [(key, "a:p") for key in ids])
    assert all("filter_word" in join for join in broadcast_joins)


def test_http_endpoint_times_out_on_slow_response_body(monkeypatch):
    class SlowResponse(io.BytesIO):
        def read1(self, size):
            time.sleep(0.02)
            return b" "

    response = SlowResponse()
    monkeypatch.setattr(urllib.request, "urlopen", lambda request, timeout: response)
    with pytest.raises(TimeoutError):
        http_endpoint("https://model.example/generate")("text", 0.1)
    time.sleep(0.3)
    assert response.closed


def test_http_endpoint_returns_status_and_body_on_http_error(monkeypatch):
    captured = {}

    def raise_http_error(request, timeout):
        captured.update(
            data=request.data, key=request.get_header("X-key"), timeout=timeout
        )
        raise urllib.error.HTTPError(
            request.full_url, 429, "slow down", {}, io.BytesIO(b"quota")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    send = http_endpoint("https://model.example/generate", {"X-Key": "not-a-real-key"})
    assert send("نص", 3) == (429, "quota")
    assert captured == {"data": "نص".encode(), "key": "not-a-real-key", "timeout": 3}

"""Tests for request parsing against Python's JSON parser. Payloads are synthetic, and most are deliberately invalid."""

from __future__ import annotations

import json
import math
import random
import re
from datetime import date, datetime

from farelane.plans import fare_serving
from tests.awkward_tables import make_request_json
from tests.support import assert_same_rows, frame, write_tables

JSON_EDGE_CASES = [
    make_request_json(agency="#", extra="%")
    .replace('"#"', text)
    .replace('"%"', "[1e999, -1e999]")
    for text in (
        '"Infinity"',
        '"-Infinity"',
        r'"\u0049nfinity"',
        r'":\"Infinity"',
        r'":\u0022Infinity"',
    )
]


def parse_strict_json(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None


def corrupt_text(text: str, rng: random.Random) -> str:
    index = rng.randrange(len(text))
    return (
        text[:index]
        + rng.choice(["", *"\"'{}[],: \n\\-+.0e/"])
        + text[index + rng.randrange(2) :]
    )


def make_request_log(payloads: list[str | None]) -> list[dict]:
    endpoints = [
        "predict-batch" if (payload or "").startswith("[") else "predict"
        for payload in payloads
    ]
    return [
        {
            "request_id": i,
            "received_at": datetime(2024, 12, 20),
            "endpoint": endpoint,
            "payload": payload,
        }
        for i, (endpoint, payload) in enumerate(zip(endpoints, payloads, strict=True))
    ]


def test_replay_reports_validation_errors_and_prices_requests_with_free_form_dates(
    spark, tmp_path
):
    multi_error_payload = '{"from": 1e999, "to": null, "flighttype": "x", "agency": "a", "time": 0, "distance": 1e999, "date": "soon"}'
    wrong_type_payload = make_request_json(time="2", distance=0, date="5 March 2024")
    payloads = [
        make_request_json(),
        multi_error_payload,
        wrong_type_payload,
        f'[{make_request_json(date="March 5th, 2024")}, 7, {make_request_json()}]',
        None,
        "[1",
    ]
    weights = [
        {
            "term": "month",
            "feature": "month",
            "center": 1.0,
            "spread": 3.0,
            "weight": 100.0,
        }
    ]
    data_dir = write_tables(
        tmp_path, price_requests=make_request_log(payloads), price_weights=weights
    )
    expected_errors = "from:wrong_type to:null flightType:absent time:zero distance:not_finite date:unreadable".split()
    assert_same_rows(
        fare_serving.replay_refused_requests(spark, data_dir),
        [
            (1, 0, "missing_fields", expected_errors, None),
            (2, 0, "bad_value", ["time:wrong_type", "date:free_form"], None),
            (3, 0, "bad_value", ["date:free_form"], 66.67),
            (3, 1, "not_object", [], None),
            (4, 0, "invalid_json", [], None),
            (5, None, "not_array", [], None),
        ],
    )

"""Small edge-case tables with nulls, duplicates, ties and malformed text.

All data is synthetic, and the invalid CSV and JSON are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")

# Includes the NFC and NFD forms of one name, and two names that sort differently in UTF-16 and code point order.
CITIES = [
    "Alda",
    "alda",
    "Alda ",
    "",
    "Bré",
    "Bre\u0301",
    "Ａ",
    "\U0001f30d",
    'Co, "Up"',
    "0:x",
    "Eske",
    "Fen",
]
CLASSES = ["economic", "premium", "firstClass", "Economic"]
AGENCIES = ["Wings", "wings", "Trips"]
DATES = [
    "01/02/2023",
    "1-2-2023",
    "2023-2-1",
    "13/01/2024",
    " 02/29/2024 ",
    "09/28/2019",
    "12-31-2022",
    "10/10/1582",
]
BAD_DATES = [
    "02/30/2023",
    "",
    "tbd",
    "01/02/23",
    "1/2-2023",
    "2023/01/02",
    "01/02/0999",
    "01/02/2023\n",
    None,
]

FLIGHT_HEADER = "travelCode,userCode,from,to,flightType,price,time,distance,agency,date"
FLIGHT_LINE = "1,2,Alda,Eske,economic,100.5,1.5,600,Wings,01/02/2023"
GOOD_RECORD = {
    "from": "Alda",
    "to": "Eske",
    "flightType": "economic",
    "agency": "Wings",
    "time": 1.76,
    "distance": 676.53,
    "date": "09/26/2019",
}

_rng = random.Random(7)


def make_request_json(**overrides) -> str:
    return json.dumps(GOOD_RECORD | overrides)


def _maybe_edge_case(default, *edge_cases):
    return _rng.choice(edge_cases) if _rng.random() < 0.12 else default


def _random_loaded_at() -> datetime:
    boundaries = [
        datetime(2024, 7, 1),
        datetime(2024, 12, 1),
        datetime(2023, 1, 1),
        datetime(2022, 12, 31, 23, 59, 59),
    ]
    return _maybe_edge_case(
        datetime(2022, 1, 1) + timedelta(days=_rng.randrange(0, 1150, 50)), *boundaries
    )


def _make_flight() -> dict:
    return {
        "travel_code": _maybe_edge_case(_rng.randrange(25), None),
        "user_code": _maybe_edge_case(
            _rng.choice([1, 1, _rng.randrange(30)]), None, 999
        ),
        "origin": _maybe_edge_case(_rng.choice(CITIES[:9]), None),
        "destination": _maybe_edge_case(_rng.choice(CITIES[2:]), None),
        "flight_type": _maybe_edge_case(_rng.choice(CLASSES), None),
        "price": _maybe_edge_case(
            _rng.randrange(400, 460) * 1.37, None, NAN, INF, -INF, 0.0, -5.0, 9000.0
        ),
        "flight_hours": _maybe_edge_case(
            _rng.randrange(50, 300) / 97, None, NAN, INF, 0.0, -1.0
        ),
        "distance_km": _maybe_edge_case(
            _rng.randrange(100, 900) * 1.013, None, NAN, INF, 0.0
        ),
        "agency": _maybe_edge_case(_rng.choice(AGENCIES), None),
        "flight_date": _maybe_edge_case(_rng.choice(DATES), *BAD_DATES),
        "loaded_at": _random_loaded_at(),
    }


def _make_stay(user_code: int | None, place: str | None, price: float | None) -> dict:
    return {
        "travel_code": _maybe_edge_case(_rng.randrange(30), None),
        "user_code": user_code,
        "hotel_name": _maybe_edge_case(f"Inn {place}", None, "Other Inn"),
        "place": place,
        "stay_days": _maybe_edge_case(_rng.randrange(5), None),
        "price": price,
        "total": _maybe_edge_case(_rng.randrange(100, 2000) / 4, None, NAN, INF),
        "stay_date": _maybe_edge_case(_rng.choice(DATES), *BAD_DATES),
        "loaded_at": _random_loaded_at(),
    }


def _make_hotels() -> list[dict]:
    prices = dict(
        zip(
            CITIES,
            [
                50.0,
                50.0,
                80.0,
                120.0,
                120.0,
                200.0,
                200.0,
                200.0,
                1234.5,
                0.125,
                90.0,
                None,
            ],
        )
    )
    stays = []
    for _ in range(70):
        place = _rng.choice(CITIES)
        user_code = _maybe_edge_case(_rng.randrange(22), None)
        stays.append(
            _make_stay(
                user_code,
                _maybe_edge_case(place, None),
                _maybe_edge_case(prices[place], None, NAN, INF),
            )
        )
    all_places_stays = [
        _make_stay(40, place, prices.get(place, 200.0)) for place in [*CITIES, "Island"]
    ]
    most_places_stays = [_make_stay(41, place, prices[place]) for place in CITIES[1:]]
    single_stays = [
        _make_stay(42, "Island", 200.0),
        _make_stay(43, "Fen", None),
        _make_stay(44, None, 70.0),
        _make_stay(None, "Nowhere", 3000.0),
    ]
    return stays + stays[:10] + all_places_stays + most_places_stays + single_stays


def _make_user(row_no: int) -> dict:
    return {
        "row_no": row_no,
        "user_code": _maybe_edge_case(row_no % 46, None) if row_no > 46 else row_no,
        "company": _maybe_edge_case(
            _rng.choice(["Mills", "mills", "Ａ", "\U0001f30d"]), None
        ),
        "user_name": _maybe_edge_case(f"Traveller {row_no}", None),
        "gender": _maybe_edge_case(
            _rng.choice(["female", "male", "none"]), None, "Female"
        ),
        "age": _maybe_edge_case(_rng.randrange(20, 60), None, -1, -5, 0, 140),
    }


FLIGHT_FILES = [
    None,
    "",
    "\ufeff",
    "\n\r\n",
    FLIGHT_HEADER,
    f"\ufeff\n\n{FLIGHT_HEADER}\r\n{FLIGHT_LINE}\r\n\r\n{FLIGHT_LINE}\r\n{FLIGHT_HEADER}\r\n",
    f"\ufeff{FLIGHT_HEADER}\n{FLIGHT_LINE}\n{FLIGHT_HEADER}\n\ufeff{FLIGHT_LINE}\n",
    f"{FLIGHT_HEADER}\n" + f"{FLIGHT_LINE}\n" * 999,
    f"{FLIGHT_HEADER}\n" + f"{FLIGHT_LINE}\n" * 999 + "x,x,x,x,x,x,x,x,x,x,,NA",
    f"{FLIGHT_HEADER},remark\n" + f"{FLIGHT_LINE},ok\n" * 1000 + FLIGHT_LINE,
    f"{FLIGHT_HEADER.upper()}\n{FLIGHT_LINE}",
    'price,"from",price,date\n1e2,"A, ""B""",7,13/01/2024\n 5 , padded ,,\n'
    + '1d,"NA"\ninf,""\n0x10,a"b\n1e999,"""",\n \n,',
    'travelCode,userCode,to\n +7 ,1.0,"open, quote\n99999999999999999999,-3,"closed"tail\n٣,1e3,a\rb\\\n',
]
HOTEL_FILES = [
    "total,days,place,name,date\n10.5, 2 ,Alda,None,2023-2-1\n.5,2.5,n/a,none,junk\n",
    None,
]
USER_FILES = [
    'gender,code,name,age,company\nnone,1,"Doe, J",33,NULL\nNone, 2 ,nan,x,Null\nnone,1\n'
]

REQUEST_BODIES = [
    make_request_json(),
    make_request_json(
        agency="Unknown", to="Bre\u0301", extra={"a": [1, None], "b": '"{'}
    ),
    make_request_json(time=2, distance=0),
    make_request_json(time=-1.5, date=" 13/01/2024 ", to=""),
    f"\n {json.dumps(GOOD_RECORD, indent=2)}\t",
    make_request_json().replace("676.53", "6.7e2").replace('"from"', '"\\u0066rom"'),
    make_request_json().replace("{", '{"time": "overruled", "x": {"y": 1, "y": 2}, '),
    make_request_json().replace("}", ', "time": null}'),
    make_request_json().replace("676.53", "1e999"),
    make_request_json().replace('"Alda"', '{"y": 1, "y": 2}'),
    *[make_request_json(time=value) for value in (0, 0.0, "1.5", True, None, [1], {})],
    *[make_request_json(to=value) for value in (5, None, False, ["Eske"])],
    *[make_request_json(date=value) for value in (20190926, "02/30/2020", "")],
    make_request_json().replace("time", "TIME").replace('"from"', '"origin"'),
    "{}",
    json.dumps(make_request_json()),
    json.dumps(make_request_json()).replace("{", "\\u007b"),
    "null",
    "5",
    '"text"',
    '""',
    "true",
    "[]",
    f"[{make_request_json()}]",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "junk",
    make_request_json()[:-9],
    make_request_json().replace('"', "'"),
    make_request_json().replace("1.76", "NaN"),
    make_request_json().replace("1.76", "01.76"),
    make_request_json().replace("}", ",}"),
    make_request_json().replace("Alda", "Al\nda"),
    f"{make_request_json()} junk",
    f"{make_request_json()}, {make_request_json()}",
    f"[{make_request_json()}] junk",
    f"[{make_request_json()}]]",
    f"[{make_request_json()}], []",
    f"{make_request_json()}], [{make_request_json()}",
    f"[{make_request_json()},]",
]


def _make_price_requests() -> list[dict]:
    bodies = [
        (endpoint, body)
        for endpoint in ("predict", "predict-batch")
        for body in REQUEST_BODIES + MALFORMED_BODIES
    ]
    bodies += [
        ("predict-batch", f"[{', '.join(batch)}]")
        for batch in (REQUEST_BODIES * 2, REQUEST_BODIES[2:24], REQUEST_BODIES[:1] * 3)
    ]
    bodies += [("health", None), ("PREDICT", make_request_json())]
    start = datetime(2024, 3, 9, 23)
    requests = [
        {
            "request_id": i,
            "received_at": start + timedelta(minutes=19 * i),
            "endpoint": endpoint,
            "payload": body,
        }
        for i, (endpoint, body) in enumerate(bodies)
    ]
    return requests + requests[::4]


def _make_place_requests() -> list[dict]:
    cases = [
        (user, top_n)
        for user in (1, 2, 40, 41, 42, 43, 44, 999, None)
        for top_n in (None, -1, 0, 1, 5, 2**62)
    ]
    start = datetime(2024, 12, 18)
    requests = [
        {
            "request_id": i,
            "received_at": start + timedelta(hours=i),
            "user_code": user,
            "top_n": top_n,
        }
        for i, (user, top_n) in enumerate([*cases, (3, 0), (998, -4)])
    ]
    min_timestamp_request = {
        "request_id": -1,
        "received_at": datetime(1, 1, 1),
        "user_code": 1,
    }
    return requests + requests[::5] + [min_timestamp_request] * 4


def _make_report_json(best_model, results, baseline=0.4) -> str:
    return json.dumps(
        {
            "best_model": best_model,
            "all_results": results,
            "majority_class_baseline_accuracy": baseline,
        }
    )


REPORTS = [
    _make_report_json("a", {"a": {"R2": 0.8999, "accuracy": 0.4301}}),
    _make_report_json(
        "a", {"a": {"R2": 0.9, "MAE": 2, "accuracy": 0.43}, "b": {"R2": 0.99}}
    ),
    _make_report_json("a", {"a": {"R2": 1, "accuracy": 0.33}, "b": {}}, baseline=0.3),
    _make_report_json(
        "a.b['c']", {"a.b['c']": {"R2": 9.5e-1, "accuracy": 1e300}, "": {"": 1}}
    ),
    _make_report_json(
        "a",
        {"a": {"R2": "0.95", "accuracy": None, "flag": True, "deep": {"x": 1}}},
        baseline="0.4",
    ),
    _make_report_json("a", {"b": 5, "a": {"R2": 0.97, "accuracy": 0.2}}),
    _make_report_json("a", {"a": None}),
    _make_report_json("a", {"a": json.dumps({"R2": 0.99})}),
    _make_report_json("A", {"a": {"r2": 0.99}}),
    _make_report_json(5, {"5": {"R2": 0.99}}),
    _make_report_json(None, {}),
    _make_report_json("a", [{"R2": 0.99}]),
    _make_report_json("a", None),
    '{"best_model": "b", "best_model": "a", "all_results": {"a": {"R2": 0.1}, "a": {"R2": 0.2, "R2": 0.93}}}',
    _make_report_json("a", {"a": {"R2": NAN}}),
    _make_report_json("a", {"a": {"R2": 0.99}}) + " junk",
    _make_report_json("a", {"a": {"R2": 0.99}})[:-5],
    f"[{_make_report_json('a', {'a': {'R2': 0.99}})}]",
    "{}",
    "null",
    "",
    None,
]


def _make_metric_reports() -> list[dict]:
    reports = [
        (kind, text)
        for kind in ("price", "gender", "price", "other")
        for text in REPORTS
    ]
    return [
        {
            "report_id": i,
            "experiment": "never" if text is None else _rng.choice(["x", "x", "X"]),
            "task_kind": kind,
            "written_at": datetime(2024, 1, _rng.randrange(1, 8)),
            "report_json": text,
        }
        for i, (kind, text) in enumerate(reports)
    ]


def _make_run(run_id: int) -> dict:
    depth_param = {"param": "depth", "setting": "6"}
    emoji_param = {"param": "\U0001f30d", "setting": "a,b"}
    edge_case_params = [
        None,
        [],
        [None, depth_param],
        [{"param": None, "setting": "1"}],
        [{"param": "Ａ", "setting": ""}, emoji_param],
    ]
    return {
        "run_id": run_id,
        "invocation_id": _rng.randrange(40),
        "experiment": _rng.choice(["x", "X"]),
        "model_name": _rng.choice(["linear", "forest"]),
        "started_at": datetime(2024, 1, _rng.randrange(1, 3)),
        "run_status": _maybe_edge_case("FINISHED", "FAILED", "finished"),
        "params": _rng.choice(
            [
                [depth_param, emoji_param],
                [emoji_param, depth_param, depth_param],
                *edge_case_params,
            ]
        ),
        "mae": _maybe_edge_case(_rng.random(), None, NAN, INF),
        "rmse": _maybe_edge_case(float(_rng.randrange(3)), None, NAN, INF, -INF),
        "r2": _maybe_edge_case(_rng.random(), None, NAN, -INF),
    }


def _weights(
    categories: dict[str, list[str]], numeric_features: list[str], **extra_columns: str
) -> list[dict]:
    terms = [
        (feature, value)
        for feature, values in categories.items()
        for value in [*values, values[0], None]
    ]
    terms += [
        (feature, None)
        for feature in [*numeric_features, numeric_features[0], "intercept", "unknown"]
    ]
    terms += [(numeric_features[0], "ignored"), ("intercept", "counted")]
    return [
        {
            "term": f"{extra_columns}{i}",
            "feature": feature,
            "category": category,
            "center": _rng.choice([0.0, _rng.random()]),
            "spread": _rng.choice([0.0, 1.0, 3.7]),
            "weight": _rng.uniform(-1, 1),
            **extra_columns,
        }
        for i, (feature, category) in enumerate(terms)
    ]


_FLIGHTS = [_make_flight() for _ in range(400)]
_FILES = [
    (dataset, text)
    for dataset, texts in {
        "flights": FLIGHT_FILES,
        "hotels": HOTEL_FILES,
        "users": USER_FILES,
    }.items()
    for text in texts
]

EDGE_CASE_TABLES = {
    "users": [_make_user(row_no) for row_no in range(60, 0, -1)],
    "flights": _FLIGHTS + _FLIGHTS[:40],
    "hotels": _make_hotels(),
    "csv_files": [
        {
            "file_id": i - 1,
            "dataset": dataset,
            "landed_at": datetime(2025, 1, 1),
            "csv_text": text,
        }
        for i, (dataset, text) in enumerate(reversed(_FILES))
    ],
    "price_requests": _make_price_requests(),
    "place_requests": _make_place_requests(),
    "metric_reports": _make_metric_reports(),
    "tracked_runs": [_make_run(run_id) for run_id in range(100)],
    "price_weights": _weights(
        {
            "origin": CITIES[:5],
            "destination": CITIES[4:],
            "flight_type": CLASSES[:3],
            "agency": AGENCIES[:1],
        },
        [
            "flight_hours",
            "distance_km",
            "month",
            "day_of_week",
            "is_weekend",
            "quarter",
            "distance_per_hour",
        ],
    ),
    "gender_weights": [
        row
        for gender in ("female", "male", "other")
        for row in _weights(
            {"company": ["Mills", "Ａ"]},
            ["pct_economic", "n_unique_agencies"],
            gender=gender,
        )
    ],
}

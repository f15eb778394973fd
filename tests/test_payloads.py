import json
import random
from collections import Counter

import pytest

from barledger import Landing
from barledger.model import PRICES
from barledger.plans.audits import profile_payload_fields
from barledger.sources.payloads import payload_bars, rejected_payloads
from tests.compare import collect_sorted
from tests.plain import read_bars, parse_json_object
from tests.zone import LandingZoneBuilder

# All bodies and prices are synthetic; most are deliberately malformed.
BAR = '{"datetime":"2024-10-21 09:00","open":"1.5","high":2,"low":1e0,"close":"1.25"}'
VALID_BODY = f'{{"meta":{{"note":"a\\"b"}},"values":[{BAR},{BAR}],"status":"ok"}}'
PRICE_TEXTS = [
    *(
        "1",
        "1.",
        ".5",
        ".",
        "1.2.3",
        " 2 ",
        "\t2",
        "2\n",
        "+1e3",
        "1e",
        "1E-400",
        "1e999",
        "1d",
    ),
    *(
        "0x10",
        "0x1p3",
        "1_000",
        "1,5",
        "١",
        "",
        "-inf",
        "+INFINITY",
        "infinit",
        "nan",
        " -NaN ",
    ),
    '"Infinity"',
]
PRICE_TOKENS = [
    "1e999",
    "-1e999",
    "-0",
    "0.1234567890123456789",
    "9" * 45,
    "true",
    "null",
    "[1]",
]
BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
        "{}",
        f"\n {VALID_BODY}\r\n\t",
    ),
    *(
        VALID_BODY + suffix
        for suffix in (
            " x",
            VALID_BODY,
            f",{VALID_BODY}",
            "]",
            "}",
            ",",
            "]}",
            ",{}]}",
            "\0",
        )
    ),
    *(
        f'{VALID_BODY}, {{"end_of_body": true}}]}} junk',
        f'{{}}], "listed_body": [{VALID_BODY}',
    ),
    *(
        "\ufeff" + VALID_BODY,
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("values", "Values"),
    ),
    *(
        f'{{"values":{values}}}'
        for values in ("null", "[]", "{}", '""', '"[1]"', "[NaN]", "[{},]")
    ),
    f'{{"values":[null,5,{json.dumps(BAR)},[{BAR}],{BAR},{{"open":1,"open":"x","open":3}}]}}',
    f'{{"values":[{BAR}],"values":3}}',
    f'{{"values":3,"values":[{BAR}]}}',
    f'{{"values":[{BAR},{BAR}],"v\\u0061lues":[{{"close":1,"close":null,"datetime":5}}]}}',
    '{"values":[{"datetime":[],"":1,"a.b":{"c":2},"Open":false}]}',
    *(
        f'{{"code":{code},"message":{code}}}'
        for code in (429, 429.0, '"429"', 2**63, -(2**63))
    ),
    '{"code":1,"code":2,"message":"caf\\u00e9\\n","values":[]}',
    *(
        VALID_BODY.replace('"1.5"', price)
        for price in [*map(json.dumps, PRICE_TEXTS), *PRICE_TOKENS]
    ),
    *(VALID_BODY[:length] for length in range(1, len(VALID_BODY))),
    *(
        VALID_BODY[:pos]
        + random.Random(pos).choice(["", *'{}[]",:\\\t0'])
        + VALID_BODY[pos + delete_count :]
        for pos in range(len(VALID_BODY))
        for delete_count in (0, 1)
    ),
]


@pytest.fixture(scope="module")
def payloads(spark, tmp_path_factory):
    zone = LandingZoneBuilder(tmp_path_factory.mktemp("payloads"))
    for fetch_id, body in enumerate(BODIES, start=1):
        zone.body(1, "A/B", body, fetch_id=fetch_id)
    return Landing(spark, zone.land())["json_payloads"]


def test_parsed_bars_match_python_reference(payloads):
    columns = (
        "fetch_id",
        "bar_pos",
        "bar_time",
        *PRICES,
        "time_broken",
        "price_broken",
    )
    assert collect_sorted(payload_bars(payloads), *columns) == [
        (fetch_id, *bar)
        for fetch_id, body in enumerate(BODIES, start=1)
        for bar in read_bars(body)
    ]


def test_payloads_without_bars_are_rejected_with_reason(payloads):
    def get_expected_rejection(body: str | None) -> tuple:
        document = parse_json_object(body)
        if document is None:
            return ("not_json" if body else "no_body", None, None, body)
        code = document.get("code")
        message = document.get("message")
        return (
            "empty_values" if document.get("values") == [] else "no_values",
            code if type(code) is int and -(2**63) <= code < 2**63 else None,
            message if isinstance(message, str) else None,
            body,
        )

    rejected_df = rejected_payloads(payloads.union(payloads))
    assert collect_sorted(
        rejected_df, "fetch_id", "reason", "error_code", "error_message", "body"
    ) == [
        (fetch_id, *get_expected_rejection(body))
        for fetch_id, body in enumerate(BODIES, start=1)
        if not read_bars(body)
    ]


def test_fields_are_counted_by_json_type(payloads):
    type_names = {str: "string", int: "number", float: "number", bool: "boolean"}
    type_names |= {type(None): "null", list: "array", dict: "object"}
    expected = Counter(
        (name, type_names[type(value)])
        for body in filter(read_bars, BODIES)
        for element in parse_json_object(body)["values"]
        if isinstance(element, dict)
        for name, value in element.items()
    )
    field_counts = collect_sorted(
        profile_payload_fields(payloads), "field_name", "json_type", "bars"
    )
    assert {
        (name, json_type): count for name, json_type, count in field_counts
    } == expected

"""Tests for field extraction from JSON payloads. The malformed JSON here is synthetic."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pyarrow as pa
import pytest

from keelwatch.schema.feeds import Field, FieldType
from keelwatch.sources.payloads import read_fields
from keelwatch.sources.responses import parse_bodies


@pytest.fixture
def read(spark):
    def read(kind, payloads, expression="string(value)"):
        raw_df = spark.createDataFrame(
            pa.table({"seq": range(len(payloads)), "payload": payloads})
        )
        fields_df = read_fields(raw_df, [Field("value", kind, ("id", "Id"))])
        return [
            value
            for _, value in sorted(fields_df.selectExpr("seq", expression).collect())
        ]

    return read


VALUES = {
    FieldType.TEXT: [
        (" a ", " a "),
        ("", ""),
        (7, "7"),
        (10**45, "1" + "0" * 45),
        (None, None),
    ],
    FieldType.ID: [
        *[(falsy, None) for falsy in ("", 0, 0.0, False, [], {}, None)],
        *[(text, text) for text in ("0", "0.0", "false", "[]", "{}", " ")],
        (7, "7"),
    ],
    FieldType.FLAG: [
        *[(falsy, "false") for falsy in ("", 0, False, [], {}, None)],
        *[(truthy, "true") for truthy in ("false", "0", 1, True, [0])],
    ],
    FieldType.NUMBER: [
        *[(value, "10.5") for value in (10.5, " 10.5 ", "+1.05e1", "010.50")],
        *[
            (bad, None)
            for bad in ("", "12,5", "2d", "NaN", "Infinity", "1e999", "0x1p3", True, [])
        ],
        ("-.5", "-0.5"),
        (0, "0.0"),
    ],
    FieldType.DATE: [
        *[
            ("2026-05-28" + tail, "2026-05-28")
            for tail in ("", " noon", "T23:30:00-05:00")
        ],
        *[
            (bad, None)
            for bad in ("2026", "2026-5-8", "2026-02-30", "0000-01-01", "08:00:00", "")
        ],
    ],
    FieldType.TIME: [
        ("2026-05-28", "2026-05-28 00:00:00"),
        ("2026-05-28T23:30:00-05:00", "2026-05-29 04:30:00"),
        ("2026-05-28 08:15+05:30", "2026-05-28 02:45:00"),
        ("2026-05-28T08:15-00:30", "2026-05-28 08:45:00"),
        ("2026-05-28T08:15Z", "2026-05-28 08:15:00"),
        ("2026-05-28T08:15:00.1234569", "2026-05-28 08:15:00.123456"),
        *[
            ("2026-05-28" + bad, None)
            for bad in ("T24:00", "T08", " noon", "Z", "T08:15\n")
        ],
        *[
            (bad, None)
            for bad in ("2026", "2026-02-30", "2026-02-30T08:00+01:00", 1777000000)
        ],
    ],
}


@pytest.mark.parametrize("kind", VALUES)
def test_parses_values_by_field_type(read, kind):
    inputs, expected = zip(*VALUES[kind])
    assert read(kind, [json.dumps({"id": value}) for value in inputs]) == list(expected)


def test_first_non_null_alias_takes_precedence(read):
    cases = {
        '{"Id": "b", "id": "a"}': "a",
        '{"id": null, "Id": "0"}': "0",
        '{"id": 0, "Id": "b"}': None,
        '{"ID": "a"}': None,
        '{"inner": {"id": "a"}}': None,
        '{"id": "a", "id": "b"}': "b",
    }
    assert read(FieldType.ID, list(cases)) == list(cases.values())


def test_distinguishes_unparseable_from_missing_values(read):
    payloads = ['{"id": "soon"}', '{"id": null}', "{}"]
    assert read(FieldType.DATE, payloads, "value_sent") == [True, False, False]


def test_payload_is_malformed_unless_single_valid_json_object(read):
    valid = '{"id": "a"}'
    malformed = [
        *[None, "", "null", "7", '"a"', '""', "[]", f"[{valid}]", '{"id": "a", "b'],
        *[
            valid + tail
            for tail in (" x", "}", "]", "]}", ",", ', "b": 1', valid, "," + valid)
        ],
        *[valid + tail for tail in ('],"whole":true} x', '],"b":[1', ",{}]} x")],
        *[
            "{'id': 'a'}",
            '{"id": "a", "b": NaN}',
            '{"id": "a",}',
            '{"id": "a", "Id": "\\q"}',
        ],
    ]
    actual = read(
        FieldType.ID, [f" {valid}\n", "{}", *malformed], "struct(malformed, value)"
    )
    assert actual == [(False, "a"), (False, None), *[(True, None)] * len(malformed)]


def test_plain_records_bypass_json_parser(read, monkeypatch):
    # This nesting limit makes the parser reject every record it receives.
    reject_all_options = (
        "map('maxNestingDepth', '1', 'columnNameOfCorruptRecord', 'corrupt')"
    )
    monkeypatch.setattr("keelwatch.sources.payloads._STRICT_JSON", reject_all_options)
    plain = [
        '{"id":"a"}',
        '{"x": 1.5, "id": null, "Id": 7}',
        '{"Id":"é","x":"id"}',
        '{"id":"0"}',
    ]
    assert read(FieldType.ID, [*plain, '{"id":"a","x":[]}']) == [
        "a",
        "7",
        "é",
        "0",
        None,
    ]


def test_fast_path_matches_json_parser(spark, monkeypatch):
    rng = random.Random(1)
    names = ["a", "A", "b", "B", "c", "ab", "", "a:", "\\u0061"]
    texts = [
        "",
        " x ",
        "a",
        ":",
        "0",
        "false",
        "null",
        "[]",
        "{}",
        "x,",
        "}",
        "é",
        "2026-05-28",
    ]
    texts += [
        '\\"a\\":1',
        "\\n",
        "\t",
        " ",
        "it's",
        "\U0001f6a2",
        "1.5",
        "2026-05-28T08:15Z",
    ]
    values = [f'"{text}"' for text in texts] + [
        "null",
        "true",
        "false",
        "[]",
        '{"a":1}',
        "9" * 1001,
    ]
    values += [
        "0",
        "-0",
        "-7",
        "07",
        "0.0",
        "-0.0",
        "1.50",
        "01.5",
        "1.",
        "1e2",
        "9" * 30,
    ]
    payloads = [None, b'{"a":"\xff"}', b'{"a":12345678.123456789012345678}']
    for _ in range(20_000):
        colon, comma = rng.choice([":", ":", ": "]), rng.choice([",", ", "])
        members = [
            f'"{name}"{colon}{rng.choice(values)}' for name in rng.choices(names, k=3)
        ]
        text = "{" + comma.join(members[: rng.randint(1, 3)]) + "}"
        if rng.random() < 0.3:
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}",: \n'])
                + text[pos + rng.randint(0, 1) :]
            )
        payloads.append(text.encode())
    landed_df = spark.createDataFrame(
        pa.table({"seq": range(len(payloads)), "payload": payloads})
    )
    raw_df = landed_df.repartition(2).selectExpr("seq", "string(payload) AS payload")
    for kinds in [
        (FieldType.ID, FieldType.TIME, FieldType.TEXT),
        (FieldType.NUMBER, FieldType.FLAG, FieldType.DATE),
    ]:
        fields = [
            Field(name, kind, (name, name.upper())) for name, kind in zip("abc", kinds)
        ]
        with monkeypatch.context() as patch:
            patch.setattr("keelwatch.sources.payloads._PLAIN_FIELDS", 0)
            parsed_df = read_fields(raw_df, fields)
        assert sorted(read_fields(raw_df, fields).collect()) == sorted(
            parsed_df.collect()
        )


def parse_records(spark, bodies):
    landed_df = spark.createDataFrame(
        pa.table({"seq": range(len(bodies)), "body": bodies})
    )
    return [row.records for row in parse_bodies(landed_df).orderBy("seq").collect()]


def test_malformed_body_yields_no_records(spark):
    malformed = [
        '[{"a":1}],"end"] junk',
        "[1],[2]",
        "[1e5",
        "{1e5: 1}",
        "[01e5]",
        "[1e5 2]",
        "[1e]",
    ]
    assert parse_records(spark, malformed) == [[]] * len(malformed)


def test_body_parsing_preserves_numeric_precision(spark):
    def parse_exact(text):
        return json.loads(text, parse_float=Decimal)

    long_fraction = "0." + "123456789" * 6
    bodies = [
        '[{"a": 1e400, "b": [-1.5E-400, 7], "c": "say \\"1e5\\" 2", "d": true}, 0.1e1, "3"]',
        f'[{{"a": {long_fraction}, "b": {10**60}}}]',
        "[" + ", ".join(['{"a": "text"}'] * 20_000) + ", 1e400]",
    ]
    for body, records in zip(bodies, parse_records(spark, bodies)):
        assert list(map(parse_exact, records)) == parse_exact(body)

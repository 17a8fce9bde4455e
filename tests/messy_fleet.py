"""Generate a small random fleet with duplicate keys, conflicting records and boundary values.

All data, including the malformed JSON, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from keelwatch.schema import feeds
from keelwatch.schema.feeds import Feed, Field, FieldType

NOW = datetime(2026, 5, 30, 3)
RUN_TIMES = [
    NOW - timedelta(days=days_ago)
    for days_ago in (34, 20, 9, 7, 6, 5, 3, 1, 0, 0, -0.25, -1)
]
RECORD_COUNTS = dict(
    raw_vessels=60, raw_components=70, raw_running_hours=1500, raw_rest_hours=900
)
ID_COUNTS = {"vessel_id": 9, "component_id": 10, "crew_member_id": 14, "part_id": 12}

EMPTY_ID_VALUES = ["", 0, False, [], {}, "0"]
TEXTS = [
    "Tern",
    "tern",
    " Tern",
    "Térn",
    "Térn",
    "",
    7,
    "\U0001f6a2" * 30,
    "～",
    'a,"b"\r\nc',
]
NUMBERS = [
    0,
    -0.001,
    2.675,
    0.125,
    8.125,
    9.999,
    1.005,
    "8.50",
    " 9 ",
    "1e1",
    "-.5",
    "+3.",
    -2.7,
]
AT_COLUMN_LIMITS = [
    99999999.994,
    99999999.996,
    9999999,
    -990,
    -989.99,
    2**31,
    -(2**31) - 0.5,
]
HUGE_NUMBERS = [*AT_COLUMN_LIMITS, 1e15, 1e300]
BAD_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "2d",
    "12,5",
    "0x10",
    "1e999",
    True,
    [],
    5e14 + 0.125,
]
UNPARSEABLE_DATES = [
    "",
    "2026",
    "2026-5-8",
    "2026-02-30",
    "08:00:00",
    1777000000,
    " 2026-05-20",
]
BAD_DATES = [*UNPARSEABLE_DATES, "1996-05-20"]
BAD_TIME_SUFFIXES = [
    "T24:00",
    "T08:00:60",
    "T08",
    " noon",
    "Z",
    "T08:00+0200",
    "T08:00\n",
    "T8:00",
]
TIME_SUFFIXES = [
    "",
    "T00:00:00Z",
    "T03:00",
    " 03:00:00.0000009",
    "T05:00+02:00",
    "T08:24:00",
    "T06:00Z",
]
EDGE_CASE_TIME_SUFFIXES = [
    "T02:59:59.999999",
    "T23:30:00-05:00",
    "T03:00:20",
    "T03:00:40.25",
    "T01:00+20:00",
]
DAY_OFFSETS = [-37, -31, -30, -21, -20, -14, -13, *range(-10, 2), 7, 8, 30, 31, 60, 61]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"busy"',
    '{"id": "cut',
    '{"id": "X1"} trailing',
    "{}",
]


def generate_messy_fleet(
    seed: int, *, runs_in_order: bool = True
) -> dict[str, list[dict]]:
    """Return rows by feed. Unless `runs_in_order`, a higher `seq` may have an earlier `fetched_at`."""
    rng = random.Random(seed)
    rows_by_feed = {
        feed.name: _generate_feed_rows(rng, feed, runs_in_order)
        for feed in feeds.ALL_FEEDS
    }
    rows_by_feed[feeds.RESPONSES_NAME] = _add_duplicates(
        rng, [_generate_response(rng, seq) for seq in range(60)]
    )
    return rows_by_feed


def _generate_feed_rows(
    rng: random.Random, feed: Feed, runs_in_order: bool
) -> list[dict]:
    fetch_times = rng.choices(RUN_TIMES, k=RECORD_COUNTS.get(feed.name, 200))
    rows = []
    for seq, fetched_at in enumerate(
        sorted(fetch_times) if runs_in_order else fetch_times
    ):
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.04
            else _generate_record(rng, feed)
        )
        context = {name: _random_context_value(rng, name) for name in feed.context}
        rows.append(
            {"seq": seq * 3000, "fetched_at": fetched_at, **context, "payload": payload}
        )
    return _add_duplicates(rng, rows)


def _generate_response(rng: random.Random, seq: int) -> dict:
    feed = rng.choice(
        [feeds.CERTIFICATES, feeds.CERTIFICATES, feeds.VESSELS, feeds.RUNNING_HOURS]
    )
    records = [_generate_record(rng, feed) for _ in range(rng.randrange(1, 6))]
    bodies = [
        json.dumps(records, indent=1),
        json.dumps([None, 3, [], {}, "x", *records]),
    ] * 5
    return {
        "seq": seq,
        "fetched_at": NOW + timedelta(hours=rng.choice([-30, 5])),
        "feed": feed.short_name,
        "vessel_id": (
            _random_context_value(rng, "vessel_id")
            if feed.context and rng.random() < 0.9
            else None
        ),
        "page_no": rng.randrange(1, 4),
        "body": rng.choice(
            [*bodies, json.dumps(records[0]), rng.choice(MALFORMED_PAYLOADS), "<html>"]
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_context_value(rng: random.Random, name: str) -> str:
    if name == "job_feed":
        return rng.choice(["active", "active", "history"])
    return "stranger" if rng.random() < 0.04 else str(_random_id(rng, name))


def _random_id(rng: random.Random, name: str) -> int | str:
    """Return a random ID. Parent IDs are skewed so that about a third share one hot key."""
    is_hot_key = name in ID_COUNTS and rng.random() < 0.3
    id_value = 1 if is_hot_key else rng.randint(1, ID_COUNTS.get(name, 90))
    return rng.choice([id_value, str(id_value)])


def _generate_record(rng: random.Random, feed: Feed) -> dict:
    record = {"extra": {"id": "nested"}} if rng.random() < 0.1 else {}
    for field in feed.fields:
        missing_rate = 0.55 if field.name == "closed_at" else 0.06
        n_aliases = 0 if rng.random() < missing_rate else rng.choice([1, 1, 1, 2])
        for alias in rng.choices(field.spellings, k=n_aliases):
            record.setdefault(
                alias,
                None if rng.random() < 0.03 else _random_field_value(rng, feed, field),
            )
    return record


def _random_field_value(rng: random.Random, feed: Feed, field: Field) -> object:
    is_edge_case = rng.random() < 0.08
    if field.kind is FieldType.ID:
        if is_edge_case:
            return rng.choice([*EMPTY_ID_VALUES, f"unlisted in {feed.name}"])
        return _random_id(rng, field.name)
    if field.kind is FieldType.FLAG:
        return rng.choice([*EMPTY_ID_VALUES, True, "false", 1])
    if field.name == "imo_number":
        return "" if is_edge_case else rng.randrange(400)
    if field.kind is FieldType.TEXT:
        return rng.choice(TEXTS)
    if field.kind is FieldType.NUMBER:
        if is_edge_case:
            return rng.choice(HUGE_NUMBERS + BAD_NUMBERS)
        return rng.choice(
            [rng.choice(NUMBERS), rng.randrange(14), rng.randrange(14000) / 1000]
        )
    day = (NOW + timedelta(days=rng.choice(DAY_OFFSETS))).date().isoformat()
    if is_edge_case:
        return rng.choice(
            [*BAD_DATES, "9999-12-30", *[day + suffix for suffix in BAD_TIME_SUFFIXES]]
        )
    return day + rng.choice(TIME_SUFFIXES + EDGE_CASE_TIME_SUFFIXES)

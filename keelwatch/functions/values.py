"""Strict parsers for numbers, dates and timestamps that arrive as strings.

Spark's casts are too lenient for this data: they accept `2026`, `2026-5-8` and a bare time as
timestamps, and `2d` and `NaN` as numbers. Each parser validates the format first and returns null
for invalid input.

A parser takes the name of a string column and returns a SQL expression. Every job starts by parsing
dozens of fields, and SQL strings reach the JVM in one Py4J call instead of thousands.
"""

from __future__ import annotations

import sys

# Java regexes match several times faster if every character class lists its characters explicitly.
DIGIT = "[0123456789]"

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]*+"
_NUMBER_PATTERN = rf"^{_WHITESPACE_PATTERN}[+-]?(?:{DIGIT}++\.?{DIGIT}*+|\.{DIGIT}++)(?:[eE][+-]?{DIGIT}++)?{_WHITESPACE_PATTERN}\z"
_DATE_PATTERN = f"^(?!0000){DIGIT}{{4}}-{DIGIT}{DIGIT}-{DIGIT}{DIGIT}"
_HOUR_MINUTE_PATTERN = f"(?:[01]{DIGIT}|2[0123]):[012345]{DIGIT}"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[012345]{DIGIT}(?:\.{DIGIT}++)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"


def parse_number_sql(text: str) -> str:
    """Parse a decimal number as a finite double, allowing a sign, exponent and outer whitespace."""
    number = f"try_cast({text} AS DOUBLE)"
    is_finite = f"abs({number}) <= {sys.float_info.max}"
    return (
        f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND {is_finite} THEN {number} END"
    )


def parse_date_sql(text: str) -> str:
    """Parse the first ten characters as a yyyy-MM-dd date, ignoring the rest."""
    return f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast(substr({text}, 1, 10) AS DATE) END"


def parse_timestamp_sql(text: str) -> str:
    """Parse an ISO date or date-time as a timestamp, defaulting to midnight and UTC.

    Spark's cast rejects a time zone directly after the minutes, and offsets beyond 18 hours. In
    those cases the offset is stripped and applied with interval arithmetic.
    """
    utc_time = f"try_cast(replace({text}, 'Z') AS TIMESTAMP)"
    local_time = f"try_cast(substr({text}, 1, length({text}) - 6) AS TIMESTAMP)"
    offset = f"try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)"
    timestamp = f"coalesce({utc_time}, {local_time} - {offset})"
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN {timestamp} END"

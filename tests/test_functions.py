"""Test rounding, business rules and text formatting on boundary values."""

from __future__ import annotations

import random
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelwatch.functions import numbers, rules, text


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values):
        df = spark.createDataFrame(pa.table({"x": list(values)}))
        return df.select(column_fn(F.col("x"))).toArrow().column(0).to_pylist()

    return evaluate


@pytest.mark.parametrize("places", [1, 2])
def test_rounding_uses_exact_binary_value(apply, places):
    rng = random.Random(places)
    magnitudes = [10**exponent for exponent in range(19)]
    values = [
        rng.randint(-magnitude, magnitude) / 200
        for magnitude in magnitudes
        for _ in range(300)
    ]
    values += [2.675, 0.125, 0.25, 0.35, 0.45, 9.999, 1e300, -1.7e308, 5e-324]
    rounded = apply(lambda x: numbers.round_half_even(x, places), values)
    assert rounded == [round(value, places) for value in values]


def test_wide_decimal_preserves_two_decimal_places(apply):
    values = [2.67, -0.12, 5e14 + 0.125, 1 - 1e15]
    assert apply(numbers.to_wide_decimal, values) == [
        Decimal(f"{value:.2f}") for value in values
    ]


CLASSIFICATION_CASES = {
    "certificate": (
        rules.certificate_status,
        {
            "expired": [-1],
            "critical": [0, 7],
            "expiring_soon": [8, 30],
            "valid": [31],
            "unknown": [None],
        },
    ),
    "job": (
        lambda days: rules.job_status(F.lit(False), days),
        {"overdue": [-1], "open": [0, None]},
    ),
    "qhse": (
        lambda days: rules.qhse_status(F.lit(False), days, 30),
        {"overdue": [-1], "due_soon": [0, 30], "open": [31, None]},
    ),
    "rest": (
        rules.rest_severity,
        {
            "none": [0.0],
            "minor": [0.001, 0.999],
            "major": [1.0, 1.999],
            "critical": [2.0],
        },
    ),
    "contract": (
        lambda days: rules.contract_band(days, 30, 60),
        {
            "expired": [-1],
            "within_30d": [0, 30],
            "within_60d": [31, 60],
            "ok": [61],
            "unknown": [None],
        },
    ),
    "shortage": (
        lambda quantity: rules.below_minimum(quantity, F.lit(2)),
        {True: [1], False: [2, None]},
    ),
    "stock": (rules.stock_alert_level, {"low": [1], "out": [0, -1]}),
    "thousands": (
        text.format_thousands,
        {"0": [0], "1 234 567": [1234567], "-1 000": [-1000]},
    ),
}


@pytest.mark.parametrize("name", CLASSIFICATION_CASES)
def test_boundary_values(apply, name):
    rule, cases = CLASSIFICATION_CASES[name]
    expected = {value: label for label, values in cases.items() for value in values}
    assert apply(rule, expected) == list(expected.values())


def test_format_plain_cell_replaces_unicode_dashes_without_translate(apply):
    cases = {"a–b—c-é": "a-b-c-é", "": "", None: "-", "⚓🚢—" * 10: "⚓🚢-" * 9 + "⚓"}
    assert apply(text.format_plain_cell, cases) == list(cases.values())
    assert "translate" not in str(text.format_plain_cell(F.col("x")))

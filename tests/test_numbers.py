"""Tests for number parsing and accuracy metrics. The malformed inputs are synthetic."""

import math
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wearcast.functions.numbers import parse_finite, parse_integer, round_down
from wearcast.functions.sql import double, quoted, string
from wearcast.operators.evaluation import compute_accuracy
from wearcast.session import create_small_dataframe


def parse(spark, texts):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    parsed_df = df.selectExpr("text", parse_finite("text"), parse_integer("text"))
    return {text: values for text, *values in parsed_df.collect()}


def test_parsing_rejects_malformed_and_non_finite_values(spark):
    rejected = ["", " 1", "1 ", "1\n", "NaN", "inf", "Infinity", "1d", "1f", "0x1p3"]
    rejected += ["3,5", "1_0", "٣", ".", "e5", "1e999"]
    assert parse(spark, rejected) == {text: [None, None] for text in rejected}


def test_integers_are_truncated_exactly(spark):
    expected = {
        "003": 3,
        "3.7": 3,
        "-3.7": -3,
        "-0.5": 0,
        "+1.2e+03": 1200,
        "9007199254740993.9": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
        "1e19": None,
        "1e-999999999": 0,
        "0" * 60 + "12": 12,
    }
    assert {
        text: integer for text, (_, integer) in parse(spark, expected).items()
    } == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text("0123456789+-.eE x", max_size=6), min_size=100, max_size=200)
)
def test_parsing_matches_python(spark, texts):
    def parse_with_python(text):
        if not re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text
        ) or math.isinf(float(text)):
            return [None, None]
        return [float(text), int(Decimal(text)) if abs(float(text)) < 2**63 else None]

    assert parse(spark, texts) == {text: parse_with_python(text) for text in texts}


def test_round_down_rounds_toward_negative_infinity(spark):
    rounded_df = spark.range(1).selectExpr(
        *(round_down(str(value), 10) for value in (-11, -10, -1, 0, 19))
    )
    assert list(rounded_df.first()) == [-20, -10, -10, 0, 10]


def test_sql_literals_round_trip(spark):
    numbers = [1 / 3, -1e-300, 5e-324, math.inf, None]
    text = "it's a \\ test"
    row = (
        spark.range(1)
        .selectExpr(*map(double, numbers), f"{string(text)} AS {quoted('a `b`.c')}")
        .first()
    )
    assert list(row) == [*numbers, text]
    assert row["a `b`.c"] == text


@pytest.mark.parametrize(
    ("pairs", "rmse", "r2"),
    [
        ([(112, 110), (98, 101), (69, 63)], 4.041452, 0.949064),
        ([(5, 5), (5, 5)], 0, 1),
        ([(5, 5), (5, 7)], math.sqrt(2), 0),
        ([(5, 4)], 1, None),
        ([], None, None),
    ],
)
def test_accuracy(spark, pairs, rmse, r2):
    metrics = compute_accuracy(
        create_small_dataframe(spark, pairs, "true_rul bigint, predicted_rul double")
    ).first()
    assert tuple(metrics) == pytest.approx((len(pairs), rmse, r2), abs=1e-6)

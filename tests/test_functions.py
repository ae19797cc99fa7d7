"""Tests for column expressions, using Python's exact arithmetic, CSV writer and dates as references."""

import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.datasets import BAD_DATES, csv_line, utc_timestamp
from tests.support import DAY, create_df, collect_rows
from waybill.functions.csv_text import parse_value, split_record
from waybill.functions.dates import parse_day, parse_hour, utc_day
from waybill.functions.exact import Total, money_sum, rounded_percent, rounded_ratio
from waybill.schema import BIGINT, DOUBLE, INT, TEXT


def evaluate(spark, expr_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expr_fn(F.col("value"))))]


def round_half_away_from_zero(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def test_exact_sum_uses_decimal_repr_of_doubles(spark):
    rng = random.Random(1)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-3, 15), rng.randint(0, 12))
        for _ in range(2000)
    ]
    df = create_df(
        spark,
        "bucket int, value double",
        [(index % 50, value) for index, value in enumerate(values)],
    )
    expected = {
        bucket: sum(Fraction(repr(value)) for value in values[bucket::50])
        for bucket in range(50)
    }
    totals = collect_rows(df.groupBy("bucket").agg(*Total.of("value").columns("value")))
    assert {bucket: sum(map(Fraction, parts)) for bucket, *parts in totals} == expected


def test_money_sum_rounds_once_regardless_of_magnitude_or_precision(spark):
    groups = [
        [1e12 + 0.004, 0.004],
        [0.0049999, 1e-7],
        [-0.005, 1e-17],
        [9e17] * 20 + [-9e17] * 20 + [0.015],
    ]
    df = create_df(
        spark,
        "bucket int, value double",
        [(n, value) for n, group in enumerate(groups) for value in group],
    )
    assert dict(collect_rows(df.groupBy("bucket").agg(money_sum("value")))) == {
        0: 1e12 + 0.01,
        1: 0.01,
        2: 0,
        3: 0.02,
    }


def test_money_sum_rounds_half_away_from_zero_and_returns_zero_for_all_nulls(spark):
    df = create_df(
        spark,
        "bucket int, value double",
        enumerate([1.005, -1.005, 0.285, 0.0049999, None]),
    )
    sums = collect_rows(df.groupBy("bucket").agg(money_sum("value")).orderBy("bucket"))
    assert [total for _, total in sums] == [1.01, -1.01, 0.29, 0.0, 0.0]


def test_money_sum_includes_extreme_values_without_losing_small_amounts(spark):
    df = create_df(
        spark,
        "bucket int, value double",
        [(1, 1e300), (1, 0.1), (2, 1e20), (2, 0.1), (2, -1e20)],
    )
    assert dict(collect_rows(df.groupBy("bucket").agg(money_sum("value")))) == {
        1: 1e300,
        2: 0.1,
    }


def test_ratios_avoid_double_rounding(spark):
    just_below_tie = (5 * 10**14 - 1, 10**17)
    pairs = [
        just_below_tie,
        *((num, denom) for num in range(-20, 21) for denom in (-8, 3, 7, 200, 800)),
    ]
    df = create_df(spark, "top bigint, bottom bigint", [*pairs, (1, 0), (None, 1)])
    ratios_df = df.select(
        rounded_ratio(df.top, df.bottom), rounded_percent(df.top, df.bottom)
    )
    expected = [
        (
            round_half_away_from_zero(Fraction(*pair)),
            round_half_away_from_zero(100 * Fraction(*pair)),
        )
        for pair in pairs
    ]
    assert collect_rows(ratios_df) == [*expected, (None, None), (None, None)]


def test_split_record_round_trips_quoted_csv_fields(spark):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices(',," \\aé😀', k=rng.randint(0, 5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(500)
    ]
    records.append(['long, "quoted" ' * 20_000, "after"])
    assert evaluate(spark, split_record, map(csv_line, records)) == records


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            INT,
            {
                "+7": 7,
                "007": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.0": None,
                " 1": None,
                "": None,
            },
        ),
        (
            BIGINT,
            {
                "9007199254740993": 2**53 + 1,
                "9" * 20: None,
                "1e2": None,
                "１": None,
                "1\n": None,
            },
        ),
        (
            DOUBLE,
            {
                "5.": 5.0,
                ".5": 0.5,
                "-1E2": -100.0,
                "NaN": None,
                "Inf": None,
                "1d": None,
                "1e999": None,
            },
        ),
        (
            DOUBLE,
            {
                "0x1p3": None,
                "1 ": None,
                "\t1": None,
                ".": None,
                "1e": None,
                "+.5e-1": 0.05,
            },
        ),
        (TEXT, {" 007 ": " 007 ", "": None}),
    ],
)
def test_only_plain_numeric_strings_parse_as_numbers(spark, data_type, expected):
    assert evaluate(
        spark, lambda column: parse_value(column, data_type), expected
    ) == list(expected.values())


def test_date_parsing_requires_valid_date_and_time(spark):
    dst_gap_time = "3/10/2024 2:30"
    valid = {
        "2/29/2024 0:00": date(2024, 2, 29),
        "01/05/2023 23:59": date(2023, 1, 5),
        dst_gap_time: date(2024, 3, 10),
    }
    invalid = [
        *BAD_DATES,
        "2/29/2023 1:00",
        "13/1/2024 1:00",
        "1/1/2024 1:60",
        "1/1/2024 1:00 PM",
        None,
    ]
    assert evaluate(spark, parse_day, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert evaluate(spark, parse_hour, [*valid, "soon"]) == [0, 23, 2, None]


def test_strict_date_parsing_raises_on_invalid_input_but_allows_nulls(spark):
    def parse_day_strict(column):
        return parse_day(column, strict=True)

    assert evaluate(spark, parse_day_strict, ["3/4/2024 9:05", None]) == [DAY, None]
    with pytest.raises(PySparkException, match="2/30/2024"):
        evaluate(spark, parse_day_strict, ["2/30/2024 9:05"])


def test_utc_day_ignores_the_session_time_zone(spark):
    before_epoch = date(1969, 12, 31)
    timestamps = [
        utc_timestamp(DAY),
        utc_timestamp(DAY, 23.99),
        utc_timestamp(before_epoch, 23.99),
    ]
    assert evaluate(spark, utc_day, timestamps, "timestamp") == [DAY, DAY, before_epoch]

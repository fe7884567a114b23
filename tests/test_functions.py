"""Tests that compare column expressions with Python's arithmetic, date handling and parsing."""

import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from tests.support import values
from tillhouse.functions import amounts, casts, times
from tillhouse.functions.columns import sql_text
from tillhouse.functions.geo import EARTH_RADIUS_KM, great_circle_km
from tillhouse.models.dimensions import dim_date
from tillhouse.session import create_report_frame


def evaluate(spark, expression, schema, *rows):
    return [
        row[0]
        for row in create_report_frame(spark, rows, schema).select(expression).collect()
    ]


def test_rounding_matches_decimal_arithmetic(spark):
    rng = Random(1)
    numbers = [1.005, -1.005, 0.285, 2.675, 0.1 + 0.2, 1.0049999, 0.0, 123456.785]
    numbers += [
        rng.randrange(-(10**7), 10**7) / rng.choice([1000, 3, 8]) for _ in range(2000)
    ]
    scale_9_decimals = (
        Decimal(number).quantize(Decimal("1e-9"), ROUND_HALF_UP) for number in numbers
    )
    expected = [
        float(number.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for number in scale_9_decimals
    ]
    assert (
        evaluate(spark, amounts.round_two_decimals("x"), "x double", *zip(numbers))
        == expected
    )


def test_large_amounts_do_not_clamp_or_raise(spark):
    numbers = [1e17, -1e20, 1e300, float("inf")]
    assert (
        evaluate(spark, amounts.round_two_decimals("x"), "x double", *zip(numbers))
        == numbers
    )
    assert evaluate(spark, amounts.to_exact_amount("x"), "x double", *zip(numbers)) == [
        10**17,
        -(10**20),
        None,
        None,
    ]


def test_percentage_is_null_for_zero_denominator_or_null_input(spark):
    rows = (1.0, 0.0), (1.0, None), (None, 2.0), (1.0, 0.1 + 0.2 - 0.3), (1.0, -3.0)
    actual = evaluate(
        spark,
        amounts.rounded_percentage("part", "whole"),
        "part double, whole double",
        *rows,
    )
    assert actual == [None, None, None, None, -33.33]


@pytest.mark.parametrize(
    ("cast", "text", "value"),
    [
        (casts.safe_timestamp, "2025-03-09 02:30:00", datetime(2025, 3, 9, 2, 30)),
        (casts.safe_date, "2024-02-29", date(2024, 2, 29)),
        (casts.safe_integer, "-12", -12),
        (casts.safe_decimal, "0.1", Decimal("0.1")),
    ],
)
def test_safe_casts_return_null_for_malformed_input(spark, cast, text, value):
    assert evaluate(spark, cast("text"), "text string", [text], ["soon"], [None]) == [
        value,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", " 1", "1\n", "٣"],
        ),
        (
            "double",
            {"-.5": -0.5, "3.": 3.0},
            ["NaN", "Infinity", "1e999", "1,5", "0x10", "1d"],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00.25 UTC": datetime(2025, 3, 9, 2, 30, 0, 250_000)},
            [
                "2025",
                "2025-02-29 00:00:00",
                "2025-01-01 24:00:00",
                "2025-01-01T00:00:00",
                "2025-01-01 00:00:00 CET",
            ],
        ),
    ],
)
def test_exported_fields_are_parsed_strictly(spark, data_type, readable, unreadable):
    actual = evaluate(
        spark,
        casts.parse_field("text", data_type),
        "text string",
        *zip([*readable, *unreadable]),
    )
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_elapsed_time_is_truncated_toward_zero_and_ignores_daylight_saving(spark):
    start = datetime(2025, 3, 9, 1, 0, 0, 900_000)
    schema = "a timestamp_ntz, b timestamp_ntz"
    rows = [
        (start, start + timedelta(seconds=seconds))
        for seconds in (1.2, -1.2, 86400, -3599.5, 7199.999999)
    ]
    assert evaluate(spark, times.seconds_between("a", "b"), schema, *rows) == [
        1,
        -1,
        86400,
        -3599,
        7199,
    ]
    assert evaluate(spark, times.whole_hours("a", "b"), schema, *rows) == [
        0,
        0,
        24,
        0,
        1,
    ]


@pytest.mark.parametrize(
    "time",
    [datetime(2025, 3, 9, 2, 59, 59, 999_999), datetime(1969, 12, 31, 23, 30, 30)],
)
def test_truncate_time_floors_to_period_start(spark, time):
    minute = time.replace(second=0, microsecond=0)
    day = minute.replace(hour=0, minute=0)
    period_starts = {
        "minute": minute,
        "hour": minute.replace(minute=0),
        "day": day,
        "month": day.replace(day=1),
    }
    period_starts["week"] = day - timedelta(days=day.isoweekday() % 7)
    for unit, start in period_starts.items():
        assert evaluate(
            spark, times.truncate_time("time", unit), "time timestamp_ntz", [time]
        ) == [start]


def test_time_window_drops_timezone_and_is_end_exclusive(spark):
    window = times.TimeWindow.parse("2025-01-01T00:00:00+07:00", "2025-01-02")
    rows = zip(
        [datetime(2024, 12, 31, 23), datetime(2025, 1, 1), datetime(2025, 1, 2), None]
    )
    assert evaluate(spark, window.holds("time"), "time timestamp_ntz", *rows) == [
        False,
        True,
        False,
        None,
    ]
    with pytest.raises(ValueError, match="after its end"):
        times.TimeWindow.parse("2025-01-02", "2025-01-01")


def test_great_circle_distance_handles_same_point_date_line_and_antipode(spark):
    rows = (
        (48.1, 11.7, 48.1, 11.7),
        (0.0, 179.5, 0.0, -179.5),
        (12.0, 30.0, -12.0, -150.0),
        (None, 1.0, 1.0, 1.0),
    )
    actual = evaluate(
        spark, great_circle_km(*"abcd"), "a double, b double, c double, d double", *rows
    )
    half_circumference = math.pi * EARTH_RADIUS_KM
    assert actual == [
        0.0,
        pytest.approx(half_circumference / 180),
        pytest.approx(half_circumference),
        None,
    ]


def test_sql_literal_escapes_quotes_and_backslashes(spark):
    text = 'it\'s a \\n, "quoted" \\'
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text


def test_dim_date_matches_strftime(spark):
    days = [date(2018, 1, 1) + timedelta(days=offset) for offset in range(3651)]
    expected = [
        (
            day,
            f"W{int(f'{day:%U}')}-{day.year}",
            int(f"{day:%w}") + 1,
            day.weekday() > 4,
        )
        for day in days
    ]
    assert (
        values(dim_date(spark), "date_day", "year_week", "day_of_week", "is_weekend")
        == expected
    )

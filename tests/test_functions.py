"""Tests for column expressions, using Python arithmetic and date handling as the reference."""

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, parse_json

from tests.support import create_df
from trailhouse.functions import dates
from trailhouse.functions.json_values import json_type, cast_or_null
from trailhouse.functions.sums import RetractableSum, exact_sum
from trailhouse.functions.text import format_duration, pace_text, format_quantity
from trailhouse.functions.units import climb_rate, metres_to_km, ratio_or_zero
from trailhouse.reporting import Reporting

X, Y = "x", "y"


def assert_maps(spark, column_types: str, expression, expected: dict) -> None:
    """Assert that the expression maps each key of ``expected`` (x or an (x, y) tuple) to its value."""
    inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
    actual = (
        create_df(spark, dict(zip((X, Y), column_types.split())), inputs)
        .select(expression)
        .collect()
    )
    assert dict(zip(expected, (value for (value,) in actual))) == expected


def test_metres_to_km_rounds_half_away_from_zero(spark):
    rng = random.Random(0)
    metres = [float(midpoint) for midpoint in range(-2995, 3000, 10)] + [
        rng.uniform(-1e7, 1e7) for _ in range(2000)
    ]
    expected = {
        value: float(
            Decimal(repr(value / 1000)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for value in [*metres, 1004.9999, 4.0, 3e15]
    }
    assert_maps(spark, "double", metres_to_km(X), expected | {None: None, 1e300: 1e297})


def test_metres_to_km_avoids_negative_zero(spark):
    assert_maps(
        spark, "double", metres_to_km(X).cast("string"), {-4.0: "0.0", -4.995: "0.0"}
    )


def test_climb_rate_is_zero_without_time_and_null_without_gain(spark):
    expected = {
        (100.0, 1800): 200.0,
        (100.0, 0): 0.0,
        (100.0, None): 0.0,
        (None, -1): 0.0,
        (None, 3600): None,
    }
    assert_maps(spark, "double int", climb_rate(X, Y), expected)


def test_ratio_is_zero_for_zero_or_null_divisor(spark):
    expected = {
        (6.0, 4.0): 1.5,
        (6.0, 0.0): 0.0,
        (6.0, None): 0.0,
        (None, 0.0): 0.0,
        (None, 4.0): None,
    }
    assert_maps(spark, "double double", ratio_or_zero(col(X), col(Y)), expected)


def test_format_pace_carries_rounded_seconds_into_minutes(spark):
    expected = {
        (55.0, 10.0): "5:30 min/km",
        (599.33, 100.0): "6:00 min/km",
        (0.01, 1.2): "0:01 min/km",
        (125.0, 1.0): "125:00 min/km",
        (30.0, 0.0): "0:00 min/km",
        (30.0, -1.0): "0:00 min/km",
        (None, 5.0): "0:00 min/km",
    }
    assert_maps(spark, "double double", pace_text(col(X), col(Y)), expected)


def test_format_duration_carries_rounded_minutes_into_hours(spark):
    expected = {
        125.0: "2h 05min",
        119.7: "2h 00min",
        45.0: "45min",
        0.5: "1min",
        90000.0: "1500h 00min",
    }
    assert_maps(
        spark,
        "double",
        format_duration(col(X)),
        expected | dict.fromkeys([0.49, -5.0, None]),
    )


def test_format_quantity_uses_thousands_separator(spark):
    expected = {12345.65: "12 345.7 km", 0.0: "0.0 km", -3.0: "-3.0 km", None: None}
    assert_maps(spark, "double", format_quantity(col(X), 1, "km"), expected)


def test_week_key_and_week_start_follow_iso_calendar(spark):
    days = [date(2019, 12, 20) + timedelta(offset) for offset in range(2600)]
    weeks = {day: day.isocalendar() for day in days}
    assert_maps(
        spark,
        "date",
        dates.week_key(X),
        {day: iso.year * 100 + iso.week for day, iso in weeks.items()},
    )
    assert_maps(
        spark,
        "date",
        dates.week_start(X),
        {day: day - timedelta(day.weekday()) for day in days},
    )


def test_parse_api_time_preserves_wall_clock_time_in_dst_gap(spark):
    invalid = [
        "2025-02-30T07:00:00Z",
        "2025-03-09T24:00:00Z",
        "2025-03-09T23:59:60Z",
        "2025-03-09 07:15:00",
        "",
        None,
    ]
    expected = {"2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30)} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, "string", dates.parse_api_time(col(X)), expected)


def test_run_stamps_round_trip_at_second_precision(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 5, 999_999),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    round_trip = dates.parse_run_stamp(dates.run_stamp(col(X)))
    assert_maps(
        spark,
        "timestamp_ntz",
        round_trip,
        {ts: ts.replace(microsecond=0) for ts in timestamps},
    )


def test_exact_sum_has_no_floating_point_error(spark):
    values_df = create_df(
        spark, {X: "double"}, [(0.1,)] * 1000 + [(0.07,), (None,)]
    ).repartition(7)
    assert values_df.agg(exact_sum(col(X))).first()[0] == 100.07


def test_retractable_sum_stays_exact_after_retracting_outlier(spark):
    total = RetractableSum("total")
    changes_df = create_df(
        spark, {X: "double", Y: "int"}, [(1.01, 1), (1e20, 1), (None, 1), (1e20, -1)]
    )
    sums_df = changes_df.agg(
        *[
            F.sum(part * col(Y)).alias(name)
            for name, part in total.parts(col(X)).items()
        ]
    )
    assert tuple(sums_df.select(total.value, total.count).first()) == (1.01, 1)


@pytest.mark.parametrize(
    ("target", "fitting", "unfit"),
    [
        (
            "int",
            {"7": 7, '"-7"': -7},
            ["12.5", "2147483648", "true", '"1:02:03"', '" 1"', '""', "[1]"],
        ),
        (
            "bigint",
            {"2147483648": 2**31, '"009"': 9},
            ["9223372036854775808", '"9223372036854775808"'],
        ),
        (
            "double",
            {"7": 7.0, "1.5e3": 1500.0, '"12.5"': 12.5},
            ['"12,5"', '"NaN"', "1e999", "true", '{"a": 1}'],
        ),
        ("boolean", {"false": False, '"true"': True}, ["1", '"TRUE"', '"yes"']),
        ("string", {'"caf\\u00e9\\n"': "café\n", '""': ""}, ["7", "true", '["a"]']),
        (
            "timestamp_ntz",
            {'"2025-01-01T07:00:00Z"': datetime(2025, 1, 1, 7)},
            ["1735714800", '"2025-01-01"'],
        ),
    ],
)
def test_cast_or_null_casts_json_values_without_coercion(spark, target, fitting, unfit):
    assert_maps(
        spark,
        "string",
        cast_or_null(parse_json(X), target),
        fitting | dict.fromkeys([*unfit, "null", None]),
    )


def test_json_type_returns_type_name(spark):
    expected = {
        "1": "number",
        "1.5": "number",
        '"1"': "string",
        "true": "boolean",
        "{}": "object",
        "[]": "array",
    }
    assert_maps(
        spark,
        "string",
        json_type(parse_json(X)),
        expected | {"null": "null", None: "null"},
    )


def test_previous_month_crosses_year_boundary():
    reporting = Reporting(date(2026, 1, 31))
    assert (reporting.month, reporting.previous_month) == (202601, 202512)


def test_reporting_rejects_last_day_before_first_day():
    with pytest.raises(ValueError, match="before it begins"):
        Reporting(
            date(2026, 1, 1), first_day=date(2026, 1, 2), last_day=date(2026, 1, 1)
        )

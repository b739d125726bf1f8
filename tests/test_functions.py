"""Table-driven tests for column expressions. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.functions import (
    air_quality,
    clock,
    csv_text,
    json_values,
    numeric,
    thermal,
)
from tests.samples import collect_column, make_df

NAN = float("nan")


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function and collects results in input order."""

    def apply(function, data_type, values):
        rows = [
            {"position": position, "value": value}
            for position, value in enumerate(values)
        ]
        df = make_df(spark, rows, f"position int, value {data_type}")
        return collect_column(
            df.withColumn("value", function(F.col("value"))), "value", "position"
        )

    return apply


def test_category_truncates_aqi_and_maps_out_of_range_to_hazardous(evaluate):
    cases = {
        -1: 5,
        -0.5: 0,
        0: 0,
        50: 0,
        50.9: 0,
        51: 1,
        100.9: 1,
        101: 2,
        151: 3,
        201: 4,
    }
    cases |= {300.9: 4, 301: 5, 500: 5, 501: 5, 1e300: 5, NAN: -1, None: -1}
    assert evaluate(air_quality.category_or_unknown, "double", cases) == list(
        cases.values()
    )


def test_category_labels(evaluate):
    labels = evaluate(air_quality.category_label, "double", [0, 122, -7, None])
    assert labels == ["Good", "Unhealthy for Sensitive Groups", "Hazardous", "Unknown"]


def test_trend_direction_treats_change_of_five_as_stable(evaluate):
    cases = {-5.01: -1, -5: 0, 0: 0, 5: 0, 5.01: 1, None: None}
    assert evaluate(air_quality.trend_direction, "double", cases) == list(
        cases.values()
    )


def test_round_half_up_tolerates_floating_point_error(evaluate):
    cases = {
        2.675: 2.68,
        0.125: 0.13,
        -0.125: -0.12,
        1.004: 1.0,
        -0.001: 0.0,
        1e20: 1e20,
    }
    cases[0.00499999] = 0.01
    results = evaluate(lambda value: numeric.round_half_up(value, 2), "double", cases)
    assert list(map(repr, results)) == list(map(repr, cases.values()))


def test_parse_number_accepts_only_finite_decimals(evaluate):
    valid = {"12": 12, "-3.5": -3.5, "+.5": 0.5, "7.": 7, "1.5e1": 15}
    invalid = [
        "",
        "-",
        "nan",
        "inf",
        "Infinity",
        "64%",
        "1e999",
        " 1",
        "1\n",
        "1d",
        "0x1p3",
        None,
    ]
    results = evaluate(numeric.parse_number, "string", [*valid, *invalid])
    assert results == [*valid.values(), *[None] * len(invalid)]


def test_array_variance_is_numerically_stable_population_variance(evaluate):
    arrays = [[1, 3], [1e9 + 1, 1e9 + 3], [7.1] * 4, [], [1, None], None]
    assert evaluate(numeric.array_variance, "array<double>", arrays) == [
        1,
        1,
        0,
        None,
        None,
        None,
    ]


def test_heat_index_applies_only_above_27_degrees(evaluate):
    results = evaluate(
        lambda temp: thermal.heat_index(temp, F.lit(70.0)), "double", [27, 32.22]
    )
    # The published chart gives 106 F for 90 F at 70% relative humidity.
    assert results == [None, pytest.approx(41.1, abs=0.1)]


def test_wind_chill_applies_only_when_cold_and_windy(evaluate):
    cases = [[10, 30], [-10, 4.8], [-10, -5], [-10, None], [-10, 30]]
    results = evaluate(
        lambda pair: thermal.wind_chill(pair[0], pair[1]), "array<double>", cases
    )
    assert results == [None, None, None, None, pytest.approx(-19.5, abs=0.05)]


def test_parse_instant_requires_valid_timestamp_with_seconds_and_offset(evaluate):
    valid = ["2025-03-05T10:00:00.5Z", "2025-03-05T15:45:00.500000+05:45"]
    invalid = ["2025-03-05T10:00:00", "2025-03-05 10:00:00Z", "2025-02-29T10:00:00Z"]
    invalid += [
        "2025-03-05T24:00:00Z",
        "2025-03-05T10:00:00.1234567Z",
        "2025-03-05T10:00Z",
    ]
    invalid += ["0001-01-01T00:00:00+01:00"]
    expected = datetime(2025, 3, 5, 10, 0, 0, 500_000, UTC)
    results = evaluate(clock.parse_instant, "string", valid + invalid)
    assert results == [expected] * len(valid) + [None] * len(invalid)


def test_parse_date_requires_valid_full_iso_date(evaluate):
    inputs = ["2024-02-29", "2025-02-29", "2025-3-5", "2025-03-05T00:00", "2025"]
    assert evaluate(clock.parse_date, "string", inputs) == [
        date(2024, 2, 29),
        *[None] * 4,
    ]


def test_hour_and_date_use_utc_before_and_after_epoch(evaluate):
    timestamps = [
        datetime(2025, 3, 5, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 22, tzinfo=UTC),
    ]
    assert evaluate(clock.hour_of_day, "timestamp", timestamps) == [23, 22]
    assert evaluate(clock.utc_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_split_lines_ignores_trailing_newline(evaluate):
    cases = {
        "a\nb\n": ["a", "b"],
        "a\r\nb": ["a", "b"],
        "a\n\n": ["a", ""],
        "a\rb": ["a\rb"],
    }
    assert evaluate(csv_text.split_lines, "string", cases) == list(cases.values())


def test_split_fields_preserves_quoted_commas(evaluate):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b",c': ["a,b", "c"],
        ',"say ""hi""",""': ["", 'say "hi"', ""],
        'a,"cut, off': ["a", "cut, off"],
    }
    assert evaluate(csv_text.split_fields, "string", cases) == list(cases.values())


def test_json_parse_nulls_only_values_with_mismatched_types(evaluate):
    schema = StructType.fromDDL(
        "n double, code long, series array<double>, inner struct<v double>"
    )
    null_record = dict.fromkeys(schema.names)
    cases = {
        '{"n": 1, "other": [{}], "inner": {"v": 2.5}}': {"n": 1, "inner": {"v": 2.5}},
        '{"n": "12", "code": 3.0}': {"code": 3},
        '{"n": true, "code": 3.5, "inner": []}': {},
        '{"series": [1, "-", null, [2], 3], "n": 4}': {
            "series": [1, None, None, None, 3],
            "n": 4,
        },
        '{"series": "NaN", "inner": {"v": "NaN"}}': {"inner": {"v": None}},
    }
    results = evaluate(lambda _: json_values.parse("value", schema), "string", cases)
    assert results == [null_record | fields for fields in cases.values()]


def test_json_parse_returns_null_unless_input_is_single_valid_object(evaluate):
    inputs = [
        "",
        "null",
        "[]",
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": 1}}',
        '{"n": 1} x',
        "{},{}",
        "{}{}",
    ]
    inputs += [
        "{'n': 1}",
        '{"n": NaN}',
        '{"n": 1,}',
        '{"n": 1, "other": tru}',
        "{}]}",
        None,
    ]
    schema = StructType.fromDDL("n double")
    results = evaluate(lambda _: json_values.parse("value", schema), "string", inputs)
    assert results == [None] * len(inputs)

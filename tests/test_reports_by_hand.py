"""Test reports and closed-form models against hand-computed results on small inputs.

Hours are offsets from Wednesday, 5 March 2025, 00:00 UTC.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import product

from tests.by_hand import assert_rows, make_snapshot_row, series
from tests.samples import CITY, at, forecast, reading


def make_march_date(day):
    return date(2025, 3, day)


def test_daily_trends_group_by_local_date(run):
    readings = [
        reading(1, 0, 10, dominant_poll="PM25"),
        reading(2, 18, 30, dominant_poll="o3"),
        reading(3, 19, 99),
        reading(4, 19, 50, dominant_poll=""),
        reading(5, 72, 110, dominant_poll="PM10"),
    ]
    assert_rows(
        run("daily_city_trends", readings=readings),
        (CITY, make_march_date(5), 2, 20, 10, 30, "o3", 20, None),
        (CITY, make_march_date(6), 1, 50, 50, 50, None, 35, 30),
        (CITY, make_march_date(8), 1, 110, 110, 110, "pm10", 60, None),
    )


def test_time_profile_includes_all_subtotals(run):
    readings = [
        reading(1, 0, 151),
        reading(2, 77, 49, city="Unlisted"),
        reading(3, 1, math.nan),
    ]
    by_weekend = {0: (1, 1, 151, 1), 1: (1, 1, 49, 0), -1: (2, 2, 100, 0.5)}
    cube_keys = product([1, -1], by_weekend, [5, -1])
    assert_rows(
        run("aqi_time_profile", readings=readings),
        *[(*k, *by_weekend[k[1]]) for k in cube_keys],
    )


def test_pollution_episode_requires_three_consecutive_hours(run):
    readings = series({0: 151, 0.5: 49, 1: 200, 2: 200, 4: 300, 5: 300, 6: 150.9})
    assert_rows(
        run("pollution_episodes", readings=readings),
        (CITY, at(0), at(2), 3, 200, at(1), 150),
    )


def test_transitions_use_last_category_per_hour(run):
    readings = series({0: 400, 0.5: 50.9, 1: 10, 2: 60, 6: -5})
    assert_rows(
        run("category_transitions", readings=readings),
        (1, 0, 0, 1, 0.5),
        (1, 0, 1, 1, 0.5),
        (6, 0, 5, 1, 1),
    )


def test_worst_cities_ranking_requires_twelve_hours_and_breaks_ties_by_name(run):
    city_specs = {"b": (12, 80.004), "a": (13, 80), "C": (12, 90), "brief": (11, 500)}
    readings = [
        row
        for i, (city, (hours, aqi)) in enumerate(city_specs.items())
        for row in series(dict.fromkeys(range(hours), aqi), 100 * i, city=city)
    ]
    assert_rows(
        run("worst_cities_daily", readings=readings),
        (make_march_date(5), 1, "C", 90, 12),
        (make_march_date(5), 2, "a", 80, 13),
        (make_march_date(5), 3, "b", 80, 12),
    )


def test_correlations_require_24_pairs_and_nonzero_variance(run):
    readings = [
        reading(h, h, 100 + h, temp_c=-2 * h, pressure_hpa=1000) for h in range(25)
    ]
    assert_rows(
        run("weather_aqi_correlation", readings=readings),
        (CITY, "temp_c", 0, 25, -1),
        (CITY, "temp_c", 1, 24, -1),
        (CITY, "pressure_hpa", 0, 25, None),
        (CITY, "pressure_hpa", 1, 24, None),
    )


def test_forecasts_are_scored_against_daily_observations(run):
    snapshots = [
        make_snapshot_row(1, 0, pm25_iaqi=10, forecast_pm25=forecast(at(0), 13, 0, 99)),
        make_snapshot_row(2, 24, pm25_iaqi=20, forecast_pm25=forecast(at(0), None, 16)),
    ]
    assert_rows(
        run("forecast_skill", snapshots=snapshots),
        (0, 2, -0.5, 3.5, math.sqrt(12.5)),
        (1, 1, -20, 20, 20),
    )


def test_proxy_labels_are_compared_with_next_day_actuals(run):
    proxies = enumerate([40, 120, 120, 120, 0])
    snapshots = [
        make_snapshot_row(i, i, forecast_pm25=forecast(at(0), mean))
        for i, mean in proxies
    ]
    snapshots += [make_snapshot_row(8, 24, aqi=100), make_snapshot_row(9, 25, aqi=102)]
    assert_rows(
        run("proxy_label_agreement", snapshots=snapshots),
        (0, 2, 1, 0.25),
        (2, 2, 3, 0.75),
    )


def test_recursive_forecast_extrapolates_periodic_series(run):
    # The series follows the AR(2) recurrence y[t] = 100 + y[t-1] - y[t-2].
    cycle = [110, 120, 110, 90, 80, 90]
    readings = series({hour: cycle[hour % 6] for hour in range(50)})
    readings += series({hour: cycle[hour % 6] for hour in range(49)}, 100, city="Brief")
    expected = [
        (CITY, step, at(49 + step), cycle[(49 + step) % 6]) for step in range(1, 73)
    ]
    assert_rows(run("recursive_aqi_forecast", readings=readings), *expected)


def test_backtest_trains_only_on_earlier_dates(run):
    readings = series({hour: 2 * hour for hour in range(120)} | {120: 250})
    assert_rows(
        run("forecast_backtest", readings=readings),
        (make_march_date(10), 119, 1, 2, 1, 10, 12),
    )

"""Report queries over the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airloom.reports import signals, trends
from airloom.sources.tables import read_table


def daily_city_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AQI by city and local date, with a 7-day rolling mean and day-over-day change."""
    return trends.daily_city_trends(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "cities")
    )


def aqi_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AQI by season, weekend flag and local hour, with all subtotals."""
    return trends.aqi_time_profile(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "cities")
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's episodes of three or more consecutive hours with unhealthy AQI."""
    return trends.pollution_episodes(read_table(spark, data_dir, "readings"))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI category transition frequencies at horizons of 1, 6 and 24 hours."""
    return trends.category_transitions(read_table(spark, data_dir, "readings"))


def worst_cities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted cities for each day."""
    return trends.worst_cities_daily(read_table(spark, data_dir, "readings"))


def weather_aqi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's weather features with its current and future AQI."""
    return signals.weather_aqi_correlation(read_table(spark, data_dir, "readings"))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias, MAE and RMSE of the feed's PM2.5 forecasts by lead time in days."""
    return signals.forecast_skill(read_table(spark, data_dir, "snapshots"))


def proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the forecast-based next-day category matches the observed category."""
    return signals.proxy_label_agreement(read_table(spark, data_dir, "snapshots"))

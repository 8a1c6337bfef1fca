"""Approximate statistics, forecasts and automated-visitor flags over the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktally.operators import approx, bots, forecast
from clicktally.plans.log_jobs import daily_category_clicks, line_clicks, parsed_log
from clicktally.session import checkpoint_root


def approx_daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and estimated distinct visitor addresses per day and category, cheap on the full log."""
    return approx.approx_daily_unique_visitors(line_clicks(spark, folder))


def approx_top_referrer_hosts(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    """Referrer hosts with at least ``phi`` of a day's referrer clicks, found with one sketch per day."""
    return approx.approx_top_referrer_hosts(line_clicks(spark, folder), phi)


def category_click_forecast(spark: SparkSession, folder: str, horizon_days: int = 7) -> DataFrame:
    """Next days' clicks per category.

    The daily table (one row per day and category) is checkpointed to the
    shared checkpoint folder, so the log is scanned once although the
    forecast reads the table twice.
    """
    checkpoint_root(spark)
    daily = daily_category_clicks(spark, folder).checkpoint()
    return forecast.category_click_forecast(daily, horizon_days)


def bot_visitor_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor addresses whose clicks look automated, with the signals that flagged them."""
    return bots.bot_visitors(parsed_log(spark, folder))

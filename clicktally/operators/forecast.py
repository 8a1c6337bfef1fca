"""Forecasting each category's daily clicks from its recent history.

Per category, a least-squares line is fitted to the clicks of the last
``history_days`` calendar days up to the last day in the data (days without
clicks count as 0), and extended ``horizon_days`` ahead.  The fit uses Spark's
``regr_*`` aggregates, so it is one aggregation per category with no Python;
the band is the fitted value plus or minus ``z`` residual standard errors.
Forecasts are floored at zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_click_forecast(daily: DataFrame, horizon_days: int = 7, history_days: int = 28,
                            z: float = 1.96) -> DataFrame:
    """``(category_id, day, forecast_clicks, lower, upper, history_days, slope)`` for the next days.

    ``daily`` is ``(day, category_id, clicks)``.  Categories need at least two
    days in the window (counting zero days) to be forecast.
    """
    last_day = daily.agg(F.max("day").alias("d")).first().d
    if last_day is None:
        return daily.sparkSession.createDataFrame(
            [], "category_id INT, day DATE, forecast_clicks DOUBLE, lower DOUBLE, upper DOUBLE,"
                " history_days INT, slope DOUBLE")
    first_day = F.date_sub(F.lit(last_day), history_days - 1)
    recent = daily.where(F.col("day") >= first_day)
    # Each category's calendar runs from its first day, or the window's if that is
    # later, to the last day in the data: a category that fell silent has zeros.
    spans = daily.groupBy("category_id").agg(F.greatest(F.min("day"), first_day).alias("_from"))
    calendar = spans.select(
        "category_id", F.explode(F.sequence("_from", F.lit(last_day))).alias("day")
    )
    series = calendar.join(recent, ["category_id", "day"], "left").select(
        "category_id", "day",
        F.coalesce(F.col("clicks"), F.lit(0)).cast("double").alias("y"),
        F.datediff("day", F.lit(last_day)).cast("double").alias("x"),
    )
    model = series.groupBy("category_id").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_count("y", "x").alias("n"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
    ).where(F.col("n") >= 2)
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    sigma = F.when(F.col("n") > 2, F.sqrt(sse / (F.col("n") - 2))).otherwise(F.lit(0.0))
    ahead = model.select(
        "category_id", "slope", "intercept", sigma.alias("sigma"), F.col("n").cast("int").alias("history_days"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("h"),
    )
    fitted = F.col("intercept") + F.col("slope") * F.col("h")
    return ahead.select(
        "category_id",
        F.date_add(F.lit(last_day), F.col("h")).alias("day"),
        F.greatest(fitted, F.lit(0.0)).alias("forecast_clicks"),
        F.greatest(fitted - F.lit(z) * F.col("sigma"), F.lit(0.0)).alias("lower"),
        F.greatest(fitted + F.lit(z) * F.col("sigma"), F.lit(0.0)).alias("upper"),
        "history_days",
        "slope",
    )

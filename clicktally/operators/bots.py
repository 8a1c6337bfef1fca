"""Flagging visitor addresses whose clicks look automated.

Signals per address, all from aggregations (so a gateway sending a tenth of
all lines is combined map-side, never gathered into one task):

* ``peak_per_minute``: the most clicks in one minute;
* ``automated_agent_share``: of its clicks that name a user agent (the optional
  seventh field), the share that names a crawler or a scripting client; few
  clicks name any, so a minimum of them is asked for;
* ``categories_per_click``: distinct categories over clicks, high when a
  client walks the catalogue;
* ``hours_per_day``: active clock hours per active day (UTC); people browse
  in sessions, schedulers click around the clock.

An address is flagged when its peak rate or its automated-agent share passes
a threshold, when it walks the catalogue at volume, or when it is active
around the clock on several days; ``reasons`` lists which.  An address that
shows different browsers is shared by several people, who together may well be
active all day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.text import split_dropping_trailing

# User agents of crawlers and scripting clients (case-insensitive).
AUTOMATED_AGENT = r"(?i)(bot|crawl|spider|slurp|curl|wget|python-requests|scrapy|httpclient|libwww|headless)"


def bot_visitors(parsed: DataFrame, max_per_minute: int = 20, max_agent_share: float = 0.5, min_agents: int = 3,
                 min_walk_clicks: int = 200, min_categories_per_click: float = 0.5,
                 min_hours_per_day: float = 20.0, min_days: int = 2) -> DataFrame:
    """Features and flag of every address with a click, only the flagged ones returned.

    Clicks are first added up by address, minute and category, so the log is parsed
    once and a busy address is spread over many tasks until little of it is left.
    """
    clicks = parsed.where(F.col("reject_reason").isNull() & (F.col("category_id") != 0))
    agent = F.get(split_dropping_trailing(F.col("value"), "\t"), 6)
    rows = clicks.select("ip", "category_id", F.floor(F.unix_seconds("event_time") / 60).alias("_minute"), agent.alias("_agent"))
    automated = F.col("_agent").rlike(AUTOMATED_AGENT)
    browser = F.when(~automated, F.col("_agent"))
    cells = rows.groupBy("ip", "_minute", "category_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("_agent").alias("_agents"), F.count_if(automated).alias("_automated"),
        F.min(browser).alias("_first"), F.max(browser).alias("_last"),
    )
    minute = Window.partitionBy("ip", "_minute")
    cells = cells.select("*", F.sum("_n").over(minute).alias("_in_minute"),
                         (F.row_number().over(minute.orderBy("category_id")) == 1).alias("_new_minute"))
    # Sets of days, hours and categories are bounded by the calendar and the catalogue.
    distinct = lambda column: F.size(F.collect_set(column))
    features = cells.groupBy("ip").agg(
        F.sum("_n").alias("clicks"),
        F.max("_in_minute").alias("peak_per_minute"),
        F.count_if("_new_minute").alias("active_minutes"),
        distinct(F.floor(F.col("_minute") / 1440)).alias("active_days"),
        distinct(F.floor(F.col("_minute") / 60)).alias("_hours"),
        distinct("category_id").alias("categories"),
        F.sum("_agents").alias("_agents"), F.sum("_automated").alias("_automated"),
        F.coalesce(F.min("_first") < F.max("_last"), F.lit(False)).alias("_shared"),
    ).select(
        "*", (F.col("_hours") / F.col("active_days")).alias("hours_per_day"),
        F.coalesce(F.try_divide("_automated", "_agents"), F.lit(0.0)).alias("automated_agent_share"),
        (F.col("categories") / F.col("clicks")).alias("categories_per_click"),
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("peak_per_minute") > max_per_minute, F.lit("rate")),
            F.when((F.col("_agents") >= min_agents) & (F.col("automated_agent_share") > max_agent_share), F.lit("agent")),
            F.when((F.col("clicks") >= min_walk_clicks)
                   & (F.col("categories_per_click") >= min_categories_per_click), F.lit("catalogue_walk")),
            F.when(~F.col("_shared") & (F.col("active_days") >= min_days) & (F.col("hours_per_day") >= min_hours_per_day),
                   F.lit("around_the_clock")),
        ),
        lambda r: r.isNotNull(),
    )
    flagged = features.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return flagged.select(
        "ip", "clicks", "peak_per_minute", "active_minutes", "active_days",
        F.col("hours_per_day").cast("double"), "categories",
        F.col("automated_agent_share").cast("double"), F.col("categories_per_click").cast("double"),
        "reasons",
    )

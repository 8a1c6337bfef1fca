"""What visitor addresses have in common and whether they come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.session import checkpoint_root


def _category_sets(clicks: DataFrame) -> DataFrame:
    """The distinct sets of categories that addresses clicked, with the number of addresses of each.

    A set is bounded by the number of categories.
    """
    return (clicks.groupBy("ip").agg(F.sort_array(F.collect_set("category_id")).alias("categories"))
            .groupBy("categories").agg(F.count(F.lit(1)).alias("visitors")))


def category_audience_overlap(clicks: DataFrame) -> DataFrame:
    """Pairs of categories that share visitor addresses, with the Jaccard similarity of their audiences.

    Addresses with the same set of categories are counted together first, so
    pairs are made once per distinct set and not once per visitor.
    """
    first = _category_sets(clicks).select("visitors", "categories", F.posexplode("categories").alias("at", "category_id"))
    audiences = first.groupBy("category_id").agg(F.sum("visitors").alias("visitors"))
    later = F.slice("categories", F.col("at") + 2, F.size("categories"))
    pairs = (first.select("visitors", "category_id", F.explode(later).alias("other_category_id"))
             .groupBy("category_id", "other_category_id").agg(F.sum("visitors").alias("common_visitors")))
    others = audiences.select(F.col("category_id").alias("other_category_id"), F.col("visitors").alias("other_visitors"))
    either = F.col("visitors") + F.col("other_visitors") - F.col("common_visitors")
    return pairs.join(audiences, "category_id").join(others, "other_category_id").select(
        "category_id", "other_category_id", "visitors", "other_visitors", "common_visitors",
        (F.col("common_visitors") / either).alias("similarity"))


def campaign_reach(clicks: DataFrame) -> DataFrame:
    """Categories in the order in which a campaign should take them to reach the most new addresses each time.

    Of equal categories the smaller id comes first; those that add nobody are left out.
    The sets of categories that addresses share are stored once.  Each choice then adds
    up the sets that hold none of the categories chosen before, so there are as many
    small jobs as categories chosen, and only their sums reach the driver.
    """
    spark = clicks.sparkSession
    checkpoint_root(spark)
    sets = _category_sets(clicks).checkpoint()
    in_sets = lambda some: some.select("visitors", F.explode("categories").alias("category_id")).groupBy("category_id").agg(F.sum("visitors").alias("n"))
    audience = {row.category_id: row.n for row in in_sets(sets).collect()}
    everyone = sets.agg(F.sum("visitors")).first()[0] or 0
    chosen, rows, reached = [], [], 0
    while reached < everyone:
        missed = sets.where(~F.arrays_overlap("categories", F.lit(chosen).cast("array<int>"))) if chosen else sets
        best = in_sets(missed).orderBy(F.desc("n"), "category_id").first()
        chosen.append(best.category_id)
        reached += best.n
        rows.append((len(chosen), best.category_id, audience[best.category_id], best.n, reached, reached / everyone))
    return spark.createDataFrame(rows, "place INT, category_id INT, visitors BIGINT, new_visitors BIGINT, reached BIGINT, share DOUBLE")


def visitor_retention(clicks: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Of the addresses first seen on each day, how many click again so many days later.

    Days outside ``first..last`` are left out: clocks that were wrong would
    otherwise give an address a first day long before the log begins.
    """
    inside = clicks.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    days = inside.groupBy("ip").agg(F.collect_set("day").alias("days"))
    seen = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = (seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    new = counts.where("days_after = 0").select("first_day", F.col("visitors").alias("new_visitors"))
    return counts.join(new, "first_day").select(
        "first_day", "days_after", "visitors", (F.col("visitors") / F.col("new_visitors")).alias("share"))

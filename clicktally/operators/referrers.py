"""What brings visitors in: search terms in referrer URLs, and the site each visit came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.clicks import NO_REFERRER, referrer_host
from clicktally.operators.metrics import count_by

# The value of the ``q`` parameter in a URL's query string (before any fragment).
SEARCH_PARAM = r"[?&]q=([^&#]*)"


def search_term(referrer) -> F.Column:
    """The decoded ``q`` parameter of a referrer URL; NULL when absent, empty or badly escaped."""
    raw = F.regexp_extract(referrer, SEARCH_PARAM, 1)
    return F.when(raw != "", F.try_url_decode(raw))


def referrer_search_terms(clicks: DataFrame) -> DataFrame:
    """Clicks per ``(day, referrer_host, term)`` for clicks whose referrer carries a search term."""
    terms = clicks.select(
        "day",
        referrer_host(F.col("referrer")).alias("referrer_host"),
        search_term(F.col("referrer")).alias("term"),
    ).where(
        F.col("referrer_host").isNotNull() & (F.col("referrer_host") != NO_REFERRER)
        & F.col("term").isNotNull()
    )
    return count_by(terms, "day", "referrer_host", "term")


def referrer_credit(clicks: DataFrame, window_seconds: int = 1800) -> DataFrame:
    """Clicks per ``(day, referrer_host)``, clicks without a host going to the visitor's latest one.

    A click without a host is credited to the host of the same address's
    latest click that has one, at most ``window_seconds`` earlier, or else to
    ``NoneRefer``; ``inherited`` counts the clicks credited that way.  Equal
    seconds are combined first, and each address's time is cut into blocks as
    long as the window.  The latest host is in a click's own block or the last
    of the block before, so a busy address is spread over many tasks.
    """
    host = referrer_host(F.col("referrer"))
    second = F.unix_seconds("event_time")
    rows = (clicks.select("ip", "day", second.alias("at"), F.when(host != NO_REFERRER, host).alias("host"))
            .groupBy("ip", "day", "at", "host").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("block", F.floor(F.col("at") / window_seconds)))
    # The least of these is the latest second with a host, and its first host.
    latest = F.when(F.col("host").isNotNull(), F.struct((-F.col("at")).alias("before"), "host"))
    so_far = Window.partitionBy("ip", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = (rows.where("host IS NOT NULL").groupBy("ip", "block").agg(F.min(latest).alias("earlier"))
               .withColumn("block", F.col("block") + 1))
    found = rows.withColumn("own", F.min(latest).over(so_far)).join(earlier, ["ip", "block"], "left")
    source = F.coalesce("own", F.when(F.col("at") + F.col("earlier.before") <= window_seconds, F.col("earlier")))["host"]
    inherits = F.col("host").isNull() & source.isNotNull()
    return (found.groupBy("day", F.coalesce("host", source, F.lit(NO_REFERRER)).alias("referrer_host"))
            .agg(F.sum("n").alias("clicks"), F.sum(F.when(inherits, F.col("n")).otherwise(0)).alias("inherited")))

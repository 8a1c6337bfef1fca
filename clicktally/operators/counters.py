"""Counter tables: merging, restating as store entries, reconciling and correcting.

A counter table has the columns ``dimension STRING, day DATE, member STRING,
clicks BIGINT``.  Totals are always recomputed from deltas with a sum, which
is associative and commutative, so the order and grouping of inputs never
change a result and a missing key counts as zero.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.text import day_tag

COUNTER_KEYS = ("dimension", "day", "member")

# Store hash that holds each dimension's totals, as the existing service names
# them (including its spelling of the category hash).
HASH_NAMES = {
    "category": "categaryCounts",
    "referrer": "referCounts",
    "area": "areaCounts",
}


def merge_counters(*counters: DataFrame) -> DataFrame:
    """Add counter sets into totals: one row per key present in any input."""
    if not counters:
        raise ValueError("merge_counters needs at least one counter table")
    cols = [F.col(c) for c in COUNTER_KEYS] + [F.col("clicks").cast("bigint").alias("clicks")]
    union = reduce(DataFrame.unionByName, [c.select(*cols) for c in counters])
    return union.groupBy(*COUNTER_KEYS).agg(F.sum("clicks").cast("bigint").alias("clicks"))


def _hash_name(dimension):
    mapping = F.create_map(*[x for k, v in HASH_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, dimension)


def to_hash_entries(counters: DataFrame) -> DataFrame:
    """Restate counters as ``(hash, field, clicks)`` store entries.

    ``field`` is ``<yyyyMMdd>_<member>``; the member stays verbatim, so an
    empty area gives ``20251218_``.
    """
    return counters.select(
        _hash_name(F.col("dimension")).alias("hash"),
        F.concat(day_tag(F.col("day")), F.lit("_"), F.col("member")).alias("field"),
        F.col("clicks").cast("bigint").alias("clicks"),
    )


def _in_days(first: dt.date | str, last: dt.date | str):
    return F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))


def reconcile_counters(stored: DataFrame, recounted: DataFrame,
                       first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Stored totals next to a recount for the days ``first..last``.

    One row per key on either side; ``difference`` is ``recounted - stored``
    with a missing side taken as 0.  Matching keys stay, with difference 0.
    """
    s = stored.where(_in_days(first, last)).select(*COUNTER_KEYS, F.col("clicks").alias("stored"))
    r = recounted.where(_in_days(first, last)).select(*COUNTER_KEYS, F.col("clicks").alias("recounted"))
    joined = s.join(r, list(COUNTER_KEYS), "full_outer")
    return joined.select(
        *COUNTER_KEYS,
        F.col("stored").cast("bigint").alias("stored"),
        F.col("recounted").cast("bigint").alias("recounted"),
        (F.coalesce("recounted", F.lit(0)) - F.coalesce("stored", F.lit(0))).cast("bigint").alias("difference"),
    )


def replace_days(stored: DataFrame, recounted: DataFrame,
                 first: dt.date | str, last: dt.date | str) -> DataFrame:
    """The stored table with the days ``first..last`` replaced by the recount.

    Stored rows of those days go, even where the recount has no such key; rows
    of all other days stay as stored.  Applying it twice gives the same table.
    """
    cols = [*COUNTER_KEYS, "clicks"]
    keep = stored.where(~_in_days(first, last)).select(*cols)
    fresh = recounted.where(_in_days(first, last)).select(*cols)
    return keep.unionByName(fresh)


def publish_diff(new_entries: DataFrame, stored_entries: DataFrame) -> DataFrame:
    """The entries a publish of ``new_entries`` would change in the store.

    ``stored_entries`` holds the store's raw ``(hash, field, value)`` text.  An
    entry is listed when its field is absent from the store or the stored text
    differs from the new total written as a decimal integer.
    """
    stored = stored_entries.select("hash", "field", F.col("value").alias("stored")).dropDuplicates(
        ["hash", "field"]
    )
    joined = new_entries.join(stored, ["hash", "field"], "left")
    changed = F.col("stored").isNull() | (F.col("stored") != F.col("clicks").cast("string"))
    return joined.where(changed).select(
        "hash", "field", "stored", F.col("clicks").cast("bigint").alias("new_clicks")
    )

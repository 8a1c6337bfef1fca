"""Reading a dump of the store's hashes back into counter rows.

A dump row is ``(hash, field, value)`` with ``field = <yyyyMMdd>_<member>``
and the running total as text.  Rows that do not parse are set aside with the
raw text instead of guessing: an unknown hash, a field without a real
calendar day tag, or a value that is not a signed 64-bit decimal integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.text import strict_long
from clicktally.operators.counters import HASH_NAMES

# Optional minus sign and ASCII digits; '+' is not written by the store.
STORED_INTEGER = r"^-?[0-9]+\z"


def _parsed(snapshot: DataFrame) -> DataFrame:
    dims = F.create_map(*[x for dim, name in HASH_NAMES.items() for x in (F.lit(name), F.lit(dim))])
    tag = F.substring("field", 1, 8)
    day = F.when(F.col("field").rlike(r"^[0-9]{8}_"), F.try_to_date(tag, "yyyyMMdd"))
    clicks = F.when(F.col("value").rlike(STORED_INTEGER), strict_long(F.col("value")))
    return snapshot.select(
        "hash", "field", "value",
        F.try_element_at(dims, F.col("hash")).alias("dimension"),
        day.alias("day"),
        F.substring("field", 10, 1 << 30).alias("member"),
        clicks.alias("clicks"),
    )


def _ok() -> F.Column:
    return F.col("dimension").isNotNull() & F.col("day").isNotNull() & F.col("clicks").isNotNull()


def snapshot_counters(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(counters, quarantine)`` from a hash dump.

    Counters are ``(dimension, day, member, clicks)``: the member verbatim
    (it may contain ``_`` or be empty), negative totals kept.  The quarantine
    holds the raw ``hash, field, value`` of every other row.
    """
    parsed = _parsed(snapshot)
    counters = parsed.where(_ok()).select("dimension", "day", "member", "clicks")
    quarantine = parsed.where(~_ok()).select("hash", "field", "value")
    return counters, quarantine

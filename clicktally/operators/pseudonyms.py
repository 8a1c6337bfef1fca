"""Click records without visitor addresses or search terms."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.clicks import referrer_host


def keyed_pseudonym(text: Column, key: bytes) -> Column:
    """An HMAC-SHA256 of each text: equal for equal texts, and not to be found by trying texts without the key.

    It is computed in Python because a key in a SQL expression would show in
    query plans and event logs.  A batch's repeated texts are computed once.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")

    def pseudonyms(texts: pd.Series) -> pd.Series:
        known = {one: hmac.digest(key, one.encode("utf-8"), "sha256").hex() for one in texts.dropna().unique()}
        return texts.map(known)

    return F.pandas_udf(pseudonyms, "string")(text)


def referrer_site(referrer: Column) -> Column:
    """The referrer host without a query, a fragment or the user name before an ``@``."""
    host = F.regexp_extract(referrer_host(referrer), r"(?s)^[^?#]*", 0)
    return F.substring_index(host, "@", -1)


def pseudonymous_clicks(clicks: DataFrame, key: bytes) -> DataFrame:
    """One row per click: path, full referrer and address are left out, ``visitor`` stands for the address."""
    return clicks.select("file", "line_no", keyed_pseudonym(F.col("ip"), key).alias("visitor"), "event_time", "day", "category_id",
                         referrer_site(F.col("referrer")).alias("referrer_site"), "status", "area")

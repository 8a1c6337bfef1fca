"""Winning back clicks from lines that were set aside only for their form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.operators.parse import parse_click_log

# A date and time whose parts may lack a leading zero, with a T or a space between, and anything but a digit after it.
LOOSE_TIME = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})([^0-9].*)?\z"
# In a request, a category page whose id is followed by a query string.
QUERY_AFTER_ID = r"^([^ ]* /www/[^/? ]*)\?"


def _usual_time(text: Column) -> Column:
    part = lambda k: F.lpad(F.regexp_extract(text, LOOSE_TIME, k), 2, "0")
    date = F.concat_ws("-", F.regexp_extract(text, LOOSE_TIME, 1), part(2), part(3))
    return F.when(text.rlike(LOOSE_TIME), F.concat(date, F.lit(" "), F.concat_ws(":", part(4), part(5), part(6)))).otherwise(text)


def usual_form(line: Column) -> Column:
    """The line as it would have been written in the exact form.

    A query string right after a category id becomes a further piece of the path, and the
    time gets its usual form.  A seventh field keeps an empty area from being
    dropped.  Lines with fewer than six fields stay as they are.
    """
    fields = F.split(line, "\t")
    written = F.concat_ws("\t", F.get(fields, 0), _usual_time(F.get(fields, 1)),
                          F.regexp_replace(F.get(fields, 2), QUERY_AFTER_ID, "$1/"),
                          F.get(fields, 3), F.get(fields, 4), F.get(fields, 5), F.lit("-"))
    return F.when(F.size(fields) >= 6, written).otherwise(line)


def read_again(rejected: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse rejected lines by the rules for lines in the usual form; ``value`` stays the line as it was written."""
    kept = [name for name in rejected.columns if name != "reject_reason"]
    again = rejected.select(*kept, usual_form(F.col(value_col)).alias("usual"))
    return parse_click_log(again, value_col="usual").drop("usual")

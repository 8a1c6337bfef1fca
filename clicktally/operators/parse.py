"""Parsing access-log lines into typed click records.

A line is six tab-separated fields::

    ip <TAB> yyyy-MM-dd HH:mm:ss <TAB> "METHOD path PROTOCOL" <TAB> referrer <TAB> status <TAB> area

Fields after the sixth are ignored.  A line that does not parse keeps its raw
text and gets a ``reject_reason`` instead of failing the job; its parsed
columns are NULL.  The checks run in a fixed order and the first failing one
names the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.clicks import category_segment
from clicktally.functions.text import split_dropping_trailing, strict_int

# Reasons a line is set aside, in the order the checks apply.
REJECT_REASONS = ("field_count", "request", "category", "time", "status")

# Exactly ``yyyy-MM-dd HH:mm:ss`` in ASCII digits.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

PARSED_COLUMNS = (
    ("ip", "string"),
    ("event_time", "timestamp"),
    ("day", "date"),
    ("path", "string"),
    ("category_id", "int"),
    ("referrer", "string"),
    ("status", "int"),
    ("area", "string"),
)


# Character positions of year, month, day, hour, minute and second in TIME_TEXT.
_TIME_PARTS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))


def _stage(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    return df.select(*keep, *[c.alias(name) for name, c in columns.items()])


def parse_click_log(lines: DataFrame, value_col: str = "value", on_malformed: str = "flag") -> DataFrame:
    """Parse each line of ``lines[value_col]`` into a click record.

    Every input column is kept, followed by ``ip, event_time, day, path,
    category_id, referrer, status, area, reject_reason``.  ``event_time`` is
    the written time taken as UTC and ``day`` its date.  ``category_id`` is 0
    for paths that are no category page.  Rejected lines have NULL in every
    parsed column.  With ``on_malformed="fail"`` the first malformed line
    fails the job instead, naming its reason.

    The parse is a chain of projections that each compute a piece once (the
    optimizer does not merge projections when that would repeat a costly
    expression), and it ends in a one-row generator so that filters on the
    parsed columns cannot be pushed below it and re-evaluate the split.
    """
    keep = list(lines.columns)
    df = _stage(lines, keep, _f=split_dropping_trailing(F.col(value_col), "\t"))
    f = F.col("_f")
    df = _stage(
        df, keep,
        _n=F.coalesce(F.size(f), F.lit(0)),
        _ip=F.get(f, 0), _time=F.get(f, 1), _request=F.get(f, 2),
        _referrer=F.get(f, 3), _status_text=F.get(f, 4), _area=F.get(f, 5),
    )
    pieces = ["_n", "_ip", "_time", "_referrer", "_area"]
    df = _stage(
        df, keep + pieces,
        _path=F.get(split_dropping_trailing(F.col("_request"), " "), 1),
        _status=strict_int(F.col("_status_text")),
    )
    time_text = F.col("_time")
    year, month, dom, hour, minute, second = [
        F.substring(time_text, start, length).try_cast("int") for start, length in _TIME_PARTS
    ]
    valid_time = (time_text.rlike(TIME_TEXT) & (year >= 1) & month.between(1, 12) & (dom >= 1)
                  & (hour <= 23) & (minute <= 59) & (second <= 59))
    df = _stage(
        df, keep + pieces + ["_path", "_status"],
        _segment=category_segment(F.col("_path")),
        _month_start=F.when(valid_time, F.make_date(year, month, F.lit(1))),
        _dom=dom,
        _seconds=hour * 3600 + minute * 60 + second,
    )
    # The day exists when it is within its month; no date formatter is needed.
    day = F.when(
        F.col("_dom") <= F.dayofmonth(F.last_day("_month_start")),
        F.date_add("_month_start", F.col("_dom") - 1),
    )
    df = _stage(
        df, keep + ["_n", "_ip", "_referrer", "_area", "_path", "_status", "_segment", "_seconds"],
        _day=day,
    )
    df = _stage(
        df, keep + ["_n", "_ip", "_referrer", "_area", "_path", "_status", "_day"],
        _category=F.when(F.col("_segment").isNull(), F.lit(0)).otherwise(strict_int(F.col("_segment"))),
        _event_time=F.timestamp_seconds(
            F.unix_date("_day").cast("bigint") * 86400 + F.col("_seconds")
        ),
    )
    reason = (
        F.when(F.col("_n") < 6, F.lit("field_count"))
        .when(F.col("_path").isNull(), F.lit("request"))
        .when(F.col("_category").isNull(), F.lit("category"))
        .when(F.col("_day").isNull(), F.lit("time"))
        .when(F.col("_status").isNull(), F.lit("status"))
    )
    if on_malformed == "fail":
        reason = F.when(
            reason.isNotNull(),
            F.raise_error(F.concat(F.lit("malformed log line ("), reason, F.lit("): "), F.col(value_col))),
        )
    elif on_malformed != "flag":
        raise ValueError("on_malformed must be 'flag' or 'fail'")
    df = df.withColumn("_reason", reason.cast("string"))
    ok = F.col("_reason").isNull()
    source = {
        "ip": "_ip", "event_time": "_event_time", "day": "_day", "path": "_path",
        "category_id": "_category", "referrer": "_referrer", "status": "_status", "area": "_area",
    }
    out_fields = [
        F.when(ok, F.col(source[name])).cast(dtype).alias(name) for name, dtype in PARSED_COLUMNS
    ]
    record = F.struct(*[F.col(c) for c in keep], *out_fields, F.col("_reason").alias("reject_reason"))
    return df.select(F.inline(F.array(record)))


def rejected_lines(parsed: DataFrame, keys: tuple[str, ...] = ("file", "line_no"),
                   value_col: str = "value") -> DataFrame:
    """The lines set aside by ``parse_click_log``, with their reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        *keys, value_col, "reject_reason"
    )


def category_clicks(parsed: DataFrame, keys: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Well-formed records whose path names a non-zero category: the clicks.

    Status and method are not tested; every repeated line is a click.
    """
    return parsed.where(
        F.col("reject_reason").isNull() & (F.col("category_id") != 0)
    ).select(*keys, *[name for name, _ in PARSED_COLUMNS])


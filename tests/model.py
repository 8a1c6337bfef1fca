"""A plain-Python model of the line rules, used as a brute-force check of the Spark jobs.

It works row by row on small tables read with pyarrow and shares no code with
the library.
"""

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq

SIGNED = re.compile(r"[+-]?[0-9]+\Z")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def split_drop(text, sep):
    return text.rstrip(sep).split(sep)


def parse(line):
    """(record dict, None) for an accepted line, (None, reason) otherwise."""
    if line is None:
        return None, "field_count"
    f = split_drop(line, "\t")
    if len(f) < 6:
        return None, "field_count"
    tokens = split_drop(f[2], " ")
    if len(tokens) < 2:
        return None, "request"
    path = tokens[1]
    category = 0
    if path.startswith("/www/"):
        seg = path[5:].split("/")[0]
        if not SIGNED.match(seg) or not INT_MIN <= int(seg) <= INT_MAX:
            return None, "category"
        category = int(seg)
    if not TIME.match(f[1]):
        return None, "time"
    try:
        when = dt.datetime.strptime(f[1], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None, "time"
    if not SIGNED.match(f[4]) or not INT_MIN <= int(f[4]) <= INT_MAX:
        return None, "status"
    return {
        "ip": f[0], "event_time": when, "day": when.date(), "path": path,
        "category_id": category, "referrer": f[3], "status": int(f[4]), "area": f[5],
    }, None


def host_of(referrer):
    if len(referrer) <= 5:
        return "NoneRefer"
    pieces = split_drop(referrer, "/")
    return pieces[2] if len(pieces) > 2 else None


def counters(lines):
    """Counter over (dimension, day, member) of the click lines."""
    out = Counter()
    for line in lines:
        rec, _ = parse(line)
        if rec is None or rec["category_id"] == 0:
            continue
        out[("category", rec["day"], str(rec["category_id"]))] += 1
        host = host_of(rec["referrer"])
        if host is not None:
            out[("referrer", rec["day"], host)] += 1
        out[("area", rec["day"], rec["area"])] += 1
    return out


def read_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def decode(value):
    return None if value is None else value.decode("utf-8", errors="replace")


def counter_rows(df):
    """A Spark counter table as a Counter."""
    return Counter({(r["dimension"], r["day"], r["member"]): r["clicks"] for r in df.collect()})

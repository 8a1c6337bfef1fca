"""Text handling with the semantics the log format needs.

* Splitting drops trailing empty pieces, as the log writers' readers always
  did, but keeps empty pieces in the middle.
* Integers are ASCII digits with an optional sign; blanks, non-ASCII digits
  and values outside the type's range are not numbers.
* Topic payloads are bytes; invalid UTF-8 is replaced, one U+FFFD per maximal
  ill-formed subsequence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, nothing else (\z: no final newline).
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def split_dropping_trailing(col: Column, delimiter: str) -> Column:
    """Split on a one-character delimiter, dropping trailing empty pieces.

    ``"a\\t\\tb\\t\\t"`` gives ``["a", "", "b"]``.  The empty string gives
    ``[""]``.
    """
    return F.split(F.rtrim(col, F.lit(delimiter)), _regex_char(delimiter))


def _regex_char(ch: str) -> str:
    return "\\" + ch if ch in r".$|()[]{}^?*+\/" else ch


def strict_int(col: Column) -> Column:
    """``col`` as a 32-bit integer when it is ``[+-]?[0-9]+`` within range, else NULL."""
    return F.when(col.rlike(SIGNED_DIGITS), col.try_cast("int"))


def strict_long(col: Column) -> Column:
    """``col`` as a 64-bit integer when it is ``[+-]?[0-9]+`` within range, else NULL."""
    return F.when(col.rlike(SIGNED_DIGITS), col.try_cast("bigint"))


def decode_utf8(col: Column) -> Column:
    """Decode a binary column as UTF-8, replacing ill-formed bytes with U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def day_tag(day: Column) -> Column:
    """The ``yyyyMMdd`` tag of a date, with the calendar year."""
    return F.date_format(day, "yyyyMMdd")


def text_digest(col: Column) -> Column:
    """32 bytes that stand for a text or its bytes in comparisons, where shuffling the text itself would cost more."""
    return F.unhex(F.sha2(col.cast("binary"), 256))

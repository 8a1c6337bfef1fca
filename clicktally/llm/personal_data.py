"""Find personal data by expanding anchors.

One Aho-Corasick pass over a text reports anchors: at-signs, plus signs, digits,
``://`` and words that announce an identifier.  A small parser for each kind
grows the match around its anchor and checks it:

- ``email``  local part, at-sign and a host with at least one dot
- ``ip``     four dotted numbers of at most 255
- ``card``   12 to 19 digits, single spaces or hyphens between, with a valid check digit
- ``phone``  a plus sign and 9 to 15 digits with usual separators
- ``login``  an address that carries a user name, as in ``ftp://name:word@host``
- ``account`` an identifier with at least four digits right after a word such as
  ``IBAN``, ``passport`` or ``token``

Matches of a kind never overlap: a match that fails its check still uses up its
text.  Null and empty texts have none.  Positions count code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE_KINDS = KINDS[:4]

# Words that announce an account number or another identifier.
CUES = ("iban", "account", "acct", "passport", "ssn", "social security", "tax id", "license no",
        "customer id", "user id", "token", "password", "api key", "api_key")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER = re.compile(r"[^\s/@:?#]+(?::[^\s/@?#]*)?@[A-Za-z0-9.-]*[A-Za-z0-9]")
_VALUE = re.compile(r"""(?:[ \t]*(?:number|no\.?|is|[:=#]))*[ \t]*["']?([A-Za-z0-9][A-Za-z0-9_-]*(?: [A-Z0-9]*[0-9][A-Z0-9]*)*)""")


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark, name in (("@", "email"), ("+", "phone"), ("://", "login"), *((digit, "digit") for digit in "0123456789")):
        found.add_word(mark, (name, len(mark)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            found.add_word(form, ("account", len(form)))
    found.make_automaton()
    return found


def _small(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 3 or len(number) == 3 and number <= "255"


def valid_check_digit(digits: str) -> bool:
    """The Luhn rule: from the right, every second digit counts double."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _expand_left(text: str, at: int, low: int, allowed: frozenset[str]) -> int:
    while at > low and text[at - 1] in allowed:
        at -= 1
    return at


def find_personal_data(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Spans of a text as (start, position in :data:`KINDS`, end), sorted."""
    found = []
    email_from = ip_from = card_from = phone_from = login_from = account_from = 0
    for last, (name, width) in anchors.iter(text):
        at = last - width + 1
        if name == "digit":
            if at >= ip_from:
                match = _DOTTED.match(text, at)
                ip_from = match.end()
                if match[1] and all(map(_small, match[0].split("."))):
                    found.append((at, 1, ip_from))
            if at >= card_from and (match := _DIGITS.match(text, at)):
                card_from = match.end()
                digits = match[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and valid_check_digit(digits):
                    found.append((at, 2, card_from))
        elif name == "email":
            start = _expand_left(text, at, email_from, _LOCAL)
            if start < at and (match := _HOST.match(text, at + 1)):
                email_from = match.end()
                found.append((start, 0, email_from))
        elif name == "phone":
            if at >= phone_from and (match := _PHONE.match(text, at)):
                phone_from = match.end()
                if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                    found.append((at, 3, phone_from))
        elif name == "login":
            start = _expand_left(text, at, login_from, _SCHEME)
            if start < at and (match := _USER.match(text, last + 1)):
                login_from = match.end()
                found.append((start, 4, login_from))
        elif at >= account_from and not (at and text[at - 1].isalnum()):
            match = _VALUE.match(text, last + 1)
            if match and match.start(1) > last + 1 and sum(map(str.isdigit, match[1])) >= 4:
                account_from = match.end(1)
                found.append((match.start(1), 5, account_from))
    found.sort()
    return found


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, a count for each of :data:`BASE_KINDS`, and its spans.

    ``spans`` lists all spans as ``kind:start:end``, ``base_sha256`` is the hash of
    such a list of the base kinds alone.
    """
    key = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField("doc_id", key), *(T.StructField(f"n_{kind}", T.LongType()) for kind in BASE_KINDS),
                           T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        for batch in batches:
            counts, hashes, lists = [[] for _ in BASE_KINDS], [], []
            for text in batch.column("text"):
                spans = find_personal_data(text.as_py() or "", anchors)
                base = [span for span in spans if span[1] < len(BASE_KINDS)]
                kinds = [kind for _, kind, _ in base]
                for kind, column in enumerate(counts):
                    column.append(kinds.count(kind))
                hashes.append(sha256(_listed(base).encode()).hexdigest())
                lists.append(_listed(spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(hashes, pa.string()), pa.array(lists, pa.string())], names=schema.names)

    columns = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return columns.mapInArrow(run, schema)

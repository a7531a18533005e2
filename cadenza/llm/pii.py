"""Personal data in text: anchors found in one pass, grown to full spans by local parsers."""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("email", "ip", "card", "phone", "address", "account")

DIGITS = "0123456789"
SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
# Words that announce an identifier of a person or an account.
CUES = ("account", "acct", "iban", "passport", "ssn", "customer id", "tax id")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_RUN = re.compile(r"[0-9]+")
_LOGIN = re.compile(r"[^\s/?#@<>\"']+@(?:[A-Za-z0-9-]+\.)*[A-Za-z0-9-]+(?::[0-9]+)?")
_IDENTIFIER = re.compile(r"(?:\s?(?i:no\.?|number|nr\.?|id))?\s?[:#=]?\s?([A-Z]{0,4}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(text: str) -> bool:
    """Whether the digits of ``text`` carry a valid check digit."""
    total = 0
    for i, d in enumerate(reversed(_digits(text))):
        d = d * 2 if i % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


# Each parser takes the text, an anchor's start and end and the end of the last match of its kind. It
# returns (start, end, valid, resume): where the match lies, or None, and where the next may begin.

def _email(text, at, end, free):
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    match = _DOMAIN.match(text, end) if start < at else None
    return (start, match.end(), True, match.end()) if match else None


def _ip(text, at, end, free):
    match = _IP.match(text, at)
    if not match:
        return at, at, False, _RUN.match(text, at).end()
    return at, match.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in match.groups())), match.end()


def _card(text, at, end, free):
    match = _CARD.match(text, at)
    if match:
        return at, match.end(), 12 <= len(_digits(match[0])) <= 19 and luhn(match[0]), match.end()


def _phone(text, at, end, free):
    match = _PHONE.match(text, at)
    if match:
        return at, match.end(), 9 <= len(_digits(match[0])) <= 15, match.end()


def _address(text, at, end, free):
    match = _LOGIN.match(text, end)
    return (at, match.end(), True, match.end()) if match else None


def _account(text, at, end, free):
    if at and text[at - 1].isalnum():
        return None
    match = _IDENTIFIER.match(text, end)
    return (match.start(1), match.end(1), len(_digits(match[1])) >= 6, match.end()) if match else None


_PARSERS = {
    "@": (("email", _email),), "+": (("phone", _phone),), "digit": (("ip", _ip), ("card", _card)),
    "scheme": (("address", _address),), "cue": (("account", _account),),
}


@cache
def _anchors() -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    groups = {"@": "@", "+": "+", "digit": DIGITS, "scheme": SCHEMES, "cue": CUES}
    for parser, words in groups.items():
        for word in words:
            machine.add_word(word, (len(word), _PARSERS[parser]))
    machine.make_automaton()
    return machine


def find_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, end exclusive, by start and then by kind.

    Schemes and cue words count in any case. Within a kind, matches are leftmost and don't overlap; one that fails validation is dropped and
    the search goes on behind it.
    """
    free = dict.fromkeys(KINDS, 0)
    found = []
    text = text or ""
    # Bytes lower-case A to Z only, so every position stays.
    for last, (width, parsers) in _anchors().iter(text.encode().lower().decode()):
        at = last + 1 - width
        for kind, parse in parsers:
            if at >= free[kind] and (got := parse(text, at, last + 1, free[kind])):
                start, end, valid, free[kind] = got
                if valid:
                    found.append((start, KINDS.index(kind), end))
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


@F.arrow_udf(SPANS)
def _personal_data(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(t.as_py())] for t in texts], kind)


def with_personal_data(docs: DataFrame, text_col: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with the spans of e-mail and IP addresses, card and phone numbers, web addresses that
    carry a login, and identifiers announced by a cue word.

    An automaton finds at-signs, plus signs, digits, schemes and cue words in one pass over the whole
    text; a small parser for each kind grows the anchor to its boundaries and checks the result. A
    null or empty text has no spans; every row, repeated or not, keeps its columns. A column already
    called ``name`` is replaced.
    """
    return docs.withColumn(name, _personal_data(F.coalesce(F.col(text_col), F.lit(""))))

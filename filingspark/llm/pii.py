"""Personal data in texts: patterns propose spans, validators confirm them, context adjusts the score.

Fixed kinds (``email``, ``ip``, ``card``, ``phone``) need no context once their
validator agrees. The further kinds are weaker patterns that also need words
nearby: an account number passes the mod-97 check, a short card number Luhn's,
and phone or identity numbers without a distinctive form count only next to a
word that announces them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.llm.words import text_blocks

BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 60
MIN_SCORE = 0.6

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is tried once, from its start, so long runs stay linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def digits_of(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number passes its mod-97 check."""
    compact = re.sub(r"[\s-]", "", account).upper()
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        match = _AT.match(text, at)
        if match:
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                yield start, match.end()
                done = match.end()
        at = text.find("@", max(at + 1, done))


def _matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    def find(text: str) -> Iterator[tuple[int, int]]:
        return (m.span() for m in pattern.finditer(text) if valid(m[0]))
    return find


def _valid_ip(text: str) -> bool:
    return all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in text.split("."))


def _valid_card(text: str) -> bool:
    digits = digits_of(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


BASE_FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": _emails,
    "ip": _matches(_IP, _valid_ip),
    "card": _matches(_CARD, _valid_card),
    "phone": _matches(_PHONE, lambda text: 8 <= len(digits_of(text)) <= 15),
}


class Rule(NamedTuple):
    """A weak pattern: its score alone, what its validator and a context word add."""

    kind: str
    pattern: re.Pattern
    valid: Callable[[str], bool] | None
    score: float
    validated: float
    context: re.Pattern


RULES = (
    Rule("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"), mod97, 0.1, 0.6,
         re.compile(r"iban|account|konto|compte|cuenta|bank", re.I)),
    Rule("short_card", re.compile(r"(?<![0-9])3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![0-9])"),
         lambda text: luhn(digits_of(text)), 0.1, 0.5, re.compile(r"card|amex|credit|karte|carte|tarjeta", re.I)),
    Rule("local_phone", re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
         None, 0.5, 0.0, re.compile(r"phone|call|tel|mobile|cell|fax|whatsapp", re.I)),
    Rule("identity_number", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
         lambda text: text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000",
         0.2, 0.3, re.compile(r"ssn|social|security|tax|identity", re.I)),
)


def find_personal_data(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of each span, in code points, by kind and start.

    Weak spans are left out where a fixed kind already lies.
    """
    found = []
    if "@" in text:
        found += [("email", a, b, 1.0) for a, b in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for kind in BASE_KINDS[1:]:
        found += [(kind, a, b, 1.0) for a, b in BASE_FINDERS[kind](text)]
    taken = sorted((a, b) for _, a, b, _ in found)
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    for rule in RULES:
        for match in rule.pattern.finditer(text):
            a, b = match.span()
            # Of the spans that start before this one's end, the farthest end decides.
            if reach[bisect_left(starts, b)] > a:
                continue
            score = rule.score + (rule.validated if rule.valid and rule.valid(match[0]) else 0)
            if rule.context.search(text, max(0, a - CONTEXT_CHARS), b + CONTEXT_CHARS):
                score += 0.3
            if score >= MIN_SCORE:
                found.append((rule.kind, a, b, round(score, 2)))
    return found


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, spans)`` for each row of ``docs``; a null or empty text has no spans.

    ``spans`` is an array of ``(kind, start, end, score)`` in code points, end
    exclusive, first the fixed kinds in their order, then the weaker ones.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_personal_data(text or "")]
                     for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(spans, pa.list_(span))],
                                             names=["id", "spans"])

    schema = f"id {id_type}, spans array<struct<kind: string, start: long, end: long, score: double>>"
    return source.mapInArrow(find, schema).withColumnRenamed("id", id_column)

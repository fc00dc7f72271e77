"""Detect PII in standard formats using regular expressions and checksums."""

from __future__ import annotations

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def extract_digits(text: str) -> str:
    """Return the digits of a formatted number, or an empty string if the text contains a letter."""
    return "" if re.search(r"[^\W0-9]", text) else re.sub("[^0-9]", "", text)


def is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    values = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in values) % 10 == 0
    )


def _has_valid_octets(text: str) -> bool:
    return all(
        len(octet) < 3 or len(octet) == 3 and octet <= "255"
        for octet in (p.lstrip("0") for p in text.split("."))
    )


# The pattern and validator for each PII kind. The email and ip patterns also consume incomplete prefixes, which the
# validator then rejects. Otherwise the regex would retry at every character of the prefix and take quadratic time.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (
        re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"),
        lambda value: "." in value and _has_valid_octets(value),
    ),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])+"), is_card_number),
    "phone": (
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
# Prefilter lines: a valid match never spans lines and always contains a digit or an at sign.
_CANDIDATE_LINE_PATTERN = re.compile(r"^[^0-9@\n]*[0-9@].*", re.MULTILINE)


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind. Matches that fail validation are not rescanned."""
    return sort_spans(
        [
            Span(kind, *match.span())
            for line in _CANDIDATE_LINE_PATTERN.finditer(text)
            for kind, (pattern, is_valid) in _RULES.items()
            for match in pattern.finditer(text, *line.span())
            if is_valid(match[0])
        ]
    )

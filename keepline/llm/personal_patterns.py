"""Regex patterns and validators for emails, IP addresses, card numbers and phone numbers in standard formats."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER_PATTERNS = {
    # A match that fails at the start of a digit run also fails inside it; skipping those keeps the scan linear.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_NOT_DIGITS = re.compile("[^0-9]+")
_LOOSE_EMAIL = re.compile(r"[\w.%+-]+(?:@| ?[\[(]at[\])] ?)[\w-]+(?:\.[\w-]+)+")
_LOOSE_PHONE = re.compile(r"[+(]?[0-9]+(?:[ ().-]+[0-9]+)+")


class Span(NamedTuple):
    """A span of personal data, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_valid(kind: str, value: str) -> bool:
    """Check a value against the range, digit count and checksum rules for its kind. Kinds without rules pass."""
    if kind == "ip":
        octets = [octet.lstrip("0") or octet[:1] for octet in value.split(".")]
        return len(octets) == 4 and all(
            octet.isdecimal() and len(octet) <= 3 and int(octet) <= 255
            for octet in octets
        )
    digits = _NOT_DIGITS.sub("", value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind != "phone" or 10 <= len(digits) <= 15


def is_plausible(text: str, span: Span) -> bool:
    """Check that a tagged span is valid, matches the format of its kind, and doesn't split a word or number."""
    boundaries = (text[max(pos - 1, 0) : pos + 1] for pos in (span.start, span.end))
    if any(
        len(boundary) == 2 and boundary.isascii() and boundary.isalnum()
        for boundary in boundaries
    ):
        return False
    value = text[span.start : span.end]
    pattern = {
        "email": _LOOSE_EMAIL,
        "card": _NUMBER_PATTERNS["card"],
        "phone": _LOOSE_PHONE,
    }.get(span.kind)
    return is_valid(span.kind, value) and (
        pattern is None or pattern.fullmatch(value) is not None
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part. This is much faster than trying every word."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping invalid ones. Different kinds may overlap."""
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        for kind, pattern in _NUMBER_PATTERNS.items():
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(kind, match[0])
            ]
    return spans


def generate_format_variants(kind: str, value: str) -> list[str]:
    """Return the value in formats that are less common or missed by the patterns, to augment tagger training data."""
    digits = _NOT_DIGITS.sub("", value)
    if kind == "email":
        return [value.replace("@", separator) for separator in (" [at] ", "(at)")]
    if kind == "card":
        return [separator.join(re.findall(".{1,4}", digits)) for separator in " -"]
    if kind == "phone":
        parts = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [template.format(*parts) for template in ("({}) {}-{}", "{}-{}-{}")]
    return []

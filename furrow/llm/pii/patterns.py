"""Regex patterns for standard PII formats, and validation rules for detected values."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The patterns are written so that a long run of letters or digits is scanned only once.
_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]+")
_AT_SIGN = re.compile(r"\w ?(@|[\[(]at[\])]) ?\w", re.IGNORECASE)


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, checksum: bool = True) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, ordered by kind, then start.

    IP octets must be at most 255, and phone numbers must have 8 to 15 digits. Card numbers must have 16
    to 19 digits and, if ``checksum`` is true, pass the Luhn check. Invalid matches are dropped without
    retrying their substrings.
    """
    spans = list(_find_emails(text))
    spans += (
        Span("ip", *match.span())
        for match in _IP.finditer(text)
        if _is_ip_address(match[0])
    )
    for match in _CARD.finditer(text):
        if 16 <= len(number := _extract_digits(match[0])) <= 19 and (
            not checksum or _passes_luhn(number)
        ):
            spans.append(Span("card", *match.span()))
    spans += (
        Span("phone", *match.span())
        for match in _PHONE.finditer(text)
        if _is_phone(match[0])
    )
    return spans


def is_plausible(kind: str, value: str) -> bool:
    """Check a predicted value against the format, length and checksum rules that the tagger can't enforce."""
    match kind:
        case "email":
            return _AT_SIGN.search(value) is not None
        case "ip":
            return _is_ip_address(value)
        case "card":
            return 13 <= len(number := _extract_digits(value)) <= 19 and _passes_luhn(
                number
            )
        case "phone":
            return _is_phone(value)
        case "secret":
            return (
                len(value) >= 20
                and 0 < len(_extract_digits(value)) < len(value)
                and len(value.split()) == 1
            )
    return True


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, stopping at the previous address."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
        min_start = match.end() if start < match.start() else match.start()


def _extract_digits(value: str) -> str:
    return "".join(_NUMBER.findall(value))


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in _NUMBER.findall(value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _passes_luhn(number: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0

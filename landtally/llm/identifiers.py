"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

# Every identifier contains a match for this pattern: a domain, four dotted numbers, 13 digits, or a plus and 9 digits.
# Arrow scans a whole batch for it in linear time, and few texts without PII match.
PII_PREFILTER_PATTERN = r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]|[0-9](?:\.[0-9]+){3}|[0-9](?:[\x20-]?[0-9]){12}|\+[0-9](?:[\x20().-]*[0-9]){8}"

_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
# The lookbehind does not affect the matches. It avoids retrying from every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CONTIGUOUS_CARD = re.compile(r"[0-9](?<![0-9]{2})[0-9]{12,18}(?![0-9])")
_PHONE_PREFIX = re.compile(r"\+[0-9](?:[\x20().-]*+[0-9]){8,14}(?![0-9])")


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by scanning outward from each ``@``, which takes linear time regardless of word length."""
    scan_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        local_part_len = _EMAIL_LOCAL_PART.match(
            text[scan_start : domain.start()][::-1]
        ).end()
        if local_part_len:
            yield Span("email", domain.start() - local_part_len, domain.end())
        scan_start = domain.end() if local_part_len else domain.start()


def _is_valid_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_valid_card(found: str) -> bool:
    digits = [int(digit) for digit in found[::-1] if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost matches that pass validation, in ``PII_TYPES`` order. Different types may overlap."""
    spans = list(_find_emails(text))
    for pii_type, pattern, is_valid in (
        ("ip", _IP, _is_valid_ip),
        ("card", _CARD, _is_valid_card),
        ("phone", _PHONE, _is_valid_phone),
    ):
        spans += [
            Span(pii_type, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_embedded_numbers(text: str, found: list[Span]) -> list[Span]:
    """Return card and phone numbers that are missing from ``found`` because they run into an adjacent number."""
    known_starts = {span.start for span in found if span.kind in ("card", "phone")}
    card_matches = (
        match for match in _CONTIGUOUS_CARD.finditer(text) if _is_valid_card(match[0])
    )
    new_matches = (
        match
        for match in (*card_matches, *_PHONE_PREFIX.finditer(text))
        if match.start() not in known_starts
    )
    return sorted(Span("number", *match.span()) for match in new_matches)

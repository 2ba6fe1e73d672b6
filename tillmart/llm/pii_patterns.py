"""Regex detection of fixed-format PII: email and IP addresses, card numbers and phone numbers.

Each pattern yields its leftmost non-overlapping matches. A match that fails validation is dropped
without retrying its substrings. Every pattern runs in time linear in the text length.
"""

import re
from typing import NamedTuple


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# The @domain is optional so a run without one is consumed once, not rescanned from each character.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
# For the same reason, an IP address match can only start at the first digit of a number.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return all valid spans sorted by start, breaking ties in the order email, ip, card, phone."""
    detectors = (
        (
            "email",
            EMAIL.finditer(text) if "@" in text else (),
            lambda found: "@" in found,
        ),
        ("ip", IP.finditer(text), _is_ip_address),
        ("card", CARD.finditer(text), _is_card_number),
        ("phone", PHONE.finditer(text), lambda found: 10 <= len(_digits(found)) <= 15),
    )
    spans = [
        Span(kind, *match.span())
        for kind, matches, is_valid in detectors
        for match in matches
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span.start)


def _digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = _digits(found)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0

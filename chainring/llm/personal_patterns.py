"""Regex detection and validation of fixed-format PII."""

from __future__ import annotations

from collections.abc import Iterator
from string import digits

import regex


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character in digits]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card(match: str) -> bool:
    reversed_digits = _extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# PII kind -> (prefilter characters, pattern, validator). A match needs a prefilter character.
# (*SKIP) stops a failed match from being retried within the same run, which would be quadratic.
PATTERNS = {
    "email": ("@", r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (digits, r"[0-9]+(*SKIP)(?:\.[0-9]+){3}", _is_ip),
    "card": (digits, r"[0-9](?:[\x20-]?[0-9])+", is_card),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}


def find_pattern_matches(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield ``(kind, start, end, is_valid)`` for each kind's leftmost non-overlapping matches."""
    for kind, (prefilter_chars, pattern, validator) in PATTERNS.items():
        if any(character in text for character in prefilter_chars):
            for match in regex.finditer(pattern, text):
                yield kind, match.start(), match.end(), validator(match[0])

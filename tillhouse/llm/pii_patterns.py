"""High-precision PII detection using regex patterns and validity checks."""

import re
from typing import NamedTuple

# The email and IP patterns also consume incomplete matches, so long runs of characters are never rescanned.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_valid_ip(match: re.Match) -> bool:
    return bool(match[1]) and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
    )


def _is_valid_card(match: re.Match) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


_RULES = {
    "email": (_EMAIL_PATTERN, lambda match: bool(match[1])),
    "ip": (_IP_PATTERN, _is_valid_ip),
    "card": (_CARD_PATTERN, _is_valid_card),
    "phone": (_PHONE_PATTERN, lambda match: 9 <= len(_extract_digits(match)) <= 15),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind. Substrings of invalid matches are not retried."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match)
    ]

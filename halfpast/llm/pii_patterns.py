"""PII kinds, regex patterns for their standard formats, and validation for all supported formats."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

from halfpast.llm.tagger import Span

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

# Standard formats. The lookbehinds do not change the matches; they avoid rescanning long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_NUMERIC_PATTERNS = {
    IP: re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9])+"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGITS = re.compile(r"[0-9]+")

# More permissive patterns, used to validate the tagger's predictions.
_ANY_EMAIL = re.compile(
    r"[\w.%+-]+ ?(@|[\[(]at[\])]) ?[\w-]+((\.| ?[\[(]dot[\])] ?)[\w-]+)+", re.I
)
_ANY_IPV4 = re.compile(r"[0-9]+((\.|\[\.\])[0-9]+){3}")
_ANY_CARD = re.compile(r"[0-9]([ .-]?[0-9]){12,18}")
_ANY_PHONE = re.compile(
    r"[+(0][ ()./0-9-]+[0-9]|(1[ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"
)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid, leftmost non-overlapping matches, sorted by kind and start offset.

    A match that fails validation is dropped, and its substrings are not retried.
    """
    spans = (
        [Span(EMAIL, *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if _DIGITS.search(text):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches = pattern.finditer(text)
            spans += [
                Span(kind, *match.span())
                for match in matches
                if is_valid(kind, match[0])
            ]
    return spans


def is_valid(kind: int, value: str) -> bool:
    """Return whether ``value`` is plausible PII of the given kind, in any supported format."""
    digit_groups = _DIGITS.findall(value)
    digits = "".join(digit_groups)
    if kind == EMAIL:
        return bool(_ANY_EMAIL.fullmatch(value))
    if kind == CARD:
        return bool(_ANY_CARD.fullmatch(value)) and luhn_sum(digits) % 10 == 0
    if kind == PHONE:
        return 9 <= len(digits) <= 15 and bool(_ANY_PHONE.fullmatch(value))
    if _ANY_IPV4.fullmatch(value):
        return all(float(octet) <= 255 for octet in digit_groups)
    try:
        return ipaddress.ip_address(value).version == 6
    except ValueError:
        return False


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted)


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield emails that start a run of local-part characters or directly follow the last match."""
    position = 0
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield match
        position = match.end()

"""Detect credentials by matching assignments to sensitive names and well-known key formats."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Names that credentials are assigned to, and the public formats of common keys.
_SECRET_NAME_PATTERN = re.compile(
    r"(?i)(token|secret|passw(or)?d|(api|access|secret|private)[ _-]?key)['\"]? *\Z"
)
_ASSIGNMENT_PATTERN = re.compile(
    r"""[=:] *(?:["']([^\s"']{8,}+)["']|((?=[\w+/-]*\d)[\w+/-]{16,}+))"""
)
_CREDENTIAL_PATTERNS = {
    "AKIA": re.compile(r"\bAKIA[0-9A-Z]{16}\b"),
    "ghp_": re.compile(r"\bghp_[A-Za-z0-9]{36}\b"),
    "xox": re.compile(r"\bxox[abprs]-[A-Za-z0-9-]{10,}+"),
    "eyJ": re.compile(r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]++\.[\w-]++"),
    "Bearer ": re.compile(r"(?<=Bearer )[\w.~+/-]{20,}+=*"),
    "PRIVATE KEY": re.compile(
        r"-----BEGIN[A-Z ]*PRIVATE KEY-----[^-]*+(-----END[A-Z ]+-----)?"
    ),
}
_NAME_LOOKBACK_CHARS = 32


def find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield each credential's (start, end) span, ignoring bare hashes such as commit SHAs."""
    if "=" in text or ":" in text:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if _SECRET_NAME_PATTERN.search(
                text, max(match.start() - _NAME_LOOKBACK_CHARS, 0), match.start()
            ):
                yield match.span(match.lastindex)
    for marker, pattern in _CREDENTIAL_PATTERNS.items():
        if marker in text:
            yield from (match.span() for match in pattern.finditer(text))

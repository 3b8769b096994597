"""Training examples for the PII tagger: short corpus excerpts with synthetic values inserted.

Real PII is rare and mostly appears in one format. Synthetic values cover the other formats, and
hard negatives such as dates and hashes teach the tagger to avoid false positives.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections import deque
from collections.abc import Iterator, Sequence

from halfpast.llm.pii_patterns import CARD, EMAIL, IP, PHONE
from halfpast.llm.tagger import Example, Span

EXAMPLE_CHARS = 96

# Placeholders: # = digit, B = integer up to 255, X = four hex digits, W = word, Z = domain suffix.
_PII_TEMPLATES = {
    EMAIL: (
        "W@W.Z",
        "W.W@W.Z",
        "W.##@W#.W.Z",
        "W_W#@W-W.Z",
        "W+W@W.W.Z",
        "W @ W.Z",
        "W [at] W [dot] Z",
        "W.W [at] W.Z",
        "W(at)W.Z",
        "W[at]W[dot]Z",
        "W (at) W (dot) Z",
    ),
    IP: (
        "B.B.B.B",
        "B.B.B.B",
        "10.B.#.B",
        "B[.]B[.]B[.]B",
        "X:X:X:X:X:X:X:X",
        "X:X::X:X",
    ),
    CARD: (
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    PHONE: (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "#.#",
    "v#.##.#",
    "$#,###.##",
    "#",
    "##",
    "####",
    "######",
    "#########",
    "(####)",
    "####-####",
    "##%",
    "+##",
    "@W",
    "W.Z",
    "XXXXXXXXXX",
    'W = "XXXXXXXX"',
    "W=XXXXX",
    "W#W##W",
    "XX-X-X-X",
    "W[#]",
    "https://W.Z/W/###",
)
_DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")


def extract_excerpts(text: str, spans: Sequence[Span]) -> Iterator[Example]:
    """Yield short excerpts that together cover all spans, or one random excerpt if there are none.

    When spans overlap, the first is kept. A span is only split if it is longer than an excerpt.
    """
    rng = random.Random(zlib.crc32(text.encode()))
    pending = deque()
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if not pending or span.start >= pending[-1].end:
            pending.append(span)
    if not pending:
        start = max(rng.randint(0, len(text)) - rng.randint(0, EXAMPLE_CHARS // 2), 0)
        yield text[start : start + EXAMPLE_CHARS], []
    last_span_end = 0
    while pending:
        first, included = pending[0], []
        left_context = rng.randint(0, EXAMPLE_CHARS // 2)
        if (max_context := EXAMPLE_CHARS - (first.end - first.start)) >= 0:
            left_context = min(left_context, max_context)
        start = max(first.start - left_context, last_span_end)
        end = start + EXAMPLE_CHARS
        while pending and pending[0].end <= end:
            included.append(pending.popleft())
        if not included:
            included, pending[0] = [first._replace(end=end)], first._replace(start=end)
        last_span_end = included[-1].end
        end = min(end, pending[0].start) if pending else end
        yield text[start:end], [
            Span(kind, lo - start, hi - start) for kind, lo, hi in included
        ]


def generate_synthetic_examples(
    real_examples: Sequence[Example], count: int
) -> Iterator[Example]:
    """Yield PII-free excerpts or random words with synthetic PII and hard negatives inserted."""
    rng = random.Random(0)
    contexts = [text.split(" ") for text, spans in real_examples if not spans]
    for _ in range(count):
        if contexts and rng.random() < min(0.8, len(contexts) / 200):
            words = rng.choice(contexts)
        else:
            words = [_fill_template("W", rng) for _ in range(rng.randint(0, 14))]
        parts: list[tuple[int | None, str]] = [(None, word) for word in words]
        for _ in range(rng.randint(1, 4)):
            kind = rng.choice([*_PII_TEMPLATES, None, None])
            value = _fill_template(
                rng.choice(_PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES)), rng
            )
            parts.insert(rng.randint(0, min(len(parts), 6)), (kind, value))
        yield _join_parts(parts, rng)


def _join_parts(parts: list[tuple[int | None, str]], rng: random.Random) -> Example:
    text, spans = "", []
    for kind, value in parts:
        if len(text) + len(value) >= EXAMPLE_CHARS:
            break
        if rng.random() < 0.05:
            text += rng.choice("<\"':")
        if kind is not None:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value
        if rng.random() < 0.25:
            text += rng.choice('..,,;!?>"*#$%&') * rng.choice((1, 1, 1, 2, 3))
        text += rng.choice("       \n")
    return text.rstrip()[:EXAMPLE_CHARS], spans


def _fill_template(template: str, rng: random.Random) -> str:
    factories = {
        "#": lambda: rng.choice(string.digits),
        "B": lambda: str(rng.randint(0, 255)),
        "X": lambda: f"{rng.getrandbits(16):04x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "Z": lambda: rng.choice(_DOMAIN_SUFFIXES),
    }
    return re.sub("[#BXWZ]", lambda match: factories[match[0]](), template)

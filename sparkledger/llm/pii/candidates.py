"""PII span detection: strict patterns yield definite matches, and loose patterns yield candidates.

Every pattern runs in time linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def has_byte_parts(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", text)]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


# Strict patterns, each paired with a validator. The email pattern also consumes a local part with
# no domain after it, so the regex is not retried from each of its characters.
_STRICT_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), has_byte_parts),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_DOMAIN = rf"[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,4}}"
_ACCOUNT = r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"

# Candidate generation patterns. Matches may overlap, and the first capture group is the candidate.
_LOOSE_PATTERNS = [
    (kind, re.compile(pattern, re.IGNORECASE))
    for kind, pattern in [
        ("email", rf"(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+{_AT}{_DOMAIN}))"),
        ("ip", rf"(?<![\w.])([0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}})(?![0-9])"),
        ("ip", r"(?<![\w:])([0-9a-f]{1,4}(?::{1,2}[0-9a-f]{1,4}){2,7})(?!\w)"),
        ("card", r"(?<![0-9])(?=([0-9]{4}(?:[ ./-]?[0-9]{4}){3})(?![0-9]))"),
        ("card", r"(?<![0-9])(?=([0-9]{4}[ ./-]?[0-9]{6}[ ./-]?[0-9]{5})(?![0-9]))"),
        (
            "phone",
            r"(?<!\w)(?=((?:\+?1[ .-]?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4})(?!\w))",
        ),
        ("phone", r"(?<![\w.-])(\(?0[0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,4}+){2,4})(?!\w)"),
        ("ssn", r"(?<![\w-])([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![\w-])"),
        ("iban", rf"(?<!\w)((?-i:[A-Z]{{2}}[0-9]{{2}}{_ACCOUNT}))(?!\w)"),
        ("secret", r"""[=:] {0,2}["']?([^\s"'=:,;]{6,}+)"""),
        (
            "secret",
            r"(?<![\w-])((?=[a-z_-]*+[0-9])[a-z0-9_-]{16,}+|(?-i:[A-Z]{20}))(?!\w)",
        ),
    ]
]

# Any match of the patterns above contains this pattern, so texts and lines without it are skipped.
PREFILTER_PATTERN = (
    r"[0-9@=:]|[\[({][aA][tT][\])}]|[A-Z]{20}|[ \[({][dD][oO][tT][ \])}]|\.[a-z\])}]"
)
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the strict matches and the candidate spans that they do not fully cover."""
    strict_spans, candidates, line_end = [], set(), 0
    while prefilter_match := _PREFILTER_REGEX.search(text, line_end):
        line_start = text.rfind("\n", line_end, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) % (len(text) + 1)
        covered = bytearray(line_end - line_start)
        for kind, (pattern, is_valid) in _STRICT_PATTERNS.items():
            for match in pattern.finditer(text, line_start, line_end):
                if is_valid(match[0]):
                    strict_spans.append(Span(kind, *match.span()))
                    covered[match.start() - line_start : match.end() - line_start] = (
                        b"\1" * len(match[0])
                    )
        for kind, pattern in _LOOSE_PATTERNS:
            for match in pattern.finditer(text, line_start, line_end):
                start = match.start(1)
                end = match.start(1) + len(match[1].rstrip("."))
                if 0 in covered[start - line_start : end - line_start]:
                    candidates.add(Span(kind, start, end))
    return sort_spans(strict_spans), sort_spans(candidates)

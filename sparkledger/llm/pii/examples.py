"""Synthetic training examples for unlabelled corpora: fake PII and non-PII look-alikes.

All values are randomly generated; none is taken from a real person.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

from sparkledger.llm.pii.candidates import KINDS, Span, extract_digits, passes_luhn
from sparkledger.llm.pii.features import (
    CUES,
    KEY_PREFIXES,
    NON_MAILBOX_WORDS,
    PASSWORD_CUES,
    iban_remainder,
)

# In a template, `{9:4}` expands to four digits, `{x:8-40}` to 8-40 hex digits, and so on.
_ALPHABETS = {
    "9": string.digits,
    "2": "23456789",
    "x": "0123456789abcdef",
    "a": "aaabcdeeeefghiiijklmnnooopqrrssttuuvwxyz",
    "A": string.ascii_uppercase,
    "Z": string.ascii_uppercase + string.digits,
    "z": string.ascii_letters + string.digits,
    "!": "!#$%&*?_",
}

# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "{a:3-9} [at] {a:4-8} [dot] {a:2-3}",
        "{a:3-6}.{a:3-8}(at){a:4-8}.{a:2-3}",
        "{a:3-9} at {a:4-8} dot {a:2-3}",
        "{a:3-9}{9:0-2} @ {a:4-8}.{a:2-3}",
        "{a:2-4}ü{a:2-4}@{a:4-8}.{a:2-3}",
    ],
    "ip": [
        "1{9:0-2}[.]1{9:0-2}[.]{9:1-2}[.]{9:1-2}",
        "1{9:0-2}.{9:1-2}.1{9:0-2}[.]{9:1-2}",
        "2{x:3}:{x:3-4}:{x:4}:{x:1-4}:{x:4}:{x:4}:{x:2-4}:{x:4}",
        "2{x:3}:{x:3-4}::{x:1-4}:{x:1-4}",
    ],
    "card": [
        "4{9:3}.{9:4}.{9:4}.{9:4}",
        "5{9:3}/{9:4}/{9:4}/{9:4}",
        "4{9:15}",
        "5{9:3} {9:4} {9:4} {9:4}",
        "37{9:2}.{9:6}.{9:5}",
    ],
    "phone": [
        "({2:1}{9:2}) {9:3}-{9:4}",
        "+1 ({2:1}{9:2}) {9:3}-{9:4}",
        "{2:1}{9:2}-{9:3}-{9:4}",
        "{2:1}{9:2}.{9:3}.{9:4}",
        "0{2:1} {9:2} {9:2} {9:2} {9:2}",
    ],
    "ssn": ["{9:3}-{9:2}-{9:4}"],
    "iban": [
        "DE00{9:18}",
        "GB00 {A:4} {9:4} {9:4} {9:4} {9:2}",
        "FR00{9:23}",
        "NL00{A:4}{9:10}",
    ],
    "secret": [
        "AKIA{Z:16}",
        "AKIA{A:16}",
        *[prefix + "{z:20-36}" for prefix in KEY_PREFIXES[2:]],
    ],
}

# Formats that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "email": ["{a:3-9} at {a:4-8}.{a:2-3}"],
    "phone": [
        "{2:1}{9:9}",
        "{2:1}{9:2} {9:3} {9:4}",
        "0{9:2-4} {9:6-8}",
        "0{9:2} {9:4} {9:4}",
    ],
    "ssn": ["{9:9}", "{9:3} {9:2} {9:4}"],
    "secret": ["{x:8-24}", "{x:32-64}", "{z:8-40}", "{z:4-9}-{z:4-9}_{z:4-20}"],
}

# Human-chosen passwords. A plain word counts only when quoted, to avoid redacting ordinary prose.
_PASSWORD_TEMPLATES = ["{A:0-1}{a:5-9}{9:1-4}{!:0-1}", "{z:3-8}{9:1}{!:1}{z:2-6}"]
_PLAIN_PASSWORD_TEMPLATE = "{a:6-20}"

# Non-PII values that can follow any cue in prose and code: words, identifiers, calls and dates.
_ORDINARY_WORD_TEMPLATES = [
    "{a:6-16}",
    "{a:6-12}{!:0-1}",
    "{A:1}{a:5-12}",
    "{a:2-6}é{a:3-6}",
    "{A:0-1}{a:1-10}-{a:4-9}",
    "{a:2-9}_{a:3-9}",
    "{a:3-8}{A:1}{a:2-8}",
    "{A:1}{a:2-8}{A:1}{a:2-8}",
    "{A:3-9}_{A:3-9}",
    "{a:2-9}.{a:3-9}_{a:2-6}",
    "{a:2-9}.{a:3-9}({a:0-8})",
    "{a:2-9}.{a:3-9}[",
    "{a:5-12})",
    "{a:3-9}[{9:1}]",
    "${A:3-8}_{A:3-8}",
    "<{a:3-6}-{a:3-8}>",
    "/{a:3-8}/{a:3-9}",
    "https://{a:4-9}.{a:2-3}/{a:3-12}",
    "20{9:2}-{9:2}-{9:2}",
    "{9:2}:{9:2}:{9:2}",
    "0.{9:4-9}",
    "{9:1-2}.{9:1-2}.9{9:2}.{9:1-3}",
    "{9:1-2}.{9:1}.{9:1}.3{9:2-3}",
]
_WEBSITE_TEMPLATES = [f"{word} at {{a:4-8}}.{{a:2-3}}" for word in NON_MAILBOX_WORDS]

# Other formats that match the candidate patterns but are not PII unless preceded by a PII cue.
_NON_PII_TEMPLATES = [
    "{9:4} {9:4} {9:4} {9:4}",
    "{9:15-22}",
    "{x:2}:{x:2}:{x:2}:{x:2}:{x:2}:{x:2}",
    "0{9:1}/{9:2}/20{9:2}",
    "0{9:1}.{9:2}.19{9:2}",
    "{A:2}{9:2}{Z:12-18}",
    "{x:8}-{x:4}-{x:4}-{x:4}-{x:12}",
    "{a:4-9}-{a:4-9}-{a:3-6}-20{9:2}",
    "{a:4-9}_{a:4-9}_{a:4-6}{9:1}",
    "{A:20}",
]

_NON_CUE_TEMPLATES = ["{a:2-9}", "{a:2-9}", "{a:2-9}", "{9:1-6}"]
_UNQUOTED_PREFIXES = ["{} ", "{}: ", "{}=", "{} = ", "{} is ", "{} word: "]
_QUOTED_PREFIXES = ['{} = "', '"{}": "']
_PREFIXES = _UNQUOTED_PREFIXES + _QUOTED_PREFIXES

# Oversample secrets: they are the least structured kind, so they need the most examples.
_KIND_MIX = [*KINDS, "card", "phone", *["secret"] * 4]


class Example(NamedTuple):
    """A text labelled with all of its PII spans."""

    text: str
    spans: list[Span]


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield examples of one value surrounded by random filler words. About half contain PII."""
    rng = Random(seed)
    for _ in range(count):
        kind = rng.choice(_KIND_MIX)
        is_pii = rng.random() < 0.5
        templates, cues, prefixes = _choose_templates(kind, is_pii, rng)
        value = _fill_template(rng.choice(templates), rng)
        value = _with_checksum(kind, value) if is_pii else value

        cue = _fill_template(rng.choice(cues.split() or _NON_CUE_TEMPLATES), rng)
        prefix = rng.choice(prefixes if cues or rng.random() < 0.5 else ["{} "])
        left_context = (
            _words(rng) + prefix.format(cue) if cues or rng.random() < 0.9 else ""
        )
        suffix = (
            '" '
            if left_context.endswith('"')
            else rng.choice([" ", " ", ". ", ", ", "!! "])
        )
        right_context = suffix + _words(rng) if rng.random() < 0.9 else ""
        spans = (
            [Span(kind, len(left_context), len(left_context) + len(value))]
            if is_pii
            else []
        )
        yield Example(left_context + value + right_context, spans)


def _choose_templates(
    kind: str, is_pii: bool, rng: Random
) -> tuple[list[str], str, list[str]]:
    """Return the value templates, cue words (if any) and prefixes to sample an example from."""
    draw, has_cue = rng.random(), rng.random() < 0.4
    if is_pii and kind == "secret" and draw < 0.1:
        return [_PLAIN_PASSWORD_TEMPLATE], PASSWORD_CUES, _QUOTED_PREFIXES
    if is_pii and kind == "secret" and draw < 0.3:
        return _PASSWORD_TEMPLATES, PASSWORD_CUES, _PREFIXES
    if kind in _AMBIGUOUS_TEMPLATES and draw > 0.6:
        return (
            _AMBIGUOUS_TEMPLATES[kind],
            CUES[kind if is_pii else "harmless"],
            _PREFIXES,
        )
    if is_pii and kind == "secret" and draw < 0.4:
        return _UNAMBIGUOUS_TEMPLATES[kind], CUES["harmless"], _PREFIXES
    if is_pii:
        return _UNAMBIGUOUS_TEMPLATES[kind], CUES[kind] if has_cue else "", _PREFIXES

    # Hard negatives: a PII cue followed by a non-PII value.
    if kind == "secret" and draw < 0.15:
        return _ORDINARY_WORD_TEMPLATES, PASSWORD_CUES, _UNQUOTED_PREFIXES
    if kind == "secret" and draw < 0.55:
        return (
            _ORDINARY_WORD_TEMPLATES,
            CUES[kind].removeprefix(PASSWORD_CUES),
            _PREFIXES,
        )
    if draw < 0.2:
        return (
            _WEBSITE_TEMPLATES if kind == "email" else _ORDINARY_WORD_TEMPLATES,
            CUES[kind],
            _PREFIXES,
        )
    return (
        _NON_PII_TEMPLATES * 4 + _ORDINARY_WORD_TEMPLATES,
        CUES["harmless"] if has_cue else "",
        _PREFIXES,
    )


def _words(rng: Random) -> str:
    count = rng.randint(0, 4)
    templates = rng.choices(
        ["{a:1-9} ", "{A:1}{a:1-8} ", "{9:1-6} "], [8, 2, 1], k=count
    )
    return _fill_template("".join(templates), rng)


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return re.sub(r"\{(.):(\d+)(?:-(\d+))?\}", expand_placeholder, template)


def _with_checksum(kind: str, value: str) -> str:
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(card for card in candidates if passes_luhn(extract_digits(card)))
    return value

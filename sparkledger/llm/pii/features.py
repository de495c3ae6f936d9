"""Format and context features for classifying candidate PII spans."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

from sparkledger.llm.pii.candidates import (
    KINDS,
    Span,
    extract_digits,
    has_byte_parts,
    is_card,
)

CONTEXT_CHARACTERS = 48

# Unlike "key" or "token", these keywords almost always indicate a credential.
PASSWORD_CUES = "password passwd pwd passwort contraseña"

# Context keywords that indicate each kind of PII, or a likely false positive ("harmless").
CUES = {
    "email": "email mail contact write courriel correo",
    "ip": "ip ipv host server client address",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank konto compte cuenta",
    "secret": f"{PASSWORD_CUES} secret token key apikey bearer",
    "harmless": "order invoice isbn version serial tracking sku ticket build commit checksum sha"
    " uuid id total reference part ratio time mac",
}

# API key prefixes used by well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

# Words that precede "at" when the text refers to a website rather than an email address.
NON_MAILBOX_WORDS = (
    "us",
    "me",
    "them",
    "him",
    "her",
    "it",
    "form",
    "page",
    "online",
    "available",
)

_CUE_SETS = [frozenset(words.split()) for words in (*CUES.values(), PASSWORD_CUES)]
_LETTERS = re.compile(r"[^\W\d_]+")
_WORDS = re.compile(r"[A-Z]?[^\W\dA-Z_]{2,}|[A-Z]{3,}(?![a-z])")


def features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARACTERS]
    kind_one_hot = [span.kind == kind for kind in KINDS]
    return [
        *kind_one_hot,
        *_extract_format_features(text[span.start : span.end]),
        *_extract_context_features(before, after, span.kind),
    ]


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces. A valid IBAN yields 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_format_features(value: str) -> list[float]:
    length = len(value)
    digits = extract_digits(value)
    compact = value.replace(" ", "")
    digit_run_lengths = [len(run) for run in re.findall("[0-9]+", value)] or [0]
    char_classes = [c.isdigit() + 2 * c.islower() + 3 * c.isupper() for c in value]
    return [
        length,
        len(digits),
        *[char_classes.count(char_class) / length for char_class in range(4)],
        sum(left != right for left, right in pairwise(char_classes)) / length,
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        *[
            value.count(symbol)
            for symbol in (" ", ".", "-", "/", ":", "::", "@", "(", "[")
        ],
        len(digit_run_lengths),
        digit_run_lengths[0],
        digit_run_lengths[-1],
        max(digit_run_lengths),
        int(digits[0]) if digits else -1,
        is_card(value),
        has_byte_parts(value),
        bool(re.fullmatch("[A-Z0-9]{12,34}", compact)) and iban_remainder(compact) == 1,
        bool(re.fullmatch("[0-9a-f]+", value)),
        value.startswith(KEY_PREFIXES),
        " at " in value.lower(),
        "dot" in _LETTERS.findall(value.lower()),
        value.lower().partition(" ")[0] in NON_MAILBOX_WORDS,
        sum(map(str.isalnum, _WORDS.sub("", value))),
        value[0] in "$<{%/",
    ]


def _extract_context_features(before: str, after: str, kind: str) -> list[float]:
    nearest_words = _LETTERS.findall(before.lower())[::-1]
    cue_proximity = [
        max(
            (1 / rank for rank, word in enumerate(nearest_words, 1) if word in cues),
            default=0,
        )
        for cues in _CUE_SETS
    ]
    preceding_char = before.rstrip(" \"'")[-1:]
    return [
        *cue_proximity,
        cue_proximity[KINDS.index(kind)],
        preceding_char == "=",
        preceding_char == ":",
        preceding_char.isdigit(),
        before[-1:] in ("'", '"'),
        after.lstrip(" .-")[:1].isdigit(),
    ]

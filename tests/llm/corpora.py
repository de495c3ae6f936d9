"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th he in er an re on at nd ti es or of ed is it wh ing ly sh".split(),
    "de": "sch ung ein ich der ge ver keit ß ö ü ach ten pf tz ei au be zu st".split(),
    "fr": "eau ou ier é è ç ment que aux oi ai tre elle eux le pa vi ré ch ê".split(),
}

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    id key row size address result count group x words lines others rank label node source_size
    target copies Score distance kept spans n_words pooled draw held_out rejected _lookup_key a.b
""".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    parts, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_docs(long_words: int = 60_000) -> list[Doc]:
    """Build documents with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    rng = Random(99)
    duplicate_doc = Doc(9008, generate_text(rng, 80))
    return [
        Doc(9000, None),
        Doc(9001, ""),
        Doc(9002, " \t\n\x0b\x0c\r "),
        Doc(9003, "Alone"),
        Doc(9004, "Ünï cödé 字字 😀 nul\x00byte line " * 12),
        Doc(9005, generate_text(rng, 70), lang=None),
        Doc(9006, generate_text(rng, 70), source=None),
        Doc(None, generate_text(rng, 70)),
        Doc(None, None, None, None),
        duplicate_doc,
        duplicate_doc,
        Doc(9009, generate_text(rng, 60)),
        Doc(9009, generate_text(rng, 65)),
        Doc(9010, generate_text(rng, long_words)),
        Doc(9011, "".join(rng.choices("abcdefgh", k=30_000))),
        Doc(-(2**63), generate_text(rng, 55)),
        Doc(2**63 - 1, generate_text(rng, 55)),
    ]


def make_documents_table(docs: Iterable[Doc], clashing: bool = True) -> pa.Table:
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(Doc._fields[1:], pa.string())}
    )
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], schema)
    char_counts = [
        None if text is None else len(text) for text in table["text"].to_pylist()
    ]
    table = table.append_column("n_chars", pa.array(char_counts, pa.int64()))
    for name in CONFLICTING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def documents(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3, clashing: bool = True
) -> DataFrame:
    """Build a documents DataFrame, including `CONFLICTING_COLUMNS` unless `clashing` is False."""
    return spark.createDataFrame(make_documents_table(docs, clashing)).repartition(
        partitions
    )

"""Per-document text statistics, computed within each row to avoid a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.frames import unique_column_name
from sparkledger.llm.common.words import WORD_PATTERN

SYMBOLS = r"[#*$%&|<>]"


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the following counts, computed over the full text. All are 0 for null or empty text.

    - `n_words` and `word_chars`: word count and total word length in code points
    - `n_symbols` and `n_capitals`
    - `n_lines` and `n_dup_lines`: lines containing a word, and those that duplicate an earlier line
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words_col = unique_column_name(docs, "words")
    lines_col = unique_column_name(docs, "lines")
    tokenized = docs.withColumns(
        {
            words_col: F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            lines_col: F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(F.col(words_col)),
    }
    stats = tokenized.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    return stats.drop(words_col, lines_col)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated trigrams, sorting the trigrams so duplicates are adjacent."""
    n_trigrams = F.size(words) - 2
    slices = [
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    ]
    trigrams = F.sort_array(
        F.arrays_zip(*slices, F.sequence(F.lit(1), n_trigrams).alias("at"))
    )

    def is_same_trigram(left: Column, right: Column) -> Column:
        first, second, third = (
            left[f"word{n}"] == right[f"word{n}"] for n in (1, 2, 3)
        )
        return third & second & first

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_duplicate_positions(current: Column, index: Column) -> Column:
            previous = F.get(sorted_trigrams, index - 1)
            positions = [
                trigram["at"] + i for trigram in (current, previous) for i in range(3)
            ]
            return F.when(is_same_trigram(current, previous), F.array(*positions))

        duplicate_positions = F.array_compact(
            F.transform(sorted_trigrams, get_duplicate_positions)
        )
        return F.size(F.array_distinct(F.flatten(duplicate_positions)))

    # Bind the sorted array to a lambda argument so it is evaluated once rather than per trigram.
    return F.when(
        n_trigrams > 1, F.transform(F.array(trigrams), count_covered_words)[0]
    ).otherwise(0)

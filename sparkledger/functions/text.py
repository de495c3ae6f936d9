"""String formatting for messages and reports."""

from __future__ import annotations

import operator
from string import Formatter, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Supported match modes. Search terms are matched literally, without wildcards.
MATCH_MODES = {
    "exact": operator.eq,
    "starts_with": F.startswith,
    "ends_with": F.endswith,
    "contains": F.contains,
}


def text_matches(
    text: Column, term: Column, mode: str, ignore_case: bool = False
) -> Column:
    if mode not in MATCH_MODES:
        raise ValueError(f"{mode!r} is not one of {list(MATCH_MODES)}")
    return MATCH_MODES[mode](
        *(map(F.lower, (text, term)) if ignore_case else (text, term))
    )


def render_template(template: str, null: str = "", **values: Column) -> Column:
    """Fill each `{name}` from `values` or the column of that name. Nulls render as the `null` argument."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            value = values[name] if name in values else F.col(name)
            parts.append(F.coalesce(value.cast("string"), F.lit(null)))
    return F.concat(*parts)


def plain_number(amount: Column) -> Column:
    """Format an amount without separators, exponent or trailing fractional zeros: 5000, 0.5, -12.25."""
    return F.call_function("format_number", amount, F.lit("0.########"))


def format_date(timestamp: Column) -> Column:
    """Format a date like `06-JUL-2025`, in English regardless of the system locale."""
    formatted = F.date_format(timestamp.cast("date"), "dd-MMM-yyyy")
    return F.translate(formatted, ascii_lowercase, ascii_uppercase)


def strip_white_space(text: Column) -> Column:
    """Trim Unicode whitespace, including tabs and no-break spaces; Spark's `trim` only removes U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))

"""Column expressions that map values to labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkledger.functions.money import Number, decimal_literal


def threshold_band(
    value: Column, threshold: Number, low_label: str, high_label: str
) -> Column:
    """Return `low_label` at or below the threshold, `high_label` above it, and null for null input."""
    return F.when(value <= decimal_literal(threshold), low_label).when(
        value > decimal_literal(threshold), high_label
    )


def map_labels(
    value: Column, labels: Mapping[object, object], default: object = None
) -> Column:
    """Look up a label by exact key match, returning `default` for null or unmatched values."""
    matches = [F.when(value == key, label) for key, label in labels.items()]
    return F.coalesce(*matches, F.lit(default))

"""Deterministic, size-limited sampling of labelled texts for single-process model training."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.frames import Workspace, to_utf8_bytes
from sparkledger.operators.lookups import lookup

logger = logging.getLogger(__name__)

# A text's sampling weight is inversely proportional to its length plus this many bytes.
_ROW_OVERHEAD = 1000

# Oversampling factor relative to the row limit. Candidates are sampled by hash and size only.
_CANDIDATES_PER_ROW = 8


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of examples and bytes of text in a training sample.

    By default, an example is a whole text. With `passages`, texts are split into equal chunks of at
    most `size / rows` bytes, each a separate example. Use this when labels apply to every chunk.
    """

    rows: int
    size: int
    passages: bool = False


def collect_labelled_sample(
    docs: DataFrame,
    label_col: str,
    limits: SampleLimits,
    text_col: str = "text",
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
) -> pa.Table:
    """Collect a stratified sample of distinct examples as `text` and `label` columns.

    Labels come from `labels` if provided, otherwise from `docs`. Each label gets an equal quota of
    the limits, and unused quota is shared by all labels. Examples that do not fit are skipped, and
    shorter ones are more likely to be sampled. Empty and unlabelled texts are dropped. If a text
    has several labels, the maximum is used. Output order depends only on the texts.
    """
    key = F.xxhash64(text_col).alias("key")
    size = F.octet_length(text_col).alias("size")
    if labels is None:
        df = docs.select(key, size, F.col(label_col).alias("label"))
    else:
        labels_df = labels.groupBy(F.col(id_col).alias("id")).agg(
            F.max(label_col).alias("label")
        )
        df = lookup(
            docs.select(key, size, F.col(id_col).alias("id")),
            labels_df,
            "id",
            how="inner",
        )

    valid_df = df.filter(F.col("label").isNotNull() & (F.col("size") > 0))
    sample, num_labels = _sample_candidates(valid_df, limits)
    sample = sample.filter(_select_within_limits(sample, num_labels, limits))
    if num_missing := num_labels - len(sample["label"].unique()):
        logger.warning(
            "%d of %d labels have no example that fits %s",
            num_missing,
            num_labels,
            limits,
        )

    sample_df = F.broadcast(docs.sparkSession.createDataFrame(sample))
    matched_df = docs.select(key, to_utf8_bytes(text_col).alias("bytes")).join(
        sample_df, "key"
    )
    passage = F.substring("bytes", F.col("start") + 1, F.col("size")).cast("string")
    examples_df = matched_df.select(
        "draw", F.make_valid_utf8(passage).alias("text"), "label"
    ).distinct()
    return examples_df.toArrow().sort_by("draw").select(["text", "label"])


def _sample_candidates(df: DataFrame, limits: SampleLimits) -> tuple[pa.Table, int]:
    """Return candidates in pseudorandom order with labels interleaved, and the label count."""
    size = F.col("size")
    num_parts = F.col("parts")
    part_index = F.col("part")
    num_parts_expr = (
        F.ceil(size / max(limits.size // limits.rows, 1))
        if limits.passages
        else F.lit(1)
    )
    weight = 1 / (size / num_parts + _ROW_OVERHEAD)

    with Workspace(df.sparkSession) as scratch:
        max_exprs = F.max(size).alias("size"), F.max("label").alias("label")
        distinct_df = scratch.keep(df.groupBy("key").agg(*max_exprs)).withColumn(
            "parts", num_parts_expr
        )
        label_weights_df = distinct_df.groupBy("label").agg(
            F.sum(weight).alias("appeal")
        )
        label_weights_df, num_labels = scratch.keep_measured(
            label_weights_df, F.count("*")
        )

        start, end = (
            F.call_function("div", size * n, num_parts).cast("int")
            for n in (part_index, part_index + 1)
        )
        sample_hash = F.xxhash64("key", part_index)
        # About n examples per label have a rank below n. A text's weight is split among its chunks.
        rank = (
            F.shiftrightunsigned(sample_hash, 11)
            / 2.0**53
            * F.col("appeal")
            / weight
            * num_parts
        )
        examples_df = (
            lookup(distinct_df, label_weights_df, "label")
            .withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
            .withColumns(
                {"draw": sample_hash, "turn": rank, "start": start, "size": end - start}
            )
        )
        max_candidates = _CANDIDATES_PER_ROW * limits.rows
        ranked_df = examples_df.filter(
            F.col("turn") <= max_candidates / max(num_labels, 1)
        ).orderBy("turn", "draw")
        return (
            ranked_df.limit(max_candidates)
            .select("key", "draw", "start", "size", "label")
            .toArrow(),
            num_labels,
        )


def _select_within_limits(
    candidates: pa.Table, num_labels: int, limits: SampleLimits
) -> pa.Array:
    """Return a selection mask that fills per-label quotas first, then any remaining capacity."""
    queue = list(zip(candidates["label"].to_pylist(), candidates["size"].to_pylist()))
    selected = [False] * len(queue)
    counts = Counter()
    sizes = Counter()
    rows_left, bytes_left = limits.rows, limits.size
    for quota_divisor in (num_labels, 1):
        for i, (label, size) in enumerate(queue):
            within_row_limit = (
                quota_divisor * (counts[label] + 1) <= limits.rows and rows_left > 0
            )
            within_byte_limit = (
                quota_divisor * (sizes[label] + size) <= limits.size
                and size <= bytes_left
            )
            if within_row_limit and within_byte_limit and not selected[i]:
                selected[i], rows_left, bytes_left = (
                    True,
                    rows_left - 1,
                    bytes_left - size,
                )
                counts[label], sizes[label] = counts[label] + 1, sizes[label] + size
    return pa.array(selected, pa.bool_())

"""Build training sequences from raw documents: language ID, deduplication, PII redaction, mixing, packing.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT

Each stage consumes the full output of the previous one, and every stage but the last preserves its
input columns. Results are materialized between stages, so losing an executor only requires
recomputing the current stage.

Every stage returns an empty DataFrame for empty input. Extra columns never affect the result,
regardless of their names; the first four stages pass them through unchanged.

Stages share executors, so buffers retained by one stage reduce the memory available to the next.
Each stage therefore configures small buffers unless the session already overrides those settings.
Because evaluation is lazy, the settings persist after a stage is called directly; `run` restores them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm.classify.language import fit_languages, identify_language
from sparkledger.llm.common.frames import (
    Workspace,
    configure_small_buffers,
    quoted_columns,
    small_buffers,
)
from sparkledger.llm.dedup.near_duplicates import drop_near_duplicates
from sparkledger.llm.mixing import plan_mixture, repeat_documents
from sparkledger.llm.pii.redaction import fit_span_model, redact_personal_data
from sparkledger.llm.queries import (
    pack_with_checksums,
    read_table,
    rotating_weights,
    word_count,
)
from sparkledger.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and drop the documents it rejects.

    Texts that are null, empty, contain no letters or tie between two languages are dropped. Long
    texts are not truncated. Nulls in other columns are ignored, and duplicate rows get the same
    result. If no document has a language label, logs a warning and keeps every text with a letter.
    """
    configure_small_buffers(spark)
    predictions_df = identify_language(
        _pack_passthrough_columns(docs, "text"), fit_languages(docs)
    )
    return _unpack_passthrough_columns(predictions_df.filter(~F.col("rejected")), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Only one row is kept on a tie, and null IDs sort last. Long texts are compared in full. Null and
    empty texts are never near duplicates; only exact duplicates with the same ID are removed.
    """
    configure_small_buffers(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. No rows are dropped.

    Long texts are scanned in full. Null and empty texts, and all other columns, are unchanged.
    Duplicate rows are redacted identically, and overlapping or tied spans merge into one placeholder.
    """
    configure_small_buffers(spark)
    redacted_df = redact_personal_data(
        _pack_passthrough_columns(docs, "text", "n_chars"), fit_span_model()
    )
    redacted_text = F.col("redacted_text")
    column_updates = {"text": redacted_text}
    if "n_chars" in docs.columns:
        redacted_length = F.when(
            redacted_text != F.col("text"), F.length(redacted_text)
        )
        column_updates["n_chars"] = F.coalesce(redacted_length, "n_chars")
    return _unpack_passthrough_columns(redacted_df.withColumns(column_updates), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting up to three copies of each with the same ID.

    Texts are never truncated. Null and empty texts have zero weight and are included in every full
    pass over their source. A null source is treated as a separate source. Duplicate rows are counted
    individually, and a hash of the ID breaks ties between documents of equal size.
    """
    configure_small_buffers(spark)
    input_df = _pack_passthrough_columns(docs, "doc_id", "text", "source")
    mixture_plan = plan_mixture(input_df, rotating_weights(docs), word_count())
    return _unpack_passthrough_columns(repeat_documents(mixture_plan), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each segment with its token `ids`.

    A null or empty text yields only the end-of-document token, and a long text spans as many
    sequences as needed. Rows with null or duplicate IDs are each packed at a distinct position.
    """
    configure_small_buffers(spark)
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("pii", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        with small_buffers(spark), Workspace.scope():
            materialized_df = workspace.keep(stage(spark, docs, sf_dir))
        if stage_index:
            workspace.release(docs)
        docs = materialized_df
    return docs


def _pack_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and nest the other columns in a struct so operators cannot overwrite them."""
    passthrough_cols = quoted_columns(
        name for name in docs.columns if name not in input_cols
    )
    struct_cols = (
        [F.struct(*passthrough_cols).alias("others")] if passthrough_cols else []
    )
    return docs.select(
        *[name for name in input_cols if name in docs.columns], *struct_cols
    )


def _unpack_passthrough_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of `docs` from `result`, reversing `_pack_passthrough_columns`."""
    passthrough_cols = (
        result.schema["others"].dataType.names if "others" in result.columns else []
    )
    return result.select(
        *[
            F.col("others")[name].alias(name) if name in passthrough_cols else name
            for name in docs.columns
        ]
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.folder).write.parquet(
        arguments.output
    )

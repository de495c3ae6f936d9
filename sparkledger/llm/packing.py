"""Sequence packing: concatenate document tokens and split into fixed-length training sequences."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common.arrays import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    text_slices,
)
from sparkledger.llm.common.frames import Workspace
from sparkledger.llm.tokens import Encoder

_ID_TYPE = np.dtype("<u4")
_PIECE_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "doc_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split the concatenated token stream into sequences and return one row per document piece.

    The first pass tokenizes and computes offsets within each partition. Prefix sums of the
    partition totals turn these into global offsets, and the second pass splits at sequence
    boundaries. No tokens are shuffled, and every sequence except the last is full. Documents keep
    their order in the partitions of `docs`.

    Each piece has the document id, its `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, and its `ids` as little-endian uint32. Every
    document ends with `eos_id`, so null or empty text yields just that token; long documents span
    multiple sequences. Rows with null or duplicate ids are packed too, and can be distinguished by
    `doc_offset`, the global offset of their first token. No other columns are read, and empty input
    returns no pieces.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs at least one token")
    spark = docs.sparkSession
    encoded = Workspace(spark).keep(
        _tokenize_documents(docs, tokenizer_path, eos_id, id_col, text_col)
    )
    # Collects only one total per partition, regardless of the document count.
    partition_totals = dict(encoded.groupBy("partition").agg(F.sum("tokens")).collect())
    sizes = [
        partition_totals.get(partition_id, 0)
        for partition_id in range(max(partition_totals, default=0) + 1)
    ]
    partition_offsets = spark.sparkContext.broadcast(sizes_to_bounds(sizes))

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _split_into_pieces(batch, partition_offsets.value, sequence_length)

    numeric_fields = "".join(f"{name} bigint, " for name in _PIECE_NUMERIC_COLUMNS)
    schema = f"id {dict(encoded.dtypes)['id']}, {numeric_fields}ids binary"
    return encoded.mapInArrow(split_batches, schema).withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096, id_col: str = "doc_id"
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id` with `n_tokens`, `ids` and `boundaries`.

    `boundaries` lists each piece's `offset`, `length`, document id and `start`, for building
    attention masks. A short sequence is padded unless its length is a power of two.
    """
    piece = F.struct("offset", "length", id_col, "start", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    token_count = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(token_count) == 1, 0)
        .otherwise(sequence_length - token_count)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, _ID_TYPE).tobytes().hex()), pad_length)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    boundaries = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return grouped.select(
        "sequence_id",
        token_count,
        F.concat(ids, padding).alias("ids"),
        boundaries.alias("boundaries"),
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each document's token `ids`, token count, and offset (`before`) in its `partition`."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse a broadcast value across tasks, which also preserves the encoder's word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids, bounds = tokenizer_broadcast.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                ids = np.insert(ids, bounds[1:], eos_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.record_batch(
                    {
                        "id": batch["id"][row_slice],
                        "partition": np.full(len(bounds) - 1, partition_id),
                        "before": token_offset + bounds[:-1],
                        "tokens": np.diff(bounds),
                        "ids": binary_array(ids.astype(_ID_TYPE, copy=False), bounds),
                    }
                )
                token_offset += len(ids)

    text = F.make_valid_utf8(F.col(text_col).cast("string"))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    position_fields = "partition bigint, before bigint, tokens bigint"
    return texts.mapInArrow(
        encode_batches, f"id {dict(texts.dtypes)['id']}, {position_fields}, ids binary"
    )


def _split_into_pieces(
    batch: pa.RecordBatch, partition_offsets: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    token_counts = batch["tokens"].to_numpy()
    doc_offsets = (
        partition_offsets[batch["partition"].to_numpy()] + batch["before"].to_numpy()
    )
    piece_counts = (
        (doc_offsets + token_counts - 1) // sequence_length
        - doc_offsets // sequence_length
        + 1
    )
    doc_idx = parent_indices(sizes_to_bounds(piece_counts))
    sequence_ids = concat_ranges(doc_offsets // sequence_length, piece_counts)
    starts = np.maximum(sequence_ids * sequence_length, doc_offsets[doc_idx])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * sequence_length, (doc_offsets + token_counts)[doc_idx]
        )
        - starts
    )
    numeric_cols = (
        starts - doc_offsets[doc_idx],
        lengths,
        token_counts[doc_idx],
        sequence_ids,
        starts % sequence_length,
        doc_offsets[doc_idx],
    )
    ids = binary_array(
        flatten_bytes(batch["ids"])[0], sizes_to_bounds(lengths) * _ID_TYPE.itemsize
    )
    return pa.record_batch(
        [batch["id"].take(doc_idx), *numeric_cols, ids],
        ["id", *_PIECE_NUMERIC_COLUMNS, "ids"],
    )

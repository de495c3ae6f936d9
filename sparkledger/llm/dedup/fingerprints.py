"""Find the positions of duplicate fingerprints across a corpus.

There is a fingerprint for every few bytes of text, so shuffling one row each would move several
times the corpus size. Instead, each task packs its fingerprints by bucket, at about ten bytes each.

A fingerprint consists of two independent hashes: `route` selects the bucket, and `mark` is compared
within it. Bucket size stays constant as the corpus grows, and so does the false positive rate per
fingerprint: about one in 10^13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkledger.llm.common.arrays import (
    binary_array,
    flatten_bytes,
    rebatch,
    delta_encode,
    run_bounds,
    duplicate_mask,
    text_slices,
    delta_decode,
)
from sparkledger.llm.common.hashing import mix64
from sparkledger.llm.common.sizing import group_round_robin
from sparkledger.llm.dedup.addresses import AddressedCorpus, pack_by_page
from sparkledger.session import fixed_partitions

# Target number of fingerprints per packed batch and per bucket.
BATCH_FINGERPRINTS = 1 << 20
BUCKET_FINGERPRINTS = 1 << 20
_PACKED_BYTES = 10

# Takes texts and their start addresses, and yields batches of `route`, `mark` and `address`.
Fingerprinter = Callable[[pa.Array, np.ndarray], Iterator[pa.RecordBatch]]


def find_duplicate_positions(
    corpus: AddressedCorpus, fingerprinter: Fingerprinter, bytes_per_fingerprint: int
) -> DataFrame:
    """Return the addresses of fingerprints that occur at least twice, as packed `places` by `page`.

    `bytes_per_fingerprint` is an estimate, used only to choose the bucket and partition counts.
    """
    estimated_count = corpus.total_bytes // bytes_per_fingerprint
    num_buckets = max(
        estimated_count // BUCKET_FINGERPRINTS,
        fixed_partitions(corpus.rows.sparkSession),
    )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield from fingerprinter(
                    batch["text"][rows], batch["address"][rows].to_numpy()
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(compute_fingerprints(batches), BATCH_FINGERPRINTS):
            yield _pack_by_bucket(table, num_buckets)

    texts_df = corpus.rows.select("text", "address")
    packed_df = texts_df.mapInArrow(
        pack_partition, "bucket int, marks binary, places binary"
    )
    by_bucket = group_round_robin(
        packed_df, "bucket", num_buckets, estimated_count * _PACKED_BYTES
    )
    return by_bucket.applyInArrow(_find_bucket_duplicates, "page bigint, places binary")


def _pack_by_bucket(fingerprints: pa.Table, num_buckets: int) -> pa.RecordBatch:
    """Pack fingerprints by bucket, flagging duplicates within the batch in the low bit of `mark`.

    Only one occurrence needs to reach its hash bucket; using the first keeps task retries
    deterministic. The rest are already known duplicates and are distributed by address, so a very
    common passage does not skew one bucket.
    """
    routing_keys = fingerprints["route"].to_numpy().copy()
    addresses = fingerprints["address"].to_numpy()
    hashes = fingerprints["mark"].to_numpy() & ~np.uint64(1)
    duplicates = np.flatnonzero(_repeated_mask(hashes))
    hashes[duplicates] |= 1
    later_duplicates = duplicates[duplicate_mask(hashes[duplicates])]
    routing_keys[later_duplicates] = addresses[later_duplicates] >> 6
    bucket = (mix64(routing_keys) % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket, kind="stable")
    bounds = run_bounds(bucket[order])
    return pa.record_batch(
        {
            "bucket": bucket[order[bounds[:-1]]].astype(np.int32),
            "marks": binary_array(hashes[order], bounds),
            "places": delta_encode(addresses[order], bounds),
        }
    )


def _find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
    hashes = flatten_bytes(bucket["marks"])[0].view(np.uint64)
    is_repeated = (hashes & 1 == 1) | _repeated_mask(hashes >> 1)
    return pack_by_page(places=np.sort(delta_decode(bucket["places"])[is_repeated]))


def _repeated_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_repeated = np.zeros(len(values), bool)
    pair_starts = np.flatnonzero(np.diff(values[order]) == 0)
    is_repeated[order[pair_starts]] = is_repeated[order[pair_starts + 1]] = True
    return is_repeated

"""Corpus-wide posting lists for segment subsets shared by at least two sets.

Most subsets are unique, so they are shuffled as packed arrays and never exploded into rows. Subsets
that occur in the same sets share one posting list, which collapses the hundreds of subsets common
to two near-duplicates into a single list.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterism.llm import arrays
from asterism.llm.shingles import PartitionScheme, ShingleSets
from asterism.llm.texts import text_slices

# Target bucket size, in shingles.
SHINGLES_PER_BUCKET = 2_500_000
MIN_BUCKETS = 48
# A subset found in at least this many sets in one text slice is a hot key. Its postings are spread
# across all buckets to avoid skew; one stays in the subset's own bucket to mark it as shared there.
HOT_HOLDERS = 8

# The low byte of a signature stores the hot flag in bit 0 and the band in the remaining bits.
_HOT, _LOW_BYTE = 1, 0xFF

_BLOCKS = "bucket long, signatures array<long>, set_ids array<long>, counts array<int>"
_POSTINGS = "set_id long, band long, list_id long, n_segments long"


def count_shared_segments(
    texts: DataFrame, scheme: PartitionScheme, n_shingles: int
) -> DataFrame:
    """Count each set's segments per posting list, as ``(set_id, band, list_id, n_segments)``."""
    n_buckets = max(MIN_BUCKETS, math.ceil(n_shingles / SHINGLES_PER_BUCKET))
    # Sort so that a retried task detects the same hot keys as the failed attempt.
    sorted_df = texts.sortWithinPartitions(F.xxhash64("text"))
    blocks = sorted_df.mapInArrow(
        partial(_emit_subset_signatures, scheme, n_buckets), _BLOCKS
    )
    postings = blocks.groupBy("bucket").applyInArrow(_count_shared_in_bucket, _POSTINGS)
    return postings.groupBy("set_id", "band", "list_id").agg(
        F.expr("sum(n_segments) n_segments")
    )


def _emit_subset_signatures(
    scheme: PartitionScheme, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            sets = ShingleSets.of(batch["text"][rows], scheme.n)
            set_ids, unique_indices = np.unique(sets.fingerprints(), return_index=True)
            members, bands = scheme.memberships(sets.sizes[unique_indices])
            sums, offsets = scheme.filled_segments(
                sets.take(unique_indices[members]), bands
            )
            member_indices = arrays.offsets_to_row_indices(offsets)
            signatures = sums.view(np.int64) & ~_LOW_BYTE | bands[member_indices] << 1
            yield _bucket_signatures(
                signatures, set_ids[members][member_indices], n_buckets
            )


def _bucket_signatures(
    signatures: np.ndarray, set_ids: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    order = np.argsort(signatures)
    runs = arrays.run_offsets(signatures[order])
    is_hot = np.diff(runs) >= HOT_HOLDERS
    starts = runs[:-1][is_hot]
    lengths = np.diff(runs)[is_hot]
    signatures[order[arrays.concat_ranges(starts, lengths)]] |= _HOT
    buckets = (signatures >> 8) % n_buckets
    salted_indices = order[arrays.concat_ranges(starts + 1, lengths - 1)]
    buckets[salted_indices] = set_ids[salted_indices] % n_buckets

    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    buckets = buckets[order]
    signatures = signatures[order]
    set_ids = set_ids[order]
    block_offsets = arrays.run_offsets(buckets)
    runs = arrays.run_offsets(buckets, set_ids)
    block_runs = np.searchsorted(runs, block_offsets).astype(np.int32)
    return pa.record_batch(
        {
            "bucket": buckets[block_offsets[:-1]],
            "signatures": pa.ListArray.from_arrays(
                block_offsets.astype(np.int32), signatures
            ),
            "set_ids": pa.ListArray.from_arrays(block_runs, set_ids[runs[:-1]]),
            "counts": pa.ListArray.from_arrays(
                block_runs, np.diff(runs).astype(np.int32)
            ),
        }
    )


def _count_shared_in_bucket(blocks: pa.Table) -> pa.Table:
    signatures, run_set_ids, counts = (
        pc.list_flatten(blocks[name]).to_numpy()
        for name in ("signatures", "set_ids", "counts")
    )
    order = np.argsort(signatures)
    signatures, set_ids = _filter_shared_signatures(
        signatures[order], np.repeat(run_set_ids, counts)[order]
    )

    # A set can arrive from many slices. Deduplicate its postings, keeping the hot flag if present.
    order = np.lexsort([signatures & _HOT, set_ids, signatures & ~_HOT])
    last_indices = order[
        arrays.run_offsets(signatures[order] & ~_HOT, set_ids[order])[1:] - 1
    ]
    signatures, set_ids = _filter_shared_signatures(
        signatures[last_indices], set_ids[last_indices]
    )

    runs = arrays.run_offsets(signatures & ~_HOT)
    bands = (signatures & _LOW_BYTE) >> 1
    list_hashes = arrays.row_sums(
        arrays.splitmix64(set_ids + bands), runs, np.uint64
    ).view(np.int64)
    is_hot = arrays.row_sums(signatures & _HOT, runs) > 0
    list_ids = np.where(is_hot, signatures[runs[:-1]] | _HOT, list_hashes)
    keys = {
        "set_id": set_ids,
        "band": bands,
        "list_id": np.repeat(list_ids, np.diff(runs)),
    }
    segment_counts = (
        pa.table(keys)
        .group_by(list(keys), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return segment_counts.rename_columns({"count_all": "n_segments"})


def _filter_shared_signatures(
    signatures: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(arrays.run_offsets(signatures & ~_HOT))
    is_shared = np.repeat(lengths > 1, lengths) | (signatures & _HOT > 0)
    return signatures[is_shared], set_ids[is_shared]

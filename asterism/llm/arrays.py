"""Ragged NumPy arrays, stored as a flat array of values with row boundaries in ``offsets``."""

import numpy as np
import pyarrow as pa

_BLOCK_SIZE = 1 << 14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that split parallel arrays into runs of equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sorted_unique_per_range(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort one or more disjoint ranges in place and return their distinct values and offsets."""
    bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    segments = [values[start:end] for start, end in bounds]
    for segment in segments:
        segment.sort()
    sorted_values = np.concatenate(segments)
    offsets = lengths_to_offsets(lengths)
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    duplicate_indices = np.flatnonzero(~is_first)
    return sorted_values[is_first[:-1]], offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the position of each query value in the sorted ``keys``, or -1 if not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    positions = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[positions] == queries, positions, -1)


def equal_ranges(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and match count of each query value in the sorted ``keys``."""
    starts = np.searchsorted(keys, queries, "left")
    return starts, np.searchsorted(keys, queries, "right") - starts


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. Spans that are only adjacent are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def group_spans_by_row(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans of the flat array into one list per row, with row-relative positions."""
    span_offsets = np.searchsorted(starts, offsets)
    row_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hash(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one symbol to each sequence."""
    return splitmix64(hashes) ^ symbols.astype(np.uint64, copy=False)


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` symbols."""
    hashes = np.empty(len(symbols) - width + 1, np.uint64)
    # Process in blocks so that the data stays in the CPU cache across all steps.
    for start in range(0, len(hashes), _BLOCK_SIZE):
        block = symbols[start : start + _BLOCK_SIZE + width - 1].astype(np.uint64)
        block_hashes = block[: len(block) - width + 1].copy()
        for step in range(1, width):
            block_hashes *= np.uint64(0x9E3779B97F4A7C15)
            block_hashes += block[step : step + len(block_hashes)]
        hashes[start : start + _BLOCK_SIZE] = splitmix64(block_hashes)
    return hashes

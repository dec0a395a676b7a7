"""Per-shard suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from stationlake.llm.arrays import run_start_mask

_BLOCK_SIZE = 1 << 15


def _sort_by_qgram(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort suffixes by their first q symbols. Return the order, the integer-coded q-grams, and q."""
    size = len(symbols)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    suffix_bits = size.bit_length()
    q = min((64 - suffix_bits) // symbol_bits, size)
    codes = symbols.astype(np.uint32) + 1
    qgrams = np.zeros(size, np.uint64)
    for offset in range(q):
        qgrams <<= symbol_bits
        qgrams[: size - offset] |= codes[offset:]
    qgrams <<= suffix_bits
    qgrams |= np.arange(size, dtype=np.uint32)
    qgrams.sort()
    order = (qgrams & (1 << suffix_bits) - 1).astype(np.int32)
    qgrams >>= suffix_bits
    return order, qgrams, q


def _split_buckets(
    positions: np.ndarray,
    keys: np.ndarray,
    order: np.ndarray,
    bucket_pointers: np.ndarray,
) -> np.ndarray:
    """Assign each run of equal keys its own bucket. Return the positions in non-singleton buckets."""
    is_run_start = run_start_mask(keys)
    bucket_pointers[order[positions]] = (
        np.maximum.accumulate(np.where(is_run_start, positions, 0)) + 1
    )
    return positions[~(is_run_start & np.append(is_run_start[1:], True))]


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Build the suffix array of non-negative symbols.

    If `depth` is given, suffixes are only guaranteed to be sorted by their first `depth` symbols.

    Suffixes are first bucketed by their leading q symbols, and `bucket_pointers` maps each suffix
    to its bucket. A bucket whose members share `prefix_len` symbols is refined by the pointers of
    the suffixes starting `prefix_len` symbols later. Pointers are updated block by block, so later
    blocks use the refinements of earlier ones, and each pass at least doubles the sorted prefix.
    """
    size = len(symbols)
    if size == 0:
        return np.empty(0, np.int32)
    order, keys, prefix_len = _sort_by_qgram(symbols)
    bucket_pointers = np.zeros(size + 1, np.int32)
    tied = _split_buckets(np.arange(size, dtype=np.int32), keys, order, bucket_pointers)
    while len(tied) and prefix_len < (depth or size):
        bucket_ids = bucket_pointers[order[tied]]
        still_tied = []
        for positions in np.split(
            tied, np.unique(np.searchsorted(bucket_ids, bucket_ids[::_BLOCK_SIZE]))[1:]
        ):
            suffixes = order[positions]
            secondary_keys = bucket_pointers[
                np.minimum(suffixes, size - prefix_len) + prefix_len
            ]
            keys = bucket_pointers[suffixes].astype(np.int64) << 32 | secondary_keys
            key_order = np.argsort(keys)
            order[positions] = suffixes[key_order]
            still_tied.append(
                _split_buckets(positions, keys[key_order], order, bucket_pointers)
            )
        tied = np.concatenate(still_tied)
        prefix_len = min(2 * prefix_len, size)
    return order

"""Minimizer-based text splitting that routes identical byte windows to the same shard.

A window's anchor, or minimizer, is its 12-byte substring with the lowest hash (Roberts et al.,
2004). Identical windows have the same anchor. About twenty consecutive windows typically share an
anchor and are shuffled as a single piece.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stationlake.llm import arrays

ANCHOR_BYTES = 12
SLOT_BITS = 24

# Piece kinds: the anchor occurs once (PLAIN) or several times (PERIODIC), or the piece is a known
# duplicate and is shuffled without its bytes (SETTLED).
PLAIN, PERIODIC, SETTLED = 0, 1, 2

# `start` is the piece's offset in its document, and `lead` is the anchor's offset in the piece.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("lead", "<i2"),
        ("kind", "i1"),
    ]
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)


def read_uint64_words(
    data: np.ndarray, starts: np.ndarray | None, size: int
) -> Iterable[np.ndarray]:
    """Yield the 64-bit words covering `size`-byte substrings at `starts` (all offsets if None)."""
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    for offset in [*range(0, size - 8, 8), size - 8]:
        yield (
            words[offset : len(data) - size + 1 + offset]
            if starts is None
            else words[starts + offset]
        )


def hash_substrings(
    data: np.ndarray, starts: np.ndarray | None, size: int
) -> np.ndarray:
    """Hash `size`-byte substrings at `starts` (all offsets if None) into a uint64's top 40 bits."""
    hashes = _ODD_MULTIPLIER
    for word in read_uint64_words(data, starts, size):
        hashes = hashes ^ (hashes >> 29) ^ word
        hashes *= _ODD_MULTIPLIER
    return hashes & ~_POSITION_MASK


def hash_to_slot(keys: np.ndarray) -> np.ndarray:
    """Map each hash to its index in a table of `2 ** SLOT_BITS` entries."""
    return (keys >> 64 - SLOT_BITS).astype(np.int32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def split_into_pieces(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    hot_slots: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into pieces and return their locations in `data` and their partition keys.

    Each text must be at least `window_size` bytes long. `hot_slots` marks the slots of anchors too
    frequent for one shard. To avoid skew, each of their windows becomes a separate piece, keyed by
    a hash of the whole window.
    """
    candidates = hash_substrings(data, None, ANCHOR_BYTES)
    candidates |= np.arange(len(candidates), dtype=np.uint64)
    anchors = _sliding_minimum(candidates, window_size - ANCHOR_BYTES + 1)
    keys = anchors & ~_POSITION_MASK
    is_piece_start = arrays.run_start_mask(keys)
    if hot_slots is not None:
        hot_windows = np.flatnonzero(hot_slots[hash_to_slot(keys)])
        is_piece_start[hot_windows], keys[hot_windows] = True, hash_substrings(
            data, hot_windows, window_size
        )

    within_text = np.ones(len(keys), bool)
    within_text[offsets[1:-1, None] - np.arange(1, window_size)] = False
    starts = np.flatnonzero(is_piece_start | arrays.run_start_mask(within_text))
    window_counts = np.diff(starts, append=len(keys))[within_text[starts]]
    starts = starts[within_text[starts]]

    locations = np.zeros(len(starts), LOCATION_DTYPE)
    locations["start"], locations["size"] = starts, window_counts + window_size - 1
    locations["lead"] = (anchors[starts] & _POSITION_MASK).astype(np.int64) - starts
    locations["kind"] = np.where(
        anchors[starts] == anchors[starts + window_counts - 1], PLAIN, PERIODIC
    )
    return locations, keys[starts]


@dataclass(frozen=True)
class ShardPayload:
    """The locations and bytes of the pieces sent from one batch of text to one shard."""

    places: np.ndarray
    data: np.ndarray

    def pack(self) -> dict:
        """Serialize to a compressed row. The shuffle codec gains little on such short strings."""
        locations = self.places.copy()
        locations["doc_id"] = np.diff(locations["doc_id"], prepend=0)
        transposed = (
            locations.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T.tobytes()
        )
        return {
            "count": len(locations),
            "bytes": len(self.data),
            "places": pa.compress(transposed, "zstd", asbytes=True),
            "data": pa.compress(self.data, "zstd", asbytes=True),
        }

    @staticmethod
    def unpack(row: dict) -> ShardPayload:
        """Deserialize a row produced by `pack`."""
        transposed = pa.decompress(
            row["places"], row["count"] * LOCATION_DTYPE.itemsize, "zstd"
        )
        locations = (
            np.frombuffer(transposed, np.uint8)
            .reshape(LOCATION_DTYPE.itemsize, -1)
            .T.copy()
            .view(LOCATION_DTYPE)
        )
        locations["doc_id"] = np.cumsum(locations["doc_id"], axis=0)
        data = pa.decompress(row["data"], row["bytes"], "zstd")
        return ShardPayload(locations.ravel(), np.frombuffer(data, np.uint8))

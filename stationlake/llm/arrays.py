"""Helpers for converting between Arrow text batches and flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    indexes = np.repeat(starts - offsets[:-1], sizes)
    indexes += np.arange(offsets[-1])
    return indexes


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and wherever the value changes."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets (`sizes_to_offsets`)."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_strings`, but end each text with a newline so no word or line spans texts."""
    return flatten_strings(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )


def to_string_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and sizes. The inverse of `flatten_strings`."""
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into one struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totaling at most `max_size`. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def map_text_shards(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    shard_bytes: int,
) -> Column:
    """Compute one value per text by applying `func` to about `shard_bytes` of texts at a time."""

    def map_batch(texts: pa.Array) -> pa.Array:
        shards = slice_by_size(pc.binary_length(texts).to_numpy(), shard_bytes)
        return pa.concat_arrays([func(texts[shard]) for shard in shards])

    return arrow_udf(map_batch, return_type)(text.cast("binary"))

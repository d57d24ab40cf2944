"""Vectorized helpers for processing Arrow batches within a task. Null texts are treated as empty strings."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate slice size. Slicing limits memory use, as intermediate arrays take tens of bytes per byte of text.
SLICE_BYTES = 2 << 20
# Sentinel marking the start and end of each text in byte-level models. It never occurs in UTF-8.
BOUNDARY = b"\xff"
# An odd 64-bit multiplier for hashing: 2 ** 64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment (the exclusive prefix sum of ``sizes``)."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + np.repeat(starts - start_offsets(sizes), sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum consecutive segments of ``values``. Empty segments sum to zero."""
    sums = np.zeros((len(sizes), *values.shape[1:]), dtype)
    sums[sizes > 0] = np.add.reduceat(
        values, start_offsets(sizes)[sizes > 0], dtype=dtype
    )
    return sums


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def interval_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any half-open interval, using a prefix sum over the endpoints."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def hamming_ball(n_bits: int, radius: int) -> np.ndarray:
    """Return all bitmasks with at most ``radius`` of the lowest ``n_bits`` bits set, in ascending popcount order."""
    bit_values = [1 << bit for bit in range(n_bits)]
    masks = (
        sum(subset)
        for popcount in range(radius + 1)
        for subset in itertools.combinations(bit_values, popcount)
    )
    return np.fromiter(masks, np.uint64)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices whose total size is less than ``limit`` plus the size of one row."""
    for start, length in zip(*runs(start_offsets(sizes) // limit), strict=True):
        yield slice(int(start), int(start + length))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_size(byte_sizes(batch["text"]), limit):
            yield batch[row_slice]


def map_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *arrays: pa.Array
) -> pa.Array:
    """Apply ``func`` to slices of the columns and concatenate the results."""
    results = (
        func(texts[rows], *(array[rows] for array in arrays))
        for rows in slice_by_size(byte_sizes(texts))
    )
    return pa.concat_arrays(list(results))


def flatten_bytes(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``, and return the concatenated bytes and each wrapped text's size."""
    wrapped = pc.binary_join_element_wise(
        prefix, texts.cast(pa.binary()).fill_null(b""), suffix, b""
    )
    sizes = byte_sizes(wrapped)
    return np.frombuffer(wrapped.buffers()[2], np.uint8, sizes.sum()), sizes


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split on ASCII whitespace only, and return the word count of each text and the flattened words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return list_sizes(words), words.flatten()


def byte_ngrams(texts: pa.Array, depth: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Pack each byte of each text, including the end sentinel, into an integer with its ``depth`` preceding bytes.

    The current byte is the least significant, followed by its nearest context. N-grams are yielded in chunks of bounded
    size regardless of text length, each with its n-gram count per text.
    """
    data, sizes = flatten_bytes(texts, BOUNDARY * depth, BOUNDARY)
    starts = start_offsets(sizes)
    stops = starts + sizes - depth
    cross_text_starts = (stops[:, None] + np.arange(depth)).ravel()
    for low in range(0, len(data) - depth, SLICE_BYTES):
        high = min(low + SLICE_BYTES, len(data) - depth)
        chunk = np.pad(data[low : high + depth], (0, 7 - depth))
        ngrams = np.ndarray(high - low, ">u8", chunk, strides=1) >> np.uint64(
            8 * (7 - depth)
        )
        ngrams = np.delete(
            ngrams,
            cross_text_starts[(low <= cross_text_starts) & (cross_text_starts < high)]
            - low,
        )
        yield stops.clip(low, high) - starts.clip(low, high), pa.array(
            ngrams.view(np.int64)
        )

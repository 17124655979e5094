"""NumPy helpers for ragged arrays: variable-length segments concatenated into one flat array."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    sums = np.zeros(len(sizes), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def balanced_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return slices of similar total weight, each exceeding `limit` by at most its last element."""
    offsets = sizes_to_offsets(weights)
    targets = np.linspace(0, offsets[-1], offsets[-1] // limit + 1, endpoint=False)
    split_points = np.unique(np.append(np.searchsorted(offsets, targets), len(weights)))
    return (slice(start, stop) for start, stop in pairwise(split_points.tolist()))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash values with the SplitMix64 output function, a bijection on 64-bit integers."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> 31
    return hashes


def unique_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute `np.unique(hashes, return_inverse=True)`, several times faster for 64-bit hashes.

    Packing each index into the low bits lets a plain sort replace argsort. Only the few
    out-of-order groups that tie on the high bits need a second, exact sort.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    tied_prefixes = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] < sorted_hashes[:-1]] & ~index_mask
    )
    starts = np.searchsorted(packed, tied_prefixes)
    unsorted = ranges(
        starts, np.searchsorted(packed, tied_prefixes | index_mask, "right") - starts
    )
    reordered = unsorted[np.argsort(sorted_hashes[unsorted])]
    sorted_hashes[unsorted], order[unsorted] = (
        sorted_hashes[reordered],
        order[reordered],
    )
    is_first = run_start_mask(sorted_hashes)
    inverse = packed.view(np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes.compress(is_first), inverse


def count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return, for each element of the integer array `keys`, how many times its value occurs."""
    _, inverse = unique_hashes(splitmix64(keys))
    return np.bincount(inverse)[inverse]


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode each row of non-negative columns as an integer. Only equal rows share a code."""
    codes, *other_columns = columns
    for column in other_columns:
        base = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * base >= 2**63:
            _, codes = np.unique(codes, return_inverse=True)
        codes = codes.astype(np.int64) * base + column
    return codes


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of `values`."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    )


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and segment sizes of a binary or string array without nulls."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize

"""NumPy building blocks for tasks: hashing, lists of uneven length, and the buffers behind Arrow's strings."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers to 64 bits that look random. Different integers stay different."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_ngrams(
    hashes: np.ndarray, size: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """One hash for each run of ``size`` hashes, or for those runs that begin at ``starts``."""
    count = max(len(hashes) - size + 1, 0) if starts is None else len(starts)
    grams = np.zeros(count, np.uint64)
    for step in range(size):
        grams *= GOLDEN_GAMMA
        grams += (
            hashes[step : step + count] if starts is None else hashes[starts + step]
        )
    return mix64(grams)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where lists of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of lists of these lengths: the number of its list, and its place in that list."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and where the last one ends."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def between(bounds: np.ndarray) -> Iterator[slice]:
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of neighbouring items whose sizes add up to about ``limit``. No item is divided."""
    return between(find_run_offsets(counts_to_offsets(sizes)[:-1] // limit))


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the least node that the edges ``left``-``right`` connect it with."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, higher := roots[roots]):
            roots = higher
        left, right = roots[left], roots[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return roots


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries laid end to end, and the bounds of each value in them. Copies no bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.large_string()
) -> pa.Array:
    """The reverse of :func:`unpack`."""
    return pa.Array.from_buffers(
        kind, len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )


def pack_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Up to the first eight bytes of stretches of ``data`` that are not empty, each as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    at_every_byte = np.ndarray(len(data), "<u8", padded, strides=1)
    return at_every_byte[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)

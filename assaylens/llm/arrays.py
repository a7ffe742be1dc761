"""NumPy utilities for hashing and ragged arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(values: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    """Compute a seeded 64-bit hash of the unsigned integers along the last axis."""
    hashes = np.broadcast_to(np.asarray(seeds, np.uint64), values.shape[:-1])
    for index in range(values.shape[-1]):
        hashes = mix(hashes * GOLDEN_GAMMA + values[..., index])
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_ids(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte buffers into a flat array of uint32 ids and the id count per buffer."""
    counts = (
        np.fromiter(map(len, buffers), np.int64, len(buffers))
        // np.dtype(np.uint32).itemsize
    )
    return np.frombuffer(b"".join(buffers), np.uint32), counts


def gather_sequences(
    ids: np.ndarray, counts: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather per-item ids into sequences and return the flattened ids and the id count per sequence.

    ``counts`` gives the number of ids per item. Sequence ``i`` contains items ``indices[offsets[i]:offsets[i + 1]]``.
    """
    lengths = counts.take(indices)
    return ids.take(ranges(lengths_to_offsets(counts).take(indices), lengths)), np.diff(
        lengths_to_offsets(lengths)[offsets]
    )


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, group_count: int
) -> np.ndarray:
    """Sum the rows of the matrix ``values`` by group id."""
    return np.stack(
        [np.bincount(group_ids, column, group_count) for column in values.T], axis=1
    )

"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others at a time."""

from collections.abc import Iterator

import numpy as np

from rowtide.llm.arrays import balanced_slices, ranges

LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
_BLOCKS_PER_BATCH = 2**15
_EARLY_EXIT_INTERVAL = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit j of `planes[b, k]` is bit b of fingerprint 64 * k + j."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view("<u8")


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find all index pairs i < j < `stops[i]` whose fingerprints differ in at most `radius` bits.

    Pairs are yielded in batches of bounded size.
    """
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for batch in balanced_slices(block_counts, _BLOCKS_PER_BATCH):
        probes = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        blocks = ranges(starts[batch] // LANES, block_counts[batch])
        skip_low = np.maximum(starts[probes] - blocks * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * LANES - stops[probes], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        matched, lane_masks = _match_lanes_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield probes[matched[rows]], blocks[matched[rows]] * LANES + lanes


def _match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return matching indices and lane masks.

    Per-lane distances are tracked in a bit-sliced counter with one word per counter bit. It is
    initialized to overflow when the distance exceeds `radius`, and a block is pruned once all its
    lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counter = np.array(
        [
            np.full(len(lane_masks), _ALL_LANES * (initial_count >> d & 1))
            for d in range(width)
        ]
    )
    indices = np.arange(len(lane_masks))
    for bit in range(0, len(planes), 2):
        a, b = (
            planes[p][blocks] ^ (probes >> p & 1) * _ALL_LANES for p in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes at once and propagates a single carry.
        carry = a & b | (a ^ b) & counter[0]
        counter[0] ^= a ^ b
        for d in range(1, width):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _EARLY_EXIT_INTERVAL == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counter = counter[:, active]
            if not len(active):
                break
    return indices, lane_masks


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )

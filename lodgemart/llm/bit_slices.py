"""Bit-sliced Hamming search over 64-bit fingerprints, with 64 comparisons per machine word.

Fingerprints are transposed into bit planes: plane ``b`` holds bit ``b`` of every fingerprint, and
each word of a plane covers a block of 64. A query's distances to a whole block are accumulated in
bit-sliced counters, two planes at a time, using a carry-save adder. The counters are biased to
overflow as soon as the distance exceeds the radius, and a block is pruned once all of its lanes
have overflowed.
"""

import numpy as np

BITS = 64

_PLANES_BETWEEN_PRUNES = 4
_LOW_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(BITS + 1)], np.uint64)


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i < j < stops[i]`` with a Hamming distance of at most ``radius``."""
    planes = _to_bit_planes(fingerprints)
    query, block, active_lanes = _plan_block_comparisons(stops)
    counter_width = max(1, radius.bit_length())
    bias = (1 << counter_width) - 1 - radius
    counters = [
        active_lanes * np.uint64(bias >> digit & 1) for digit in range(counter_width)
    ]

    for bit in range(0, BITS, 2):
        query_hashes = fingerprints[query]
        diff_a, diff_b = (
            planes[i, block] ^ -(query_hashes >> np.uint64(i) & 1)
            for i in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, counter_width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        active_lanes &= ~carry
        if (bit + 2) % _PLANES_BETWEEN_PRUNES == 0:
            active_indices = np.flatnonzero(active_lanes)
            query, block, active_lanes, *counters = (
                values[active_indices]
                for values in (query, block, active_lanes, *counters)
            )
    match_indices, lane = np.nonzero(unpack_bits(active_lanes))
    return query[match_indices], BITS * block[match_indices] + lane


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    byte_view = words.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(byte_view, axis=1, bitorder="little")


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack every 64 bits along the last axis into a word, least significant bit first."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    return pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).T
    )


def _plan_block_comparisons(
    stops: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, block index and candidate lane mask for each block comparison."""
    starts = np.arange(1, len(stops) + 1)
    num_blocks = np.where(starts < stops, (stops - 1) // BITS - starts // BITS + 1, 0)
    query = np.repeat(np.arange(len(stops)), num_blocks)
    block = (
        np.arange(len(query))
        + (starts // BITS - (np.cumsum(num_blocks) - num_blocks))[query]
    )
    low, high = (
        np.clip(bound[query] - BITS * block, 0, BITS) for bound in (starts, stops)
    )
    return query, block, _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]

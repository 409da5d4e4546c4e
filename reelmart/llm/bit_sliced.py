"""Compute Hamming distances for 64 fingerprints at once with bit planes and carry-save counters."""

from collections.abc import Iterator, Sequence

import numpy as np

from reelmart.llm.words import lengths_to_offsets, segment_positions

LANES = 64
SLAB_BLOCKS = 1 << 14
PLANES_PER_CHECK = 4

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_LOW_LANE_MASKS = np.array([(1 << n) - 1 for n in range(LANES + 1)], np.uint64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Row p, column b holds bit p of the 64 fingerprints in block b, one per lane.
    """
    padded = np.zeros(-(-len(fingerprints) // LANES) * LANES, "<u8")
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_close_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    radius: int,
    bits: Sequence[int] = range(64),
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (i, j) where queries[i] is within Hamming distance `radius` of candidates[j].

    Only pairs with start[i] <= j < end[i] are compared, and only at the positions in `bits`. Pairs
    are yielded in batches of bounded size so that the caller can reduce them incrementally.
    """
    planes = to_bit_planes(candidates)
    block_counts = np.where(start < end, (end - 1) // LANES - start // LANES + 1, 0)
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(block_counts)[:-1] // SLAB_BLOCKS))
        + 1
    )
    for batch in np.split(np.arange(len(queries)), split_points):
        query_idx = np.repeat(batch, block_counts[batch])
        block_idx = start[query_idx] // LANES + segment_positions(block_counts[batch])
        below_start = _LOW_LANE_MASKS[
            np.clip(start[query_idx] - block_idx * LANES, 0, LANES)
        ]
        below_end = _LOW_LANE_MASKS[
            np.clip(end[query_idx] - block_idx * LANES, 0, LANES)
        ]
        remaining_idx, lanes = _filter_within_radius(
            queries[query_idx],
            planes,
            block_idx,
            below_end & ~below_start,
            radius,
            bits,
        )
        match_bits = np.flatnonzero(
            np.unpackbits(lanes.view(np.uint8), bitorder="little")
        )
        pair_idx = remaining_idx[match_bits // LANES]
        yield query_idx[pair_idx], block_idx[pair_idx] * LANES + match_bits % LANES


def _filter_within_radius(
    queries, planes, block_idx, active_lanes, radius, bits
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's active lanes. Return the remaining indices and lane masks.

    Each lane's counter is bit-sliced across the words of `digits`, and initialised so that it
    overflows when the distance exceeds the radius. A block is pruned once all its lanes overflow.
    """
    n_digits = max(radius.bit_length(), 1)
    initial = (1 << n_digits) - 1 - radius
    digits = [
        np.full(len(block_idx), _ALL_LANES_MASK * np.uint64(initial >> d & 1))
        for d in range(n_digits)
    ]
    remaining_idx = np.arange(len(block_idx))

    def get_mismatches(bit: int) -> np.ndarray:
        return (
            planes[bit][block_idx]
            ^ (queries >> np.uint64(bit) & np.uint64(1)) * _ALL_LANES_MASK
        )

    for i in range(0, len(bits), 2):
        diff_a = get_mismatches(bits[i])
        diff_b = get_mismatches(bits[i + 1]) if i + 1 < len(bits) else np.uint64(0)
        # A full adder consumes two planes at once; its carry ripples through the higher digits.
        partial_sum = digits[0] ^ diff_a
        carry = (digits[0] & diff_a) | (partial_sum & diff_b)
        digits[0] = partial_sum ^ diff_b
        for d in range(1, n_digits):
            digits[d], carry = digits[d] ^ carry, digits[d] & carry
        active_lanes = active_lanes & ~carry

        if i % PLANES_PER_CHECK and not active_lanes.all():
            active_idx = np.flatnonzero(active_lanes)
            remaining_idx, queries, block_idx, active_lanes = (
                a[active_idx] for a in (remaining_idx, queries, block_idx, active_lanes)
            )
            digits = [digit[active_idx] for digit in digits]
            if not len(active_idx):
                break
    return remaining_idx, active_lanes

"""Suffix sorting based on prefix hashes.

Two suffixes are compared by binary searching their polynomial hashes for the longest common prefix
(LCP), then comparing the next symbol. All comparisons in a step run as one vectorized operation.
"""

from collections.abc import Iterable

import numpy as np

from starkiln.llm.arrays import run_starts

# Odd bases for the polynomial hash, modulo 2**64. The next base is tried only after a collision.
HASH_BASES = (
    0x9E3779B97F4A7C15,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0xD6E8FEB86659FD93,
)


def suffix_array(
    suffixes: np.ndarray, buckets: np.ndarray, bases: Iterable[int] = HASH_BASES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes within each bucket, and the LCP array.

    ``suffixes`` has one zero-padded row of symbols per suffix, and rows in the same bucket must be
    contiguous. The LCP array holds the length of each suffix's common prefix with the previous
    one, or -1 at the start of a bucket.

    Adjacent suffixes in the final order are verified symbol by symbol. This validates the whole
    result, so a hash collision causes a retry and never a wrong answer.
    """
    is_bucket_start = run_starts(buckets)
    for base in bases:
        hashes = _prefix_hashes(suffixes, base)
        order = _mergesort(suffixes, hashes, is_bucket_start)
        left = order[:-1][~is_bucket_start[1:]]
        right = order[~is_bucket_start]
        lcp = _longest_common_prefix(hashes, left, right)
        if _verify_suffix_order(suffixes, left, right, lcp):
            lcp_array = np.full(len(order), -1)
            lcp_array[~is_bucket_start] = lcp
            return order, lcp_array
    raise ArithmeticError("the suffix hashes collide under every base")


def _prefix_hashes(suffixes: np.ndarray, base: int) -> np.ndarray:
    num_suffixes, width = suffixes.shape
    hashes = np.zeros((num_suffixes, width + 1), np.uint64)
    np.multiply(
        suffixes, np.cumprod(np.full(width, base, np.uint64)), out=hashes[:, 1:]
    )
    return np.cumsum(hashes, axis=1, out=hashes)


def _longest_common_prefix(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    width = hashes.shape[1] - 1
    flat_hashes = hashes.ravel()
    left = left * (width + 1)
    right = right * (width + 1)
    lcp = np.zeros(len(left), np.int64)
    for bit in reversed(range(width.bit_length())):
        probe = np.minimum(lcp + (1 << bit), width)
        lcp = np.where(
            flat_hashes[left + probe] == flat_hashes[right + probe], probe, lcp
        )
    return lcp


def _is_ordered(
    suffixes: np.ndarray, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    compare_pos = np.minimum(lcp, suffixes.shape[1] - 1)
    return suffixes[left, compare_pos] <= suffixes[right, compare_pos]


def _mergesort(
    suffixes: np.ndarray, hashes: np.ndarray, is_bucket_start: np.ndarray
) -> np.ndarray:
    """Merge sort bottom-up, inserting each right run into its left run by binary search."""
    order = np.arange(len(is_bucket_start))
    pos_in_bucket = order - np.maximum.accumulate(np.where(is_bucket_start, order, 0))
    run_length = 1
    while (right_idx := np.flatnonzero(pos_in_bucket & run_length)).size:
        rank = pos_in_bucket[right_idx] & (run_length - 1)
        high = right_idx - rank
        low = high - run_length
        # Probe the end of the left run first, so runs of equal suffixes resolve in one step.
        active = np.arange(len(right_idx))
        probe = high - 1
        while active.size:
            left = order[probe]
            right = order[right_idx[active]]
            sorts_after = _is_ordered(
                suffixes, left, right, _longest_common_prefix(hashes, left, right)
            )
            low[active[sorts_after]] = probe[sorts_after] + 1
            high[active[~sorts_after]] = probe[~sorts_after]
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active]) // 2

        merged = np.full(len(order), -1)
        merged[low + rank] = order[right_idx]
        merged[merged < 0] = np.delete(order, right_idx)
        order, run_length = merged, 2 * run_length
    return order


def _verify_suffix_order(
    suffixes: np.ndarray, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> bool:
    mismatches = suffixes[left] != suffixes[right]
    exact_lcp = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]
    )
    return bool(
        (exact_lcp == lcp).all() and _is_ordered(suffixes, left, right, exact_lcp).all()
    )

"""Vectorized construction of suffix arrays and longest-common-prefix (LCP) arrays.

Input sequences are integer arrays that end in a unique sentinel.
"""

import numpy as np

from feedmill.llm.batches import chunk_by_size

# Number of symbols compared per chunk.
_CHUNK_SIZE = 2**20


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    Suffixes that share a prefix form an interval of the suffix array. The depth of the innermost
    interval containing a suffix is the larger of its LCP values with its two neighbours.
    """
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    lengths = np.empty_like(lcp)
    lengths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return lengths


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    order = np.argsort(symbols)
    tied = np.arange(len(order))
    keys = symbols[order]
    step = 1
    rank = np.empty_like(order)
    while len(tied):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = rank[suffixes] * len(order) + rank[suffixes + step]
        key_order = np.argsort(keys)
        order[tied], keys, step = suffixes[key_order], keys[key_order], 2 * step
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the length of the common prefix of each suffix in `order` and its predecessor.

    If both are preceded by the same symbol, the LCP is one less than at the previous text position.
    Only the remaining (irreducible) pairs are compared, in O(n log n) total steps (Kärkkäinen,
    Manzini and Puglisi, "Permuted Longest-Common-Prefix Array").
    """
    positions = np.arange(len(order))
    last_index = len(order) - 1
    is_irreducible = symbols[order[1:] - 1] != symbols[order[:-1] - 1]
    pairs = np.array([order[1:][is_irreducible], order[:-1][is_irreducible]])
    match_ends, n_matched = positions.copy(), 0
    while pairs.size:
        offsets = np.arange(n_matched, 2 * n_matched + 1)
        still_matching = np.empty(pairs.shape[1], bool)
        for chunk in chunk_by_size(np.full(pairs.shape[1], len(offsets)), _CHUNK_SIZE):
            left, right = symbols[
                np.minimum(pairs[:, chunk, None] + offsets, last_index)
            ]
            is_mismatch = left != right
            still_matching[chunk] = ~is_mismatch.any(1)
            match_ends[pairs[0, chunk]] = (
                pairs[0, chunk] + n_matched + is_mismatch.argmax(1)
            )
        pairs = pairs[:, still_matching]
        n_matched = n_matched + len(offsets)
    return (np.maximum.accumulate(match_ends) - positions)[order]

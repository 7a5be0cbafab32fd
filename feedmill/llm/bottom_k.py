"""Bottom-k sketches of shingle sets (Cohen and Kaplan, 2007) and pairwise comparison within a tile.

A sketch retains the k lowest values of one hash function. The k lowest values across two sketches
are a uniform sample of the union of their sets, and the fraction present in both sketches estimates
the Jaccard similarity.
"""

import hashlib
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import accumulate, count, islice
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from feedmill.llm.batches import sizes_to_offsets

SKETCH_FIELDS = "n_shingles BIGINT, digest BINARY, sketch ARRAY<BIGINT>"
# Probability that the estimate rejects a pair whose similarity is exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-6


def shingle_set(text: bytes, shingle_words: int) -> set[bytes]:
    """Return the word shingles of `text`, splitting on ASCII whitespace and lowercasing only A-Z.
    A text shorter than `shingle_words` has one shingle, and a text with no words has none.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    return set(
        map(b" ".join, zip(*(islice(words, offset, None) for offset in range(width))))
    )


@dataclass(frozen=True)
class Sketcher:
    shingle_words: int
    min_jaccard: Fraction
    size: int

    @cached_property
    def least_shared(self) -> int:
        """Minimum number of shared hashes in a full union sketch for a pair to be a candidate."""
        p, q = self.min_jaccard, 1 - self.min_jaccard
        pmf = (
            comb(self.size, n) * p**n * q ** (self.size - n) for n in range(self.size)
        )
        return max(1, sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(pmf)))

    def sketches(self, texts: pa.Array) -> dict[str, list]:
        """Compute `SKETCH_FIELDS` for each text. Identical shingle sets have the same `digest`."""
        result = {"n_shingles": [], "digest": [], "sketch": []}
        for text in texts.cast(pa.large_binary()).to_pylist():
            shingles = shingle_set(text, self.shingle_words)
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(shingles)
            )
            sorted_hashes = np.sort(hashes.view(np.int64))
            result["n_shingles"].append(len(shingles))
            result["digest"].append(
                hashlib.blake2b(sorted_hashes, digest_size=16).digest()
            )
            result["sketch"].append(sorted_hashes[: self.size])
        return result

    def tile_links(self, tile: pa.Table) -> pa.Table:
        """Return `(group, other_group)` edges spanning the components of a tile's similarity graph.

        `tile` has columns `group`, `n_shingles`, `sketch` and `text`. Each pair consists of an
        `is_left` row and an `is_right` row. Rows that are already connected are not compared, so n
        similar rows produce n - 1 edges.
        """
        groups = tile["group"].to_numpy().copy()
        sizes = tile["n_shingles"].to_numpy()
        is_left, is_right = (
            tile[side].to_numpy().copy() for side in ("is_left", "is_right")
        )
        ranks, hash_ids = _build_inverted_index(tile["sketch"].combine_chunks())
        count_overlaps = _make_overlap_counter(tile["text"], self.shingle_words)
        edges = []
        for row in np.flatnonzero(is_left).tolist():
            is_right[row] = False
            size_ok = self._is_enough(
                np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
            )
            candidates = np.flatnonzero(is_right & size_ok & (groups != groups[row]))
            candidates = candidates[
                self._is_likely(ranks[hash_ids[row]], sizes, row, candidates)
            ]
            if not len(candidates):
                continue
            overlap = count_overlaps(row, candidates)
            matches = candidates[
                self._is_enough(overlap, sizes[row] + sizes[candidates] - overlap)
            ]
            matched_groups = np.unique(groups[matches])
            edges += [(groups[row], other_group) for other_group in matched_groups]
            groups[np.isin(groups, matched_groups)] = groups[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["group", "other_group"]
        )

    def _is_enough(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.min_jaccard.denominator
            >= union * self.min_jaccard.numerator
        )

    def _is_likely(
        self, ranks: np.ndarray, sizes: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the `candidates` whose union sketch with `row` indicates a likely match.

        `ranks` holds the posting lists that contain `row`. A shared hash's rank in the union is the
        sum of its ranks in both sketches, minus the preceding shared hashes to avoid counting them
        twice. The similarity is exact when the whole union fits in a sketch.
        """
        is_shared = ranks[:, candidates] >= 0
        union_ranks = ranks[:, [row]] + ranks[:, candidates] - (is_shared.cumsum(0) - 1)
        n_shared = (is_shared & (union_ranks < self.size)).sum(0)
        meets_threshold = self._is_enough(
            n_shared, sizes[row] + sizes[candidates] - n_shared
        )
        return meets_threshold | (n_shared >= self.least_shared)


def _build_inverted_index(
    sketches: pa.ListArray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Index the hashes that occur in more than one sketch.

    Return a `[hash_id, sketch]` matrix of ranks (-1 if absent) and the hash ids of each sketch.
    """
    lengths = sketches.value_lengths().to_numpy()
    offsets = sizes_to_offsets(lengths)
    rows = np.arange(len(lengths)).repeat(lengths)
    hashes = sketches.flatten().to_numpy()
    _, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    positions = np.flatnonzero(counts[codes] > 1)
    hash_ids = (np.cumsum(counts > 1) - 1)[codes[positions]]
    ranks = np.full((np.count_nonzero(counts > 1), len(lengths)), -1, np.int16)
    ranks[hash_ids, rows[positions]] = positions - offsets[rows[positions]]
    return ranks, np.split(hash_ids, np.searchsorted(positions, offsets[1:-1]))


def _make_overlap_counter(texts: pa.ChunkedArray, shingle_words: int):
    """Return a function that counts the shingles a row shares with each candidate.

    Shingles are compared by text rather than by hash.
    """
    vocabulary = defaultdict(count().__next__)

    @cache
    def encode_shingles(row: int) -> np.ndarray:
        shingles = shingle_set(texts[row].as_buffer().to_pybytes(), shingle_words)
        return np.fromiter(
            map(vocabulary.__getitem__, shingles), np.int32, len(shingles)
        )

    def count_overlaps(row: int, candidates: np.ndarray) -> np.ndarray:
        query_ids = encode_shingles(row)
        other_ids = [encode_shingles(i) for i in candidates.tolist()]
        in_query = np.zeros(len(vocabulary), bool)
        in_query[query_ids] = True
        starts = sizes_to_offsets([len(ids) for ids in other_ids])[:-1]
        return np.add.reduceat(
            in_query[np.concatenate(other_ids)], starts, dtype=np.int64
        )

    return count_overlaps

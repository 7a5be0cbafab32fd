"""Hamming distance search using the general pigeonhole principle (Qin et al., "GPH", 2018).

Split 64 bits into m partitions and assign thresholds of at least -1 that sum to d - m + 1. Two
fingerprints within Hamming distance d are then within the threshold in at least one partition. Any
such allocation finds every neighbor, so each fingerprint uses its own lowest-cost allocation: high
thresholds for selective partitions, and -1 (skip the partition) for those with many candidates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.functions.sql import columns
from feedmill.llm.batches import sizes_to_offsets, chunk_by_size, concat_ranges
from feedmill.llm.totals import sum_batch_counts
from feedmill.operators.clusters import find_min_reachable_nodes
from feedmill.operators.lookup import join_lookup
from feedmill.sinks.folders import StagingArea

# Approximate cost of shuffling one probe, measured in fingerprint comparisons.
_PROBE_COST = 200
# Candidate counts are estimated from exact histograms over up to this many bits of a partition.
_HISTOGRAM_BITS = 11
# Number of rows or pairs a task expands at a time.
_CHUNK_SIZE = 2**20
# A fingerprint can fan out to hundreds of probes, so size tasks by probe count, not input rows.
_TASK_PROBES = 2**23

TILE_ROWS = 1024

Bits = list[int]


@dataclass(frozen=True)
class ThresholdAllocator:
    """Allocates thresholds. Its size is independent of the data, under 1 MB for typical distances."""

    partitions: list[Bits]
    max_distance: int
    total: int
    # For each chunk of each partition: the fraction of fingerprints at a given distance from a
    # given value, indexed by [distance, value].
    shares: list[list[np.ndarray]]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe plus candidate costs, indexed by [partition, threshold + 1, fingerprint]."""
        num_levels = self.max_distance + 1
        costs = np.zeros((len(self.partitions), num_levels + 1, len(fingerprints)))
        for cost, bits, tables in zip(costs, self.partitions, self.shares):
            candidate_counts = np.zeros((num_levels, len(fingerprints)))
            candidate_counts[0] = self.total
            for chunk, table in zip(_split_bits(bits), tables):
                mass = table[:, _gather_bits(fingerprints, chunk)]
                candidate_counts = np.array(
                    [
                        (candidate_counts[: d + 1] * mass[d::-1]).sum(0)
                        for d in range(num_levels)
                    ]
                )
            probe_counts = np.array(
                [[float(comb(len(bits), d))] for d in range(num_levels)]
            )
            cost[1:] = np.cumsum(candidate_counts + _PROBE_COST * probe_counts, axis=0)
        return costs

    def entries(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entries, and a probe for every key within its thresholds."""
        for batch in batches:
            fingerprints = _unsigned_fingerprints(batch)
            thresholds = optimize_thresholds(self.costs(fingerprints))
            for partition, bits in enumerate(self.partitions):
                yield from _generate_bucket_keys(
                    fingerprints, partition, bits, 0, is_probe=False
                )
                for distance in range(thresholds[partition].max(initial=-1) + 1):
                    queries = fingerprints[thresholds[partition] >= distance]
                    yield from _generate_bucket_keys(
                        queries, partition, bits, distance, is_probe=True
                    )


def hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    stage: StagingArea,
    partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `(node, root)` edges between distinct `fingerprint`s that form the same connected
    components as all pairs within `max_distance`.

    Skewed buckets are salted into tiles of about `tile_rows` probes by `tile_rows` index entries to
    spread them across tasks. Each task returns a spanning forest of its verified pairs rather than
    every pair.
    """
    allocator = fit_allocator(fingerprints, max_distance, partitions)
    schema = "part INT, key BIGINT, is_probe BOOLEAN, fingerprint BIGINT"
    estimated_probes = allocator.total * _uniform_probe_count(
        len(allocator.partitions), max_distance
    )
    min_tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(min_tasks, estimated_probes // _TASK_PROBES)
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_tasks, "fingerprint"
    )
    entries = repartitioned.mapInArrow(allocator.entries, schema)
    slice_count_cols = columns(
        probe_slices=f"ceil(count_if(is_probe) / {tile_rows})",
        index_slices=f"ceil(count_if(NOT is_probe) / {tile_rows})",
    )
    bucket_sizes = entries.groupBy("part", "key").agg(*slice_count_cols)
    skewed_buckets = stage(
        bucket_sizes.filter("greatest(probe_slices, index_slices) > 1")
    )
    salt = "pmod(xxhash64(fingerprint), greatest(IF(is_probe, probe_slices, index_slices), 1))"
    other_side_salts = (
        "sequence(0L, greatest(IF(is_probe, index_slices, probe_slices), 1) - 1)"
    )
    salted = join_lookup(entries, skewed_buckets, ["part", "key"]).select(
        "*", *columns(own=salt, other=f"explode({other_side_salts})")
    )
    tile_cols = columns(
        row="IF(is_probe, own, other)", column="IF(is_probe, other, own)"
    )
    aggregations = columns(
        probes="collect_list(fingerprint) FILTER (WHERE is_probe)",
        indexed="collect_list(fingerprint) FILTER (WHERE NOT is_probe)",
    )
    tiles = (
        salted.groupBy("key", "part", *tile_cols)
        .agg(*aggregations)
        .select("probes", "indexed")
    )
    candidate_tiles = tiles.filter("array_max(probes) > array_min(indexed)")
    return candidate_tiles.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "node BIGINT, root BIGINT",
    )


def fit_allocator(
    fingerprints: DataFrame, max_distance: int, partitions: int | None = None
) -> ThresholdAllocator:
    """Fit an allocator by partitioning the bits and building histograms over all fingerprints."""
    fingerprints = fingerprints.select("fingerprint")

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = (
            _unsigned_fingerprints(batch)[:, None] >> np.arange(64, dtype=np.uint64) & 1
        ).astype(float)
        return np.append(bits.T @ bits, len(batch)).astype(np.int64)

    *cooccurrences, total = sum_batch_counts(
        fingerprints, count_cooccurrences, 64 * 64 + 1
    ).tolist()
    joint_probs = np.reshape(cooccurrences, (64, 64)) / max(total, 1)
    groups = group_bits(joint_probs, partitions or partition_count(total, max_distance))
    chunks = [chunk for bits in groups for chunk in _split_bits(bits)]
    *offsets, num_bins = sizes_to_offsets(
        [2 ** len(chunk) for chunk in chunks]
    ).tolist()

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        bin_indices = [
            offset + _gather_bits(_unsigned_fingerprints(batch), chunk)
            for offset, chunk in zip(offsets, chunks)
        ]
        return np.bincount(np.concatenate(bin_indices), minlength=num_bins)

    histograms = iter(
        np.split(
            sum_batch_counts(fingerprints, compute_histograms, num_bins)
            / max(total, 1),
            offsets[1:],
        )
    )
    mass_tables = [
        [_mass_by_distance(next(histograms), max_distance) for _ in _split_bits(bits)]
        for bits in groups
    ]
    return ThresholdAllocator(groups, max_distance, total, mass_tables)


def partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost. Larger inputs favor
    fewer, wider partitions, which need more probes but produce far fewer candidates."""

    def estimate_cost(count: int) -> float:
        return _uniform_probe_count(count, max_distance) * (
            _PROBE_COST + num_fingerprints / 2 ** (64 // count)
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def group_bits(joint_probs: np.ndarray, num_partitions: int) -> list[Bits]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    `joint_probs[i, j]` is the fraction of fingerprints with both bits i and j set. Keeping
    correlated bits together confines skew to a few partitions, which the allocator can then avoid.
    """
    means = np.diag(joint_probs)
    stddevs = np.sqrt(means * (1 - means)).clip(1e-9)
    abs_correlation = np.abs(
        (joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs)
    )
    unassigned, groups = list(range(64)), []
    for partition in range(num_partitions):
        group = []
        while len(group) < (64 + partition) // num_partitions:
            scores = abs_correlation[np.ix_(group or unassigned, unassigned)].sum(0)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def optimize_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the thresholds that minimize `ThresholdAllocator.costs` for each fingerprint.

    Uses dynamic programming, vectorized over fingerprints. A partition with threshold t consumes
    t + 1 of the d + 1 units that must be allocated.
    """
    num_partitions, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(num_levels)
        ]
        choices.append(np.array([option.argmin(0) for option in options]))
        min_costs = np.array([option.min(0) for option in options])
    units = np.zeros((num_partitions, num_fingerprints), np.int64)
    units[0] = num_levels - 1
    for partition in range(num_partitions - 1, 0, -1):
        units[partition] = choices[partition - 1][units[0], np.arange(num_fingerprints)]
        units[0] -= units[partition]
    return units - 1


def _uniform_probe_count(partitions: int, max_distance: int) -> int:
    """Return the probe count per fingerprint when thresholds are allocated as evenly as possible."""
    thresholds = (
        (max_distance - partition) // partitions for partition in range(partitions)
    )
    return sum(
        comb(64 // partitions, distance)
        for threshold in thresholds
        for distance in range(threshold + 1)
    )


def _mass_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the histogram mass at each exact Hamming distance from each value, indexed by
    [distance, value]. The table is built one bit at a time."""
    table = np.zeros((max_distance + 1, len(histogram)))
    table[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        table[1:] += table[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return table


def _generate_bucket_keys(
    fingerprints: np.ndarray, partition: int, bits: Bits, distance: int, is_probe: bool
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint under every key obtained by flipping exactly `distance` of `bits`."""
    flip_masks = np.array(
        [_bit_mask(flipped_bits) for flipped_bits in combinations(bits, distance)],
        np.uint64,
    )
    for chunk in chunk_by_size(
        np.full(len(fingerprints), len(flip_masks)), _CHUNK_SIZE
    ):
        keys = (
            (fingerprints[chunk, None] & np.uint64(_bit_mask(bits))) ^ flip_masks
        ).ravel()
        yield pa.record_batch(
            {
                "part": np.full(len(keys), partition, np.int32),
                "key": keys.view(np.int64),
                "is_probe": np.full(len(keys), is_probe),
                "fingerprint": fingerprints[chunk]
                .repeat(len(flip_masks))
                .view(np.int64),
            }
        )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probe_counts, index_counts = (
            column.value_lengths().to_numpy().astype(int) for column in batch.columns
        )
        for chunk in chunk_by_size(probe_counts * index_counts, _CHUNK_SIZE):
            probes, indexed = (
                column[chunk].flatten().to_numpy() for column in batch.columns
            )
            pair_counts = index_counts[chunk].repeat(probe_counts[chunk])
            starts = sizes_to_offsets(index_counts[chunk])[:-1].repeat(
                probe_counts[chunk]
            )
            left = probes.repeat(pair_counts)
            right = indexed[concat_ranges(starts, pair_counts)]
            # Every matching pair is found in both directions, so keep only one.
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (left > right) & (distances <= max_distance)
            nodes, endpoints = np.unique(
                [left[is_match], right[is_match]], return_inverse=True
            )
            roots = nodes[
                find_min_reachable_nodes(*endpoints.reshape(2, -1), len(nodes))
            ]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )


def _split_bits(bits: Bits) -> list[Bits]:
    return [
        chunk.tolist()
        for chunk in np.array_split(bits, ceil(len(bits) / _HISTOGRAM_BITS))
    ]


def _gather_bits(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into an integer."""
    return sum(
        (fingerprints >> bit & 1).astype(np.int64) << position
        for position, bit in enumerate(bits)
    )


def _bit_mask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)

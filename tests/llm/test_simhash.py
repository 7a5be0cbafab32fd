import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from feedmill.llm import pigeonhole, queries
from feedmill.llm.corpus import read_corpus
from feedmill.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from feedmill.llm.storage import workspace
from feedmill.operators.clusters import find_connected_components
from tests.llm import support
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    create_df,
    reference_components,
    prose,
)


def reference_simhash(text):
    words = [
        re.sub("[A-Z]", lambda match: match[0].lower(), word)
        for word in support.split_words(text)
    ]
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def generate_skewed_fingerprints(rng):
    """Generate a dense cluster, a long chain, and random values that share their low 24 bits."""

    def flip_random_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        flip_random_bits(centre, range(0, 64, 3), rng.randint(1, 7)) for _ in range(250)
    ]
    for _ in range(80):
        chain.append(
            flip_random_bits(chain[-1], range(64), rng.choice([1, 3, 4, 4, 4, 4, 5]))
        )
    low_bit_collisions = [rng.getrandbits(40) << 24 for _ in range(300)]
    return sorted(
        set(
            map(
                signed, [0, 15, 2**63, 2**64 - 1, *cluster, *chain, *low_bit_collisions]
            )
        )
    )


@pytest.mark.parametrize(
    "text", [*support.EDGE_CASE_TEXTS, "a b c d e " * 15_000], ids=lambda _: ""
)
def test_simhash_matches_reference(text):
    assert simhash((text or "").encode(), 4) == signed(reference_simhash(text))


@pytest.mark.parametrize(
    ("max_distance", "partitions"), [(4, None), (4, 2), (4, 3), (0, None)]
)
def test_hamming_search_components_match_all_pairs_comparison(
    harsh_spark, max_distance, partitions
):
    values = generate_skewed_fingerprints(random.Random(1))
    fingerprints_df = create_df(harsh_spark, "fingerprint BIGINT", zip(values))
    with workspace(harsh_spark) as stage:
        edges_df = pigeonhole.hamming_edges(
            fingerprints_df, max_distance, stage, partitions, tile_rows=32
        )
        actual = dict(find_connected_components(stage(edges_df), stage).collect())
    expected = reference_components(
        values, lambda a, b: hamming_distance(a, b) <= max_distance
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    fingerprints_df = create_df(spark, "fingerprint BIGINT", zip(range(1024)))
    with workspace(spark) as stage:
        assert pigeonhole.hamming_edges(fingerprints_df, 4, stage).count() < 20 * 1024


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(1) ** 3
    costs[:, 0] = 0
    thresholds = pigeonhole.optimize_thresholds(costs)
    assert (thresholds.sum(0) == 4 - 3 + 1).all()
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for i in range(50):
        min_cost = min(
            costs[range(3), allocation, i].sum() for allocation in valid_allocations
        )
        assert costs[range(3), thresholds[:, i] + 1, i].sum() == pytest.approx(min_cost)


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    rng = random.Random(2)
    correlated_mask = sum(1 << bit for bit in range(1, 64, 4))
    values = [
        rng.getrandbits(64) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(20_000)
    ]
    fingerprints_df = create_df(spark, "fingerprint BIGINT", zip(map(signed, values)))
    allocator = pigeonhole.fit_allocator(fingerprints_df, 4, partitions=4)
    assert sorted(allocator.partitions[0]) == list(range(1, 64, 4))
    costs = allocator.costs(np.array(values[:100], np.uint64))
    assert (pigeonhole.optimize_thresholds(costs)[0] == -1).all()


def test_bit_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.partition_count(10**power, 4) for power in (3, 8, 11)] == [
        4,
        3,
        2,
    ]


def test_query_matches_brute_force(spark):
    docs_by_id = collect_by_id(
        read_corpus(spark, support.get_sample_data_dir(), "documents")
    )
    fingerprints = {
        doc_id: reference_simhash(row.text) for doc_id, row in docs_by_id.items()
    }
    component_ids = reference_components(
        sorted(fingerprints),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4,
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(queries.near_duplicates(spark, support.get_sample_data_dir()).collect())
        == expected
    )
    assert len(set(component_ids.values())) < len(component_ids)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(harsh_spark):
    rng = random.Random(3)
    long_text = prose(rng, 3000)
    short_text = prose(rng, 30)
    unique_text = prose(rng, 30)
    rows = [
        (7, long_text),
        (7, long_text),
        (None, long_text),
        (9, apply_random_edits(rng, long_text)),
        (7, short_text),
        (None, unique_text),
    ]
    docs_df = create_df(
        harsh_spark, "doc_id BIGINT, text STRING", [*rows, (4, None), (5, " ")]
    )
    docs_df = support.with_conflicting_columns(
        docs_df, "fingerprint", "document", "first"
    )
    groups = near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    expected = [(7, 7), (7, 7), (None, 7), (9, 7), (7, 7), (None, None), (4, 4), (5, 4)]
    assert sorted(map(tuple, groups), key=str) == sorted(expected, key=str)
    expected_deduplicated = [
        (7, long_text),
        (7, short_text),
        (None, unique_text),
        (4, None),
    ]
    assert sorted(
        map(tuple, drop_near_duplicates(docs_df).collect()), key=str
    ) == sorted(
        [(*row, "mine", "mine", "mine") for row in expected_deduplicated], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []

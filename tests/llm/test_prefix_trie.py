"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from feedmill.llm import prefix_trie
from feedmill.llm.prefix_trie import build_trie, with_ends_digest, with_last_turn
from tests.llm import support
from tests.llm.support import create_df

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
METRIC_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
]
METRIC_COLUMNS += ["saved_tokens", "ends_sha256"]


def get_turn_sequences(rows):
    """Map each conversation ID to its ordered list of `(role, text)` turns."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def reference_trie(sequences):
    """Compute the expected `METRIC_COLUMNS` for every node by enumerating all prefixes."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (len(ids) - 1) * len(
                support.split_words(node and node[-1][1])
            )
    metrics = Counter()
    for node, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(member_id)
            for member_id in ids
            if len(sequences[member_id]) == len(node)
        )
        position = (ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None)
        totals = (len(ids), child_counts[node], leaf_counts[node], saved_tokens[node])
        metrics[
            *position, *totals, hashlib.sha256(terminal_ids.encode()).hexdigest()
        ] += 1
    return metrics


def collect_trie_metrics(trie):
    return Counter(map(tuple, with_ends_digest(trie).select(*METRIC_COLUMNS).collect()))


def generate_branching_rows(rng):
    """Generate conversations with sparse IDs that branch from earlier ones at random depths."""
    messages = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("yes", "no way", "a b c")
    ]
    sequences = [rng.choices(messages, k=32)]
    for _ in range(150):
        prefix = rng.choice(sequences)[: rng.randint(1, 33)]
        sequences.append(prefix + rng.choices(messages, k=rng.choice([0, 0, 1, 5])))
    ids = rng.sample(range(-(10**6), 10**6), len(sequences) + 80)
    sequences += [sequences[3]] * 80
    return [
        (conv_id, 10 * i, *message)
        for conv_id, turns in zip(ids, sequences)
        for i, message in enumerate(turns)
    ]


@pytest.mark.parametrize("section_turns", [4, prefix_trie.SECTION_TURNS])
def test_trie_matches_brute_force(harsh_spark, monkeypatch, section_turns):
    monkeypatch.setattr(prefix_trie, "SECTION_TURNS", section_turns)
    rows = generate_branching_rows(random.Random(0))
    trie = build_trie(create_df(harsh_spark, SCHEMA, rows))
    assert collect_trie_metrics(trie) == reference_trie(get_turn_sequences(rows))


def test_handles_nulls_ties_duplicate_rows_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    rows = [(1, None, None, "a"), (1, 0, "u", None), (2, 5, "", "a"), (2, 6, "u", "")]
    rows += [
        (3, 1, "u", "b"),
        *[(3, 1, "u", "a")] * 2,
        (4, 0, "ua", ""),
        (5, 0, "u", "a"),
    ]
    rows += [
        (6, 0, "u", long_text),
        (7, 0, "u", long_text),
        (8, 0, "u", f"{long_text}!"),
    ]
    rows += [
        (10 + i % 2, i // 2, "u", text)
        for i, text in enumerate(support.EDGE_CASE_TEXTS[:6])
    ]
    turns_df = support.with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "DEPTH", "node", "_seq"
    )
    trie = build_trie(turns_df, create_df(spark, "conv_id BIGINT", [(0,), (0,), (1,)]))
    assert collect_trie_metrics(trie) == reference_trie(
        get_turn_sequences(rows) | {0: []}
    )
    path_df = (
        with_last_turn(trie.nodes, turns_df).filter("conv_id = 3").orderBy("depth")
    )
    assert path_df.select("role", "text").collect() == [
        ("u", "a"),
        ("u", "a"),
        ("u", "b"),
    ]


def test_null_ids_form_one_conversation_and_token_count_is_configurable(spark):
    rows = [
        (None, 0, "u", "abc"),
        (None, 1, "a", "d"),
        (None, 2, "u", "e"),
        (7, 0, "u", "abc"),
    ]
    nodes_df = build_trie(
        create_df(spark, SCHEMA, rows), token_count="length(text)"
    ).nodes
    result_df = nodes_df.orderBy("depth").select(
        "conv_id", "n_convs", "n_leaves", "saved_tokens"
    )
    assert result_df.collect() == [
        (7, 2, 1, 3),
        (7, 2, 1, 3),
        (None, 1, 1, 0),
        (None, 1, 1, 0),
    ]


def test_empty_turns_produce_at_most_a_root_node(spark):
    turns_df = create_df(spark, SCHEMA, [])
    assert not collect_trie_metrics(build_trie(turns_df))
    root_only_trie = build_trie(turns_df, create_df(spark, "conv_id BIGINT", [(4,)]))
    assert collect_trie_metrics(root_only_trie) == reference_trie({4: []})

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmill.llm import queries
from feedmill.llm.corpus import read_corpus
from feedmill.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from feedmill.llm.packing_plan import SumIndex, plan_sequences
from feedmill.llm.tokens import tokenizer_file
from tests.llm import support
from tests.llm.support import documents, create_df, prose

lengths = st.lists(st.integers(1, 30), max_size=25)


def reference_pieces(rows, capacity):
    """Yield `(doc_id, piece, start, length, ids_crc32)` for each piece of `(doc_id, text)` rows."""
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), zlib.crc32(
                piece_tokens
            )


def count_gapless_sequences(packed_rows, capacity):
    seq_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


def expand_plan(plan):
    expanded = (
        [length for length, count in pattern.runs for _ in range(count)]
        for pattern in plan
    )
    return sorted(
        sequence
        for sequence, pattern in zip(expanded, plan)
        for _ in range(pattern.sequences)
    )


@settings(deadline=None, database=None)
@given(lengths, lengths)
def test_sum_index_fills_gap_with_fewest_available_pieces(pieces, gaps):
    index = SumIndex(Counter(pieces), 30)
    for gap in gaps:
        subset_sizes = [
            k
            for k in (1, 2, 3)
            if any(sum(subset) == gap for subset in combinations(pieces, k))
        ]
        complement = index.take_complement(gap)
        assert (len(complement), sum(complement)) == (
            (subset_sizes[0], gap) if subset_sizes else (0, 0)
        )
        for length in complement:
            pieces.remove(length)


@settings(deadline=None, database=None)
@given(lengths, st.integers(1, 7))
def test_plan_uses_each_piece_once_and_has_no_mergeable_sequences(pieces, copies):
    sequences = expand_plan(plan_sequences(Counter(pieces * copies), 30))
    assert Counter(length for sequence in sequences for length in sequence) == Counter(
        pieces * copies
    )
    loads = sorted(map(sum, sequences))
    assert all(load <= 30 for load in loads) and (
        len(loads) < 2 or loads[0] + loads[1] > 30
    )


def test_exact_complements_use_fewer_sequences_than_best_fit():
    assert expand_plan(plan_sequences(Counter([5, 4, 3, 3, 3, 2]), 10)) == [
        [4, 3, 3],
        [5, 3, 2],
    ]


def test_residual_piece_is_assigned_by_best_fit():
    assert expand_plan(plan_sequences(Counter([60, 80, 95, 15]), 100)) == [
        [60],
        [80, 15],
        [95],
    ]


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    sizes = np.random.default_rng(0).lognormal(6.4, 1, 10**6).astype(int) % 4096 + 1
    counts = {
        size: count * 10_007 + size for size, count in Counter(sizes.tolist()).items()
    }
    plan = plan_sequences(counts, 4096)
    lower_bound = sum(size * count for size, count in counts.items()) / 4096
    assert sum(len(pattern.runs) for pattern in plan) < 10 * 4096
    assert sum(pattern.sequences for pattern in plan) < 1.001 * lower_bound


def test_query_packs_all_pieces_with_near_optimal_sequence_count(spark):
    packed_rows = queries.packed_pieces(spark, support.get_sample_data_dir()).collect()
    docs_df = read_corpus(spark, support.get_sample_data_dir(), "documents").select(
        "doc_id", "text"
    )
    assert sorted(row[:5] for row in packed_rows) == sorted(
        reference_pieces(docs_df.collect(), 4096)
    )
    assert (
        count_gapless_sequences(packed_rows, 4096)
        <= ceil(sum(r.length for r in packed_rows) / 4096) + 1
    )


def test_assembly_preserves_pieces_with_edge_case_rows_and_skewed_lengths(harsh_spark):
    texts = [
        *support.EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(random.Random(0), 900),
        *["a b"] * 300,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    docs_df = support.with_conflicting_columns(
        create_df(harsh_spark, "doc_id BIGINT, text STRING", rows), "length"
    )
    pieces_df = split_into_pieces(
        docs_df, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=64
    )
    packed_df = pack_pieces(
        support.with_conflicting_columns(pieces_df, "rank", "size", "offset"), 64
    )
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_pieces(rows, 64)
    )
    sequences = support.collect_by_id(assemble_sequences(packed_df), "sequence_id")
    assert len(sequences) == count_gapless_sequences(packed_rows, 64)
    for row in packed_rows:
        assert sequences[row.sequence_id].ids[row.offset :][: row.length] == row.ids
        assert row.rank == "mine"


def test_invalid_lengths_get_null_sequence_id(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)]
    packed_df = pack_pieces(
        create_df(spark, "doc_id BIGINT, piece INT, length BIGINT", rows), 10
    )
    assert [row.sequence_id for row in packed_df.orderBy("doc_id").collect()] == [
        None,
        None,
        None,
        0,
    ]


def test_empty_input_returns_no_rows(spark):
    assert queries.pack_documents(documents(spark, [])).collect() == []

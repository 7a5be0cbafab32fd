import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedmill.llm import queries
from feedmill.llm.alignment import (
    align_tokens,
    count_links,
    group_labels,
    with_link_scores,
)
from feedmill.llm.corpus import read_corpus
from feedmill.llm.spelled_tokens import load_tokenizer_adapter
from feedmill.llm.tokens import tokenizer_file
from tests.llm import support
from tests.llm.support import documents, create_df, prose

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
ODD_TEXTS = [
    *support.EDGE_CASE_TEXTS,
    "a<|endoftext|>b <s></s><unk><0x41>",
    "low▁bar",
    " ",
    "a   b ",
]
ALPHABET = "aeHt  \n\t.,'s1é日😀▁ <>|\x00"


@cache
def libraries():
    byte_level = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[0]))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=tokenizer_file(TOKENIZER_FILES[1])
    )


@cache
def spellers():
    return [
        load_tokenizer_adapter(Path(tokenizer_file(name)).read_bytes())
        for name in TOKENIZER_FILES
    ]


def reference_groups(text):
    """Encode the full text with both tokenizers and group token IDs at shared byte boundaries."""
    if not text:
        return []
    byte_level, sp_model = libraries()
    a_encoding = byte_level.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_model.encode(text)
    b_token_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, sp_model.id_to_piece(b_ids))
    ]
    if (
        b"".join(b_token_bytes) != f" {text}".encode()
        or byte_level.decode(a_encoding.ids, False) != f" {text}"
    ):
        return []
    ids_by_end_offset = [
        dict(zip(accumulate(map(len, tokens)), ids))
        for tokens, ids in ((a_encoding.tokens, a_encoding.ids), (b_token_bytes, b_ids))
    ]
    groups, group = [], ([], [])
    for end in sorted(ids_by_end_offset[0].keys() | ids_by_end_offset[1].keys()):
        for token_ids, side in zip(group, ids_by_end_offset):
            token_ids += [side[end]] if end in side else []
        if all(end in side for side in ids_by_end_offset):
            groups.append(group)
            group = ([], [])
    return groups


def reference_summaries(rows):
    doc_groups = [(doc_id, reference_groups(text)) for doc_id, text in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(link_counts.most_common())}
    for doc_id, groups in doc_groups:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(link_counts[link] == max_counts[link[1]] for link in links),
            sum(link_counts[link] for link in links),
            hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(ALPHABET, min_size=1) | st.text(min_size=1), min_size=1, max_size=4
    )
)
def test_tokenizer_adapters_match_full_text_encoding(texts):
    byte_level, sp_model = libraries()
    byte_level_ids = [
        byte_level.encode(f" {text}", add_special_tokens=False).ids for text in texts
    ]
    for adapter, expected in zip(
        spellers(), (byte_level_ids, sp_model.encode(texts, num_threads=1))
    ):
        ids, offsets = adapter.encode(pa.array([f" {text}" for text in texts]))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected
    assert spellers()[1].cuts_texts


@settings(deadline=None, database=None)
@given(st.sets(st.integers(1, 59)), st.sets(st.integers(1, 59)))
def test_groups_end_at_shared_token_boundaries(a_ends, b_ends):
    end_offsets = [sorted({*ends, 60}) for ends in (a_ends, b_ends)]
    for ends, labels in zip(end_offsets, group_labels(*map(np.array, end_offsets))):
        assert labels.tolist() == [
            sum(boundary < end for boundary in a_ends & b_ends) for end in ends
        ]


def test_long_chain_of_overlapping_tokens_forms_one_group():
    a_ends, b_ends = (
        np.append(np.arange(start, 99_999, 2), 100_000) for start in (1, 2)
    )
    assert not np.concatenate(group_labels(a_ends, b_ends)).any()


def test_query_matches_brute_force(spark, small_tables):
    docs = (
        read_corpus(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    result_df = queries.token_alignments(spark, small_tables)
    assert sorted(result_df.collect()) == sorted(reference_summaries(docs))
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(harsh_spark, tmp_path):
    rows = [*enumerate(ODD_TEXTS)] * 2 + [(None, prose(random.Random(0), 200_000))]
    tables = support.write_documents(harsh_spark, tmp_path, rows)
    actual = queries.token_alignments(harsh_spark, tables).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_summaries(rows))
    assert {row.doc_id for row in actual if not row.n_a} == {
        0,
        1,
        ODD_TEXTS.index("low▁bar"),
    }


def test_tokenizers_can_be_swapped_and_conflicting_columns_are_replaced(spark):
    text = "Straße 1234 unbelievable"
    files = list(map(tokenizer_file, reversed(TOKENIZER_FILES)))
    docs_df = support.with_conflicting_columns(
        documents(spark, [text]), "A_IDS", "link"
    )
    (row,) = align_tokens(docs_df, *files).collect()
    groups = reference_groups(text)
    assert (
        row.a_ids == [token_id for _, b in groups for token_id in b]
        and row.link == "mine"
    )
    assert list(zip(row.b_sizes, row.a_sizes)) == [(len(a), len(b)) for a, b in groups]


def test_tied_links_all_rank_best_and_unseen_links_score_zero(spark):
    schema = (
        "a_ids ARRAY<INT>, b_ids ARRAY<INT>, a_sizes ARRAY<INT>, b_sizes ARRAY<INT>"
    )
    corpus_df = create_df(
        spark, schema, [([1, 1, 2, 2, 9, 3], [7] * 5, [1, 1, 1, 1, 2], [1] * 5)]
    )
    counts_df = count_links(corpus_df)
    assert sorted(counts_df.collect()) == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
    ]
    held_out_df = create_df(spark, schema, [([2, 3, 4], [7] * 3, [1] * 3, [1] * 3)])
    scored_df = with_link_scores(
        support.with_conflicting_columns(held_out_df, "N_BEST"), counts_df
    )
    assert scored_df.select("n_links", "n_best", "count_sum").collect() == [(3, 1, 3)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    tables = support.write_documents(spark, tmp_path, [])
    assert queries.token_alignments(spark, tables).collect() == []


def test_corpus_without_tokens_returns_zero_counts(spark, tmp_path):
    tables = support.write_documents(spark, tmp_path, [(1, None)])
    assert queries.token_alignments(spark, tables).collect() == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]

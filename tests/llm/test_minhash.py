import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from feedmill.llm import minhash, queries
from feedmill.llm.bottom_k import Sketcher
from feedmill.llm.corpus import read_corpus
from feedmill.llm.minhash import jaccard_groups
from tests.llm import support
from tests.llm.support import documents, apply_random_edits, create_df, prose

ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def shingles(text, width=3):
    words = support.split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def reference_groups(texts, width=3, threshold_pct=85):
    """Compute the expected rows by all-pairs comparison, using each text's index as its ID."""
    sets = [shingles(text, width) for text in texts]

    def is_similar(left, right):
        overlap = len(sets[left] & sets[right])
        return overlap and 100 * overlap >= threshold_pct * (
            len(sets[left]) + len(sets[right]) - overlap
        )

    component_ids = support.reference_components(range(len(texts)), is_similar)
    return [
        (i, len(shingle_set), component_ids[i], component_ids[i] == i)
        for i, shingle_set in enumerate(sets)
    ]


def generate_edge_case_texts(rng):
    """Generate clustered and chained edits near the threshold, plus texts sharing only a passage."""
    base_text = prose(rng, 200)
    chain = [prose(rng, 400)]
    passage = prose(rng, 150)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], rng.randint(6, 13)))
    cluster = [
        apply_random_edits(rng, base_text, rng.randint(0, 9)) for _ in range(120)
    ]
    overlapping = [f"{prose(rng, rng.randint(5, 60))} {passage}" for _ in range(60)]
    short_texts = [
        prose(rng, count) for count in (4, 20, 40, 126, 131) for _ in range(6)
    ]
    short_texts += [
        apply_random_edits(rng, text, 1 + len(text) // 300) for text in short_texts
    ]
    texts = [
        *chain,
        *cluster,
        *overlapping,
        *short_texts,
        base_text.upper(),
        *support.EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("seed", "cell_shingles"), [(0, minhash.CELL_SHINGLES), (1, 6000)]
)
def test_groups_match_all_pairs_comparison(harsh_spark, seed, cell_shingles):
    texts = generate_edge_case_texts(random.Random(seed))
    groups_df = jaccard_groups(
        documents(harsh_spark, texts), 3, 0.85, cell_shingles=cell_shingles
    )
    assert sorted(groups_df.collect()) == reference_groups(texts)


def test_query_matches_brute_force(spark, small_tables):
    docs = sorted(read_corpus(spark, small_tables, "documents").collect())
    expected = reference_groups([row.text for row in docs])
    assert sorted(queries.jaccard_duplicates(spark, small_tables).collect()) == [
        (docs[i].doc_id, size, docs[root].doc_id, is_kept)
        for i, size, root, is_kept in expected
    ]


def test_union_sketch_selects_candidate_pairs_for_verification():
    rng = random.Random(2)
    sketcher = Sketcher(3, Fraction(1, 2), 16)
    vars(sketcher)["least_shared"] = 12
    outcome_counts = Counter()
    for _ in range(200):
        text = prose(rng, 150)
        pair = pa.array([text, apply_random_edits(rng, text, 8)])
        pair_columns = {
            "group": [0, 1],
            "text": pair,
            "is_left": [True] * 2,
            "is_right": [True] * 2,
        }
        sketch_columns = sketcher.sketches(pair)
        left, right = map(set, sketch_columns["sketch"])
        is_candidate = len(left & right & set(sorted(left | right)[:16])) >= 12
        assert (
            len(sketcher.tile_links(pa.table(sketch_columns | pair_columns)))
            == is_candidate
        )
        outcome_counts[is_candidate] += 1
    assert min(outcome_counts[True], outcome_counts[False]) > 40


def test_large_group_is_resolved_without_all_pairs_tiling(spark, monkeypatch):
    rng = random.Random(3)
    assignment_counts = []
    get_tile_assignments = minhash._seats_of_open_tiles

    def spy_tile_assignments(*args):
        assignments_df = get_tile_assignments(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(minhash, "_seats_of_open_tiles", spy_tile_assignments)
    base_text = prose(rng, 300)
    passage = prose(rng, 60)
    texts = [apply_random_edits(rng, base_text) for _ in range(2000)]
    texts += [f"{passage} {prose(rng, 100)}" for _ in range(1000)]
    groups_df = jaccard_groups(documents(spark, texts), cell_shingles=20_000)
    assert groups_df.filter("kept").count() == 1001 and assignment_counts[0] < 500


def test_handles_ties_nulls_duplicate_rows_long_texts_and_conflicting_columns(
    harsh_spark,
):
    rng = random.Random(4)
    words = prose(rng, 22).split()
    long_text = prose(rng, 150_000)
    rows = [
        (doc_id, " ".join(words[:count]))
        for doc_id, count in ((1, 22), (2, 19), (3, 16))
    ]
    rows += [
        (None, long_text),
        *[(5, f"{long_text} more")] * 2,
        (6, None),
        (7, None),
        (None, "x"),
    ]
    docs_df = create_df(harsh_spark, "doc_id BIGINT, text STRING", rows)
    groups_df = jaccard_groups(
        support.with_conflicting_columns(docs_df, "KEPT", "document", "sketch"), 3, 0.85
    )
    assert Counter(map(tuple, groups_df.collect())) == {
        **dict.fromkeys([(1, 20, 1, True), (2, 17, 1, False), (3, 14, 3, True)], 1),
        **dict.fromkeys([(6, 0, 6, True), (7, 0, 7, True), (None, 1, None, True)], 1),
        (None, 149_998, 5, False): 1,
        (5, 149_999, 5, True): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []

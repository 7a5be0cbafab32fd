import random

import pytest
import regex
import xxhash

from feedmill.llm.winnowing import (
    format_fingerprint,
    jaccard_similarity,
    matches,
    with_fingerprint,
)
from tests.llm import support
from tests.llm.support import collect_by_id, documents, create_df, prose


def rotate_left(value, bits):
    return (value << bits | value >> (64 - bits)) % 2**64


def reference_winnowing(text, gram, window):
    normalized = regex.sub(r"([぀-ヿ㐀-鿿])", r"\1 ", (text or "").lower())
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", normalized)
    hashes = []
    for start in range(max(len(words) - gram + 1, 1) if words else 0):
        value = 0
        for word in words[start : start + gram]:
            value = rotate_left(value, 1) ^ xxhash.xxh64_intdigest(word.encode(), 42)
        hashes.append(value - (value >> 63 << 64))
    starts = range(max(len(hashes) - window + 1, 1) if hashes else 0)
    windows = (range(len(hashes))[start : start + window] for start in starts)
    selected = {min(positions, key=lambda i: (hashes[i], -i)) for positions in windows}
    return [(i, hashes[i]) for i in sorted(selected)]


def fingerprint_pairs(spark, pairs):
    df = create_df(
        spark, "doc_id INT, a STRING, b STRING", [(i, *p) for i, p in enumerate(pairs)]
    )
    return with_fingerprint(with_fingerprint(df, "a", into="a"), "b", into="b")


@pytest.mark.parametrize(("gram", "window"), [(5, 8), (1, 1), (2, 40), (63, 3)])
def test_rolling_hashes_and_window_minima_match_reference(spark, gram, window):
    rng = random.Random(gram)
    texts = [prose(rng, count) for count in (4, 5, 6, 12, 13, 36, 37, 38, 69, 20_000)]
    texts += [*support.EDGE_CASE_TEXTS, "la " * 50, "tick tock " * 40]
    actual = collect_by_id(
        with_fingerprint(documents(spark, texts), gram=gram, window=window)
    )
    for doc_id, text in enumerate(texts):
        assert list(map(tuple, actual[doc_id].fingerprint)) == reference_winnowing(
            text, gram, window
        )


def test_ties_resolve_to_rightmost_hash(spark):
    (row,) = with_fingerprint(documents(spark, ["la " * 15])).collect()
    assert [entry.position for entry in row.fingerprint] == [7, 8, 9, 10]


def test_shared_twelve_word_passages_match_at_correct_offsets(spark):
    rng = random.Random(0)
    offset_pairs = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(200)]
    passages = [prose(rng, 12) for _ in offset_pairs]
    pairs = [
        [f"{prose(rng, offset)} {passage} {prose(rng, 20)}" for offset in offsets]
        for offsets, passage in zip(offset_pairs, passages)
    ]
    actual = collect_by_id(
        fingerprint_pairs(spark, pairs).selectExpr("doc_id", matches("a", "b"))
    )
    for doc_id, (offset_a, offset_b) in enumerate(offset_pairs):
        assert actual[doc_id][1]
        assert all(
            0 <= pos_a - offset_a == pos_b - offset_b < 8
            for pos_a, pos_b in actual[doc_id][1]
        )


def test_jaccard_similarity_ignores_case_and_punctuation(spark):
    text = prose(random.Random(0), 400)
    pairs = [
        (text, text.upper().replace(" ", ", ")),
        (None, "?"),
        (text, ""),
        (text, text[:1300]),
    ]
    actual = collect_by_id(
        fingerprint_pairs(spark, pairs).selectExpr(
            "doc_id", jaccard_similarity("a", "b")
        )
    )
    assert [actual[i][1] for i in range(4)] == [1, 1, 0, pytest.approx(0.5, abs=0.1)]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    df = create_df(spark, "doc_id BIGINT, text STRING", [(None, "a b")] * 2)
    result_df = with_fingerprint(
        support.with_conflicting_columns(df, "Fingerprint", "_words", "_at")
    )
    ((_, value),) = reference_winnowing("a b", 5, 8)
    expected = [("mine", f"0:{value % 2**64:X}")] * 2
    assert (
        result_df.selectExpr("_at", format_fingerprint("fingerprint")).collect()
        == expected
    )
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = support.get_executed_plan(
        with_fingerprint(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not regex.search("Python|Arrow|Exchange", plan)

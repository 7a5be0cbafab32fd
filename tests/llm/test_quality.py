import random
import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import queries
from feedmill.llm.corpus import read_corpus
from feedmill.llm.quality import QualityRules, assess_quality
from feedmill.llm.suffix_array import lcp_array, suffix_array
from tests.llm import support
from tests.llm.support import collect_by_id, documents, create_df, prose, split_words


def repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    covered_positions = sorted(repeated_ngram_positions(words, 5))
    longest_repeat = 0
    for step in (2**power for power in reversed(range(len(words).bit_length()))):
        longest_repeat += (
            step if repeated_ngram_positions(words, longest_repeat + step) else 0
        )
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(covered_positions), lambda pair: pair[1] - pair[0]
        )
    ]
    covered_fraction = sum(len(words[i]) for i in covered_positions) / max(
        sum(map(len, words)), 1
    )
    n_repeat_words = len(repeated_ngram_positions(words, 8))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "longest_repeat": longest_repeat,
        "covered_fraction": covered_fraction,
        "repeated_spans": [(run[0][1], len(run)) for run in runs],
        "kept": not base_failed and covered_fraction <= 0.4 and longest_repeat <= 200,
    }


def assert_metrics_match(row, text):
    expected = reference_metrics(text)
    assert {column: row[column] for column in expected} == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    symbols = [*symbols, -1]
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_lengths = [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in zip(order, order[1:])
    ]
    assert suffix_array(np.array(symbols)).tolist() == order
    assert lcp_array(np.array(symbols), np.array(order)).tolist() == [0, *lcp_lengths]


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices(["a", "bb", "é\n"], k=rng.randint(1, 90)))
        for _ in range(150)
    ]
    texts = [
        *support.EDGE_CASE_TEXTS,
        *repetitive_texts,
        *repetitive_texts[:20],
        "la " * 40,
        "la " * 40,
    ]
    rows_by_id = collect_by_id(assess_quality(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert_metrics_match(rows_by_id[doc_id], text)


def test_query_matches_brute_force(spark, small_tables):
    rows_by_id = collect_by_id(queries.repetition_verdicts(spark, small_tables))
    for row in read_corpus(spark, small_tables, "documents").collect():
        assert_metrics_match(rows_by_id.pop(row.doc_id), row.text)
    assert not rows_by_id


def test_repetition_thresholds_reject_documents_that_pass_base_rules(spark):
    rng = random.Random(1)
    repeated_phrase = prose(rng, 6)
    passages = [prose(rng, 200), prose(rng, 201)]
    texts = [f"{passage} {prose(rng, 2000)} {passage}" for passage in passages]
    texts.append(" ".join(f"{repeated_phrase} {prose(rng, 3)}" for _ in range(20)))
    result_df = (
        assess_quality(documents(spark, texts))
        .orderBy("doc_id")
        .select("base_failed", "kept")
    )
    assert result_df.collect() == [(False, True), (False, False), (False, False)]
    lenient_rules = QualityRules(max_covered_fraction=0.9, max_longest_repeat=201)
    assert (
        assess_quality(documents(spark, texts), lenient_rules).filter("kept").count()
        == 3
    )


def test_handles_long_text_of_single_repeated_word(spark):
    (row,) = assess_quality(documents(spark, ["la " * 500_000])).drop("text").collect()
    assert (row.longest_repeat, row.repeated_spans) == (499_999, [(0, 500_000)])


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = create_df(spark, "doc_id BIGINT, text STRING", [(None, None)] * 2)
    result_df = assess_quality(
        support.with_conflicting_columns(docs_df, "KEPT", "n_words", "_lines", "a.b")
    )
    assert (
        result_df.select("kept", "n_words", "`a.b`").collect()
        == [(False, 0, "mine")] * 2
    )
    assert assess_quality(documents(spark, [])).collect() == []

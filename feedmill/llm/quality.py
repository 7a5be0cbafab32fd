"""Quality rules that reject short or repetitive documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.sql import let, literal
from feedmill.llm.batches import sizes_to_offsets, with_computed_columns
from feedmill.llm.corpus import TEXT
from feedmill.llm.suffix_array import repeat_lengths

_METRICS_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_repeat_words BIGINT, longest_repeat BIGINT,
    covered_fraction DOUBLE, repeated_spans ARRAY<STRUCT<start: BIGINT, length: BIGINT>>"""


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. All lengths are in words, delimited by ASCII whitespace."""

    min_words: int = 20
    # Window length, and the maximum percentage of words in windows that occur more than once.
    window_words: int = 8
    max_repeat_percent: int = 30
    # Minimum repeat length, and the maximum fraction of word characters such repeats may cover.
    min_repeat: int = 5
    max_covered_fraction: float = 0.4
    max_longest_repeat: int = 200


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measure repetition within each `text` using a suffix array, and add the `kept` flag.

    Also adds `n_words`, `word_chars`, `n_symbols` (count of `#*$%&|<>`), `n_dup_lines` (non-blank
    lines that duplicate an earlier line), `n_repeat_words` and `base_failed` (too few words, or too
    many in repeated windows). Maximal repeats determine `longest_repeat`, `repeated_spans` (their
    union, as 0-based word offset and length) and `covered_fraction`. Occurrences may overlap, and
    the first occurrence counts too. A value equal to its threshold passes.

    Null or empty text has all counts 0 and is rejected. Rows are evaluated independently without a
    shuffle, using about 150 bytes of memory per word. Duplicate rows are preserved, existing columns
    with the same names are overwritten, and empty input produces empty output.
    """
    with_metrics = with_computed_columns(
        docs, TEXT, lambda texts: _compute_metrics(texts, rules), _METRICS_SCHEMA
    )
    non_blank_pattern = literal(r"[^\x20\x09-\x0D]")
    lines = f"filter(split({TEXT}, {literal(chr(10))}), _line -> _line RLIKE {non_blank_pattern})"
    base_exprs = {
        "n_symbols": f"bigint(regexp_count({TEXT}, {literal('[#*$%&|<>]')}))",
        "n_dup_lines": let(
            "_lines", lines, "bigint(size(_lines) - size(array_distinct(_lines)))"
        ),
        "base_failed": f"""n_words < {rules.min_words}
            OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words""",
    }
    keep_condition = f"""NOT base_failed AND covered_fraction <= {rules.max_covered_fraction}
        AND longest_repeat <= {rules.max_longest_repeat}"""
    with_base_checks = with_metrics.withColumns(
        {column: F.expr(expr) for column, expr in base_exprs.items()}
    )
    return with_base_checks.withColumn("kept", F.expr(keep_condition))


def _compute_metrics(
    texts: pa.Array, rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    """Compute metrics for a batch of texts with one suffix array, using disjoint symbols per text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    n_words = np.bincount(text_indices, minlength=len(texts))
    word_offsets = sizes_to_offsets(n_words)
    char_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())

    symbols = text_indices * len(words) + words.dictionary_encode().indices.to_numpy()
    with_sentinels = np.insert(symbols, word_offsets[1:], -1 - np.arange(len(texts)))
    repeats = repeat_lengths(with_sentinels)[with_sentinels >= 0]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, repeats)

    def sum_by_text(
        starts: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices[starts], weights, len(texts)).astype(np.int64)

    starts, ends = _merge_repeat_spans(repeats, text_indices, rules.window_words)
    n_repeat_words = sum_by_text(starts, ends - starts)
    starts, ends = _merge_repeat_spans(repeats, text_indices, rules.min_repeat)
    word_chars = np.diff(char_offsets[word_offsets])
    covered_chars = sum_by_text(starts, char_offsets[ends] - char_offsets[starts])
    spans = pa.StructArray.from_arrays(
        [starts - word_offsets[text_indices[starts]], ends - starts],
        ["start", "length"],
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_repeat_words": n_repeat_words,
        "longest_repeat": longest_repeat,
        "covered_fraction": covered_chars / word_chars.clip(1),
        "repeated_spans": pa.ListArray.from_arrays(
            sizes_to_offsets(sum_by_text(starts)), spans
        ),
    }


def _merge_repeat_spans(
    repeats: np.ndarray, text_indices: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge maximal repeats of at least `min_length` words and return the span starts and ends."""
    # A repeat shorter than the one at the previous position is just a suffix of it.
    starts = np.flatnonzero(
        (repeats >= min_length) & (np.diff(repeats, prepend=0) >= 0)
    )
    ends = starts + repeats[starts]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (np.diff(text_indices[starts]) > 0)
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]

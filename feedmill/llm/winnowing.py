"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003) in pure Spark SQL.

A rolling hash is computed for each n-gram of `gram` words. The minimum of each sliding window of
`window` hashes is selected, taking the rightmost on ties. Two texts that share a passage of
`window + gram - 1` words therefore share a selected hash, whose positions locate the passage.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedmill.functions.sql import Sql, case_when, let, literal, name, struct

# Words are runs of letters and digits, with a word boundary after every kana or CJK ideograph.
_WORD_SEPARATOR = r"[^a-z\p{L}\p{M}\p{N}]+|(?<=[぀-ヿ㐀-鿿])"

# Appending to a SQL array copies it, so rolling hashes are computed in chunks of this many n-grams.
_STRIP = 16


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    into: str = "fingerprint",
    gram: int = 5,
    window: int = 8,
) -> DataFrame:
    """Add `into`, an array of `(position, hash)` sorted by the position of the n-gram's first word.

    Case and punctuation are ignored. A null text or one with no words has an empty fingerprint.
    Fewer than `gram` words form a single n-gram, and fewer than `window` n-grams a single window.
    Rows are processed independently, in linear time and without a shuffle, so duplicates are
    preserved and empty input produces empty output. An existing `into` column is replaced.
    """
    if not 1 <= gram < 64 or window < 1:
        raise ValueError("gram must be from 1 to 63, and window at least 1")
    lowercased = f"lower(coalesce({name(text_col)}, ''))"
    words = f"array_remove(split({lowercased}, {literal(_WORD_SEPARATOR)}), '')"
    minima = let(
        "_grams", _rolling_hashes("_words", gram), _window_minima("_grams", window)
    )
    word_hashes = f"transform({words}, _word -> xxhash64(_word))"
    fingerprint = let("_words", word_hashes, f"IF(size(_words) = 0, array(), {minima})")
    return df.withColumn(into, expr(fingerprint))


def jaccard_similarity(left: Sql, right: Sql) -> Sql:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    n_shared = f"size(array_intersect({left}.hash, {right}.hash))"
    return f"coalesce(try_divide({n_shared}, size(array_union({left}.hash, {right}.hash))), 1D)"


def matches(left: Sql, right: Sql) -> Sql:
    """Return `(position, other_position)` for each `left` entry and its first match in `right`."""
    other_position = (
        f"get({right}, int(array_position(_hashes, _entry.hash)) - 1).position"
    )
    pair = struct({"position": "_entry.position", "other_position": other_position})
    pairs = let("_hashes", f"{right}.hash", f"transform({left}, _entry -> {pair})")
    return f"filter({pairs}, _pair -> _pair.other_position IS NOT NULL)"


def format_fingerprint(fingerprint: Sql) -> Sql:
    """Format a fingerprint as space-separated `position:hash` entries with hexadecimal hashes."""
    entry = "concat(string(_entry.position), ':', hex(_entry.hash))"
    return f"array_join(transform({fingerprint}, _entry -> {entry}), ' ')"


def _rolling_hashes(words: Sql, gram: int) -> Sql:
    """Compute cyclic polynomial hashes: each step rotates, removes one word and adds the next."""
    last_start = f"greatest(size({words}) - {gram}, 0)"
    add_word = f"(_hash, _word) -> {_rotate_left('_hash', 1)} ^ _word"
    first_hash = f"aggregate(slice({words}, _start + 1, {gram}), 0L, {add_word})"
    outgoing = _rotate_left(f"{words}[_at - 1]", gram)
    incoming = f"{words}[_at + {gram - 1}]"
    next_hash = f"{_rotate_left('element_at(_strip, -1)', 1)} ^ {outgoing} ^ {incoming}"
    positions = f"slice(sequence(_start, least(_start + {_STRIP - 1}, {last_start})), 2, {_STRIP})"
    chunk = f"aggregate({positions}, array({first_hash}), (_strip, _at) -> array_append(_strip, {next_hash}))"
    return f"flatten(transform(sequence(0, {last_start}, {_STRIP}), _start -> {chunk}))"


def _window_minima(hashes: Sql, window: int) -> Sql:
    """Select the rightmost minimum of each sliding window.

    A hash qualifies if and only if a window fits in the run formed by it, the greater or equal
    hashes on its left and the strictly greater ones on its right. Most runs end in a step or two.
    """

    def run_length(sign: str, comparison: str) -> Sql:
        checks = (
            f"get({hashes}, _at {sign} {step}) {comparison} _hash"
            for step in range(1, window)
        )
        cases = (
            (f"({check}) IS NOT TRUE", literal(length))
            for length, check in enumerate(checks)
        )
        return case_when(cases, otherwise=literal(window - 1))

    is_minimum = f"{run_length('-', '>=')} + 1 + {run_length('+', '>')} >= least({window}, size({hashes}))"
    entry = f"IF({is_minimum}, {struct({'position': '_at', 'hash': '_hash'})}, NULL)"
    return f"array_compact(transform({hashes}, (_hash, _at) -> {entry}))"


def _rotate_left(value: Sql, bits: int) -> Sql:
    return f"(shiftleft({value}, {bits}) | shiftrightunsigned({value}, {64 - bits}))"

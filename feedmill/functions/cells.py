"""SQL expressions for parsing cell text: missing values, numbers, booleans, affixes and tokens.

These expressions never raise, regardless of ANSI mode; unparseable input returns null.
"""

from collections.abc import Iterable, Sequence

from feedmill.functions.sql import Sql, any_of, case_when, literal, regex_quoted

# The code points with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Null markers used in source feeds. In XML, only the NaN markers are treated as null.
NULL_VALUES = ("NaN", "nan", "NA", "N/A", "NULL", "null", "#N/A")
XML_NULL_VALUES = ("NaN", "nan")

# Boolean strings used in source feeds, matched case-insensitively.
TRUE_VALUES = ("1", "true", "y", "yes", "x")
FALSE_VALUES = ("0", "false", "n", "no")

DEFAULT_JOIN_SEPARATOR = ", "

# Possessive quantifiers keep matching linear on very long cells.
_PADDING = r"\p{IsWhite_Space}*+"
_PLAIN_DIGITS = "-?[0-9]{1,18}+"
_PLAIN_NUMBER = rf"{_PLAIN_DIGITS}(?:\.[0-9]++)?"
_DIGITS = rf"{_PADDING}[+-]?[0-9]++{_PADDING}"
_NUMBER = (
    rf"{_PADDING}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING}"
)


def matches(cell: Sql, pattern: str) -> Sql:
    """Check whether the entire cell matches a Java regex. Returns null for a null cell."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({cell} RLIKE {literal(anchored)})"


def is_in_ignore_case(cell: Sql, *words: str) -> Sql:
    """Check whether the cell is one of `words`, ignoring ASCII case. Never returns null."""
    return f"({matches(cell, '(?i)' + '|'.join(map(regex_quoted, words)))} <=> true)"


def _missing_pattern(words: Sequence[str]) -> str:
    return "|".join([_PADDING, *map(regex_quoted, words)])


def _matches_null_value(cell: Sql, words: Sequence[str]) -> Sql:
    # Checking the first byte rules out most cells and is several times faster than the regex.
    # All whitespace sorts before the ASCII digits or after the ASCII letters.
    first_chars = sorted({word[0] for word in words if word >= "0"})
    prefilters = [f"{cell} < '0'", f"{cell} > '~'"]
    prefilters += [f"startswith({cell}, {literal(char)})" for char in first_chars]
    return f"({any_of(prefilters)} AND {matches(cell, _missing_pattern(words))})"


def is_missing(cell: Sql, words: Sequence[str] = NULL_VALUES) -> Sql:
    """Check whether the cell is null, blank or one of `words`. Never returns null."""
    return f"({cell} IS NULL OR {_matches_null_value(cell, words)})"


def is_present(cell: Sql, words: Sequence[str] = NULL_VALUES) -> Sql:
    return f"(NOT {is_missing(cell, words)})"


def any_present(cells: Iterable[Sql]) -> Sql:
    """Check whether any cell has a value.

    The first cell usually short-circuits the check, so the prefilter is omitted for shorter SQL.
    """
    pattern = _missing_pattern(NULL_VALUES)
    return any_of("NOT " + matches(f"coalesce({cell}, '')", pattern) for cell in cells)


def text(cell: Sql, words: Sequence[str] = NULL_VALUES) -> Sql:
    """Return the cell unchanged, or null if it is missing."""
    return f"IF({_matches_null_value(cell, words)}, NULL, {cell})"


def text_or_empty(cell: Sql) -> Sql:
    return f"coalesce({text(cell)}, '')"


def list_or_empty(values: Sql) -> Sql:
    return f"coalesce({values}, array())"


def trim_whitespace(cell: Sql) -> Sql:
    return f"btrim({cell}, {literal(WHITESPACE)})"


def number(cell: Sql) -> Sql:
    """Parse decimal or scientific notation as a finite double.

    Stricter than Spark's cast, which also accepts strings such as `12d`.
    """
    value = f"try_cast({trim_whitespace(cell)} AS DOUBLE)"
    finite = f"IF(abs({value}) < double('inf'), {value}, NULL)"
    return case_when(
        [
            _fast_cast_branch(cell, _PLAIN_NUMBER, "DOUBLE"),
            (matches(cell, _NUMBER), finite),
        ]
    )


def parse_strict_integer(cell: Sql) -> Sql:
    """Parse optionally signed digits as a bigint. Decimals such as `12.0` return null."""
    return case_when(_integer_cast_branches(cell))


def parse_integer(cell: Sql) -> Sql:
    """Parse a bigint, truncating toward zero. Exact for integer strings; null on overflow."""
    # Spark casts exactly 2^63 to the largest bigint instead of reporting an overflow.
    in_range = f"nullif(try_cast({trim_whitespace(cell)} AS DOUBLE), {2**63}D)"
    return case_when(
        [
            *_integer_cast_branches(cell),
            (matches(cell, _NUMBER), f"try_cast({in_range} AS BIGINT)"),
        ]
    )


def _integer_cast_branches(cell: Sql) -> list[tuple[Sql, Sql]]:
    padded_branch = (
        matches(cell, _DIGITS),
        f"try_cast({trim_whitespace(cell)} AS BIGINT)",
    )
    return [_fast_cast_branch(cell, _PLAIN_DIGITS, "BIGINT"), padded_branch]


def _fast_cast_branch(cell: Sql, pattern: str, sql_type: str) -> tuple[Sql, Sql]:
    """Build the fast-path CASE branch for values that need no trimming and cannot overflow."""
    return matches(cell, pattern), f"try_cast({cell} AS {sql_type})"


def normalize_number(cell: Sql, decimal: str = "", grouping: str = "") -> Sql:
    """Remove grouping separators and replace the decimal separator with a dot."""
    if grouping:
        cell = f"replace({cell}, {literal(grouping)}, '')"
    return f"replace({cell}, {literal(decimal)}, '.')" if decimal else cell


def parse_boolean(
    cell: Sql,
    true_values: Sequence[str] = TRUE_VALUES,
    false_values: Sequence[str] = FALSE_VALUES,
) -> Sql:
    """Parse a boolean using the given true and false strings. Any other text returns null."""
    return case_when(
        [
            (is_in_ignore_case(cell, *true_values), "true"),
            (is_in_ignore_case(cell, *false_values), "false"),
        ]
    )


def is_non_empty(cell: Sql) -> Sql:
    """Check that the raw text is neither null nor empty. True even for `false` or a space."""
    return f"(coalesce({cell}, '') <> '')"


def is_cast_failure(cell: Sql, cast_value: Sql) -> Sql:
    """Check whether the cell has a value but casting it produced null."""
    return f"({is_present(cell)} AND {cast_value} IS NULL)"


def strip_affixes(cell: Sql, prefix: str = "", suffix: str = "") -> Sql:
    """Strip one literal prefix and then one literal suffix from the cell."""
    patterns = [rf"\A{regex_quoted(prefix)}"] if prefix else []
    patterns += [rf"{regex_quoted(suffix)}\z"] if suffix else []
    return (
        f"regexp_replace({cell}, {literal('|'.join(patterns))}, '')"
        if patterns
        else cell
    )


def tokens(cell: Sql, separator: str) -> Sql:
    """Split the cell on a literal separator, keeping empty tokens."""
    return f"split({cell}, {literal(regex_quoted(separator))})"


def token(cell: Sql, separator: str, index: int) -> Sql:
    """Return the token at a zero-based index (from the end if negative); null if out of range."""
    return f"try_element_at({tokens(cell, separator)}, {index + (index >= 0)})"


def joined(values: Sql, separator: str = DEFAULT_JOIN_SEPARATOR) -> Sql:
    """Join an array into a string, skipping null elements."""
    return f"array_join({values}, {literal(separator)})"


def copied(source: Sql, onto: Sql) -> Sql:
    """Coalesce the converted `source` with `onto`, so a missing source never clears the target."""
    return f"coalesce({source}, {onto})"

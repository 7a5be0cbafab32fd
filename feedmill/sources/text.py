"""Decode text files and split them into lines, or into RFC 4180 records and cells.

Spark's CSV reader applies one separator, quote character and encoding to all files. Here they can
vary by file, so the text is parsed in the JVM with regular expressions built for each file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from feedmill.functions.sql import Sql, case_when, columns, let, literal
from feedmill.sources import binary

_BYTE_ORDER_MARK = "\ufeff"
_FALLBACK_ENCODING = "utf-8"
ENCODINGS = f"concat(array_compact(coalesce(encodings, array())), array('{_FALLBACK_ENCODING}'))"
_IS_PLAIN_UTF8 = f"({ENCODINGS}[0] = '{_FALLBACK_ENCODING}' AND is_valid_utf8(payload))"

# Regex templates where %1$s is the separator and %2$s is the quote character. All quantifiers are
# possessive to prevent backtracking and stack overflows on arbitrarily long cells.
_QUOTED_CONTENT = "(?:[^%2$s]++|%2$s%2$s)*+"
_UP_TO_SEPARATOR = r"(?:[^%1$s\r\n]++|\r(?!\n))*+"
_CLOSED_CELL = f"(?:%2$s{_QUOTED_CONTENT}%2$s|(?!%2$s))[^%1$s]*+"
_ANY_CELL = f"(?:%2$s{_QUOTED_CONTENT}%2$s?+)?+{_UP_TO_SEPARATOR}"
_PATTERNS = {
    "record_pattern": rf"(?!\r?\n|\z)({_ANY_CELL}(?:%1$s{_ANY_CELL})*+)(?:\r?\n|\z)",
    "closed_record_pattern": rf"\A{_CLOSED_CELL}(?:%1$s{_CLOSED_CELL})*+\z",
    "cell_pattern": f"({_CLOSED_CELL})%1$s",
    "quoted_cell_pattern": rf"(?s)\A%2$s({_QUOTED_CONTENT})%2$s(.*)",
}


def transcode_payload(condition: Sql = "true") -> Column:
    """Build the `transcoded` column required by `decode_text`. Valid UTF-8 is not sent to Python
    when UTF-8 is the file's preferred encoding."""
    payload = expr(f"IF({condition} AND NOT {_IS_PLAIN_UTF8}, payload, NULL)")
    return binary.decode_payload(payload, expr(ENCODINGS)).alias("transcoded")


def detect_encoding() -> Sql:
    """Return the first of `encodings`, then UTF-8, that decodes the file; null if it is empty."""
    encoding = f"IF({_IS_PLAIN_UTF8}, '{_FALLBACK_ENCODING}', transcoded.encoding)"
    return f"IF(length(payload) > 0, {encoding}, NULL)"


def decode_text() -> Sql:
    """Return the file's text without a leading byte-order mark; null if empty or undecodable."""
    return _strip_bom(f"IF({_IS_PLAIN_UTF8}, string(payload), transcoded.text)")


def decode_utf8() -> Sql:
    """Like `decode_text`, but for files without an `encodings` column."""
    return _strip_bom("try_validate_utf8(payload)")


def _strip_bom(text: Sql) -> Sql:
    has_bom = f"startswith(text, {literal(_BYTE_ORDER_MARK)})"
    return let(
        "text",
        text,
        case_when([(has_bom, "substring(text, 2)"), ("text <> ''", "text")]),
    )


def split_lines(text: Sql) -> Sql:
    """Split text on LF or CRLF, dropping empty lines."""
    line_end = literal(r"\r?\n")
    return f"array_remove(split({text}, {line_end}), '')"


def with_dialect(files: DataFrame) -> DataFrame:
    """Add the CSV dialect characters and regex patterns used by `records` and `split_cells`,
    derived from `field_sep` and `quote_mark`."""
    separator = "IF(length(field_sep) = 1, field_sep, ',')"
    quote = """IF(length(quote_mark) = 1, quote_mark, '"')"""
    dialect_cols = columns(
        separator=separator,
        quote=quote,
        separator_pattern=_escape_regex_char(separator),
        quote_pattern=_escape_regex_char(quote),
    )
    patterns = {
        name: f"format_string({literal(template)}, separator_pattern, quote_pattern)"
        for name, template in _PATTERNS.items()
    }
    return files.select("*", *dialect_cols).select("*", *columns(**patterns))


def _escape_regex_char(char: Sql) -> Sql:
    """Escape a character for use in a regular expression, inside or outside a character class."""
    backslash = literal("\\")
    return f"IF({char} RLIKE '[A-Za-z0-9]', {char}, concat({backslash}, {char}))"


def records(text: Sql) -> Sql:
    """Split text into non-empty, possibly multiline records; null if a quote is left unclosed."""
    matches = f"regexp_extract_all({text}, record_pattern, 1)"
    has_unclosed_quote = "NOT try_element_at(found, -1) RLIKE closed_record_pattern"
    return let("found", matches, f"IF({has_unclosed_quote}, NULL, found)")


def split_cells(record: Sql) -> Sql:
    """Split a record into cells, stripping enclosing quotes and unescaping doubled quotes."""
    quoted_content = "regexp_extract(cell, quoted_cell_pattern, 1)"
    trailing_text = "regexp_extract(cell, quoted_cell_pattern, 2)"
    unquoted = (
        f"concat(replace({quoted_content}, quote || quote, quote), {trailing_text})"
    )
    return f"""IF(
        contains({record}, quote),
        transform(
            regexp_extract_all(concat({record}, separator), cell_pattern, 1),
            cell -> IF(startswith(cell, quote), {unquoted}, cell)),
        split({record}, separator_pattern))"""

"""Parse text files of any size into records, in parallel across Spark's input splits.

In multiline mode, Spark's CSV reader assigns a whole file to one task, because a split cannot tell
whether it starts inside quotes. This module evaluates each split for both initial quote states,
then uses per-split summaries to resolve each split's actual state and record offset.

Lines are shuffled only if their file has a quoted line break or their split has an empty line.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit

from feedmill.functions.sql import Sql, columns, literal
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.operators.ordering import collect_sorted
from feedmill.sinks.folders import StagingArea
from feedmill.sources import binary, text
from feedmill.sources.locations import Location

_SPLIT_KEYS = ["file_id", "split"]
_CR, _LF = literal("\r"), literal("\n")
_IS_ASCII = "(is_valid_utf8(bytes) AND length(bytes) = length(string(bytes)))"
# Every ASCII byte, plus an escape sequence that some encodings use to switch character sets.
_ASCII_PROBE = bytes(range(128)) + b"\x1b$B"
# Possible initial quote states of a line or split. `from_outside` and `from_inside` indicate
# whether it ends inside quotes when starting from that state.
_QUOTE_STATES = {"outside": "false", "inside": "true"}


class SplitText(NamedTuple):
    """Counts `(file_id, record_count)` and records `(file_id, row_no, record)` of readable files."""

    counts: DataFrame
    records: DataFrame


def split_records(
    files: DataFrame, location: Location, stage: StagingArea
) -> SplitText:
    """Read the non-empty records of `files` from `location`, numbered from 0 (the header).

    `files` needs `file_id`, `path` and the `text.with_dialect` columns, where a null `quote`
    disables quoting. Unless all text is UTF-8, it also needs `encodings` that satisfy
    `is_splittable_encoding`. A file is unreadable if no encoding can decode it or if it ends inside
    quotes. A leading UTF-8 byte-order mark is stripped regardless of the encoding.
    """
    lines = stage(_read_decoded_lines(files, location, stage))
    splits = stage(_summarise_splits(lines))
    lines_with_splits = join_lookup(lines, splits, _SPLIT_KEYS, "inner")
    line_states = stage(_with_quote_states(lines_with_splits.filter("NOT is_plain")))
    split_starts = stage(_starts(splits.filter("is_plain"), line_states))

    plain_lines = join_lookup(
        lines, split_starts.filter("first IS NOT NULL"), _SPLIT_KEYS, "inner"
    )
    plain_records = plain_lines.selectExpr("*", "skipped + seq - first AS row_no")
    remaining_lines = join_lookup(
        line_states, split_starts.drop("unended"), _SPLIT_KEYS, "inner"
    )
    records = union_all([plain_records, *_assemble_records(remaining_lines)])
    ends_in_crlf = f"endswith(line, {_CR}) AND NOT seq <=> unended"
    record = columns(record=f"IF({ends_in_crlf}, left(line, length(line) - 1), line)")
    counts = split_starts.groupBy("file_id").agg(*columns(record_count="sum(records)"))
    return SplitText(counts, records.select("file_id", "row_no", *record))


def is_splittable_encoding(encoding: str) -> bool:
    """Return whether lines in this encoding can be decoded independently. Unknown encodings count
    as splittable because they never decode anything."""
    try:
        return _ASCII_PROBE.decode(encoding, "replace") == _ASCII_PROBE.decode()
    except (LookupError, ValueError):
        return True


def _read_decoded_lines(
    files: DataFrame, location: Location, stage: StagingArea
) -> DataFrame:
    """Read each `line` with its `split`, a `seq` that is consecutive within the split, and its
    final quote state for both initial states. A first pass detects each file's encoding.
    """
    lines = files.sparkSession.read.text(location, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS split",
        "binary(value) AS bytes",
    )
    settings = files.select("path", "file_id", "quote", "closed_record_pattern")
    decodable_files = stage(
        settings.join(_detect_encodings(lines, files, stage), "path")
    )
    numbered_lines = lines.selectExpr("*", "monotonically_increasing_id() AS seq")
    decodable_lines = join_lookup(numbered_lines, decodable_files, ["path"], "inner")
    line = expr("string(bytes)")
    if "encodings" in files.columns:
        non_utf8_bytes = expr(f"IF(encoding = 'utf-8' OR {_IS_ASCII}, NULL, bytes)")
        line = coalesce(
            binary.decode_payload(non_utf8_bytes, array("encoding")).text, line
        )
    has_quote = "contains(line, quote) <=> true"
    transitions = columns(
        from_outside=f"{has_quote} AND NOT line RLIKE closed_record_pattern",
        from_inside=f"NOT ({has_quote} AND quote || line RLIKE closed_record_pattern)",
        is_blank=f"line IN ('', {_CR})",
    )
    return decodable_lines.withColumn("line", line).select(
        *_SPLIT_KEYS, "seq", "line", "is_unended", *transitions
    )


def _detect_encodings(
    lines: DataFrame, files: DataFrame, stage: StagingArea
) -> DataFrame:
    """Return `(path, encoding, is_unended)` for files where one encoding decodes every line.

    Spark's text source does not expose a byte-order mark or a missing trailing line feed. Both are
    inferred from `spare`, the difference between the file size and the total size of its lines.
    """
    size_diff = "max(size) - sum(length(bytes) + 1)"
    if "encodings" in files.columns:
        candidates = stage(files.select("path", *columns(choices=text.ENCODINGS)))
        line_error_mask = binary.misfits(
            expr(f"IF({_IS_ASCII}, NULL, bytes)"), col("choices")
        )
        checked_lines = join_lookup(lines, candidates, ["path"], "inner").withColumn(
            "misfits", line_error_mask
        )
        prefix_error_mask = binary.misfits(
            expr("IF(spare IN (2, 3), X'EFBBBF', X'0A')"), col("choices")
        )
    else:
        utf8_cols = columns(
            choices="array('utf-8')", misfits="IF(is_valid_utf8(bytes), 0, 1)"
        )
        checked_lines = lines.select("*", *utf8_cols)
        prefix_error_mask = lit(0)
    file_stats = checked_lines.groupBy("path", "choices").agg(
        *columns(spare=size_diff, misfits="bit_or(misfits)")
    )
    valid_encodings = "filter(choices, (_, at) -> bit_get(misfits | at_start, at) = 0)"
    output_cols = columns(
        encoding=f"get({valid_encodings}, 0)", is_unended="spare IN (-1, 2)"
    )
    return (
        file_stats.withColumn("at_start", prefix_error_mask)
        .select("path", *output_cols)
        .dropna()
    )


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split, with the `seq` of its `first` and `last` lines.

    `unended` identifies the file's final line if it has no trailing line feed. `is_plain` is true
    if the split has no empty lines and its file has no multiline records.
    """
    agg_cols = columns(
        first="min(seq)",
        last="max(seq)",
        opens="bool_or(from_outside)",
        skips="bool_or(is_blank)",
    )
    file_window = "OVER (PARTITION BY file_id)"
    derived_cols = columns(
        unended=f"IF(is_unended AND split = max(split) {file_window}, last, NULL)",
        is_plain=f"NOT (skips OR bool_or(opens) {file_window})",
    )
    splits = lines.groupBy(*_SPLIT_KEYS, "is_unended").agg(*agg_cols)
    return splits.select(*_SPLIT_KEYS, "first", "last", *derived_cols)


def _compose_quote_transitions(transitions: DataFrame, window: Sql) -> DataFrame:
    """Make `from_<state>` cumulative over `window`, and add its lagged value as `before_<state>`.

    A transition preserves, toggles or sets the quote state. The current state is therefore the
    last state set, flipped once for every toggle since.
    """
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    toggle_parity = columns(
        _turned=f"count_if(from_outside AND NOT from_inside) {running_window} % 2 = 1"
    )
    last_set = f"last(IF(from_outside = from_inside, from_inside <> _turned, NULL), true) {running_window}"
    after = {
        f"from_{state}": f"coalesce({last_set}, {initial}) <> _turned"
        for state, initial in _QUOTE_STATES.items()
    }
    before = {
        f"before_{state}": f"lag(from_{state}, 1, {initial}) OVER ({window})"
        for state, initial in _QUOTE_STATES.items()
    }
    composed = transitions.select("*", *toggle_parity).select(
        *transitions.drop(*after).columns, *columns(**after)
    )
    return composed.select("*", *columns(**before))


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add the quote states before and after each line, and `records_<state>`, a running count of
    the records started in its split."""
    window = "PARTITION BY file_id, split ORDER BY seq"
    has_text = "(NOT is_blank OR seq <=> unended)"
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    record_counts = {
        f"records_{state}": f"count_if({has_text} AND NOT before_{state}) {running_window}"
        for state in _QUOTE_STATES
    }
    projected_lines = lines.drop("first", "last", "is_plain", "is_unended")
    return _compose_quote_transitions(projected_lines, window).select(
        "*", *columns(**record_counts, has_text=has_text)
    )


def _starts(plain_splits: DataFrame, line_states: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (`is_inside`), record count (`records`) and record
    offset (`skipped`). Files that end inside quotes are excluded."""
    counts = {f"records_{state}": "last - first + 1" for state in _QUOTE_STATES}
    states = {f"from_{state}": initial for state, initial in _QUOTE_STATES.items()}
    last_line_aggs = columns(
        **{column: f"max_by({column}, seq)" for column in counts | states}
    )
    plain_summaries = plain_splits.select("*", *columns(**counts, **states))
    summaries = union_all(
        [plain_summaries, line_states.groupBy(*_SPLIT_KEYS).agg(*last_line_aggs)]
    )
    window = "PARTITION BY file_id ORDER BY split"
    record_count = "IF(before_outside, records_inside, records_outside)"
    output_cols = columns(
        is_inside="before_outside",
        records=record_count,
        skipped=f"sum({record_count}) OVER ({window}) - {record_count}",
        is_unclosed=f"first(from_outside) OVER ({window} DESC)",
    )
    split_starts = _compose_quote_transitions(summaries, window).select(
        *_SPLIT_KEYS, "first", "unended", *output_cols
    )
    return split_starts.filter("NOT is_unclosed")


def _assemble_records(line_states: DataFrame) -> list[DataFrame]:
    """Return the single-line and multiline records, each with the `seq` of its last line."""
    resolved = {
        column: f"IF(is_inside, {column}_inside, {column}_outside)"
        for column in ("before", "from", "records")
    }
    row_no = columns(row_no=f"skipped + {resolved['records']} - 1")
    is_multiline = f"({resolved['before']} OR {resolved['from']})"
    single_line_records = line_states.filter(f"has_text AND NOT {is_multiline}")
    last_line_aggs = {
        column: f"max_by({column}, struct(split, seq))" for column in ("seq", "unended")
    }
    agg_cols = columns(
        line=f"array_join({collect_sorted('line', 'struct(split, seq)')}, {_LF})",
        **last_line_aggs,
    )
    return [
        single_line_records.select("file_id", *row_no, "line", *last_line_aggs),
        line_states.filter(is_multiline).groupBy("file_id", *row_no).agg(*agg_cols),
    ]

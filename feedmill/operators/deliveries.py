"""Group matched files into deliveries: either a single file or a complete file set.

Files of a multi-file market are buffered per channel in landing order, and a newer file replaces
the buffered file of the same feed. Once every required feed is present, the set is released.

Whether a file completes a set depends on all earlier files, but a high-volume market must not be
processed in a single task. Its files are therefore split into runs of bounded length and handled
as a parallel prefix scan:

1. Summarise each run in parallel as a state transition that applies to any start state.
2. Scan these small summaries sequentially to find each run's actual start state.
3. Evaluate the runs in parallel from their start states.

A state holds the number of completed sets and the required feeds missing from the current set.
"""

from pyspark.sql import DataFrame

from feedmill.functions.sql import Sql, case_when, columns, struct_of_columns, struct
from feedmill.operators.ordering import with_sequence_id
from feedmill.sinks.folders import StagingArea

LANDING_ORDER = ("landed_at", "file_id")
DELIVERY_ORDER = ("delivered_at", "delivery_id")

RUN_FILES = 2048

_MARKET_CHANNEL_KEYS = ("market_id", "channel")

# Columns required by `assign_file_set_deliveries`.
SET_LISTING_COLUMNS = (
    *LANDING_ORDER,
    *_MARKET_CHANNEL_KEYS,
    "feed_no",
    "required_feeds",
)


def assign_single_file_deliveries(files: DataFrame) -> DataFrame:
    """Add `state`, `delivered_at` and `delivery_id`, with one delivery per file that has a market.

    Deliveries are ordered by `launch` (`at`, `id`) if that column exists, or else by landing order.
    """
    time_column, id_column = (
        ("launch.at", "launch.id") if "launch" in files.columns else LANDING_ORDER
    )
    delivery = {
        "state": "'released'",
        "delivered_at": time_column,
        "delivery_id": id_column,
    }
    delivery_exprs = {
        column: f"IF(market_id IS NULL, NULL, {value})"
        for column, value in delivery.items()
    }
    return files.select("*", *columns(**delivery_exprs))


def assign_file_set_deliveries(files: DataFrame, stage: StagingArea) -> DataFrame:
    """Add `state` (`released`, `replaced` or `waiting`) to the file listing of multi-file markets.

    Released files also get `delivered_at` and `delivery_id` from the last file in their set.
    """
    partition_keys = ", ".join(_MARKET_CHANNEL_KEYS)
    numbered = _with_set_numbers(
        with_sequence_id(files, [*_MARKET_CHANNEL_KEYS, *LANDING_ORDER], stage)
    )
    run_window = f"PARTITION BY {partition_keys}, _run, _set_no, feed_no ORDER BY _seq"
    run_flagged = numbered.selectExpr(
        "*", f"IF(lead(true) OVER ({run_window}), _seq, NULL) AS _aside"
    )
    # A file replaced within its run gets its own window partition to limit skew. Even if a set
    # never completes, its partition holds at most one file per feed and run.
    set_window = f"PARTITION BY {partition_keys}, _set_no, _aside"
    has_successor = (
        f"lead(feed_no) OVER ({set_window} ORDER BY feed_no, _seq) <=> feed_no"
    )
    set_flagged = run_flagged.selectExpr(
        "*",
        f"_aside IS NOT NULL OR {has_successor} AS _replaced",
        f"max(IF(_completes, {struct_of_columns(LANDING_ORDER)}, NULL)) OVER ({set_window}) AS _last",
    )
    state = case_when(
        [("_replaced", "'replaced'"), ("_last IS NULL", "'waiting'")], "'released'"
    )
    return set_flagged.selectExpr(
        *files.columns,
        f"{state} AS state",
        "IF(_replaced, NULL, _last.landed_at) AS delivered_at",
        "IF(_replaced, NULL, _last.file_id) AS delivery_id",
    )


def _with_set_numbers(files: DataFrame) -> DataFrame:
    """Add `_set_no` (sets completed before the file) and `_completes` (whether it completes one)."""
    file_struct = struct_of_columns(
        [
            "_seq",
            *(c for c in files.columns if c not in ("_seq", *_MARKET_CHANNEL_KEYS)),
        ]
    )
    runs = (
        files.groupBy(*_MARKET_CHANNEL_KEYS, *columns(_run=f"_seq DIV {RUN_FILES}"))
        .agg(*columns(files=f"array_sort(collect_list({file_struct}))"))
        .selectExpr(
            "*", "files[0].required_feeds AS required", "files.feed_no AS feeds"
        )
    )
    run_summaries = runs.groupBy(*_MARKET_CHANNEL_KEYS, "required").agg(
        *columns(runs=f"array_sort(collect_list({_summarise_run()}))")
    )
    start_states = run_summaries.select(
        *_MARKET_CHANNEL_KEYS,
        *columns(
            _run="runs.run",
            start=_accumulate_states("runs", _empty_state("0L"), _state_after_run()),
        ),
    ).selectExpr(*_MARKET_CHANNEL_KEYS, "inline(arrays_zip(_run, start))")
    scanned_runs = runs.join(start_states, [*_MARKET_CHANNEL_KEYS, "_run"]).select(
        "*",
        *columns(
            set_nos=_accumulate_states("feeds", "start", _state_after_file())
            + ".set_no"
        ),
    )
    file_states = """transform(files, (file, at) -> named_struct(
        '_file', file, '_set_no', set_nos[at], '_completes', set_nos[at + 1] > set_nos[at]))"""
    numbered = scanned_runs.selectExpr(
        *_MARKET_CHANNEL_KEYS, "_run", f"inline_outer({file_states})"
    )
    return numbered.selectExpr("* EXCEPT (_file)", "_file.*")


def _empty_state(set_no: Sql) -> Sql:
    """Return the state with `set_no` completed sets and no buffered files."""
    return struct({"set_no": set_no, "lacking": "required"})


def _state_after_file() -> Sql:
    """Build the expression that advances `state` when a file of feed `step` lands."""
    missing_feeds = "array_remove(state.lacking, step)"
    waiting_state = struct({"set_no": "state.set_no", "lacking": missing_feeds})
    return f"IF(size({missing_feeds}) = 0, {_empty_state('state.set_no + 1')}, {waiting_state})"


def _summarise_run() -> Sql:
    """Summarise a run as its distinct `feeds` and one possible end state per feed.

    Each end state assumes that the feed's first file completes the set in progress at the start
    of the run. No other file can complete that set.
    """
    remaining_feeds = "slice(feeds, int(array_position(feeds, feed)) + 1, size(feeds))"
    end_state = f"aggregate({remaining_feeds}, {_empty_state('1L')}, (state, step) -> {_state_after_file()})"
    return struct(
        {
            "run": "_run",
            "feeds": "array_distinct(feeds)",
            "endings": f"transform(array_distinct(feeds), feed -> {end_state})",
        }
    )


def _state_after_run() -> Sql:
    """Build the expression that advances `state` by the run summary `step`."""
    missing_feeds = "array_except(state.lacking, step.feeds)"
    waiting_state = struct({"set_no": "state.set_no", "lacking": missing_feeds})
    completing_position = (
        "array_max(transform(state.lacking, feed -> array_position(step.feeds, feed)))"
    )
    end_state = f"element_at(step.endings, int(coalesce({completing_position}, 1)))"
    completed_state = struct(
        {
            "set_no": f"state.set_no + {end_state}.set_no",
            "lacking": f"{end_state}.lacking",
        }
    )
    return f"IF(size({missing_feeds}) = 0, {completed_state}, {waiting_state})"


def _accumulate_states(steps: Sql, start: Sql, transition: Sql) -> Sql:
    """Build an array of `start` followed by the state after each element of `steps`."""
    next_state = f"transform(slice(states, -1, 1), state -> {transition})"
    initial_states = (
        f"CAST(array({start}) AS ARRAY<STRUCT<set_no: BIGINT, lacking: ARRAY<INT>>>)"
    )
    return f"aggregate({steps}, {initial_states}, (states, step) -> concat(states, {next_state}))"

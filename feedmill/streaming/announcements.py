"""Event-driven file loading from object-created messages, without listing the landing area.

A message announces every file that landed under its object key in the preceding 24 hours. Messages
and file landings are separate streams, either of which may run ahead. They are matched by a
stream-stream join whose state is bounded by watermarks, so Spark drops late events. To recover
these, each micro-batch also receives the raw events, logs them, and joins the late ones to the
logged events within their match window.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from feedmill import layouts
from feedmill.functions import paths
from feedmill.functions.dates import epoch_micros
from feedmill.functions.sql import Sql, case_when, columns, literal
from feedmill.loader import Loader
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.operators.matching import match_files, with_object_key
from feedmill.operators.rowsets import split
from feedmill.sinks.folders import StagingArea, run_concurrently
from feedmill.sinks.store import DocumentStore
from feedmill.sinks.warehouse import TableChange, Warehouse, overwrite_with
from feedmill.sources.tables import read_table
from feedmill.streaming.backfill import ReplayStream
from feedmill.streaming.batches import start_stream
from feedmill.streaming.dealer_sets import DealerSetLoader

_MICROSECOND = timedelta(microseconds=1)
# Event times are epoch microseconds. This is how far back a message can match a file.
_MATCH_WINDOW_MICROS = timedelta(hours=24) // _MICROSECOND
_NEVER, _EVER = -(2**62), 2**62

_LISTING_COLUMNS = ("file_id", "folder", "file_name", "landed_at")
_PAIR_COLUMNS = ("notice_id", "at", *_LISTING_COLUMNS)
_ARRIVAL_KEYS = ("notice_id", "file_id")
_ENTRY_KEYS = (*_ARRIVAL_KEYS, "reason")
_LOG_TABLES = ("arrivals", "announcements")

# Takes a file listing; returns those files with their payloads, and possibly other files too.
PayloadFetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AnnouncedFileLoader:
    """Loads the announced files of all markets.

    Maintains these tables in addition to those of `Loader` and `DealerSetLoader`:

    * `arrivals`: deduplicated message and landing events, with an `is_late` flag;
    * `announcements`: one row per matched message-file pair;
    * `set_aside`: events flagged with a `reason`: `no key` or `late` on arrival, and `unmatched` or
      `unannounced` on expiry. Late events are still matched;
    * `clocks`: the maximum event time of each stream.

    Attributes:
        fetch: `landing.fetch_payloads` for real folders, or `among` for a table of files.
        delay: The watermark delay: how far an event may lag the slower stream before it is late.
    """

    warehouse: Warehouse
    markets: DataFrame
    stored_docs: DataFrame
    fetch: PayloadFetcher
    delay: timedelta = timedelta(hours=1)

    def start(
        self, messages: DataFrame, landings: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on streams shaped like `notifications` and `feed_files` (no payload)."""
        event_cols = columns(kind="'message'", at=epoch_micros("received_at"))
        keyed = with_object_key(messages).select("*", *event_cols)
        message_events = keyed.withColumn(
            "event_json", expr("IF(object_key IS NULL, event_json, NULL)")
        )
        event_cols = columns(kind="'landing'", at=epoch_micros("landed_at"))
        file_events = landings.select(
            *_LISTING_COLUMNS, *event_cols, *columns(object_key=paths.FILE_KEY_EXPR)
        )
        pairs = _join_messages_to_files(message_events, file_events, self.delay).select(
            "*", *columns(kind="'pair'")
        )
        events = union_all([message_events, file_events, pairs])
        return start_stream(
            events, self.warehouse, "announced", self._batch_changes, interval
        )

    def close(self) -> None:
        """Write the remaining unmatched events to `set_aside` once the streams have ended."""
        unmatched = self._expired(
            *map(self.warehouse.read, _LOG_TABLES), self._watermark(), _EVER
        )
        new_entries = join_lookup(
            unmatched, self.warehouse.read("set_aside"), _ENTRY_KEYS, "left_anti"
        )
        if not new_entries.isEmpty():
            self.warehouse.commit({"set_aside": TableChange(new_entries)})

    def _batch_changes(
        self, batch: DataFrame, stage: StagingArea
    ) -> dict[str, TableChange]:
        # Spark disables adaptive query execution (AQE) in a stateful stream's session. The loads
        # need it to handle skewed keys, and to size their tasks and output files to the batch.
        events = stage.handed_to(self.warehouse.spark, batch)
        pairs, arrivals = split(events, "kind = 'pair'")
        min_time, max_time = arrivals.selectExpr("min(at)", "max(at)").first()
        if min_time is None and self.warehouse.version:
            return {}
        watermark = self._watermark()
        in_window = _is_in_match_window(min_time or 0, max_time or 0)
        arrivals = arrivals.distinct().select(
            "*", *columns(is_late=f"at <= {watermark}")
        )
        logged_arrivals = self.warehouse.find("arrivals", arrivals.limit(0))
        logged_pairs = self.warehouse.find(
            "announcements", pairs.select(*_PAIR_COLUMNS).limit(0)
        )
        new_arrivals = stage(
            join_lookup(
                arrivals, logged_arrivals.filter(in_window), _ARRIVAL_KEYS, "left_anti"
            )
        )
        batch_pairs = (
            pairs.select(*_PAIR_COLUMNS)
            .union(_find_late_pairs(new_arrivals, logged_arrivals.filter(in_window)))
            .distinct()
        )
        new_pairs = stage(
            batch_pairs.join(
                logged_pairs.filter(in_window), ["notice_id", "file_id"], "left_anti"
            )
        )

        event_times = union_all(
            [new_arrivals, self.warehouse.find("clocks", new_arrivals.limit(0))]
        )
        max_event_times = stage(event_times.groupBy("kind").agg(*columns(at="max(at)")))
        logs = (
            logged_arrivals.unionByName(new_arrivals),
            logged_pairs.unionByName(new_pairs),
        )
        reason = case_when([("object_key IS NULL", "'no key'"), ("is_late", "'late'")])
        flagged = new_arrivals.select("*", *columns(reason=reason)).filter(
            "reason IS NOT NULL"
        )
        expired = self._expired(*logs, watermark, self._watermark(max_event_times))
        return {
            **self._load(new_pairs.select(*_LISTING_COLUMNS).distinct(), stage),
            "arrivals": TableChange(new_arrivals),
            "announcements": TableChange(new_pairs),
            "set_aside": TableChange(flagged.unionByName(expired)),
            "clocks": overwrite_with(max_event_times),
        }

    def _watermark(self, clocks: DataFrame | None = None) -> int:
        """Return the time at or before which events are late. It never lags Spark's watermark."""
        clocks = self.warehouse.find("clocks") if clocks is None else clocks
        event_times = [] if clocks is None else [row.at for row in clocks.collect()]
        return (
            min(event_times) - self.delay // _MICROSECOND
            if len(event_times) == 2
            else _NEVER
        )

    @staticmethod
    def _expired(
        arrivals: DataFrame, announcements: DataFrame, start: int, end: int
    ) -> DataFrame:
        """Return unmatched events that expire as the watermark advances from `start` to `end`."""
        is_expiring = f"at + IF(kind = 'landing', {_MATCH_WINDOW_MICROS}, 0) BETWEEN {start + 1} AND {end}"
        expiring = arrivals.filter(
            f"{_is_in_match_window(start, end)} AND {is_expiring} AND object_key IS NOT NULL"
        )
        unpivot_expr = (
            "stack(2, notice_id, NULL, NULL, file_id) AS (notice_id, file_id)"
        )
        matched_keys = announcements.filter(_is_in_match_window(start, end)).selectExpr(
            unpivot_expr
        )
        reason = columns(reason="IF(kind = 'landing', 'unannounced', 'unmatched')")
        return join_lookup(expiring, matched_keys, _ARRIVAL_KEYS, "left_anti").select(
            "*", *reason
        )

    def _load(self, listing: DataFrame, stage: StagingArea) -> dict[str, TableChange]:
        """Run the dealer and single-file loaders on `listing` and merge their table changes.

        Both loaders skip files they have already processed and accept files in any order.
        """
        is_dealer = f"primary_model = {literal(layouts.DEALER.name)}"
        store = DocumentStore(self.warehouse, self.stored_docs)
        loaders = (
            DealerSetLoader(self.warehouse, self.markets, self.stored_docs),
            Loader(store, self.markets, layouts.SINGLE_FILE_LAYOUTS, takes_strays=True),
        )
        matched = stage(match_files(listing, self.markets))
        loader_listings = (
            subset.select(*_LISTING_COLUMNS) for subset in split(matched, is_dealer)
        )
        load_tasks = [
            partial(loader.batch_changes, self.fetch(subset), stage, subset)
            for loader, subset in zip(loaders, loader_listings)
            if not subset.isEmpty()
        ]
        changes = {}
        for result in run_concurrently(self.warehouse.spark, load_tasks):
            if "rejects" in result.keys() & changes.keys():
                result["rejects"] = TableChange(
                    result["rejects"].add.unionByName(changes["rejects"].add)
                )
            changes |= result
        return changes


def among(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Filter `files` to the `landed_at` range of `listing`.

    Serves as a table-backed `PayloadFetcher`. The filter is pushed down to the scan.
    """
    min_time, max_time = listing.selectExpr(
        "string(min(landed_at))", "string(max(landed_at))"
    ).first()
    return files.filter(
        f"landed_at BETWEEN TIMESTAMP_NTZ '{min_time}' AND TIMESTAMP_NTZ '{max_time}'"
    )


def stream_announced_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay messages and file landings in event-time order and load the announced files.

    The query is restarted after every slice. Returns the final documents, with each loaded one
    tagged with the first message for its file, plus one row per unmatched message.
    """
    tables = ("notifications", "feed_files", "markets", "stored_docs")
    messages, files, markets, stored_docs = (
        read_table(spark, data_dir, table) for table in tables
    )
    warehouse = Warehouse(spark, out_dir)
    replays = [
        ReplayStream(warehouse, "messages", messages, epoch_micros("received_at")),
        ReplayStream(
            warehouse,
            "landings",
            files.select(*_LISTING_COLUMNS),
            epoch_micros("landed_at"),
        ),
    ]
    for _ in zip(*(replay.slice_by_slice() for replay in replays)):
        warehouse = Warehouse(spark, warehouse.root)
        loader = AnnouncedFileLoader(
            warehouse, markets, stored_docs, partial(among, files)
        )
        loader.start(*(replay.stream() for replay in replays)).awaitTermination()
    loader.close()

    arrivals, announcements = map(warehouse.read, _LOG_TABLES)
    first_messages = announcements.groupBy("file_id").agg(
        *columns(notice_id="min(notice_id)")
    )
    loaded_docs, existing_docs = split(
        DocumentStore(warehouse, stored_docs).documents(), "file_id IS NOT NULL"
    )
    unmatched = (
        arrivals.select("notice_id")
        .dropna()
        .join(announcements, "notice_id", "left_anti")
    )
    lineage_cols = ("collection_name", "stored_id", "file_id", "row_no", "notice_id")
    result = union_all(
        [
            existing_docs,
            join_lookup(loaded_docs, first_messages, ["file_id"]),
            unmatched,
        ]
    )
    return result.select(*lineage_cols, "channel", "owner_name", "country", "lang")


def _join_messages_to_files(
    messages: DataFrame, landings: DataFrame, delay: timedelta = timedelta()
) -> DataFrame:
    """Join each message to the files it announces. Supports streaming and batch DataFrames.

    The join key is (object key, day), with each landing exploded to both days it can match. This
    spreads a frequently re-sent file name across tasks to avoid skew, and keeps a message from
    being compared with every landing for its key.
    """

    def with_watermark(df: DataFrame, time_col: str) -> DataFrame:
        timestamped = df.select("*", *columns(**{time_col: "timestamp_micros(at)"}))
        return timestamped.withWatermark(
            time_col, f"{delay // _MICROSECOND} microseconds"
        )

    day = f"floor(at / {_MATCH_WINDOW_MICROS})"
    message_events = with_watermark(
        messages.selectExpr("object_key", f"{day} AS day", "notice_id", "at"), "sent"
    )
    join_cols = columns(
        key="object_key", since="at", days=f"explode(array({day}, {day} + 1))"
    )
    file_events = with_watermark(landings, "landed").select(
        *_LISTING_COLUMNS, "landed", *join_cols
    )
    # The timestamp range bounds the join state. It includes a margin because day intervals follow
    # the session time zone.
    state_bound = "sent >= landed AND sent <= landed + INTERVAL 26 HOURS"
    in_window = f"{state_bound} AND at - since <= {_MATCH_WINDOW_MICROS}"
    pairs = message_events.join(
        file_events, expr(f"object_key = key AND day = days AND {in_window}")
    )
    return pairs.select(*_PAIR_COLUMNS)


def _find_late_pairs(new: DataFrame, logged: DataFrame) -> DataFrame:
    """Return the pairs that the stream-stream join misses because either side arrived late."""
    messages, landings = split(new.unionByName(logged), "kind = 'message'")
    return _join_messages_to_files(messages.filter("is_late"), landings).union(
        _join_messages_to_files(messages, landings.filter("is_late"))
    )


def _is_in_match_window(first: int, last: int) -> Sql:
    """Build a predicate for logged rows within the match window of the range `first` to `last`.

    Parquet statistics let the scan skip the remaining rows.
    """
    return (
        f"at BETWEEN {first - _MATCH_WINDOW_MICROS} AND {last + _MATCH_WINDOW_MICROS}"
    )

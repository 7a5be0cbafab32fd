"""Feed specifications: files, sheets, and the mapping from source cells to target fields."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import NamedTuple

from feedmill.functions.cells import DEFAULT_JOIN_SEPARATOR
from feedmill.functions.sql import Sql


class RoutingRule(NamedTuple):
    """Routes objects whose key contains a match of `pattern` to `job`. The last match wins."""

    pattern: str
    job: str
    database: str


class Format(StrEnum):
    DELIMITED = "delimited"
    FIXED_WIDTH = "fixed_width"
    WORKBOOK = "workbook"
    XML = "xml"
    CUSTOM = "custom"


# Takes a file's bytes and a sheet index; returns that sheet's rows of cells, header first.
ReadSheet = Callable[[bytes, int], Iterable[Iterable[str | None]]]


class CustomReader(NamedTuple):
    """A user-defined parser type; see `sources.readers`."""

    parser_type: str
    read: ReadSheet
    missing_words: tuple[str, ...]


# Maps each built-in `parserType` value to its file format.
PARSER_TYPES = {
    "csv": Format.DELIMITED,
    "txt": Format.DELIMITED,
    "fixed": Format.FIXED_WIDTH,
    "xlsx": Format.WORKBOOK,
    "xml": Format.XML,
    "xmlpath": Format.XML,
}


class Type(StrEnum):
    """The data type of a field; each value is the corresponding Spark SQL type."""

    TEXT = "string"
    INTEGER = "bigint"
    NUMBER = "double"
    BOOLEAN = "boolean"
    DATETIME = "timestamp_ntz"


@dataclass(frozen=True)
class Span:
    """`length` characters of a fixed-width line, starting at offset `start`."""

    start: int
    length: int


@dataclass(frozen=True)
class Field:
    """Maps a source cell or a constant to one field of a record.

    Processing order: constant or source, default, validation, cleaning, cast.

    Attributes:
        source: A zero-based index, a `Span`, or a name (table column, header cell or dotted XML
            path). Defaults to `target`.
        constant: If non-empty, overrides the cell value.
        default: If non-empty, replaces a missing cell value.
        pattern: If non-empty, a Java regular expression that the whole cell must match.
        separator: Delimiter that splits the cell. A list keeps all tokens; any other field takes
            the one at index `token`, or all of them joined by commas if `token` is not set.
        joiner: Delimiter that joins the text values of a repeated XML element.
        date_pattern: A Spark datetime pattern; ISO 8601 if empty.
        raw: Validate the cell, but skip cleaning and casting. An XML element is kept whole, as
            JSON; the path `.` refers to the record itself.
        distinct: Deduplicate list elements, keeping the first occurrence.
    """

    target: str
    type: Type = Type.TEXT
    source: int | str | Span | None = None
    constant: str = ""
    default: str = ""
    mandatory: bool = False
    min_length: int | None = None
    pattern: str = ""
    prefix: str = ""
    suffix: str = ""
    separator: str = ""
    token: int | None = None
    joiner: str = DEFAULT_JOIN_SEPARATOR
    decimal: str = ""
    grouping: str = ""
    date_pattern: str = ""
    raw: bool = False
    is_list: bool = False
    distinct: bool = False

    @property
    def origin(self) -> int | str | Span:
        return self.target if self.source is None else self.source


@dataclass(frozen=True)
class NestedField:
    """A struct of other fields. It is non-null even when all of them are missing."""

    target: str
    fields: tuple["AnyField", ...]


@dataclass(frozen=True)
class ZippedList:
    """An array of structs zipped from delimited cells: element i takes token i of each cell."""

    target: str
    fields: tuple[Field | NestedField, ...]


@dataclass(frozen=True)
class GroupList:
    """An array with one struct per group of fields; all groups have the same targets."""

    target: str
    groups: tuple[tuple["AnyField", ...], ...]

    @property
    def fields(self) -> tuple["AnyField", ...]:
        return tuple(member for group in self.groups for member in group)


AnyField = Field | NestedField | ZippedList | GroupList


def iter_leaf_fields(fields: Iterable[AnyField]) -> Iterator[Field]:
    """Recursively yield the fields that read a cell or a constant, in configured order."""
    for member in fields:
        if isinstance(member, Field):
            yield member
        else:
            yield from iter_leaf_fields(member.fields)


class AttachMode(StrEnum):
    """How the rows of a child sheet are attached to their parent records."""

    LIST = "list"
    OBJECT = "object"
    LAST_OBJECT = "last_object"
    FILL = "fill"


@dataclass(frozen=True)
class Join:
    """Joins a child sheet to `parent` records; `keys` maps parent join keys to child join keys."""

    parent: str
    keys: Mapping[str, str]
    attach: AttachMode = AttachMode.LIST
    path: str = ""


@dataclass(frozen=True)
class Sheet:
    """The rows of one model in a file: worksheet `tab`, the XML elements at `path`, or all rows.

    If `reader` is set, it supplies the rows for `tab` regardless of the feed's format.
    """

    model: str
    fields: tuple[AnyField, ...]
    tab: int = 0
    path: str = ""
    priority: int | None = None
    join: Join | None = None
    reader: CustomReader | None = None

    @property
    def required_width(self) -> int:
        """The minimum number of header columns needed to hold all mandatory cells."""
        source_fields = (
            leaf
            for leaf in iter_leaf_fields(self.fields)
            if not (leaf.constant or leaf.default)
        )
        return len({leaf.origin for leaf in source_fields if leaf.mandatory})


@dataclass(frozen=True)
class Feed:
    """One file of a delivery.

    `reader` may override the market's `encodings`, `field_sep` and `quote_mark`.
    """

    format: Format
    sheets: tuple[Sheet, ...]
    reader: Mapping[str, str | list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class Layout:
    """The feeds that one type of market delivers. Multiple feeds are loaded together as a set.

    Attributes:
        primary_model: The model whose IDs get the market's prefix.
        merge_keys: Per model, the keys on which later feeds update records of the first feed.
        derived: Per model, derived fields as SQL expressions over the typed fields.
        variant: Distinguishes layouts that share a primary model.
        merge_policies: Per model, which record supplies a merged field's value; defaults to the
            last record that has a value.
        before_merge, after_merge: Business rules applied to all markets with this layout.
    """

    primary_model: str
    feeds: tuple[Feed, ...]
    merge_keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    derived: Mapping[str, Mapping[str, Sql]] = field(default_factory=dict)
    variant: str = ""
    merge_policies: Mapping[str, str] = field(default_factory=dict)
    before_merge: tuple[Callable, ...] = ()
    after_merge: tuple[Callable, ...] = ()

    @property
    def name(self) -> str:
        """The identifier that markets use for this layout in their `primary_model` column."""
        return (
            f"{self.primary_model}:{self.variant}"
            if self.variant
            else self.primary_model
        )

    @property
    def is_set(self) -> bool:
        return len(self.feeds) > 1

    @property
    def sheets(self) -> list[Sheet]:
        return [sheet for feed in self.feeds for sheet in feed.sheets]

    @property
    def collections(self) -> list[str]:
        """The models stored as top-level collections, rather than nested in a parent."""
        return list(
            dict.fromkeys(sheet.model for sheet in self.sheets if not sheet.join)
        )


@dataclass(frozen=True)
class IndexedSheet:
    """A sheet with its position across several layouts.

    Attributes:
        sheet_id: Uniquely identifies the sheet within a run.
        rank: Sort order within the layout, by feed and then priority; stable across runs.
        slot: The index of this sheet's rows in the format reader's output.
    """

    sheet_id: int
    rank: int
    slot: int
    layout: Layout
    feed_no: int
    sheet: Sheet

    @property
    def feed(self) -> Feed:
        return self.layout.feeds[self.feed_no - 1]

    @property
    def format(self) -> Format:
        return Format.CUSTOM if self.sheet.reader else self.feed.format

    @property
    def reads_by_heading(self) -> bool:
        """Whether any field looks up its cell by header name."""
        source_fields = (
            leaf for leaf in iter_leaf_fields(self.sheet.fields) if not leaf.constant
        )
        return self.format is not Format.XML and any(
            isinstance(leaf.origin, str) for leaf in source_fields
        )


def index_sheets(layouts: Iterable[Layout]) -> list[IndexedSheet]:
    indexed = []
    for layout in layouts:
        first_id = len(indexed)
        for feed_no, feed in enumerate(layout.feeds, start=1):
            by_priority = sorted(
                feed.sheets, key=lambda s: (s.priority is None, s.priority or 0)
            )
            for position, sheet in enumerate(by_priority):
                same_reader_count = sum(
                    prev.reader == sheet.reader for prev in by_priority[:position]
                )
                slot = (
                    same_reader_count
                    if sheet.reader or feed.format is Format.XML
                    else sheet.tab
                )
                rank = len(indexed) - first_id
                indexed.append(
                    IndexedSheet(len(indexed), rank, slot, layout, feed_no, sheet)
                )
    return indexed

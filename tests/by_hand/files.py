"""Reference data model for a landed file, its market and its parsed sheets."""

import re
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from types import SimpleNamespace

from tests.by_hand.reading import (
    NULL_TOKENS,
    parse_delimited,
    parse_workbook,
    decode,
    integer,
    service_rows,
    value,
    xml_cell,
    xml_records,
)

# Each model's fields in column order: * = mandatory, # = integer, - = unused column.
MODELS = {
    "person": "person_id* first_name* last_name* gender source_country age#",
    "occupation": "person_id* occupation*",
    "dependent": "person_id* members*#",
    "automobile": """author_name* comment_text* time_stamp likes reply_count post_date# post_time
        post_year post_month post_day post_hour session_no# clean_text#""",
    "car": """scraper_order* start_url* title* title_href car_model* running# fuel_type gear_type
        registered_in color assembly engine_capacity# body_type#""",
    "jpcar": """manufacturer_name* model_name* - transmission color odometer_value year_produced#
        engine_fuel engine_has_gas engine_type engine_capacity body_type has_warranty#""",
    "books": "author* title* genre price publish_date* description*#",
    "dealer": "dealer_id*# dealer_name* city postal_code",
    "service": "dealer_id# code* title",
    "hours": "dealer_id# site_id weekday_no# start_date end_date remark",
}

# File format and models of each feed, keyed by the market's primary model.
FEEDS = {
    "person": [("workbook", ["person", "occupation", "dependent"])],
    "automobile": [("delimited", ["automobile"])],
    "car": [("workbook", ["car"])],
    "jpcar": [("delimited", ["jpcar"])],
    "books": [("xml", ["books"])],
    "dealer": [("fixed", ["dealer"]), ("delimited", ["dealer"]), ("xml", ["service"])],
}


def get_model_fields(model, marker=""):
    return [
        name.rstrip("*#")
        for name in MODELS[model].split()
        if marker in name and name != "-"
    ]


def is_valid_pattern(pattern):
    try:
        return bool(re.compile(pattern))
    except (re.error, TypeError):
        return False


def find_matching_feed(market, file_name):
    patterns = [feed["file_pattern"] for feed in market.feeds]
    if len(patterns) != 1:
        return patterns.index(file_name) + 1 if file_name in patterns else None
    return (
        1
        if is_valid_pattern(patterns[0]) and re.fullmatch(patterns[0], file_name)
        else None
    )


def required_feeds(market):
    return [
        feed_no
        for feed_no, feed in enumerate(market.feeds, 1)
        if not feed["is_optional"]
    ]


@dataclass
class Sheet:
    model: str
    number: int
    grid: list | None
    file: "File"

    @property
    def shape(self):
        if self.grid is None:
            return "unreadable" if self.file.grids is None else "absent"
        if len(self.grid) < 2:
            return "empty"
        has_too_few_columns = self.file.has_header and len(self.grid[0]) < len(
            get_model_fields(self.model, "*")
        )
        return "narrow" if has_too_few_columns else "ok"

    @cached_property
    def records(self):
        if self.file.is_bad or self.shape != "ok":
            return {}
        field_names = [name.rstrip("*#") for name in MODELS[self.model].split()]
        null_tokens = NULL_TOKENS[:2] if self.file.format == "xml" else NULL_TOKENS
        return {
            row_no: dict.fromkeys(field_names)
            | {n: value(cell, null_tokens) for n, cell in zip(field_names, row)}
            for row_no, row in enumerate(self.grid[1:], 1)
        }

    def lacking(self, record):
        return [
            name for name in get_model_fields(self.model, "*") if record[name] is None
        ]

    @cached_property
    def accepted(self):
        return {
            row_no: record
            for row_no, record in self.records.items()
            if not self.lacking(record)
        }

    def typed(self):
        for row_no, record in self.accepted.items():
            integers = {
                name: integer(record[name])
                for name in get_model_fields(self.model, "#")
            }
            rank = self.number + self.file.feed_no - 1
            yield record | integers | {
                "file_id": self.file.file_id,
                "row_no": row_no,
                "rank": rank,
            }


@dataclass
class File:
    file_id: int
    folder: str
    file_name: str
    landed_at: object
    payload: bytes
    market: SimpleNamespace | None = None
    feed_no: int | None = None
    format: str | None = None
    models: list = field(default_factory=list)
    state: str = "waiting"
    delivery: list | None = None

    @property
    def channel(self):
        return "dark" if "dark" in "".join(self.folder.split("/")[2:3]) else "live"

    @property
    def has_header(self):
        return self.format in ("delimited", "workbook")

    @cached_property
    def grids(self):
        if self.format == "workbook":
            return parse_workbook(self.payload)
        if self.models == ["books"]:
            books = xml_records(self.payload, "catalog", "book")
            rows = books and [
                [xml_cell(b, name) for name in get_model_fields("books")] for b in books
            ]
            return None if rows is None else [[[], *rows]]
        if self.models == ["service"]:
            rows = service_rows(self.payload)
            return None if rows is None else [[[], *rows]]
        text = self.format and decode(self.payload, self.market.encodings)[1]
        if text is None:
            return None
        if self.format == "fixed":
            lines = filter(None, re.split("\r?\n", text))
            return [
                [
                    [line[start:end] for start, end in pairwise([0, 12, 42, 62, 70])]
                    for line in lines
                ]
            ]
        csv_options = zip((self.market.field_sep, self.market.quote_mark), ',"')
        rows = parse_delimited(
            text,
            *(
                configured if len(configured or "") == 1 else default
                for configured, default in csv_options
            )
        )
        return None if rows is None else [rows]

    @property
    def is_bad(self):
        if self.grids is not None and self.format == "workbook":
            return len(self.grids) < len(self.models) or len(self.grids[0]) < 2
        return self.grids is None

    @cached_property
    def sheets(self):
        grids = dict(enumerate(self.grids or []))
        return [
            Sheet(model, index, grids.get(index), self)
            for index, model in enumerate(self.models)
        ]

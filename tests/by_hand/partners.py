"""Reference implementation of the load for table-configured markets, one file at a time."""

import re
from collections import defaultdict
from datetime import datetime, timedelta
from xml.etree import ElementTree

from tests.by_hand.configs import TARGETS, find_config_faults, try_parse_json
from tests.by_hand.files import (
    File,
    find_matching_feed,
    get_model_fields,
    is_valid_pattern,
    required_feeds,
)
from tests.by_hand.reading import (
    NULL_TOKENS,
    WHITESPACE,
    parse_delimited,
    parse_workbook,
    decode,
    integer,
    number,
    value,
)

DATE_FIELDS = ("start_date", "end_date")
MARKET_FIELDS = ("owner_name", "country", "lang")


def compute_onboarding_results(read_table):
    """Return the invalid market IDs and `(model, channel, stored_id, file_id, row_no, fields)` for
    each final document. `read_table` returns the rows of an input table."""
    markets = sorted(read_table("onboard_markets"), key=lambda market: market.market_id)
    layouts = defaultdict(dict)
    store = defaultdict(list)
    buffers = defaultdict(dict)
    for config in sorted(
        read_table("parser_configs"), key=lambda config: config.config_id
    ):
        layouts[config.market_id, config.feed_no][config.model] = config.config_json
    invalid_ids = {
        market.market_id for market in markets if is_invalid_market(market, layouts)
    }
    for stored in read_table("stored_docs"):
        body = try_parse_json(stored.doc_json)
        fields = body if isinstance(body, dict) else {}
        store[stored.collection_name, stored.channel].append(
            (stored, (None, None), fields)
        )

    files = (File(**vars(row)) for row in read_table("onboard_files"))
    for file in sorted(files, key=lambda file: (file.landed_at, file.file_id)):
        candidates = (
            m for m in markets if getattr(m, f"{file.channel}_folder") == file.folder
        )
        market = next(
            (m for m in candidates if find_matching_feed(m, file.file_name)), None
        )
        if market is None or market.market_id in invalid_ids:
            continue
        feed_no, pending = (
            find_matching_feed(market, file.file_name),
            buffers[id(market), file.channel],
        )
        pending[feed_no] = {
            model: accepted_records(file, market, model, try_parse_json(config_json))
            for model, config_json in layouts[market.market_id, feed_no].items()
        }
        if pending.keys() >= set(required_feeds(market)):
            apply_delivery(
                [pending.pop(n) for n in sorted(pending)], market, file.channel, store
            )
    return invalid_ids, [
        (
            model,
            channel,
            getattr(meta, "stored_id", None),
            *origin,
            origin[1] and non_null_items(fields),
        )
        for (model, channel), documents in store.items()
        for meta, origin, fields in documents
        if model in TARGETS
    ]


def non_null_items(fields):
    return sorted(pair for pair in fields.items() if pair[1] is not None)


def get_lifecycle(market, model):
    entry = next((e for e in market.lifecycles or [] if e and e["model"] == model), {})
    return (
        {} if entry.get("query") is None else try_parse_json(entry["query"])
    ), entry.get("predicate")


def is_invalid_market(market, layouts):
    feeds = [layouts[market.market_id, i + 1] for i in range(len(market.feeds))]
    if market.primary_model not in TARGETS or not feeds or not all(feeds):
        return True
    for model, config_json in (entry for feed in feeds for entry in feed.items()):
        query, _ = get_lifecycle(market, model)
        if any(find_config_faults(model, config_json)) or not isinstance(query, dict):
            return True
        string_fields = {*MARKET_FIELDS, *TARGETS[model]} - {
            *DATE_FIELDS,
            *get_model_fields(model, "#"),
        }
        if not all(
            field in string_fields and isinstance(query[field], str) for field in query
        ):
            return True
    return (
        (len(feeds) == 1 and not is_valid_pattern(market.feeds[0]["file_pattern"]))
        or not set(market.merge_keys or []) <= set(TARGETS[market.primary_model])
        or market.merge_policy not in (None, "first", "last", "last_even_null")
    )


def accepted_records(file, market, model, config):
    """Return `(origin, fields)` for each valid record in order, or None if the file is invalid."""
    fmt, records = config["parserType"], []
    nulls = NULL_TOKENS[:2] if fmt.startswith("xml") else NULL_TOKENS
    unranked = [sheet for sheet in config["sheets"] if sheet.get("priority") is None]
    ranked = [sheet for sheet in config["sheets"] if sheet.get("priority") is not None]
    for sheet in sorted(ranked, key=lambda sheet: int(sheet["priority"])) + unranked:
        if (grid := read_grid(file, market, config, sheet)) is None:
            return None
        mandatory = [
            f for f in sheet["fields"] if (f.get("validations") or {}).get("mandatory")
        ]
        if fmt in ("csv", "txt", "xlsx") and grid and len(grid[0]) < len(mandatory):
            continue
        for row_no, row in enumerate(grid[1:], 1):
            mapped_fields = [f for f in sheet["fields"] if f.get("source") is not None]
            cells = [
                (field, extract_text(field["source"], row, nulls))
                for field in mapped_fields
            ]
            if all(
                passes_checks(text, field.get("validations") or {})
                for field, text in cells
            ):
                fields = dict.fromkeys(field["target"] for field in sheet["fields"])
                fields |= {
                    f["target"]: typed(text, f, model, fmt, nulls) for f, text in cells
                }
                records.append(((file.file_id, row_no), fields))
    return records


def read_grid(file, market, config, sheet):
    fmt = config["parserType"]
    if fmt == "xlsx":
        grid = dict(enumerate(parse_workbook(file.payload) or [])).get(
            index := int(sheet["index"])
        )
        return None if grid and index == 0 and len(grid) < 2 else grid
    if fmt.startswith("xml"):
        document = ElementTree.Element("document")
        try:
            document.append(ElementTree.fromstring(file.payload))
        except ElementTree.ParseError:
            return None
        return [
            None,
            *document.findall(
                "/".join(s for s in sheet["index"].split(".") if s != "*")
            ),
        ]
    if (text := decode(file.payload, market.encodings)[1]) is None:
        return None
    if fmt == "fixed":
        return list(filter(None, re.split("\r?\n", text)))
    dialect = zip((config.get("separator"), config.get("quoteMark")), ',"')
    return parse_delimited(
        text, *(c if isinstance(c, str) and len(c) == 1 else d for c, d in dialect)
    )


def extract_text(source, row, null_tokens):
    if source.get("value"):
        return value(source["value"], null_tokens)
    if isinstance(row, ElementTree.Element):
        path, _, attribute = source["index"].replace(".", "/").partition("@")
        elements = row.findall(path.rstrip("/") or ".")
        texts = (
            e.get(attribute, "") if attribute else "".join(e.itertext())
            for e in elements
        )
        cell = ", ".join(filter(None, (text.strip(WHITESPACE) for text in texts)))
    elif isinstance(row, str):
        cell = row[int(source["index"]) :][: int(source["length"])]
    else:
        cell = dict(enumerate(row)).get(int(source["index"]))
    return value(value(cell, null_tokens) or source.get("defaultValue"), null_tokens)


def passes_checks(text, checks):
    min_length = checks.get("length")
    regex = checks.get("regex")
    if text is None:
        return not (checks.get("mandatory") or regex) and min_length is None
    return len(text) >= int(min_length or 0) and (
        not regex or re.fullmatch(regex, text)
    )


def typed(text, field, model, fmt, null_tokens):
    processing = field.get("processing") or {}
    text = (text or "").removeprefix(processing.get("removePrefix") or "")
    text = value(text.removesuffix(processing.get("removeSuffix") or ""), null_tokens)
    if field["target"] not in DATE_FIELDS:
        return (
            integer(text) if field["target"] in get_model_fields(model, "#") else text
        )
    if fmt == "xlsx" and 61 <= (number(text) or 0) <= 2958465:
        text = str(
            datetime(1899, 12, 30) + timedelta(seconds=round(number(text) * 86400))
        )
    try:
        is_iso_date = re.fullmatch(
            r"(?a)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?", text or ""
        )
        return is_iso_date and datetime.fromisoformat(text).isoformat(
            timespec="milliseconds"
        )
    except ValueError:
        return None


def apply_delivery(feeds, market, channel, store):
    if any(records is None for feed in feeds for records in feed.values()):
        return
    for model in TARGETS:
        records, *update_feeds = [feed[model] for feed in feeds if feed.get(model)] or [
            []
        ]
        keys = market.merge_keys if model == market.primary_model else None
        for origin, fields in (record for feed in update_feeds for record in feed):
            key = [fields.get(name) for name in keys or [None]]
            matches = (
                old
                for _, old in records
                if None not in key and [*map(old.get, keys)] == key
            )
            if (old := next(matches, None)) is None:
                records.append((origin, fields))
            elif market.merge_policy == "first":
                old |= fields | dict(non_null_items(old))
            else:
                old |= (
                    fields
                    if market.merge_policy == "last_even_null"
                    else dict(non_null_items(fields))
                )
        if records:
            retained = [
                d
                for d in store[model, channel]
                if not is_in_model_scope(d, market, model)
            ]
            store[model, channel] = retained + [(market, *record) for record in records]


def is_in_model_scope(document, market, model):
    (meta, _, fields), (query, predicate) = document, get_lifecycle(market, model)
    in_market = market.brand in (meta.brands or []) and meta.country == market.country
    in_market = in_market and market.lang in (None, meta.lang)
    matches = all(
        (vars(meta) if k in MARKET_FIELDS else fields).get(k) == query[k] for k in query
    )
    return (
        in_market or matches if query and predicate == "or" else in_market and matches
    )

"""Pure-Python reference implementations that compute the expected rows of each job."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache, cached_property
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.by_hand.configs import try_parse_json
from tests.by_hand.files import (
    FEEDS,
    File,
    find_matching_feed,
    get_model_fields,
    required_feeds,
)
from tests.by_hand.reading import (
    WHITESPACE,
    compact_json,
    parse_delimited,
    parse_workbook,
    decode,
    integer,
    is_digits,
    joined,
    number,
    value,
    xml_cell,
    xml_records,
    xml_value,
)


def is_in_scope(document, market):
    in_market = (
        market.brand in (document.brands or [])
        and document.country == market.country
        and market.lang in (None, document.lang)
    )
    if market.lifecycle_owner is None:
        return in_market
    is_owned = document.owner_name == market.lifecycle_owner
    return (
        in_market or is_owned
        if market.lifecycle_join == "or"
        else in_market and is_owned
    )


def parse_key_and_job(event_json):
    match try_parse_json(event_json):
        case {"Records": [{"s3": {"object": {"key": str(key)}}}, *_]}:
            pattern = "{}/upload/[A-Za-z0-9._-]+_[A-Za-z0-9_-]".format
            jobs = (
                job
                for job in ("finance", "mapping", "feeds")
                if re.search(pattern(job), key)
            )
            return key, next(jobs, None)
    return None, None


def connected_components(edges):
    """Map each node to the smallest node in its component, given `(node, value)` pairs."""
    parents, node_by_key = {}, {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for node, key in edges:
        low, high = sorted(
            [find_root(node), find_root(node_by_key.setdefault(key, node))]
        )
        parents[high] = low
    return {node: find_root(node) for node in parents}


@cache
def by_hand(folder):
    return ReferenceJobs(folder)


class ReferenceJobs:
    """Computes the expected rows of each job in a method named after that job."""

    def __init__(self, folder, only=None):
        self.folder = folder
        self.markets = sorted(
            self.table("markets"), key=lambda market: market.market_id
        )
        files = (File(**vars(row)) for row in self.table("feed_files"))
        files = (file for file in files if only is None or file.file_id in only)
        self.files = sorted(files, key=lambda file: (file.landed_at, file.file_id))
        self.held, self.deliveries = defaultdict(dict), []
        for file in self.files:
            self._match(file)
            if file.market:
                self._deliver(file)
        self.matched = [file for file in self.files if file.market]
        self.sheets = [(file, sheet) for file in self.matched for sheet in file.sheets]

    def table(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def _match(self, file):
        folder_attr = f"{file.channel}_folder"
        for market in (
            m for m in self.markets if getattr(m, folder_attr) == file.folder
        ):
            if feed_no := find_matching_feed(market, file.file_name):
                file.market, file.feed_no = market, feed_no
                if market.primary_model in FEEDS:
                    file.format, file.models = FEEDS[market.primary_model][feed_no - 1]
                return

    def _deliver(self, file):
        pending = self.held[file.market.market_id, file.channel]
        if file.feed_no in pending:
            pending.pop(file.feed_no).state = "replaced"
        pending[file.feed_no] = file
        if pending.keys() >= set(required_feeds(file.market)):
            self.deliveries.append(list(pending.values()))
            for member in pending.values():
                member.state, member.delivery = "released", self.deliveries[-1]
            pending.clear()

    @staticmethod
    def _records_by_collection(delivery):
        by_feed = {file.feed_no: file for file in delivery}
        if delivery[0].market.primary_model != "dealer":
            return {sheet.model: list(sheet.typed()) for sheet in delivery[0].sheets}
        dealers, updates, services = (
            list(by_feed[n].sheets[0].typed()) if n in by_feed else []
            for n in (1, 2, 3)
        )

        def match_by_dealer_id(record, candidates):
            key = record["dealer_id"]
            return [
                other
                for other in candidates
                if key is not None and other["dealer_id"] == key
            ]

        for update in updates:
            if matches := match_by_dealer_id(update, dealers):
                non_null = (
                    name
                    for name in get_model_fields("dealer")
                    if update[name] is not None
                )
                matches[0].update({name: update[name] for name in non_null})
            else:
                dealers.append(update)
        return {
            "dealer": [
                d | {"services": match_by_dealer_id(d, services)} for d in dealers
            ]
        }

    @cached_property
    def _loaded(self):
        return self._apply(self.deliveries)

    def _apply(self, deliveries):
        store, history = defaultdict(list), []
        for stored in self.table("stored_docs"):
            try:
                body = dict(json.loads(stored.doc_json))
            except (ValueError, TypeError):
                body = {}
            stored.fields = body | {"doc_id": stored.stored_id}
            store[stored.collection_name, stored.channel].append(stored)
        for delivery in (d for d in deliveries if not any(file.is_bad for file in d)):
            market, channel = delivery[0].market, delivery[0].channel
            language = f"{market.lang or ''}_" if market.multilanguage else ""
            prefix = f"{market.country}_{language}{market.owner_name}_{market.extra_prefix or ''}"
            for name, records in self._records_by_collection(delivery).items():
                if not records:
                    continue
                before = store[name, channel]
                after = store[name, channel] = [
                    d for d in before if not is_in_scope(d, market)
                ]
                counts = (len(before) - len(after), len(records))
                history.append(
                    (delivery[-1].file_id, name, market.market_id, channel, *counts)
                )
                for record in records:
                    id_prefix = prefix if name == market.primary_model else ""
                    origin = "{file_id}:{rank}:{row_no}".format(**record)
                    record["doc_id"] = f"{id_prefix}{name}:{origin}"
                    if name == "person":
                        record["full_name"] = (
                            f"{record['first_name']} {record['last_name']}"
                        )
                    metadata = {
                        "collection_name": name,
                        "channel": channel,
                        "stored_id": None,
                    }
                    after.append(
                        SimpleNamespace(**vars(market), **metadata, fields=record)
                    )
        return [
            document for partition in store.values() for document in partition
        ], history

    def documents(self, collections, columns):
        for document in self._loaded[0]:
            if collections is None or document.collection_name in collections:
                services = filter(None, document.fields.get("services") or [])
                codes = [service.get("code") for service in services]
                flat = {
                    "brands": joined(document.brands),
                    "services": joined(codes) or None,
                }
                yield tuple(
                    map((vars(document) | document.fields | flat).get, columns.split())
                )

    def _collection(self, model):
        base_columns = (
            "channel stored_id file_id row_no doc_id brands owner_name country lang "
        )
        return self.documents([model], base_columns + " ".join(get_model_fields(model)))

    def load_person_workbooks(self):
        columns = """collection_name channel stored_id file_id row_no doc_id brands owner_name
            country lang person_id first_name last_name full_name gender source_country age
            occupation members"""
        names = columns.split()
        for model in FEEDS["person"][0][1]:
            fields = {
                *names[:10],
                *get_model_fields(model),
                "full_name" if model == "person" else "",
            }
            for row in self.documents([model], columns):
                yield tuple(
                    cell if name in fields else None for name, cell in zip(names, row)
                )

    def load_automobile_texts(self):
        return self._collection("automobile")

    def load_car_workbooks(self):
        return self._collection("car")

    def load_jpcar_csvs(self):
        return self._collection("jpcar")

    def load_book_catalogs(self):
        return self._collection("books")

    def load_dealer_sets(self):
        columns = """channel stored_id file_id row_no brands owner_name country lang dealer_id
            dealer_name city postal_code services"""
        return self.documents(["dealer"], columns)

    def stream_ingest(self):
        columns = (
            "collection_name stored_id file_id row_no channel owner_name country lang"
        )
        for d in self.table("stored_docs"):
            if d.collection_name == "dealer":
                yield "dealer", d.stored_id, None, None, d.channel, d.owner_name, d.country, d.lang
        yield from (row for row in self.documents(None, columns) if row[0] != "dealer")

    stream_dealer_loads = load_dealer_sets

    def stream_announced_loads(self):
        files_by_key = defaultdict(list)
        first_notice_ids = {}
        for file in self.files:
            files_by_key[file.folder + file.file_name].append(file)
        messages = {
            (m.notice_id, m.received_at): m.event_json
            for m in self.table("notifications")
        }
        for (notice_id, ts), event_json in sorted(messages.items()):
            uploads = files_by_key[parse_key_and_job(event_json)[0]]
            notified = [
                file
                for file in uploads
                if ts - timedelta(days=1) <= file.landed_at <= ts
            ]
            first_notice_ids = {
                file.file_id: notice_id for file in notified
            } | first_notice_ids
            if not notified:
                yield *[None] * 4, notice_id, *[None] * 4
        columns = (
            "collection_name stored_id file_id row_no channel owner_name country lang"
        )
        for row in ReferenceJobs(self.folder, only=first_notice_ids).documents(
            None, columns
        ):
            yield *row[:4], first_notice_ids.get(row[2]), *row[4:]

    def load_custom_reader(self):
        loaded = []
        for file in (file for file in self.matched if file.models == ["books"]):
            reviews = [
                (
                    xml_cell(book, "@id"),
                    xml_cell(book, "title"),
                    xml_cell(review, "stars"),
                )
                for book in xml_records(file.payload, "catalog", "book") or []
                for review in book.findall("reviews/review")
            ]
            incoming = [
                (file, i, row) for i, row in enumerate(reviews, 1) if row[0] and row[2]
            ]
            stale_ids = {
                old.file_id
                for old, _, _ in loaded
                if incoming
                and old.channel == file.channel
                and is_in_scope(old.market, file.market)
            }
            loaded = [
                review for review in loaded if review[0].file_id not in stale_ids
            ] + incoming
        for file, row_no, (book_id, title, stars) in loaded:
            market = file.market
            metadata = (
                joined(market.brands),
                market.owner_name,
                market.country,
                market.lang,
            )
            yield file.file_id, row_no, file.channel, *metadata, book_id, title, integer(
                stars
            )

    def load_notified_files(self):
        messages = {
            (m.received_at, m.notice_id): m.event_json
            for m in self.table("notifications")
        }
        files_by_key, seen_file_ids, launches = defaultdict(list), set(), []
        for file in self.files:
            files_by_key[file.folder + file.file_name].append(file)
        for (received_at, notice_id), event_json in sorted(messages.items()):
            key, job = parse_key_and_job(event_json)
            landed = [
                f
                for f in files_by_key[key]
                if job == "feeds" and f.landed_at <= received_at
            ]
            file, status = None, "no_file" if job == "feeds" else "other_job"
            if landed and landed[-1].file_id not in seen_file_ids:
                seen_file_ids.add((file := landed[-1]).file_id)
                status = "rejected"
                if file.market and not file.is_bad:
                    status = (
                        "set_file"
                        if file.market.primary_model == "dealer"
                        else "loaded"
                    )
            launches += [(notice_id, job, file, status)] if job else []
        write_counts = defaultdict(list)
        for file_id, *_, deleted, inserted in self._apply(
            [file] for *_, file, status in launches if status == "loaded"
        )[1]:
            write_counts[file_id].append((deleted, inserted))
        for notice_id, job, file, status in launches:
            totals = map(sum, zip((0, 0), *write_counts[file and file.file_id]))
            yield notice_id, job, "MONGODB", file and file.file_id, status, *totals

    def load_all_markets(self):
        counts = defaultdict(lambda: [0, 0, 0])
        after = [(d, 2 if d.stored_id is None else 1) for d in self._loaded[0]]
        for d, count_index in [(d, 0) for d in self.table("stored_docs")] + after:
            counts[d.channel, d.collection_name, d.owner_name, d.country][
                count_index
            ] += 1
        return [(*group_key, *totals) for group_key, totals in counts.items()]

    def load_resume_history(self):
        return [entry for entry in self._loaded[1] if entry[1] != "dealer"]

    def feed_ledger(self):
        for file in (
            file for file in self.files if not file.folder.endswith("/import/")
        ):
            if file.market and not file.delivery:
                yield file.file_id, file.market.market_id, None, file.state, None
                continue
            last = file.delivery[-1] if file.market else file
            is_valid = file.market and not any(
                member.is_bad for member in file.delivery
            )
            status = "processed" if is_valid else "rejected"
            timestamp = f"{last.landed_at:%Y%m%d%H%M%S%f}"[:-3]
            ids = (file.market.market_id, last.file_id) if file.market else (None, None)
            yield file.file_id, *ids, status, f"{file.folder}{status}/{timestamp}-{file.file_name}"

    def stream_feed_sets(self):
        for file in (
            file for file in self.matched if file.market.primary_model == "dealer"
        ):
            last = file.delivery and file.delivery[-1]
            key = (file.market.market_id, file.channel, file.feed_no)
            yield file.file_id, *key, file.state, last and last.file_id, last and last.landed_at

    def feed_set_ready(self):
        ready_at = defaultdict(list)
        for *_, last in self.deliveries:
            ready_at[last.market.market_id, last.channel].append(last.landed_at)
        for market in (
            market for market in self.markets if market.primary_model == "dealer"
        ):
            for key in [(market.market_id, "live"), (market.market_id, "dark")]:
                pending = sorted(self.held[key])
                missing = [n for n in required_feeds(market) if n not in pending]
                patterns = [feed["file_pattern"] for feed in market.feeds]
                names = (
                    [patterns[n - 1] for n in feeds] for feeds in (pending, missing)
                )
                yield *key, len(ready_at[key]), max(ready_at[key], default=None), *map(
                    joined, names
                )

    def load_reject_log(self):
        for file, sheet in self.sheets:
            for row_no, record in sheet.records.items():
                for name in sheet.lacking(record)[:1]:
                    reason = f"Field '{name}' cannot be NULL."
                    message = f"sheet: {sheet.number}, Item: {row_no}, error: {reason}"
                    row_key = (
                        file.file_id,
                        sheet.number,
                        row_no,
                        file.market.market_id,
                    )
                    yield *row_key, sheet.model, name, message

    def load_report(self):
        for file, sheet in self.sheets:
            if not file.is_bad:
                total = len(sheet.records)
                accepted = len(sheet.accepted)
                metadata = (file.market.market_id, file.channel, file.landed_at.date())
                yield file.file_id, sheet.model, *metadata, total, accepted, total - accepted

    def feed_shape_check(self):
        for file, sheet in self.sheets:
            if file.has_header:
                header, *rows = sheet.grid or [[]]
                sizes = (None, None) if sheet.grid is None else (len(header), len(rows))
                required_count = len(get_model_fields(sheet.model, "*"))
                yield file.file_id, sheet.number, required_count, *sizes, sheet.shape

    def cast_loss_audit(self):
        cells_by_field = defaultdict(list)
        for file, sheet in self.sheets:
            for record in sheet.accepted.values():
                for name in get_model_fields(sheet.model, "#"):
                    cells_by_field[file.market.market_id, sheet.model, name].append(
                        record[name]
                    )
        for key, cells in cells_by_field.items():
            non_null = [cell for cell in cells if cell is not None]
            parsed = [number(cell) for cell in non_null if integer(cell) is not None]
            truncated_count = sum(not x.is_integer() for x in parsed)
            yield *key, len(cells), len(non_null), len(non_null) - len(
                parsed
            ), truncated_count

    def _successive(self, get_metric, is_baseline=lambda sheet: True):
        baselines = {}
        for file, sheet in self.sheets:
            if (current := get_metric(sheet)) is not None:
                feed_key = (
                    file.market.market_id,
                    file.channel,
                    file.feed_no,
                    sheet.model,
                )
                if feed_key in baselines:
                    previous_id, previous = baselines[feed_key]
                    yield (
                        file.file_id,
                        sheet.model,
                        feed_key[0],
                        previous_id,
                    ), current, previous
                if is_baseline(sheet):
                    baselines[feed_key] = file.file_id, current

    def header_drift(self):
        def get_header(sheet):
            if sheet.file.has_header and sheet.grid is not None:
                return json.dumps(
                    (sheet.grid or [[]])[0], ensure_ascii=False, separators=",:"
                )
            return None

        return [
            (*key, new, old)
            for key, new, old in self._successive(get_header)
            if new != old
        ]

    def delivery_volume_check(self):
        def was_loaded(sheet):
            delivery = sheet.file.delivery
            return (
                sheet.accepted
                and delivery
                and not any(file.is_bad for file in delivery)
            )

        counts = self._successive(
            lambda s: None if s.file.is_bad else len(s.accepted), was_loaded
        )
        return [(*key, new, old) for key, new, old in counts if new < old / 2]

    def _data_rows(self, file_format, *models):
        for file, sheet in self.sheets:
            if file.format == file_format and sheet.model in models and sheet.grid:
                for row_no, row in enumerate(sheet.grid[1:], 1):
                    yield (file.file_id, row_no), row

    def scan_delimited(self):
        for origin, row in self._data_rows("delimited", "automobile", "jpcar"):
            yield *origin, len(row), *(cell or None for cell in (row + [""] * 13)[:13])

    def scan_fixed_width(self):
        return [
            (*origin, *map(value, row))
            for origin, row in self._data_rows("fixed", "dealer")
        ]

    def scan_xml_nested(self):
        for origin, (dealer_id, code, title, dealer_no) in self._data_rows(
            "xml", "service"
        ):
            yield *origin, dealer_no, integer(dealer_id), code, title

    def map_xml_paths(self):
        for file in (file for file in self.matched if file.models == ["books"]):
            for row_no, book in enumerate(
                xml_records(file.payload, "catalog", "book") or [], 1
            ):
                paths = ["@id", "author", "title", "publisher/name", "publisher/city"]
                stars = xml_cell(book, "reviews/review/stars", "|")
                yield file.file_id, row_no, *(
                    xml_cell(book, path) for path in paths
                ), stars

    def map_xml_subtrees(self):
        for file in (file for file in self.matched if file.models == ["books"]):
            books = xml_records(file.payload, "catalog", "book")
            for row_no in file.sheets[0].accepted:
                book = xml_value(books[row_no - 1])
                subtrees = (book, book.get("publisher"), book.get("reviews"))
                yield file.file_id, row_no, *map(compact_json, subtrees)

    def scan_mixed_encodings(self):
        for file in (
            file for file in self.matched if file.format in ("delimited", "fixed")
        ):
            encoding, text = decode(file.payload, file.market.encodings)
            digest = encoding and hashlib.sha256(text.encode()).hexdigest()
            yield file.file_id, encoding, encoding and len(text), digest

    def scan_workbooks(self):
        return [
            (file.file_id, sheet_no, row_no, col_no, cell)
            for file in self.files
            if file.file_name.endswith(".xlsx")
            for sheet_no, grid in enumerate(parse_workbook(file.payload) or [])
            for row_no, row in enumerate(grid[1:], 1)
            for col_no, cell in enumerate(row)
            if value(cell)
        ]

    def _imports(self, encodings=()):
        """Yield each import file, its header and row dicts; duplicate names use the first column."""
        for file in (file for file in self.files if file.folder.endswith("/import/")):
            header, *rows = parse_delimited(
                decode(file.payload, encodings)[1] or ""
            ) or [[]]
            padded = (row + [None] * len(header) for row in rows)
            yield file, header, [
                {n: value(row[header.index(n)]) for n in header} for row in padded
            ]

    def scan_csv_inferred(self):
        file_counts = Counter()
        cells_by_column = defaultdict(list)
        for file, header, rows in self._imports():
            for name in set(header):
                file_counts[file.folder, name] += 1
                cells_by_column[file.folder, name] += [
                    row[name] for row in rows if row[name]
                ]
        checks = {
            "bigint": lambda cell: is_digits(cell) and integer(cell) is not None,
            "double": lambda cell: number(cell) is not None,
            "boolean": lambda cell: cell.lower() in ("true", "false"),
        }
        for column, cells in cells_by_column.items():
            dtype = next(
                (t for t, fn in checks.items() if cells and all(map(fn, cells))),
                "string",
            )
            yield *column, dtype, file_counts[column], len(cells)

    def load_inferred_folders(self):
        casts = {
            "bigint": integer,
            "double": number,
            "boolean": lambda c: c.lower() == "true",
        }
        schemas = defaultdict(dict)
        for folder, name, dtype, *_ in self.scan_csv_inferred():
            schemas[folder][name] = dtype
        for file, _, rows in self._imports():
            for (row_no, row), name in product(
                enumerate(rows, 1), schemas[file.folder]
            ):
                dtype = schemas[file.folder][name]
                cell = row.get(name)
                values = map(
                    {dtype: cell and casts.get(dtype, str)(cell)}.get,
                    [*casts, "string"],
                )
                yield file.folder, file.file_id, row_no, name, dtype, *values

    def load_csv_folder(self):
        items = {}
        for file, _, rows in self._imports():
            for row_no, row in enumerate(rows, 1):
                in_stock = {"true": True, "false": False}.get(
                    (row.get("in_stock") or "").lower()
                )
                amounts = (integer(row.get("quantity")), number(row.get("price")))
                item = (file.file_id, row_no, row.get("item_name"), *amounts, in_stock)
                items[file.folder, row.get("item_id")] = item
        return [(*key, *item) for key, item in items.items() if key[1] is not None]

    def stock_items(self):
        """Return `(file_id, row_no, item_id)` for items stored after running the example config."""
        folders = {
            f"{market.brand}/{market.country}/import/" for market in self.markets
        }
        latest_by_folder = {}
        for file, _, rows in self._imports(["utf-8", "windows-1252"]):
            ids = enumerate((row.get("item_id") or "" for row in rows), 1)
            items = [
                (file.file_id, i, int(key))
                for i, key in ids
                if re.fullmatch("[0-9]+", key)
            ]
            if items and file.folder in folders and file.file_name.endswith(".csv"):
                latest_by_folder[file.folder] = items
        return [item for items in latest_by_folder.values() for item in items]

    def link_duplicate_dealers(self):
        rows, edges = self.table("dealer_rows"), []
        for row in rows:
            phones = filter(value, (value(row.phones) or "").split(";"))
            keys = [
                ("row", row.row_id),
                *(("phone", phone.strip(WHITESPACE)) for phone in phones),
            ]
            if integer(row.dealer_id) is not None and value(row.site_id):
                keys.append((integer(row.dealer_id), row.site_id))
            if value(row.email):
                keys.append(("email", row.email.strip(WHITESPACE).encode().lower()))
            edges += [(row.row_id, (row.market_id, match_key)) for match_key in keys]
        roots = connected_components(edges)
        sizes = Counter(roots.values())
        return [
            (r.row_id, r.market_id, roots[r.row_id], sizes[roots[r.row_id]])
            for r in rows
        ]

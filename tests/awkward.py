"""Generate synthetic tables in which nearly every row is an edge case or malformed input."""

import json
import random
from datetime import timedelta
from xml.sax.saxutils import escape, quoteattr

from tests.by_hand.configs import TARGETS
from tests.by_hand.files import FEEDS
from tests.made_up import (
    DEALER_FEEDS,
    EXTENSIONS,
    START,
    market,
    message,
    build_workbook,
)

MISSING_VALUES = [
    None,
    "",
    " ",
    "\t\xa0\u3000",
    "\x85",
    "NaN",
    "nan",
    "NA",
    "N/A",
    "NULL",
    "null",
    "#N/A",
]
WORDS = [
    "Ada",
    "ada",
    " Ada",
    "NAN",
    " NA",
    "straße",
    "STRASSE",
    "e\u0301",
    "é",
    "🚗",
    "カナ",
    "x",
]
WORDS += [
    'a"b',
    "a,b",
    "a;b",
    "a|b|",
    "|",
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "it's",
    "${x}",
]
NUMBERS = ["7", "007", "+7", " 7\u3000", "-12.7", "12.0", ".5", "5.", "1e3", "2.5E-2"]
NUMBERS += [
    "1e999",
    "70",
    "1,200",
    "12d",
    "1.5f",
    "0x1F",
    "Infinity",
    "9007199254740993",
]
NUMBERS += ["9223372036854775807", "9223372036854775808", "-9223372036854775809"]
NUMBERS += ["9.223372036854775808e18", "１２", "-", "7\n"]
TIMES = [
    "2024-03-10 02:30:59",
    "2024-03-10T01:00:00",
    "2024-11-03 01:30:00",
    "2024-02-29",
]
TIMES += ["0001-01-01", "1582-10-10", "9999-12-31 23:59:59", "2023-02-29", "0000-01-01"]
TIMES += ["2024-01-01 24:00:00", "2024-01-01 10:00:60", "2024-1-1", " 2024-01-01"]
TIMES += ["2024-01-01 10:00", "2024-01-01\n"]
DAYS = [
    "5/1/2020",
    "05/01/2020",
    "10/3/2024",
    "29/2/1900",
    "31/02/2020",
    "5/1/20",
    "005/1/2020",
]
DAYS += ["1/1/0000", "1/1/0001", "10/10/1582", "1/2/2003 10:00", "0/1/2020"]
DAYS += ["5/1/12020", "5/1/2020\n"]
FLAGS = [
    "YES",
    "yes",
    " yes",
    "No",
    "NO",
    "X",
    "t",
    "1",
    "0",
    "1.0",
    "TRUE",
    "false",
    "n",
    "y\n",
]
READINGS = ["ca. 900 km", "ca. km", "900 KM", "ca. NA", "ca.  km", "ca. ca. 1 km km"]
ADDRESSES = ["a@b.example", " A@B.example", "é@b.example", "É@b.example", "1"]
IDS = ["1007", "01007", "1007.0", "1007 ", "1008", "1009", "77", "D17"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(random.Random(seed))
    markets = generator.markets()
    files = generator.feed_files(markets)
    tables = {
        "markets": markets,
        "feed_files": files,
        "notifications": generator.notifications(files),
        "stored_docs": generator.stored_docs(),
        **generator.sheet_tables(),
        "parser_configs": generator.parser_configs(),
    }
    tables["notifications"] += generator.announcements(files)
    tables["parser_configs"] += generator.layouts_as_configs(markets)
    return tables | {
        "onboard_markets": [*map(generator.onboarding, markets)],
        "onboard_files": files,
    }


class _EdgeCaseGenerator:
    BRANDS = ["acme", "bolt", "core"]
    COUNTRIES = ["de", "jp"]
    MODELS = ["person", "dealer", "automobile", "jpcar", "car", "books"]

    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def cell(self, values: list[str], missing_rate: float = 0.2) -> str | None:
        return self.pick(
            MISSING_VALUES if self.chance.random() < missing_rate else values
        )

    def several(self, factory, max_count: int, min_count: int = 0) -> list:
        return [factory() for _ in range(self.chance.randint(min_count, max_count))]

    def tokens(self, values: list[str], separator: str = ";") -> str | None:
        return self.cell(
            [separator.join(self.several(lambda: self.cell(values) or "", 4))]
        )

    def markets(self) -> list[dict]:
        encodings = [
            None,
            [],
            ["no-such", None, "us-ascii"],
            ["shift_jis"],
            ["UTF-8", "cp1252"],
        ]
        markets = []
        for market_id in range(1, 37):
            brand = self.pick(self.BRANDS)
            country = self.pick(self.COUNTRIES)
            base_path = f"{brand}/{country}{market_id // 4}"
            settings = {
                "live_folder": f"{base_path}/feeds/upload/",
                "dark_folder": self.pick(
                    [None, *[f"{base_path}/_darkfeeds/upload/"] * 3]
                ),
                "encodings": self.pick(encodings),
                "field_sep": self.pick(
                    [None, ",", ";", "\t", "|", "\\", "^", "E", "ab", "", "🚗"]
                ),
                "quote_mark": self.pick([None, '"', "'", "]", "''"]),
                "brands": self.pick(
                    [[brand], [brand], [brand, None, "acme"], ["none"], []]
                ),
                "owner_name": self.pick([brand, brand, "other", f"own{market_id}"]),
                "lang": self.pick([None, "de", "fr", "es", "FR"]),
                "multilanguage": self.pick([None, True, False]),
                "extra_prefix": self.pick([None, "x", "x1"]),
                "lifecycle_owner": self.pick(
                    [None, None, brand, "other", f"own{market_id - 6}"]
                ),
                "lifecycle_join": self.pick([None, "and", "or", "OR"]),
            }
            model = self.MODELS[market_id % len(self.MODELS)]
            markets.append(market(market_id, model, brand, country, **settings))
        for pattern in ["(", None, "a)(b", ".*|x"]:
            feeds = [{"file_pattern": pattern, "is_optional": None}]
            markets.append(market(len(markets) + 1, "jpcar", "faulty", feeds=feeds))
        optional_feeds = [
            {"file_pattern": name, "is_optional": True} for name in DEALER_FEEDS
        ]
        markets.append(market(len(markets) + 1, "dealer", "lax", feeds=optional_feeds))
        markets.append(market(len(markets) + 1, "boats", "novel"))
        markets.append(market(len(markets) + 1, "books", "bare", feeds=[]))
        return markets

    def grid(self, width: int) -> list[list[str | None]]:
        header = self.pick(
            [*[["h"] * width] * 6, ["h"], ["h", None, None, "h", ""], []]
        )

        def generate_row() -> list[str | None]:
            cells = self.several(
                lambda: self.cell(self.pick([WORDS, NUMBERS]), 0.1), width + 1, 1
            )
            return self.pick(
                [*[[self.cell(IDS, 0.1), *cells]] * 8, [self.pick(MISSING_VALUES)] * 2]
            )

        return [header, *self.several(generate_row, 6)]

    def delimited(self, rows: list[list[str | None]], market_config: dict) -> str:
        separator, quote = (
            market_config[key] if len(market_config.get(key) or "") == 1 else default
            for key, default in (("field_sep", ","), ("quote_mark", '"'))
        )

        def format_cell(cell: str | None) -> str:
            quoted = quote + (cell or "").replace(quote, quote * 2) + quote
            return self.pick([quoted, cell or "", cell or ""])

        lines = [separator.join(map(format_cell, row)) for row in rows]
        text = "".join(line + self.pick(["\n", "\r\n", "\n\r\n"]) for line in lines)
        return text + self.pick(
            [*[""] * 8, f"a{separator}b", f"a{separator}{quote}open\n"]
        )

    def elements(self, *tags: str) -> str:
        def generate_element(tag: str) -> str:
            text = self.cell(self.pick([WORDS, NUMBERS]), 0.1) or ""
            return f"<{tag}>{self.pick([escape(text), f'<![CDATA[{text}]]>'])}</{tag}>"

        return "".join(
            generate_element(tag)
            for tag in tags
            for _ in range(self.pick([0, 2, *[1] * 9]))
        )

    def identified(self, tag: str, content: str) -> str:
        element_id = self.cell(IDS)
        return f"<{tag}{'' if element_id is None else f' id={quoteattr(element_id)}'}>{content}</{tag}>"

    def xml(self, model: str) -> bytes:
        def generate_book() -> str:
            reviews = "".join(
                self.several(lambda: f"<review>{self.elements('stars')}</review>", 3)
            )
            content = self.elements(
                "author", "title", "genre", "publish_date", "description"
            )
            content += f"<publisher>{self.elements('name')}</publisher><reviews>{reviews}</reviews>"
            template = self.pick(["{}", "{}", "{}", "<old>{}</old>"])
            return template.format(self.identified("book", content))

        def generate_service() -> str:
            return f"<service>{self.elements('code', 'title')}</service>"

        def generate_dealer() -> str:
            services = (
                f"<services>{''.join(self.several(generate_service, 3))}</services>"
            )
            return self.identified("dealer", services * self.pick([0, 1, 2]))

        root, record_factory = (
            ("catalog", generate_book)
            if model == "books"
            else ("network", generate_dealer)
        )
        root = self.pick([*[root] * 9, "export"])
        encoding = self.pick(["UTF-8", "ISO-8859-1", "UTF-16"])
        records = "".join(self.several(record_factory, 5))
        declaration = f'<?xml version="1.0" encoding="{encoding}"?>'
        text = f"{declaration}<{root}><!-- <book/> -->{records}</{root}>"
        return text.encode(encoding, "xmlcharrefreplace")

    def payload(self, market_config: dict, file_name: str) -> bytes:
        model = market_config["primary_model"]
        if file_name.endswith(".xlsx"):
            widths = (
                self.pick([*[(6, 2, 2)] * 5, (6, 2)]) if model == "person" else (13, 2)
            )
            return build_workbook(*map(self.grid, widths))
        if file_name.endswith(".xml"):
            return self.xml(model)
        if file_name == "dealers.txt":
            rows = (zip(row, (12, 30, 20, 5)) for row in self.grid(4))
            text = "\r\n".join(
                "".join((c or "").ljust(width) for c, width in row) for row in rows
            )
        else:
            text = self.delimited(
                self.grid(4 if model == "dealer" else 13), market_config
            )
        encoding = self.pick([*["utf-8"] * 8, "utf-8-sig", "cp1252", "shift_jis"])
        return text.encode(encoding, "replace")

    def import_payload(self) -> bytes:
        values = {
            "item_id": IDS,
            "item_name": WORDS,
            "quantity": NUMBERS[:4],
            "price": NUMBERS[:9],
        }
        values |= {
            "in_stock": ["true", "FALSE"],
            "": FLAGS,
            "Price": NUMBERS,
            "unused": MISSING_VALUES,
        }
        header = self.several(lambda: self.pick(["item_id", *values]), 7, 3)
        rows = self.several(
            lambda: [self.cell(values[column]) for column in header] + ["x"], 5
        )
        return self.delimited([header, *rows], {}).encode(
            self.pick(["utf-8", "utf-8-sig"])
        )

    def perhaps_damaged(self, payload: bytes) -> bytes:
        return self.pick(
            [*[payload] * 25, b"", payload[:-9], b"\xef\xbb\xbf", b"\x81\xff"]
        )

    def feed_files(self, markets: list[dict]) -> list[dict]:
        files = []
        for market_config in markets:
            model = market_config["primary_model"]
            default_name = f"feed_a_fr_R1.{EXTENSIONS.get(model, 'dat')}"
            names = DEALER_FEEDS if model == "dealer" else [default_name]
            for _ in range(20 if model == "dealer" else 6):
                folder = self.pick(
                    [market_config["live_folder"]] * 3
                    + [market_config["dark_folder"] or "stray/"]
                )
                name = self.pick(names)
                uploaded_name = self.pick(
                    [*[name] * 15, f"{name}.bak", "feed___.xlsx", ""]
                )
                files.append((folder, uploaded_name, self.payload(market_config, name)))
        for _ in range(30):
            folder = f"{self.pick(self.BRANDS)}/de/import/"
            files.append((folder, "stock.csv", self.import_payload()))
        self.chance.shuffle(files)
        return [
            {
                "file_id": file_id,
                "folder": folder,
                "file_name": name,
                "landed_at": START
                + timedelta(seconds=self.chance.randrange(20) * 600.9999),
                "payload": self.perhaps_damaged(payload),
            }
            for file_id, (folder, name, payload) in enumerate(files, start=-5)
        ]

    def notifications(self, files: list[dict]) -> list[dict]:
        keys = [file["folder"] + file["file_name"] for file in files[:20]]
        keys += ["a/b", "a/b/", "", "feeds/upload/a_b"]
        keys += [
            "a/b/darkfinance/upload/x_y/feeds/upload/x_y",
            "a/b/mapping/upload/x_é",
        ]
        keys += ["a/b/mapping/upload/x%20_y", "a/b/Feeds/upload/x_y", None]
        notifications = []
        for notice_id in range(120):
            records = self.several(
                lambda: {"s3": {"object": {"key": self.pick(keys)}}}, 2
            )
            text = json.dumps({"Records": records})
            malformed_events = [
                None,
                "",
                text[:-1],
                text + "}",
                text + " x",
                f"[{text}]",
            ]
            malformed_events.append(text.replace('"', "'"))
            notification = {
                "notice_id": notice_id,
                "received_at": START + timedelta(minutes=self.chance.randrange(200)),
                "event_json": self.pick([*[text] * 15, *malformed_events]),
            }
            notifications += [notification] * self.pick([1, 1, 2, 4])
        return notifications

    def announcements(self, files: list[dict]) -> list[dict]:
        """Generate notifications received before, at or after their file's landing time."""
        return [
            message(notice_id, file["folder"] + file["file_name"])
            | {
                "received_at": file["landed_at"]
                + timedelta(minutes=self.pick([-1, 0, 0, 5, 45]))
            }
            for notice_id, file in enumerate(
                self.chance.choices(files, k=400), start=1000
            )
        ]

    def parser_configs(self) -> list[dict]:
        def fuzz_value(*valid_values: object) -> object:
            edge_cases = [
                None,
                "",
                "(",
                "007",
                "٣",
                -1,
                1.0,
                10**6,
                10**30,
                True,
                "true",
                [],
                [0],
                {},
            ]
            return self.pick(
                edge_cases if self.chance.random() < 0.06 else list(valid_values)
            )

        def fuzz_object(**values: object) -> object:
            sampled_keys = (key for key in values if self.chance.random() < 0.93)
            return fuzz_value({key: fuzz_value(values[key]) for key in sampled_keys})

        def generate_field(index: object) -> object:
            return fuzz_object(
                target=self.pick(
                    ["dealer_id", "site_id", "remark", "start_date", "city"]
                ),
                source=fuzz_object(
                    index=index, length=4, value=self.pick(["", "x"]), defaultValue="y"
                ),
                validations=fuzz_object(
                    mandatory=self.pick([True, False]), length="2", regex="a+"
                ),
                processing=fuzz_object(removePrefix="a", removeSuffix=""),
            )

        def generate_config(parser_type: str) -> object:
            index = "a.b" if parser_type.startswith("xml") else self.pick([0, "999999"])
            field_lists = self.several(
                lambda: self.several(lambda: generate_field(index), 3, 1), 2, 1
            )
            sheets = [
                fuzz_object(index=index, priority=1, skip=[], fields=fields)
                for fields in field_lists
            ]
            return fuzz_object(parserType=parser_type, sheets=sheets)

        json_texts = (
            json.dumps(generate_config(parser_type))
            for parser_type in ["csv", "fixed", "xlsx", "xmlpath"] * 150
        )
        return [
            {
                "config_id": config_id,
                "market_id": self.chance.randrange(1000, 1040),
                "feed_no": self.pick([1, 2]),
                "model": self.pick([*["hours"] * 15, "dealer", "service", "Hours"]),
                "config_json": self.pick(
                    [*[text] * 30, None, text[:-1], text * 2, f"{text},1"]
                ),
            }
            for config_id, text in enumerate(json_texts)
        ]

    def onboarding(self, market_config: dict) -> dict:
        """Return the market extended with the settings specific to `onboard_markets`."""
        model = market_config["primary_model"]
        first_field, second_field, *_ = TARGETS.get(model, "ab")
        queries = [
            None,
            "{}",
            '{"lang": "de"}',
            json.dumps({second_field: "Ada", "country": "de"}),
        ]
        query = self.pick([*queries * 4, '{"lang": 1}'])
        predicate = self.pick(["or", None])
        return market_config | {
            "lifecycles": [{"model": model, "query": query, "predicate": predicate}],
            "merge_keys": self.pick(
                [None, [first_field], [first_field], [first_field, second_field]]
            ),
            "merge_policy": self.pick([None, "first", "last_even_null"]),
        }

    def layouts_as_configs(self, markets: list[dict]) -> list[dict]:
        """Generate valid parser configs for the markets' feeds, using all validation and cleaning rules."""
        parser_types = {
            "workbook": "xlsx",
            "delimited": "csv",
            "fixed": "fixed",
            "xml": "xml",
        }

        def generate_field(position: int, target: str, file_format: str) -> dict:
            index = {"xml": target, "fixed": 12 * position}.get(file_format, position)
            literals = {
                key: self.pick([*[None] * 6, "7", "NA"])
                for key in ("value", "defaultValue")
            }
            validations = [{"mandatory": True}, {"length": "2"}, {"regex": "[^x]+"}]
            return {
                "target": target,
                "source": {"index": index, "length": 12} | literals,
                "validations": self.pick([*[None] * 9, *validations]),
                "processing": self.pick(
                    [None, {"removePrefix": "1", "removeSuffix": "a"}]
                ),
            }

        configs = []
        for market_config in markets:
            csv_options = {
                "separator": market_config.get("field_sep"),
                "quoteMark": market_config.get("quote_mark"),
            }
            for feed_no, (file_format, models) in enumerate(
                FEEDS.get(market_config["primary_model"], []), 1
            ):
                for sheet_index, model in enumerate(
                    m if m in TARGETS else "hours" for m in models
                ):
                    fields = [
                        generate_field(*indexed_target, file_format)
                        for indexed_target in enumerate(TARGETS[model])
                    ]
                    index = "catalog.*.book" if file_format == "xml" else sheet_index
                    full_sheet = {"index": index, "fields": fields}
                    partial_sheet = full_sheet | {"fields": fields[:2], "priority": 0}
                    sheets = self.pick([[full_sheet], [full_sheet, partial_sheet]])
                    text = json.dumps(
                        {"parserType": parser_types[file_format], "sheets": sheets}
                        | csv_options
                    )
                    config_key = {
                        "market_id": market_config["market_id"],
                        "feed_no": feed_no,
                        "model": model,
                    }
                    configs.append(
                        config_key
                        | {"config_id": 1000 + len(configs), "config_json": text}
                    )
        return configs

    def stored_docs(self) -> list[dict]:
        documents = []
        services = [{"code": "Ada"}, {"code": "x"}, {}, None]
        brands = [None, *self.BRANDS]
        for doc_no in range(600):
            fields = {
                "person_id": self.pick(IDS[:5]),
                "first_name": self.pick(WORDS[:2]),
                "last_name": "Ada",
                "age": self.pick([7, 70]),
                "dealer_id": self.pick([1007, 1008]),
                "city": self.pick(WORDS[:3]),
                "services": self.several(lambda: self.pick(services), 2),
                "title": self.pick(WORDS),
            }
            sampled_fields = {
                key: value
                for key, value in fields.items()
                if self.chance.random() < 0.9
            }
            text = json.dumps(sampled_fields, ensure_ascii=self.pick([True, False]))
            sampled_brands = self.several(lambda: self.pick(brands), 2)
            document = {
                "stored_id": f"{self.pick(['a', 'Z', '🚗', 'ｚ'])}{doc_no}",
                "channel": self.pick(["live", "live", "dark"]),
                "collection_name": self.pick(
                    [*["person"] * 4, *self.MODELS, "dependent", "boats"]
                ),
                "brands": self.pick([None, *[sampled_brands] * 5]),
                "owner_name": self.pick([None, "", "other", "own3", *self.BRANDS]),
                "country": self.pick([None, "", "fr", *self.COUNTRIES * 2]),
                "lang": self.pick([None, "de", "fr"]),
                "soft_del": self.pick([None, None, "1", "0", "1 "]),
                "doc_json": self.pick(
                    [*[text] * 20, text[:-1], text + "]", "", "[]", "null"]
                ),
            }
            documents.append(document)
        return documents

    def rows(self, count: int, **cells) -> list[dict]:
        """Generate rows with sparse, sometimes negative IDs so that groups span many blocks."""
        row_ids = self.chance.sample(range(-200_000, 400_000), count)
        return [
            {
                "row_id": row_id,
                "market_id": self.pick(
                    [6, 6, self.chance.randint(1, 45), self.pick([12, 18, 99])]
                ),
                "feed_no": self.chance.randint(1, 4),
                "sheet_no": self.pick([1, 1, 2, 2, 3]),
                "sheet_priority": self.pick([None, -1, 2]),
                **{
                    c: source() if callable(source) else self.cell(source)
                    for c, source in cells.items()
                },
                **(dict.fromkeys(cells, " ") if self.chance.random() < 0.05 else {}),
            }
            for row_id in row_ids
        ]

    def sheet_tables(self) -> dict[str, list[dict]]:
        site_key_values = {"dealer_id": IDS, "site_id": ["01", "1", "02"]}
        group_ids = ["G1", "g1", "G2"]
        file_names = ["feed_map_fr_R1.xlsx", "feed_map_fr_r1_b.v2.xlsx"]
        file_names += ["feed_map__.x", "feed_map_fr.a_b"]

        def generate_value_pairs() -> list[dict | None] | None:
            pair = {"source_value": self.cell(WORDS), "target_value": self.cell(WORDS)}
            return self.pick(
                [None, self.several(lambda: self.pick([pair, None, {}]), 3)]
            )

        flags = dict.fromkeys(
            ["mandatory_flag", "pii_flag", "sensitive_flag", "hash_flag"], FLAGS
        )
        mappings = self.rows(120, source_field=WORDS, target_field=WORDS, **flags)
        for row in mappings:
            row["object_key"] = self.pick(
                ["a/b/mapping/upload/", "a/", ""]
            ) + self.pick(file_names)
            row["value_pairs"] = generate_value_pairs()
        return {
            "mapping_rows": mappings,
            "person_rows": self.rows(
                400,
                person_id=[*IDS, "1234\n"],
                first_name=WORDS[:2] * 9 + WORDS,
                last_name=["Ada"] * 20 + WORDS,
                gender=[None] * 20 + WORDS,
                source_country=[None] * 20 + WORDS,
                age=NUMBERS,
            ),
            "household_rows": self.rows(
                300, person_id=[*IDS, "5"], detail=WORDS[:4] + NUMBERS
            ),
            "car_rows": self.rows(
                500,
                manufacturer_name=WORDS[:7],
                model_name=["a||c", "A||C"] * 4 + ["a|NA", "N|A", *WORDS],
                price=[
                    "1.234,5",
                    "-14.450",
                    " 900",
                    "1,0,0",
                    "900 ono",
                    ".",
                    "N.A",
                    *NUMBERS,
                ],
                color=["weiß", "WEISS"],
                odometer_value=READINGS,
                year_produced=["2010"] * 20 + NUMBERS,
                engine_has_gas=FLAGS,
                engine_capacity=NUMBERS,
                has_warranty=FLAGS,
            ),
            "dealer_rows": self.rows(
                400,
                **site_key_values,
                group_id=[*group_ids, "G3"],
                dealer_name=WORDS,
                street=WORDS,
                city=WORDS[:4],
                postal_code=["12345", "12345", "12345\n", " 12345", "1234"],
                email=[*ADDRESSES, *[None] * 9],
                phones=lambda: self.tokens(
                    [f"{pad}{n}" for pad in ("", " ") for n in range(300)]
                ),
                phone_types=lambda: self.tokens(WORDS),
                websites=["[a|b]", "[]", "[NA]", "[[a||a]]", "a|", "]", "[", "[ |x"],
                services=lambda: self.tokens(["Ada", "ada", " Ada", "x"]),
                service_fees=lambda: self.tokens(NUMBERS),
                opened_on=DAYS,
            ),
            "hours_rows": self.rows(
                400,
                **site_key_values,
                weekday_no=[*"0123456", "-1", "2.9", "4294967296", *NUMBERS[:6]],
                start_date=TIMES,
                end_date=TIMES,
                remark=WORDS,
            ),
            "group_rows": self.rows(40, group_id=[*group_ids, "G4"], group_name=WORDS),
            "label_rows": self.rows(
                200,
                label_type=["service", "service", "Service"],
                lang=["en", "EN"],
                original_id=["lbl:a", "lbl:lbl:a", "LBL:a", "lbl:", "lbl:NA", "a", "b"],
                label_value=["lbl:a", ' {"b": 1.0, "a": ', "x"],
            ),
        }

"""Built-in data models and the layouts of their market feeds."""

from dataclasses import replace

from feedmill.spec import (
    Feed,
    Field,
    Format,
    Join,
    Layout,
    NestedField,
    Sheet,
    Span,
    Type,
)


def _positional_fields(*fields: Field | None) -> tuple[Field, ...]:
    """Map fields to source columns by position. Pass None to skip a column."""
    return tuple(
        replace(field, source=position)
        for position, field in enumerate(fields)
        if field
    )


def _single_sheet_layout(
    model: str, file_format: Format, fields: tuple[Field, ...], **sheet_kwargs
) -> Layout:
    return Layout(model, (Feed(file_format, (Sheet(model, fields, **sheet_kwargs),)),))


PERSON_ID = Field("person_id", mandatory=True)
PERSON_FIELDS = (
    PERSON_ID,
    Field("first_name", mandatory=True),
    Field("last_name", mandatory=True),
    Field("gender"),
    Field("source_country"),
    Field("age", Type.INTEGER),
)
PERSON_DETAILS = tuple(field.target for field in PERSON_FIELDS[1:])
FULL_NAME = "concat(first_name, ' ', last_name)"
OCCUPATION = Field("occupation", mandatory=True)
MEMBERS = Field("members", Type.INTEGER, mandatory=True)

PERSON = Layout(
    "person",
    (
        Feed(
            Format.WORKBOOK,
            (
                Sheet("person", _positional_fields(*PERSON_FIELDS), tab=0),
                Sheet("occupation", _positional_fields(PERSON_ID, OCCUPATION), tab=1),
                Sheet("dependent", _positional_fields(PERSON_ID, MEMBERS), tab=2),
            ),
        ),
    ),
    derived={"person": {"full_name": FULL_NAME}},
)

AUTOMOBILE = _single_sheet_layout(
    "automobile",
    Format.DELIMITED,
    _positional_fields(
        Field("author_name", mandatory=True),
        Field("comment_text", mandatory=True),
        Field("time_stamp"),
        Field("likes"),
        Field("reply_count"),
        Field("post_date", Type.INTEGER),
        Field("post_time"),
        Field("post_year"),
        Field("post_month"),
        Field("post_day"),
        Field("post_hour"),
        Field("session_no", Type.INTEGER),
        Field("clean_text", Type.INTEGER),
    ),
)

CAR = _single_sheet_layout(
    "car",
    Format.WORKBOOK,
    _positional_fields(
        Field("scraper_order", mandatory=True),
        Field("start_url", mandatory=True),
        Field("title", mandatory=True),
        Field("title_href"),
        Field("car_model", mandatory=True),
        Field("running", Type.INTEGER),
        Field("fuel_type"),
        Field("gear_type"),
        Field("registered_in"),
        Field("color"),
        Field("assembly"),
        Field("engine_capacity", Type.INTEGER),
        Field("body_type", Type.INTEGER),
    ),
)

JPCAR = _single_sheet_layout(
    "jpcar",
    Format.DELIMITED,
    _positional_fields(
        Field("manufacturer_name", mandatory=True),
        Field("model_name", mandatory=True),
        None,
        Field("transmission"),
        Field("color"),
        Field("odometer_value"),
        Field("year_produced", Type.INTEGER),
        Field("engine_fuel"),
        Field("engine_has_gas"),
        Field("engine_type"),
        Field("engine_capacity"),
        Field("body_type"),
        Field("has_warranty", Type.INTEGER),
    ),
)

BOOK_PATH = "catalog.book"
BOOKS = _single_sheet_layout(
    "books",
    Format.XML,
    (
        Field("author", mandatory=True),
        Field("title", mandatory=True),
        Field("genre"),
        Field("price"),
        Field("publish_date", mandatory=True),
        Field("description", Type.INTEGER, mandatory=True),
    ),
    path=BOOK_PATH,
)

DEALER_LINE_FIELDS = (
    Field("dealer_id", Type.INTEGER, source=Span(0, 12), mandatory=True),
    Field("dealer_name", source=Span(12, 30), mandatory=True),
    Field("city", source=Span(42, 20)),
    Field("postal_code", source=Span(62, 8)),
)
SERVICE_SHEET = Sheet(
    "service",
    (
        Field("dealer_id", Type.INTEGER, source="^dealer.@id"),
        Field("code", mandatory=True),
        Field("title"),
    ),
    path="network.dealer.services.service",
    join=Join("dealer", {"dealer_id": "dealer_id"}, path="services"),
)
DEALER = Layout(
    "dealer",
    (
        Feed(Format.FIXED_WIDTH, (Sheet("dealer", DEALER_LINE_FIELDS),)),
        Feed(
            Format.DELIMITED,
            (Sheet("dealer", _positional_fields(*DEALER_LINE_FIELDS)),),
        ),
        Feed(Format.XML, (SERVICE_SHEET,)),
    ),
    merge_keys={"dealer": ("dealer_id",)},
)

SINGLE_FILE_LAYOUTS = (PERSON, AUTOMOBILE, CAR, JPCAR, BOOKS)
ALL_LAYOUTS = (*SINGLE_FILE_LAYOUTS, DEALER)

# Fields for the sheet tables, whose rows are already split into named columns.

PERSON_KEY = ("market_id", "person_id")
HOUSEHOLD_FIELDS = (PERSON_ID, Field("detail", mandatory=True))
HOUSEHOLD_SHEETS = {
    "occupation": Sheet(
        "occupation", (PERSON_ID, replace(OCCUPATION, source="detail")), tab=1
    ),
    "dependent": Sheet(
        "dependent", (PERSON_ID, replace(MEMBERS, source="detail")), tab=2
    ),
}

USED_CAR_FIELDS = (
    Field("manufacturer_name", mandatory=True),
    Field("model_name", mandatory=True),
    Field("price"),
    Field("transmission"),
    Field("color"),
    Field("odometer_value"),
    Field("year_produced"),
    Field("engine_fuel"),
    Field("engine_has_gas"),
    Field("engine_type"),
    Field("engine_capacity"),
    Field("body_type"),
    Field("has_warranty"),
)

SITE_KEY = ("market_id", "dealer_id", "site_id")
SITE_FIELDS = (
    Field("dealer_id", Type.INTEGER, mandatory=True),
    Field("site_id"),
    Field("dealer_name", mandatory=True),
)
ADDRESS = NestedField("address", (Field("street"), Field("city"), Field("postal_code")))
CONTACT_FIELDS = (*ADDRESS.fields, Field("email"))
SERVICE_CODES = Field("services", separator=";", is_list=True)

HOURS_FIELDS = (
    Field("dealer_id", Type.INTEGER),
    Field("site_id"),
    Field("weekday_no", Type.INTEGER),
    Field("start_date"),
    Field("end_date"),
    Field("remark"),
)

FEED_ORDER = ("feed_no", "row_id")

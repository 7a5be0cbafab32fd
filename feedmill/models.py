"""Schemas of the built-in models, shared by all markets regardless of the fields in their feeds."""

from feedmill.layouts import ALL_LAYOUTS, HOURS_FIELDS
from feedmill.spec import Type

_TOP_LEVEL_SHEETS = [
    sheet for layout in ALL_LAYOUTS for sheet in layout.sheets if not sheet.join
]

# Fields that a feed can populate, in schema order.
MODELS: dict[str, dict[str, Type]] = {
    sheet.model: {field.target: field.type for field in sheet.fields}
    for sheet in _TOP_LEVEL_SHEETS
}
MODELS["hours"] = {field.target: field.type for field in HOURS_FIELDS}
MODELS["hours"] |= dict.fromkeys(("start_date", "end_date"), Type.DATETIME)

# Fields that are derived or attached from child records.
_EXTRA_FIELDS = {
    "person": ["full_name STRING"],
    "dealer": ["services ARRAY<STRUCT<code: STRING, title: STRING>>"],
}


def get_document_ddl(model: str) -> str:
    """Return the full document schema of a built-in model as a DDL string."""
    field_ddls = (
        f"{field} {field_type}" for field, field_type in MODELS[model].items()
    )
    return ", ".join([*field_ddls, *_EXTRA_FIELDS.get(model, ())])

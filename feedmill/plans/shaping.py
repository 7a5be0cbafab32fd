"""Map flat rows to records with constants, structs and arrays.

Jobs that build nested records write them to the `dealers` table and return a flattened view.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.sql import columns
from feedmill.layouts import SITE_FIELDS
from feedmill.operators.mapping import field_values, map_fields
from feedmill.operators.validation import get_accepted_records, is_accepted
from feedmill.plans.inputs import read_dealer_sites
from feedmill.sinks.outputs import RunOutputs
from feedmill.sources.tables import read_table
from feedmill.spec import AnyField, Field, GroupList, NestedField, Type, ZippedList


def map_constants_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map used cars with a constant and defaults, which apply before validation and casting."""
    fields = [
        Field("manufacturer_name", mandatory=True),
        Field("model_name", mandatory=True, default="unknown"),
        Field("transmission", constant="any"),
        Field("color"),
        Field("year_produced", Type.INTEGER, default="1900"),
    ]
    return read_table(spark, data_dir, "car_rows").select(
        "row_id", *columns(**field_values(fields), accepted=is_accepted(fields))
    )


def map_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labels. Values may be JSON, so they are validated but never cleaned or parsed."""
    fields = [
        Field("label_type"),
        Field("lang"),
        Field("original_id", mandatory=True, prefix="lbl:"),
        Field("label_value", mandatory=True, prefix="lbl:", raw=True),
    ]
    return get_accepted_records(
        read_table(spark, data_dir, "label_rows"), fields, "row_id"
    )


def map_struct(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a nested address struct for each accepted dealer, even if all its fields are null."""
    place = NestedField("place", (Field("city"), Field("postal_code")))
    address = NestedField("address", (Field("street"), place))
    dealers = _write_dealers(read_dealer_sites(spark, data_dir, address), out_dir)
    return dealers.selectExpr(
        "row_id", "dealer_name", "to_json(address) AS address_json"
    )


def map_value_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each dealer's websites (`[a|b]`) and fees (`1;2`) into typed arrays."""
    websites = Field("websites", prefix="[", suffix="]", separator="|", is_list=True)
    fees = Field("service_fees", Type.NUMBER, separator=";", is_list=True)
    dealers = _write_dealers(_map_all_dealers(spark, data_dir, websites, fees), out_dir)
    elements_sql = """concat(
        transform(websites, (site, at) -> named_struct(
            'list_name', 'websites', 'pos', at + 1,
            'text_value', site, 'number_value', double(NULL))),
        transform(service_fees, (fee, at) -> named_struct(
            'list_name', 'service_fees', 'pos', at + 1,
            'text_value', string(NULL), 'number_value', fee)))"""
    return dealers.selectExpr("row_id", f"inline({elements_sql})")


def map_zipped_structs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Zip each dealer's phone numbers with their types. Missing values do not shift positions."""
    phone = Field("phone", source="phones", separator=";")
    phone_type = Field("phone_type", source="phone_types", separator=";")
    dealers = _map_all_dealers(
        spark, data_dir, ZippedList("phones", (phone, phone_type))
    )
    return _explode_list(_write_dealers(dealers, out_dir), "phones", "element.*")


def map_list_child_struct(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an array of services per dealer, each with its fee in a nested `offer` struct."""
    code = Field("code", source="services", separator=";")
    offer = NestedField(
        "offer", (Field("fee", Type.NUMBER, source="service_fees", separator=";"),)
    )
    dealers = _map_all_dealers(spark, data_dir, ZippedList("services", (code, offer)))
    select_exprs = ("element.code", "element.offer.fee AS offer_fee")
    return _explode_list(_write_dealers(dealers, out_dir), "services", *select_exprs)


def map_struct_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one contact struct per kind for each accepted dealer, even if the value is missing."""
    groups = tuple(
        (Field("kind", constant=kind), Field("contact", source=source_column))
        for kind, source_column in {
            "email": "email",
            "phone": "phones",
            "web": "websites",
        }.items()
    )
    dealers = read_dealer_sites(spark, data_dir, GroupList("contacts", groups))
    return _explode_list(_write_dealers(dealers, out_dir), "contacts", "element.*")


def _map_all_dealers(
    spark: SparkSession, data_dir: str, *fields: AnyField
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "dealer_rows")
    return map_fields(raw_df, [*SITE_FIELDS, *fields], "row_id", "market_id", "feed_no")


def _write_dealers(dealers: DataFrame, out_dir: str | None) -> DataFrame:
    return RunOutputs(dealers.sparkSession, out_dir).write("dealers", dealers)


def _explode_list(
    dealers: DataFrame, list_column: str, *select_exprs: str
) -> DataFrame:
    exploded_df = dealers.selectExpr(
        "row_id", f"posexplode({list_column}) AS (at, element)"
    )
    return exploded_df.selectExpr("row_id", "at + 1 AS pos", *select_exprs)

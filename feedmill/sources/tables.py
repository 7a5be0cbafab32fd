"""Schemas and readers for the input tables, each stored as a `<table>.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.sql import literal

# Raw string columns of the tables that hold sheets already split into cells.
CELL_COLUMNS = {
    table: tuple(names.split())
    for table, names in {
        "person_rows": "person_id first_name last_name gender source_country age",
        "household_rows": "person_id detail",
        "car_rows": """manufacturer_name model_name price transmission color odometer_value
            year_produced engine_fuel engine_has_gas engine_type engine_capacity body_type
            has_warranty""",
        "dealer_rows": """dealer_id site_id group_id dealer_name street city postal_code email
            phones phone_types websites services service_fees opened_on""",
        "hours_rows": "dealer_id site_id weekday_no start_date end_date remark",
        "group_rows": "group_id group_name url_id description",
        "label_rows": "label_type lang original_id label_value",
    }.items()
}


def _sheet_schema(table: str, *int_cols: str) -> str:
    column_defs = [f"{column} INT" for column in int_cols]
    column_defs += [f"{column} STRING" for column in CELL_COLUMNS[table]]
    return ", ".join(["row_id BIGINT, market_id BIGINT", *column_defs])


_FILES_SCHEMA = "file_id BIGINT, folder STRING, file_name STRING, landed_at TIMESTAMP_NTZ, payload BINARY"

SCHEMAS = {
    "markets": """market_id BIGINT, brand STRING, country STRING, live_folder STRING,
        dark_folder STRING, primary_model STRING,
        feeds ARRAY<STRUCT<file_pattern: STRING, is_optional: BOOLEAN>>, encodings ARRAY<STRING>,
        field_sep STRING, quote_mark STRING, brands ARRAY<STRING>, owner_name STRING, lang STRING,
        multilanguage BOOLEAN, extra_prefix STRING, lifecycle_owner STRING,
        lifecycle_join STRING""",
    "notifications": "notice_id BIGINT, received_at TIMESTAMP_NTZ, event_json STRING",
    "feed_files": _FILES_SCHEMA,
    "stored_docs": """stored_id STRING, channel STRING, collection_name STRING,
        brands ARRAY<STRING>, owner_name STRING, country STRING, lang STRING, soft_del STRING,
        doc_json STRING""",
    "onboard_markets": """market_id BIGINT, brand STRING, country STRING, live_folder STRING,
        dark_folder STRING, primary_model STRING,
        feeds ARRAY<STRUCT<file_pattern: STRING, is_optional: BOOLEAN>>, encodings ARRAY<STRING>,
        brands ARRAY<STRING>, owner_name STRING, lang STRING, multilanguage BOOLEAN,
        extra_prefix STRING,
        lifecycles ARRAY<STRUCT<model: STRING, query: STRING, predicate: STRING>>,
        merge_keys ARRAY<STRING>, merge_policy STRING""",
    "onboard_files": _FILES_SCHEMA,
    "parser_configs": """config_id BIGINT, market_id BIGINT, feed_no INT, model STRING,
        config_json STRING""",
    "mapping_rows": """row_id BIGINT, object_key STRING, source_field STRING, target_field STRING,
        mandatory_flag STRING, pii_flag STRING, sensitive_flag STRING, hash_flag STRING,
        value_pairs ARRAY<STRUCT<source_value: STRING, target_value: STRING>>""",
    "person_rows": _sheet_schema("person_rows", "feed_no"),
    "household_rows": _sheet_schema("household_rows", "sheet_no"),
    "car_rows": _sheet_schema("car_rows", "feed_no", "sheet_no", "sheet_priority"),
    "dealer_rows": _sheet_schema("dealer_rows", "feed_no"),
    "hours_rows": _sheet_schema("hours_rows"),
    "group_rows": _sheet_schema("group_rows"),
    "label_rows": _sheet_schema("label_rows"),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return empty_dataframe(spark, SCHEMAS[table])


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty. `schema` is a DDL or JSON string."""
    null_row = f"inline(array(from_json(string(NULL), {literal(schema)})))"
    return spark.range(0).selectExpr(null_row).limit(0)

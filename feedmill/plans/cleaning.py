"""Clean and cast columns of the sheet tables. Malformed values never cause these jobs to fail."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions import cells, dates
from feedmill.functions.sql import Sql, case_when, columns, literal
from feedmill.layouts import SERVICE_CODES
from feedmill.operators.mapping import field_value, map_fields
from feedmill.sources.tables import read_table
from feedmill.spec import Field, Type

# Output datetime patterns, keyed by market country.
DATE_PATTERNS = {"jp": "yyyy-MM-dd"}
DEFAULT_DATE_PATTERN = "yyyy-MM-dd HH:mm"


def clean_affixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip `ca. ` and ` km` from odometer readings and parse them as integers."""
    odometer_options = {"source": "odometer_value", "prefix": "ca. ", "suffix": " km"}
    fields = [
        Field("cleaned", **odometer_options),
        Field("km", Type.INTEGER, **odometer_options),
    ]
    return map_fields(read_table(spark, data_dir, "car_rows"), fields, "row_id")


def extract_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tokens from model names such as `Name|GT|5d`, and rejoin all tokens with commas."""
    positions = {
        "first_token": 0,
        "second_token": 1,
        "last_token": -1,
        "rejoined": None,
    }
    fields = [
        Field(target, source="model_name", separator="|", token=position)
        for target, position in positions.items()
    ]
    return map_fields(read_table(spark, data_dir, "car_rows"), fields, "row_id")


def join_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate a mapping's source and target values into one string each, skipping nulls."""
    return read_table(spark, data_dir, "mapping_rows").select(
        "row_id",
        *columns(
            source_values=cells.joined("value_pairs.source_value"),
            target_values=cells.joined("value_pairs.target_value", "|"),
        ),
    )


def dedup_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each dealer's list of services, preserving first-seen order."""
    service_lists = map_fields(
        read_table(spark, data_dir, "dealer_rows"), [SERVICE_CODES], "row_id"
    )
    distinct_services = "array_distinct(services)"
    return service_lists.select(
        "row_id",
        *columns(
            services=cells.joined(distinct_services, ";"),
            kept=f"size({distinct_services})",
            removed=f"size(services) - size({distinct_services})",
        ),
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing mapping values with the defaults consumers expect: null, `''` or `[]`."""
    missing_conditions = [
        *map(cells.is_missing, ["source_field", "target_field"]),
        "value_pairs IS NULL",
    ]
    return read_table(spark, data_dir, "mapping_rows").select(
        "row_id",
        *columns(
            source_field=cells.text("source_field"),
            target_field=cells.text_or_empty("target_field"),
            pair_count=f"size({cells.list_or_empty('value_pairs')})",
            filled_count=" + ".join(
                f"int({condition})" for condition in missing_conditions
            ),
        ),
    )


def cast_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast engine capacities to floats and integers, and flag non-numeric values."""
    litres = cells.number("engine_capacity")
    return read_table(spark, data_dir, "car_rows").select(
        "row_id",
        *columns(
            litres=litres,
            whole_litres=cells.parse_integer("engine_capacity"),
            invalid=cells.is_cast_failure("engine_capacity", litres),
        ),
    )


def cast_locale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse locale-formatted prices such as `12.345,5`, and flag non-numeric values."""
    price_field = Field("price", Type.NUMBER, decimal=",", grouping=".")
    return _cast_and_flag(read_table(spark, data_dir, "car_rows"), price_field)


def cast_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse booleans using the feeds' conventions, where `x` is true and `t` is not recognized."""
    fields = [
        Field("engine_has_gas", Type.BOOLEAN),
        Field("has_warranty", Type.BOOLEAN),
    ]
    return map_fields(read_table(spark, data_dir, "car_rows"), fields, "row_id")


def cast_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast without cleaning: `2010.0` is not a valid integer, and any non-empty string is true."""
    return read_table(spark, data_dir, "car_rows").select(
        "row_id",
        *columns(
            year_produced=cells.parse_strict_integer("year_produced"),
            engine_capacity=cells.number("engine_capacity"),
            has_warranty=cells.is_non_empty("has_warranty"),
        ),
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dealer opening dates as day/month/year, and flag invalid dates."""
    opened_at_field = Field(
        "opened_at", Type.DATETIME, source="opened_on", date_pattern="d/M/yyyy"
    )
    return _cast_and_flag(read_table(spark, data_dir, "dealer_rows"), opened_at_field)


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the start and end of opening periods using the pattern for each market's country."""
    return _read_hours_with_setting(spark, data_dir, "country").select(
        "row_id",
        *columns(
            start_text=_format_local_date("start_date"),
            end_text=_format_local_date("end_date"),
        ),
    )


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each opening period's duration in seconds; negative if it ends before it starts."""
    duration = dates.seconds_between(
        dates.parse_iso_datetime("start_date"), dates.parse_iso_datetime("end_date")
    )
    return read_table(spark, data_dir, "hours_rows").select(
        "row_id", *columns(gap_seconds=duration)
    )


def weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opening day's weekday name in the market's language, falling back to English."""
    weekday_no = cells.parse_integer("weekday_no")
    return _read_hours_with_setting(spark, data_dir, "lang").select(
        "row_id",
        *columns(
            weekday_no=weekday_no, weekday_name=dates.weekday_name(weekday_no, "lang")
        ),
    )


def copy_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy non-missing source values to target fields as strings, booleans or formatted dates."""
    formatted_start = dates.format_datetime(
        dates.parse_iso_datetime("start_date"), "dd/MM/yyyy"
    )
    return read_table(spark, data_dir, "hours_rows").select(
        "row_id",
        *columns(
            until_text=cells.copied(
                cells.text("end_date"), onto=cells.text("start_date")
            ),
            has_remark=cells.is_present("remark"),
            caption=cells.copied(formatted_start, onto=cells.text("remark")),
        ),
    )


def _cast_and_flag(rows: DataFrame, field: Field) -> DataFrame:
    value = field_value(field)
    is_invalid = cells.is_cast_failure(field.origin, value)
    return rows.select("row_id", *columns(**{field.target: value}, invalid=is_invalid))


def _read_hours_with_setting(
    spark: SparkSession, data_dir: str, setting: str
) -> DataFrame:
    markets = read_table(spark, data_dir, "markets").select("market_id", setting)
    return read_table(spark, data_dir, "hours_rows").join(markets, "market_id", "left")


def _format_local_date(cell: Sql) -> Sql:
    value = dates.parse_iso_datetime(cell)
    country_cases = [
        (f"country = {literal(country)}", dates.format_datetime(value, pattern))
        for country, pattern in DATE_PATTERNS.items()
    ]
    return case_when(
        country_cases, otherwise=dates.format_datetime(value, DEFAULT_DATE_PATTERN)
    )

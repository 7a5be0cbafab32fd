"""Deduplicate, order, group and merge the rows of one model."""

from pyspark.sql import DataFrame, SparkSession

from feedmill import layouts
from feedmill.functions.cells import joined
from feedmill.functions.sql import (
    array,
    columns,
    is_in,
    literal,
    name,
    struct_of_columns,
    struct,
)
from feedmill.layouts import FEED_ORDER, PERSON_KEY, SITE_KEY
from feedmill.operators.lookup import drop_null_keys
from feedmill.operators.mapping import map_fields
from feedmill.operators.merging import MergePolicy, merge_onto_first_feed, merge_records
from feedmill.operators.ordering import collect_group_rows, number_rows
from feedmill.operators.rowsets import first_per_key, exclude_matching_rows
from feedmill.operators.validation import get_accepted_records
from feedmill.plans.inputs import read_dealer_sites, read_persons
from feedmill.sinks.outputs import RunOutputs
from feedmill.sources.tables import CELL_COLUMNS, read_table
from feedmill.spec import Field

_CAR_SOURCE_COLUMNS = ("row_id", "market_id", "feed_no", "sheet_no", "sheet_priority")


def dedup_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first accepted row per market and person id, and count the dropped duplicates."""
    return first_per_key(
        read_persons(spark, data_dir), PERSON_KEY, FEED_ORDER, dropped="count(*) - 1"
    )


def dedup_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first listing per market, manufacturer, model, colour and year, ignoring case."""
    key_columns = ("manufacturer_name", "model_name", "color", "year_produced")
    normalized_keys = {f"{column}_folded": f"upper({column})" for column in key_columns}
    cars = _read_accepted_cars(spark, data_dir).select(
        "market_id", *FEED_ORDER, *key_columns, *columns(**normalized_keys)
    )
    deduplicated = first_per_key(
        cars, ["market_id", *normalized_keys], FEED_ORDER, copies="count(*)"
    )
    return deduplicated.select("row_id", "market_id", *key_columns, "copies")


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each market's used cars, ordered by feed and then by sheet priority (nulls last)."""
    cars = _read_accepted_cars(spark, data_dir).selectExpr(
        "*", "sheet_priority IS NULL AS unranked"
    )
    order_by = ["feed_no", "unranked", "sheet_priority", "sheet_no", "row_id"]
    return number_rows(cars, ["market_id"], order_by).select(
        "row_id",
        "market_id",
        "pos",
        "feed_no",
        "sheet_no",
        "manufacturer_name",
        "model_name",
    )


def split_by_feed(
    spark: SparkSession, data_dir: str, feed_numbers: tuple[int, ...] = (2, 3)
) -> DataFrame:
    """Label accepted persons from the given feeds as `taken` and all others as `kept`."""
    side_expr = f"IF({is_in('feed_no', feed_numbers)}, 'taken', 'kept')"
    return read_persons(spark, data_dir).select(
        "row_id", "market_id", "feed_no", "person_id", *columns(side=side_expr)
    )


def remove_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person rows of feed 1 with no exact match in the market's other feeds."""
    cell_columns = CELL_COLUMNS["person_rows"]
    raw_rows = read_table(spark, data_dir, "person_rows")
    rows = map_fields(
        raw_rows, map(Field, cell_columns), "row_id", "market_id", "feed_no"
    )
    first_feed = rows.filter("feed_no = 1")
    other_feeds = rows.filter("feed_no <> 1")
    return exclude_matching_rows(
        first_feed, other_feeds, ["market_id", *cell_columns]
    ).drop("feed_no")


def merge_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each market's later person feeds into its first non-empty feed."""
    merged = merge_onto_first_feed(
        read_persons(spark, data_dir),
        PERSON_KEY,
        FEED_ORDER,
        ["market_id"],
        layouts.PERSON_DETAILS,
    )
    return merged.select("row_id", *PERSON_KEY, *layouts.PERSON_DETAILS, "source_rows")


def merge_nested(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each dealer site's nested records under three policies for side-by-side comparison.

    Writes `merged_dealers`. All policies concatenate lists, so lists are collected only once.
    """
    policies = {
        p.value: p
        for p in (MergePolicy.FIRST, MergePolicy.LAST, MergePolicy.LAST_EVEN_NULL)
    }
    sites = read_dealer_sites(
        spark, data_dir, Field("email"), layouts.ADDRESS, layouts.SERVICE_CODES
    )
    record_struct = struct_of_columns(["dealer_name", "email", "address"])
    records = drop_null_keys(sites, SITE_KEY).select(
        "*", *columns(**dict.fromkeys(policies, record_struct))
    )
    merged = merge_records(
        records, SITE_KEY, FEED_ORDER, policies | {"services": MergePolicy.LAST}
    )
    policy_results = array(
        struct({"policy": literal(p), "record": name(p)}) for p in policies
    )
    nested = merged.selectExpr("*", f"inline({policy_results})").select(
        *SITE_KEY, "policy", "record.*", "services"
    )
    written = RunOutputs(spark, out_dir).write("merged_dealers", nested)
    services = columns(services=joined("services", ";"))
    return written.select(
        *SITE_KEY, "policy", "dealer_name", "email", "address.*", *services
    )


def group_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_rows: int | None = None,
) -> DataFrame:
    """Group listings by market, manufacturer and model, in feed order. Writes `car_groups`."""
    group_key = ("market_id", "manufacturer_name", "model_name")
    rows = map_fields(
        read_table(spark, data_dir, "car_rows"),
        layouts.USED_CAR_FIELDS,
        *_CAR_SOURCE_COLUMNS,
    )
    groups = collect_group_rows(rows, group_key, FEED_ORDER, "listings", page_rows)
    written = RunOutputs(spark, out_dir).write("car_groups", groups)
    exploded = written.selectExpr("*", "posexplode(listings.row_id) AS (at, row_id)")
    return exploded.selectExpr(
        "row_id", *group_key, "first_pos + at AS pos", "group_size"
    )


def number_labels_per_language(
    spark: SparkSession, data_dir: str, label_type: str = "service"
) -> DataFrame:
    """Number the distinct label ids of one type per market and language, in first-seen order."""
    rows = read_table(spark, data_dir, "label_rows").filter(
        f"label_type = {literal(label_type)}"
    )
    fields = [Field("lang", mandatory=True), Field("original_id", mandatory=True)]
    labels = get_accepted_records(rows, fields, "row_id", "market_id")
    distinct_labels = labels.groupBy("market_id", "lang", "original_id").agg(
        *columns(seen="min(row_id)")
    )
    return number_rows(distinct_labels, ["market_id", "lang"], ["seen"]).drop("seen")


def _read_accepted_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "car_rows")
    return get_accepted_records(rows, layouts.USED_CAR_FIELDS, *_CAR_SOURCE_COLUMNS)

"""Join child sheets to their parents.

Jobs that build nested records write them and return a flattened view of the output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmill import layouts
from feedmill.functions.cells import joined
from feedmill.functions.sql import columns, literal, struct_of_columns
from feedmill.layouts import FEED_ORDER, PERSON_KEY, SITE_KEY
from feedmill.operators import nesting
from feedmill.operators.lookup import union_all
from feedmill.operators.mapping import field_values, map_fields
from feedmill.operators.rowsets import split
from feedmill.operators.validation import is_accepted, get_rejected_rows
from feedmill.plans.inputs import (
    read_dealer_sites,
    read_household,
    read_opening_hours,
    read_persons,
)
from feedmill.sinks.outputs import RunOutputs
from feedmill.sources.tables import CELL_COLUMNS, read_table
from feedmill.spec import Field

_PERIOD = ("weekday_no", "start_date", "end_date", "remark")
_GROUP_KEY = ("market_id", "group_id")


def join_nest_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attach an array of occupations to each person. Writes `persons` and `rejected_children`."""
    sheet = layouts.HOUSEHOLD_SHEETS["occupation"]
    raw_children = read_table(spark, data_dir, "household_rows").filter(
        f"sheet_no = {sheet.tab}"
    )
    nested = nesting.attach_list(
        read_persons(spark, data_dir),
        read_household(spark, data_dir, "occupation"),
        PERSON_KEY,
        ["row_id"],
        element="occupation",
        path="occupations",
    )
    written = RunOutputs(spark, out_dir).write_all(
        persons=nested, rejected_children=get_rejected_rows(raw_children, sheet.fields)
    )
    return written["persons"].select(
        "row_id",
        *PERSON_KEY,
        *columns(
            occupation_count="coalesce(array_size(occupations), 0L)",
            occupations=joined("occupations", "|"),
        ),
    )


def join_nest_struct(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attach an `hours` struct with each field's latest value to each site. Writes `dealers`."""
    sites = read_dealer_sites(spark, data_dir)
    hours = read_opening_hours(spark, data_dir)
    nested = nesting.attach_object(sites, hours, SITE_KEY, ["row_id"], _PERIOD, "hours")
    written = RunOutputs(spark, out_dir).write("dealers", nested)
    return written.selectExpr("row_id", "hours IS NOT NULL AS has_hours", "hours.*")


def join_nest_path(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Nest each site's special (dated) and regular (undated) hours under `opening`.

    Dated rows go in `opening.special` and the last undated row in `opening.regular.latest`.
    Writes `dealers`.
    """
    special_hours, regular_hours = split(
        read_opening_hours(spark, data_dir), "start_date IS NOT NULL"
    )
    sites = nesting.attach_list(
        read_dealer_sites(spark, data_dir),
        special_hours,
        SITE_KEY,
        ["row_id"],
        element=struct_of_columns(_PERIOD),
        path="opening.special",
    )
    nested = nesting.attach_last_object(
        sites,
        regular_hours,
        SITE_KEY,
        ["row_id"],
        fields=["row_id", "weekday_no", "end_date", "remark"],
        path="opening.regular.latest",
    )
    written = RunOutputs(spark, out_dir).write("dealers", nested)
    return written.select(
        "row_id",
        *columns(
            has_opening="opening IS NOT NULL",
            special_count="coalesce(array_size(opening.special.start_date), 0L)",
            special_starts=joined("opening.special.start_date", "|"),
            regular_row_id="opening.regular.latest.row_id",
            regular_weekday="opening.regular.latest.weekday_no",
            regular_remark="opening.regular.latest.remark",
        ),
    )


def join_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dealer contact details in feed 1 from other feeds, keeping existing values."""
    contact_columns = [field.target for field in layouts.CONTACT_FIELDS]
    parents = read_dealer_sites(spark, data_dir, *layouts.CONTACT_FIELDS).filter(
        "feed_no = 1"
    )
    other_feeds = read_table(spark, data_dir, "dealer_rows").filter("feed_no <> 1")
    fields = [*layouts.SITE_FIELDS, *layouts.CONTACT_FIELDS]
    children = map_fields(other_feeds, fields, "market_id", *FEED_ORDER)
    filled = nesting.fill_from_children(
        parents, children, SITE_KEY, FEED_ORDER, contact_columns
    )
    return filled.select("row_id", "dealer_name", *contact_columns, "filled_count")


def join_left_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join persons to their household sizes and number the rows per market in person order."""
    sheet = layouts.HOUSEHOLD_SHEETS["dependent"]
    left = read_table(spark, data_dir, "person_rows").withColumnRenamed(
        "row_id", "left_row_id"
    )
    right = read_table(spark, data_dir, "household_rows").filter(
        f"sheet_no = {sheet.tab}"
    )
    right = right.withColumnRenamed("row_id", "right_row_id")
    person_fields = [layouts.PERSON_ID, Field("last_name")]
    joined_rows = nesting.left_join_in_order(
        map_fields(left, person_fields, "left_row_id", "market_id", "feed_no"),
        map_fields(right, sheet.fields, "right_row_id", "market_id"),
        PERSON_KEY,
        within=["market_id"],
        left_order=["feed_no", "left_row_id"],
        right_order=["right_row_id"],
    )
    return joined_rows.select(
        "market_id",
        "pos",
        "left_row_id",
        "right_row_id",
        "person_id",
        "last_name",
        "members",
    )


def join_group_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_rows: int | None = None,
) -> DataFrame:
    """Join groups and dealers in both directions, returning matched pairs and unmatched rows.

    Writes `groups`, each with its list of dealers, and `dealers`, each with the latest row of its
    group. Nested records do not embed their parent, so there are no circular references.
    """
    group_cell_columns = CELL_COLUMNS["group_rows"]
    raw_groups = read_table(spark, data_dir, "group_rows").withColumnRenamed(
        "row_id", "group_row_id"
    )
    groups = map_fields(
        raw_groups, map(Field, group_cell_columns), "group_row_id", "market_id"
    )
    dealers = read_dealer_sites(spark, data_dir, Field("group_id"))

    def with_latest_group(rows: DataFrame, *fields: str) -> DataFrame:
        return nesting.attach_last_object(
            rows,
            groups,
            _GROUP_KEY,
            ["group_row_id"],
            ["group_row_id", *fields],
            "dealer_group",
        )

    flagged_groups = with_latest_group(groups).select(
        *groups.columns,
        *columns(is_latest="group_row_id <=> dealer_group.group_row_id"),
    )
    written = RunOutputs(spark, out_dir).write_all(
        groups=nesting.attach_rows(
            flagged_groups, dealers, _GROUP_KEY, FEED_ORDER, "dealers", page_rows
        ),
        dealers=with_latest_group(dealers, *group_cell_columns),
    )
    exploded = written["groups"].selectExpr(
        "*", "posexplode_outer(dealers) AS (at, dealer)"
    )
    member_rows = exploded.selectExpr(
        "market_id",
        "group_row_id",
        "dealer.row_id AS dealer_row_id",
        "first_pos + at AS member_pos",
        "is_latest AND dealer IS NOT NULL AS embedded",
        "group_name",
        "dealer.dealer_name",
    )
    unmatched_dealers = written["dealers"].filter("dealer_group IS NULL")
    unmatched_rows = unmatched_dealers.selectExpr(
        "market_id", "row_id AS dealer_row_id", "false AS embedded", "dealer_name"
    )
    return union_all([member_rows, unmatched_rows])


def join_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report household and opening-hours rows with no accepted parent, with a reason for each."""

    def report_orphans(
        child_table: str,
        parent_table: str,
        fields: Sequence[Field],
        join_key: Sequence[str],
    ) -> DataFrame:
        key_exprs = field_values(field for field in fields if field.target in join_key)
        children = read_table(spark, data_dir, child_table).select(
            "row_id", "market_id", *columns(**key_exprs)
        )
        parents = read_table(spark, data_dir, parent_table).select(
            "market_id", *columns(**key_exprs, accepted=is_accepted(fields))
        )
        return nesting.find_orphans(children, parents, join_key, "accepted").selectExpr(
            f"{literal(child_table)} AS child_table",
            "row_id",
            "market_id",
            "orphan_reason AS reason",
        )

    household_orphans = report_orphans(
        "household_rows", "person_rows", layouts.PERSON_FIELDS, PERSON_KEY
    )
    hours_orphans = report_orphans(
        "hours_rows", "dealer_rows", layouts.SITE_FIELDS, SITE_KEY
    )
    return household_orphans.unionByName(hours_orphans)

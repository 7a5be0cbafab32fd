"""Validation, profiling and reporting jobs for the sheet tables."""

from pyspark.sql import DataFrame, SparkSession

from feedmill import layouts
from feedmill.functions import cells
from feedmill.functions.sql import Sql, case_when, columns, literal, struct_of_columns
from feedmill.operators import reports, validation
from feedmill.operators.lookup import union_all
from feedmill.operators.mapping import map_fields
from feedmill.operators.nesting import find_orphans
from feedmill.operators.ordering import number_rows
from feedmill.operators.profiling import profile
from feedmill.plans.inputs import read_persons
from feedmill.sinks.outputs import RunOutputs
from feedmill.sources.tables import CELL_COLUMNS, read_table
from feedmill.spec import Field

_STRICT_PERSON_FIELDS = (
    Field("person_id", mandatory=True, min_length=4, pattern="[0-9]+"),
    Field("first_name", mandatory=True, min_length=2),
    *layouts.PERSON_FIELDS[2:],
)

_REPORTED_MODELS = {
    "person": ("person_rows", layouts.PERSON_FIELDS),
    "jpcar": ("car_rows", layouts.USED_CAR_FIELDS),
    "dealer": ("dealer_rows", layouts.SITE_FIELDS),
}


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize missing-value markers to null, drop blank rows and renumber each sheet's rows."""
    sheet_key = ("market_id", "feed_no", "sheet_no")
    numbered = number_rows(
        _read_non_blank_rows(spark, data_dir, "car_rows"),
        sheet_key,
        ["row_id"],
        "row_no",
    )
    return map_fields(numbered, layouts.USED_CAR_FIELDS, "row_id", "row_no")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile used-car columns per market to help choose mandatory fields, lengths and keys."""
    return profile(
        read_table(spark, data_dir, "car_rows"), ["market_id"], CELL_COLUMNS["car_rows"]
    )


def validate_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the minimum lengths of person fields and report the first failure per row."""
    min_lengths = {"first_name": 2, "last_name": 3, "source_country": 2}
    checks = list(
        validation.build_checks(
            Field(f, min_length=length) for f, length in min_lengths.items()
        )
    )
    return _first_failures(
        read_table(spark, data_dir, "person_rows"),
        checks,
        min_length=case_when(
            (check.fails, literal(check.field.min_length)) for check in checks
        ),
        actual_length=case_when(
            (check.fails, f"length({cells.text_or_empty(check.field.target)})")
            for check in checks
        ),
    )


def validate_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate dealer postal codes and emails by regex and report the first failure per row."""
    patterns = {"postal_code": "[0-9]{5}", "email": "[A-Za-z0-9._-]+@[A-Za-z0-9.-]+"}
    checks = list(
        validation.build_checks(
            Field(f, pattern=regex) for f, regex in patterns.items()
        )
    )
    return _first_failures(
        read_table(spark, data_dir, "dealer_rows"),
        checks,
        bad_value=case_when(
            (check.fails, cells.text(check.field.target)) for check in checks
        ),
    )


def list_missing_mandatory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all missing mandatory fields per person row, so a sender can fix them in one pass."""
    rows = read_table(spark, data_dir, "person_rows")
    failing_fields = validation.failing_fields(layouts.PERSON_FIELDS)
    return rows.filter(f"NOT {validation.is_accepted(layouts.PERSON_FIELDS)}").select(
        "row_id",
        "market_id",
        "feed_no",
        *columns(
            missing_fields=cells.joined(failing_fields),
            missing_count=f"size({failing_fields})",
        ),
    )


def quarantine_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate person rows and quarantine those that fail.

    Writes typed rows to `accepted`, and raw rows with their first failure to `quarantine`.
    Returns the quarantined rows with their row number in the source feed.
    """
    rows = read_table(spark, data_dir, "person_rows")
    lineage_columns = ("row_id", "market_id", "feed_no")
    cell_columns = CELL_COLUMNS["person_rows"]
    is_valid = validation.is_accepted(_STRICT_PERSON_FIELDS)
    # Numbering needs all rows, but only the invalid ones need to retain their raw cell values.
    pruned = rows.select(
        *lineage_columns,
        *columns(raw=f"IF({is_valid}, NULL, {struct_of_columns(cell_columns)})"),
    )
    numbered = number_rows(pruned, ["market_id", "feed_no"], ["row_id"], "row_no")
    invalid_rows = numbered.filter("raw IS NOT NULL").select(
        *lineage_columns, "row_no", "raw.*"
    )
    message = validation.format_reject_message("0", "row_no", "reason")
    quarantine = validation.get_rejected_rows(invalid_rows, _STRICT_PERSON_FIELDS)
    written = RunOutputs(spark, out_dir).write_all(
        accepted=validation.get_accepted_records(
            rows, _STRICT_PERSON_FIELDS, *lineage_columns
        ),
        quarantine=quarantine.select("*", *columns(message=message)).drop("reason"),
    )
    return written["quarantine"].drop(*cell_columns)


def merge_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one parse report per market and model, with a breakdown by feed."""
    validation_results = union_all(
        _read_non_blank_rows(spark, data_dir, table).select(
            "market_id",
            "feed_no",
            *columns(model=literal(model), accepted=validation.is_accepted(fields)),
        )
        for model, (table, fields) in _REPORTED_MODELS.items()
    )
    grouped_by_feed = validation_results.groupBy("market_id", "model", "feed_no")
    feed_reports = grouped_by_feed.agg(*columns(**reports.count_aggregates("accepted")))
    return reports.merge_feed_reports(feed_reports, ["market_id", "model"])


def adjust_report_for_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Adjust the household sheets' report after a rule rejects rows with no matching person.

    Writes the rejected records to `rule_rejects`.
    """
    rows = _read_non_blank_rows(spark, data_dir, "household_rows")
    is_valid = validation.is_accepted(layouts.HOUSEHOLD_FIELDS)
    rejected = find_orphans(
        rows.filter(is_valid), read_persons(spark, data_dir), layouts.PERSON_KEY
    )
    written_rejects = RunOutputs(spark, out_dir).write("rule_rejects", rejected)
    sheet_key = ["market_id", "sheet_no"]
    report = rows.groupBy(*sheet_key).agg(
        *columns(**reports.count_aggregates(is_valid))
    )
    return reports.adjust_for_rejects(report, written_rejects, sheet_key)


def _read_non_blank_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return validation.drop_blank_rows(
        read_table(spark, data_dir, table), CELL_COLUMNS[table]
    )


def _first_failures(
    rows: DataFrame, checks: list[validation.Check], **detail_exprs: Sql
) -> DataFrame:
    field_name = case_when(
        (check.fails, literal(check.field.target)) for check in checks
    )
    result_columns = columns(
        accepted=f"{field_name} IS NULL", field_name=field_name, **detail_exprs
    )
    return rows.select("row_id", *result_columns)

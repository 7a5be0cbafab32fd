"""Validate rows against field rules. Checks run on raw cells, so a failed cast never rejects a row."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedmill.functions import cells
from feedmill.functions.sql import Sql, any_of, array, case_when, columns, literal, name
from feedmill.operators.mapping import NAMED_COLUMNS, CellSource, map_fields
from feedmill.spec import AnyField, Field, iter_leaf_fields

NO_FAILURE = (
    "CAST(NULL AS STRUCT<field_name: STRING, failed_check: STRING, reason: STRING>)"
)


@dataclass(frozen=True)
class Check:
    field: Field
    kind: str
    fails: Sql
    complaint: str

    @property
    def failure(self) -> Sql:
        target = self.field.target
        reason = f"Field '{target}' {self.complaint}."
        return literal(
            {"field_name": target, "failed_check": self.kind, "reason": reason}
        )


def build_checks(
    fields: Iterable[AnyField], source: CellSource = NAMED_COLUMNS
) -> Iterator[Check]:
    """Yield checks in evaluation order. A missing cell fails every check, even on an optional field."""
    for field in iter_leaf_fields(fields):
        cell = source.cell(field)
        is_missing = f"({source.text(field)} IS NULL)"
        if field.mandatory:
            yield Check(field, "mandatory", is_missing, "cannot be NULL")
        if field.min_length is not None:
            is_too_short = f"({is_missing} OR length({cell}) < {field.min_length})"
            yield Check(
                field,
                "length",
                is_too_short,
                f"needs {field.min_length} or more characters",
            )
        if field.pattern:
            is_mismatch = f"({is_missing} OR NOT {cells.matches(cell, field.pattern)})"
            yield Check(field, "regex", is_mismatch, f"does not match {field.pattern}")


def is_accepted(fields: Iterable[AnyField], source: CellSource = NAMED_COLUMNS) -> Sql:
    return f"(NOT {any_of(check.fails for check in build_checks(fields, source))})"


def drop_blank_rows(df: DataFrame, cell_columns: Iterable[str]) -> DataFrame:
    """Keep only rows in which at least one cell has a value."""
    return df.filter(cells.any_present(map(name, cell_columns)))


def first_failure(
    fields: Iterable[AnyField], source: CellSource = NAMED_COLUMNS
) -> Sql:
    """Return `struct<field_name, failed_check, reason>` for the first failed check, or null."""
    return case_when(
        ((check.fails, check.failure) for check in build_checks(fields, source)),
        NO_FAILURE,
    )


def failing_fields(
    fields: Iterable[AnyField], source: CellSource = NAMED_COLUMNS
) -> Sql:
    """Return the names of all fields that fail a check."""
    names = (
        f"IF({check.fails}, {literal(check.field.target)}, NULL)"
        for check in build_checks(fields, source)
    )
    return f"array_except({array(names)}, array(NULL))"


def get_accepted_records(
    df: DataFrame, fields: Sequence[AnyField], *passthrough_columns: str
) -> DataFrame:
    """Return `passthrough_columns` and the typed fields for rows that pass every check."""
    return map_fields(df.filter(is_accepted(fields)), fields, *passthrough_columns)


def get_rejected_rows(df: DataFrame, fields: Sequence[AnyField]) -> DataFrame:
    """Return the raw rows that fail validation, with `field_name`, `failed_check` and `reason`."""
    rejected = df.filter(f"NOT {is_accepted(fields)}")
    with_failure = rejected.select("*", *columns(_failure=first_failure(fields)))
    return with_failure.select("*", "_failure.*").drop("_failure")


def format_reject_message(sheet_no: Sql, row_no: Sql, reason: Sql) -> Sql:
    """Format the error message reported to the feed's sender for a rejected row."""
    return f"concat('sheet: ', {sheet_no}, ', Item: ', {row_no}, ', error: ', {reason})"

"""Parse reports with total, passed and failed row counts. Each row is counted exactly once."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from feedmill.functions.cells import joined
from feedmill.functions.sql import Sql, columns, name
from feedmill.operators.ordering import collect_sorted

COUNT_COLUMNS = ("total", "passed", "failed")


def count_aggregates(is_accepted: Sql, is_counted: Sql = "true") -> dict[str, Sql]:
    """Build the aggregate expressions for a report's `total`, `passed` and `failed` counts."""
    total = f"count_if({is_counted})"
    passed = f"count_if({is_counted} AND {is_accepted})"
    return {"total": total, "passed": passed, "failed": f"{total} - {passed}"}


def sum_counts(count_columns: Iterable[str]) -> dict[str, Sql]:
    """Build aggregate expressions that sum each count column across reports."""
    return {column: f"sum({name(column)})" for column in count_columns}


def merge_feed_reports(reports_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum per-feed reports by key, listing each in `by_feed` as `feed_no:passed/total`."""
    entries = collect_sorted("concat(feed_no, ':', passed, '/', total)", "feed_no")
    return reports_df.groupBy(*keys).agg(
        *columns(**sum_counts(COUNT_COLUMNS), by_feed=joined(entries, ","))
    )


def adjust_for_rejects(
    report_df: DataFrame, rule_rejects_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Move records rejected by a downstream rule from the `passed` count to the `failed` count."""
    reject_counts_df = rule_rejects_df.groupBy(*keys).agg(*columns(moved="count(*)"))
    reject_count = "coalesce(moved, 0)"
    return report_df.join(reject_counts_df, list(keys), "left").select(
        *keys,
        "total",
        *columns(
            passed_before="passed",
            rule_rejects=reject_count,
            passed=f"passed - {reject_count}",
            failed=f"failed + {reject_count}",
        ),
    )

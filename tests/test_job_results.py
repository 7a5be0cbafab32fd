"""Compare every job's output with an independent reference on sample and edge-case datasets."""

import json
from collections import defaultdict

import pytest

from feedmill.jobs import JOBS
from feedmill.sources.tables import CELL_COLUMNS
from feedmill.statements import render_job_sql
from tests.by_hand.configs import find_config_faults
from tests.by_hand.jobs import ReferenceJobs, by_hand, is_in_scope
from tests.by_hand.partners import compute_onboarding_results
from tests.by_hand.reading import value
from tests.runs import query_duckdb, assert_same_rows, collect_rows

SQL_JOBS = [name for name, job in JOBS.items() if render_job_sql(job)]
REFERENCE_JOBS = [name for name in JOBS if hasattr(ReferenceJobs, name)]
OTHER_JOBS = ["profile_columns", "load_configured_feed", "check_market_settings"]
OTHER_JOBS += ["check_parser_configs", "load_onboarded_markets"]

pytestmark = pytest.mark.parametrize("dataset", ["sample", "awkward"])


@pytest.mark.parametrize("job", REFERENCE_JOBS)
def test_result_matches_reference_implementation(runs, dataset, job):
    expected = list(getattr(by_hand(runs.datasets[dataset].folder), job)())
    assert expected or dataset == "sample"
    assert_same_rows(runs.result(dataset, job), expected)


@pytest.mark.parametrize(
    "job", [name for name in JOBS if name not in REFERENCE_JOBS + OTHER_JOBS]
)
def test_result_matches_reference_sql(runs, dataset, job):
    assert job in SQL_JOBS
    expected = query_duckdb(runs.datasets[dataset].folder, render_job_sql(JOBS[job]))
    actual = runs.result(dataset, job)
    assert expected.num_rows
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", ["profile_columns"])
def test_profiles_are_exact_except_for_approx_distinct_count(runs, dataset, job):
    column_values = defaultdict(list)
    for row in by_hand(runs.datasets[dataset].folder).table("car_rows"):
        for column in CELL_COLUMNS["car_rows"]:
            column_values[row.market_id, column].append(value(getattr(row, column)))
    profiles = collect_rows(runs.result(dataset, job))
    assert sorted(profile[:2] for profile in profiles) == sorted(column_values)
    for market_id, column, *exact_stats, estimate in profiles:
        values = column_values[market_id, column]
        lengths = [len(cell) for cell in values if cell]
        length_bounds = [min(lengths, default=None), max(lengths, default=None)]
        assert exact_stats == [len(values), values.count(None), *length_bounds]
        distinct = len(set(values) - {None})
        assert abs(estimate - distinct) <= (max(3, 0.05 * distinct) if distinct else 0)


@pytest.mark.parametrize("job", ["load_configured_feed"])
def test_example_config_keeps_latest_stock_list_per_market(runs, dataset, job):
    documents = runs.result(dataset, job).to_pylist()
    loaded = [
        (d["file_id"], d["row_no"], json.loads(d["doc_json"])["item_id"])
        for d in documents
    ]
    assert loaded
    assert_same_rows(loaded, by_hand(runs.datasets[dataset].folder).stock_items())
    assert all(
        d["doc_id"].startswith(f"{d['country']}_{d['owner_name']}_S-")
        for d in documents
    )


@pytest.mark.parametrize("job", ["check_market_settings"])
def test_flags_markets_outside_their_own_scope(runs, dataset, job):
    markets = by_hand(runs.datasets[dataset].folder).markets
    results = runs.result(dataset, job).to_pylist()
    actual = [
        (row["market_id"], "outside its scope" in row["faults"]) for row in results
    ]
    assert_same_rows(actual, [(m.market_id, not is_in_scope(m, m)) for m in markets])
    assert all(row["is_sound"] == (row["faults"] == "") for row in results)


@pytest.mark.parametrize("job", ["check_parser_configs"])
def test_reports_all_parser_config_errors_with_messages(runs, dataset, job):
    configs = by_hand(runs.datasets[dataset].folder).table("parser_configs")
    configs.sort(key=lambda config: config.config_id)
    latest_ids = {
        (c.market_id, c.feed_no, c.model): c.config_id for c in configs
    }.values()
    expected = [
        (
            c.config_id,
            *location,
            c.market_id,
            c.feed_no,
            c.model,
            c.config_id in latest_ids,
            error,
        )
        for c in configs
        for *location, error in find_config_faults(c.model, c.config_json)
    ]
    actual = runs.result(dataset, job)
    assert_same_rows(actual.drop_columns("message"), expected)
    assert expected and all(actual["message"].to_pylist())


@pytest.mark.parametrize("job", ["load_onboarded_markets"])
def test_table_driven_layouts_match_file_by_file_reference(runs, dataset, job):
    invalid_ids, expected = compute_onboarding_results(
        by_hand(runs.datasets[dataset].folder).table
    )
    documents = collect_rows(runs.result(dataset, job))
    actual = [
        (*row[:5], row[4] and sorted(json.loads(row[-1]).items())) for row in documents
    ]
    assert_same_rows(actual, expected)
    assert any(row[4] for row in actual)
    invalid_markets_df = runs.written(dataset, job).read("faulty_markets")
    assert {row.market_id for row in invalid_markets_df.collect()} == invalid_ids

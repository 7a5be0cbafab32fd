"""Tests for loads driven by layouts stored as table rows. All files are synthetic."""

import json

import pytest

from feedmill.operators import stored_layouts
from tests.frames import create_df


@pytest.mark.parametrize(("dataset", "job"), [("awkward", "load_onboarded_markets")])
def test_file_read_plan_excludes_market_scope_keys(runs, dataset, job):
    (plan,) = (
        plan for plan in runs.write_plans(dataset, job) if "MapInArrow" in plan.text
    )
    assert "payload" in plan.details and "scope_keys" not in plan.details


@pytest.mark.parametrize(("dataset", "job"), [("awkward", "load_onboarded_markets")])
def test_latest_loads_are_computed_once_for_all_collections(runs, dataset, job):
    plans = [plan.text for plan in runs.write_plans(dataset, job)]
    assert sum("array(scope_key#" in plan or " turn#" in plan for plan in plans) == 1


def test_fields_resolve_cells_constants_and_defaults_in_any_order(spark):
    fields = [
        {
            "target": "age",
            "source": {"index": "02"},
            "processing": {"removeSuffix": " y"},
        },
        {
            "target": "gender",
            "source": {"index": 0, "value": "N/A", "defaultValue": "unused"},
        },
        {"target": "last_name", "source": {"index": 1, "defaultValue": "none"}},
        {
            "target": "first_name",
            "source": {"index": 0},
            "validations": {"length": "2"},
        },
    ]
    config = json.dumps({"parserType": "csv", "sheets": [{"fields": fields}]})
    readers_df = stored_layouts.build_feed_readers(
        create_df(spark, "parser_configs", [(1, 1, 1, "person", config)])
    )
    payload_expr = "binary('a,b,c\\nAl,NA,7 y\\nB,Cy,NA y') AS payload"
    rows_df = stored_layouts.read_records(
        readers_df.selectExpr("*", "1 AS file_id", payload_expr)
    )
    typed_exprs = stored_layouts.typed_fields("person")
    select_exprs = [typed_exprs[field["target"]] for field in fields]
    records_df = rows_df.filter("is_record").selectExpr(
        "row_no", *select_exprs, "failed_field"
    )
    assert sorted(records_df.collect()) == [
        (1, 7, None, "none", "Al", None),
        (2, None, None, "Cy", "B", "first_name"),
    ]

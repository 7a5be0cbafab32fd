"""Tests for lookup-based document search. All documents, valid or malformed, are synthetic."""

import json
import random

from feedmill.operators.search import find_documents
from tests.by_hand.configs import try_parse_json
from tests.by_hand.search import matches_all
from tests.frames import create_df, get_executed_plan
from tests.runs import assert_same_rows

DOCUMENTS_SCHEMA = "stored_id STRING, collection_name STRING, doc_json STRING"
VALUES = [7, "7", 7.5, 7.0, True, "true", "", "#7"]


def create_lookups_df(spark, lookups):
    rows = [
        (i, collection, json.dumps(conditions))
        for i, (collection, conditions) in enumerate(lookups)
    ]
    raw_df = create_df(
        spark, "lookup_id BIGINT, collection_name STRING, asked STRING", rows
    )
    return raw_df.selectExpr(
        "*", "CAST(parse_json(asked) AS MAP<STRING, VARIANT>) AS conditions"
    )


def test_random_lookups_match_brute_force_search(harsh_spark, stage):
    rng = random.Random(0)

    def random_document(depth):
        def random_value():
            nested_values = (
                (
                    random_document(depth - 1),
                    [random_document(depth - 1), random_document(0)],
                )
                if depth
                else ()
            )
            return rng.choice(
                [*rng.sample(VALUES, 2), *nested_values, rng.choice([None, [], [7]])]
            )

        return {
            name: random_value()
            for name in rng.sample(["a", "b", "A", "a.b", "é']"], 3)
        }

    def random_conditions():
        paths = ["a", "b", "A", "é']", "a.b", "b.a", "a.a.b", "nowhere"]
        sampled_paths = rng.sample(paths, rng.randint(0, 3))
        return {path: rng.choice([*VALUES, None]) for path in sampled_paths}

    texts = [json.dumps(random_document(2)) for _ in range(400)] + [
        '{"a": 7',
        "[]",
        None,
        '{"a": 1, "a": 7}',
    ]
    documents = [(str(i), "xy"[i % 2], text) for i, text in enumerate(texts)]
    lookups = [(rng.choice("xxyz"), random_conditions()) for _ in range(600)]
    distinct_lookups, expected = {}, []
    for lookup_id, (collection, conditions) in enumerate(lookups):
        non_null_conditions = {
            path: value
            for path, value in sorted(conditions.items())
            if value is not None
        }
        distinct_lookups.setdefault(
            (collection, json.dumps(non_null_conditions)),
            (lookup_id, non_null_conditions),
        )
    for (collection, _), (lookup_id, non_null_conditions) in distinct_lookups.items():
        collection_docs = (
            document for document in documents if document[1] == collection
        )
        matched_ids = [
            stored_id
            for stored_id, _, text in collection_docs
            if matches_all(try_parse_json(text), non_null_conditions)
        ]
        expected += [
            (collection, lookup_id, len(non_null_conditions), stored_id)
            for stored_id in matched_ids or [None]
        ]

    def check_plan_and_stage(df):
        assert "NestedLoop" not in get_executed_plan(
            df
        ) and "Cartesian" not in get_executed_plan(df)
        return stage(df)

    documents_df = create_df(harsh_spark, DOCUMENTS_SCHEMA, documents)
    assert_same_rows(
        find_documents(
            documents_df, create_lookups_df(harsh_spark, lookups), check_plan_and_stage
        ),
        expected,
    )
    assert {row[2] for row in expected if row[3]} >= {0, 1, 2}


def test_lookups_with_only_common_terms_avoid_join_explosion(spark, stage):
    """Even the most selective term in each lookup matches half of the documents."""
    bit_entries = ", ".join(f"'bit{i}', bit_get(id, {i})" for i in range(15))
    base_df = spark.range(2**15).selectExpr(
        "id", "'c' AS collection_name", f"map({bit_entries}) AS bits"
    )
    documents_df = base_df.selectExpr(
        "id AS stored_id", "collection_name", "to_json(bits) AS doc_json"
    )
    conditions_expr = "CAST(bits AS MAP<STRING, VARIANT>) AS conditions"
    matches_df = find_documents(
        documents_df, base_df.selectExpr("*", "id AS lookup_id", conditions_expr), stage
    )
    assert (
        matches_df.count()
        == matches_df.filter("stored_id = lookup_id").count()
        == 2**15
    )


def test_staged_matches_exclude_path_arrays(spark, stage):
    staged_matches = []

    def stage_spy(df):
        if {"lookup_id", "stored_id"} <= set(df.columns):
            staged_matches.append(df)
        return stage(df)

    texts = [json.dumps({"a": '1","2', "b": "3"}), json.dumps({"a": "1", "b": '2","3'})]
    documents_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(str(i), "c", text) for i, text in enumerate(texts)]
    )
    lookups_df = create_lookups_df(spark, [("c", json.loads(text)) for text in texts])
    matches_df = find_documents(documents_df, lookups_df, stage_spy)
    assert_same_rows(matches_df, [("c", 0, 2, "0"), ("c", 1, 2, "1")])
    assert staged_matches and not any(
        "array" in df.schema.simpleString() for df in staged_matches
    )

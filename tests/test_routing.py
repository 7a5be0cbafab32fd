"""Tests for routing object keys with a rules table."""

import random
import re

import pytest

from feedmill.operators.routing import BROADCAST_BYTES, route_by_table
from tests.by_hand.files import is_valid_pattern
from tests.frames import create_df, get_executed_plan
from tests.runs import assert_same_rows

RULES_SCHEMA = "rule_no BIGINT, pattern STRING, job STRING, database_name STRING"
# Patterns whose leading text is not a required literal prefix, plus invalid and null patterns.
EDGE_CASE_PATTERNS = [
    "b1x?/de",
    "b2x*/de",
    "b3x{0,1}/de",
    "nowhere|b4/",
    "(?i)B5/",
    "^[b]6/",
    "(",
    None,
]


@pytest.mark.parametrize(
    ("broadcast_bytes", "shares"), [(BROADCAST_BYTES, 1), (100_000, 1)]
)
def test_applies_last_matching_rule_in_large_rules_table(
    spark, stage, broadcast_bytes, shares
):
    rng, plans = random.Random(0), []
    patterns = [
        f"^b{i // 2}/{rng.choice(['de', 'fr', '..'])}/" for i in range(20, 3000)
    ]
    patterns += EDGE_CASE_PATTERNS
    rules = [
        (i, pattern, f"job {i}", f"db {i % 3}") for i, pattern in enumerate(patterns)
    ]
    keys = [
        f"b{i}/de/feeds/upload/x" for i in [*range(9), 1, *rng.sample(range(2000), 200)]
    ]
    compiled_rules = [
        (re.compile(rule[1]), rule)
        for rule in reversed(rules)
        if is_valid_pattern(rule[1])
    ]

    def get_expected_route(key):
        rule = next(
            (rule for regex, rule in compiled_rules if key and regex.search(key)),
            [None] * 4,
        )
        return key, rule[0], *rule[2:]

    def capture_plan_and_stage(df):
        plans.append(get_executed_plan(df))
        return stage(df)

    objects_df = create_df(
        spark, "object_key STRING", [(key,) for key in [*keys, None]]
    )
    routed_df = route_by_table(
        objects_df,
        create_df(spark, RULES_SCHEMA, rules),
        capture_plan_and_stage,
        broadcast_bytes,
    )
    actual_df = routed_df.select("object_key", "rule_no", "job", "database_name")
    assert_same_rows(actual_df, map(get_expected_route, [*keys, None]))
    assert sum("BroadcastNestedLoopJoin" in plan for plan in plans) == shares
    assert max(map(len, plans)) < 5000


def route_and_capture_plans(
    spark, stage, patterns, keys, broadcast_bytes=BROADCAST_BYTES
):
    plans = []

    def capture_plan_and_stage(df):
        plans.append(get_executed_plan(df))
        return stage(df)

    rules_df = create_df(
        spark,
        RULES_SCHEMA,
        [(i, pattern, "job", "db") for i, pattern in enumerate(patterns)],
    )
    objects_df = create_df(spark, "object_key STRING", [(key,) for key in keys])
    routed_df = route_by_table(
        objects_df, rules_df, capture_plan_and_stage, broadcast_bytes
    )
    return dict(routed_df.select("object_key", "rule_no").collect()), plans


def test_anchored_rules_join_on_key_prefix_without_nested_loop(harsh_spark, stage):
    patterns = [
        "^a",
        r"^a\.b/",
        r"^a\.b/",
        r"^a\+?c/",
        r"^\é/\d",
        r"^x\\y",
        r"^qr\Q\E*s",
    ]
    expected = {
        "a.b/x": 2,
        "axb/": 0,
        "ac/": 3,
        "a+c/": 3,
        "é/1": 4,
        "x\\y": 5,
        "qs": 6,
    }
    expected |= dict.fromkeys(["é/d", "ba.b/", "", None])
    actual, plans = route_and_capture_plans(harsh_spark, stage, patterns, expected)
    assert actual == expected
    assert not re.search("NestedLoop|Cartesian", "".join(plans))


def test_unanchored_rules_are_broadcast_in_chunks(spark, stage):
    patterns = [f"/b{i}/de/" for i in range(3000)]
    expected = {f"x/b{i}/de/": i for i in range(0, 3000, 50)}
    actual, plans = route_and_capture_plans(spark, stage, patterns, expected, 100_000)
    assert actual == expected
    assert sum("BroadcastNestedLoopJoin" in plan for plan in plans) == 3

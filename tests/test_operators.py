import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, groupby

import pytest

from feedmill.layouts import ALL_LAYOUTS
from feedmill.operators import deliveries, nesting, ordering
from feedmill.operators.clusters import find_cluster_roots
from feedmill.operators.market_checks import with_validation_errors
from feedmill.operators.merging import MergePolicy, merge_feeds, merge_records
from feedmill.operators.profiling import profile
from feedmill.operators.rowsets import split
from feedmill.sinks.folders import scratch
from tests import made_up
from tests.by_hand.jobs import connected_components
from tests.frames import collect_dicts, create_df
from tests.runs import assert_same_rows


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Shrink blocks and pages so a few dozen rows span many of them, simulating a large market."""
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 7)
    monkeypatch.setattr(nesting, "JOIN_PAGE_ROWS", 5)


def generate_skewed_rows(num_rows, seed=1):
    """Generate `(key, feed, id)` rows skewed toward one hot key, with some null keys."""
    rng = random.Random(seed)
    ids = rng.sample(range(-num_rows, num_rows), num_rows)
    return [(rng.choice(["hot"] * 4 + ["a", None]), rng.randint(1, 3), n) for n in ids]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:]):
        groups[row[0]].append(row)
    return groups


ROWS_SCHEMA = "key STRING, feed INT, id BIGINT"


@pytest.mark.parametrize("spacing", [1, 2**37])
def test_weighted_positions_continue_across_blocks(spark, tiny_blocks, spacing):
    rows = [
        (key, feed, row_id * spacing) for key, feed, row_id in generate_skewed_rows(200)
    ]
    source_df = create_df(spark, ROWS_SCHEMA, rows)
    numbered_df = ordering.number_rows(
        source_df, ["key"], ["feed", "id"], weight="feed"
    )
    expected = [
        (*row, start)
        for group in group_by_key(rows).values()
        for row, start in zip(
            group, accumulate((member[1] for member in group), initial=1)
        )
    ]
    assert_same_rows(numbered_df, expected)


def test_lists_and_pages_contain_all_rows_in_order(spark, tiny_blocks):
    rows = generate_skewed_rows(120) + [("small", 1, 500), ("small", 2, 900)]
    expected = {
        key: [row[2] for row in group] for key, group in group_by_key(rows).items()
    }
    source_df = create_df(spark, ROWS_SCHEMA, rows)
    order_by = ["feed", "id"]
    lists_df = ordering.collect_ordered_lists(source_df, ["key"], order_by, "id", "ids")
    assert_same_rows(lists_df, expected.items())
    pages = collect_dicts(
        ordering.collect_group_rows(source_df, ["key"], order_by, "members", 5),
        "first_pos",
    )
    ids_by_key = defaultdict(list)
    for page in pages:
        assert len(page["members"]) <= 5
        assert page["group_size"] == len(expected[page["key"]])
        assert page["first_pos"] == len(ids_by_key[page["key"]]) + 1
        ids_by_key[page["key"]] += [member["id"] for member in page["members"]]
    assert ids_by_key == expected
    assert [page["key"] for page in pages].count("small") == 1


def test_attach_rows_joins_all_child_pages_to_each_parent(harsh_spark, tiny_blocks):
    children = generate_skewed_rows(60)
    parents = [("hot", 1), ("hot", 2), ("childless", 3), (None, 4)]
    hot_ids = [row[2] for row in group_by_key(children)["hot"]]
    expected = [
        (parent, *member) for parent in (1, 2) for member in enumerate(hot_ids, 1)
    ]
    paged_df = nesting.attach_rows(
        create_df(harsh_spark, "key STRING, parent INT", parents),
        create_df(harsh_spark, ROWS_SCHEMA, children),
        ["key"],
        ["feed", "id"],
        "members",
        page_rows=5,
    )
    exploded_df = paged_df.selectExpr("*", "posexplode_outer(members.id) AS (at, id)")
    actual_df = exploded_df.selectExpr("parent", "first_pos + at", "id")
    assert_same_rows(actual_df, [*expected, (3, None, None), (4, None, None)])


def test_ordered_join_numbers_pairs_across_pages(harsh_spark, tiny_blocks):
    left = generate_skewed_rows(30) + [("lonely", 2, 99)]
    right = [(key, n) for key, _, n in generate_skewed_rows(40, seed=2)]
    joined_df = nesting.left_join_in_order(
        create_df(harsh_spark, ROWS_SCHEMA, left),
        create_df(harsh_spark, "key STRING, right_id BIGINT", right),
        ["key"],
        within=["feed"],
        left_order=["id"],
        right_order=["right_id"],
    )
    expected_pairs = [
        (feed, left_id, right_id)
        for key, feed, left_id in sorted(left, key=lambda row: row[1:])
        for right_id in sorted(n for right_key, n in right if key and right_key == key)
        or [None]
    ]
    pairs_by_feed = groupby(expected_pairs, key=lambda pair: pair[0])
    expected = [
        (*pair, pos) for _, group in pairs_by_feed for pos, pair in enumerate(group, 1)
    ]
    assert_same_rows(joined_df.select("feed", "id", "right_id", "pos"), expected)


def test_merge_feeds_updates_only_first_base_record_per_key(spark):
    base = [("1", 1, 1, "a"), ("1", 1, 2, "b"), (None, 1, 3, "m")]
    updates = [("1", 2, 4, "c"), ("2", 2, 5, "d"), ("2", 2, 6, "e"), ("2", 2, 7, None)]
    updates.append((None, 2, 8, "n"))
    df = create_df(spark, f"{ROWS_SCHEMA}, value STRING", base + updates)
    merged_df = merge_feeds(df, ["key"], ["feed", "id"], "feed = 1", ["value"])
    expected = [(1, "c", 2), (2, "b", 1), (3, "m", 1), (5, "e", 3), (8, "n", 1)]
    assert_same_rows(merged_df.select("id", "value", "source_rows"), expected)


@pytest.mark.parametrize(
    ("policy", "name", "size"),
    [
        (MergePolicy.FIRST, "old", 5),
        (MergePolicy.LAST, "new", 5),
        (MergePolicy.LAST_EVEN_NULL, "new", None),
    ],
)
def test_structs_merge_by_field_and_arrays_concatenate(
    spark, tiny_blocks, policy, name, size
):
    schema = (
        "key INT, id BIGINT, doc STRUCT<name: STRING, size: INT, tags: ARRAY<STRING>>"
    )
    rows = [
        (1, 30, {"name": "new", "size": None, "tags": ["x", "y"]}),
        (1, 1, None),
        (1, 20, {"name": "old", "size": 5, "tags": ["x"]}),
        (2, 2, None),
    ]
    merged_df = merge_records(
        create_df(spark, schema, rows), ["key"], ["id"], {"doc": policy}
    )
    expected = [{"name": name, "size": size, "tags": ["x", "x", "y"]}, None]
    assert [row["doc"] for row in collect_dicts(merged_df, "key")] == expected


def test_attached_children_merge_into_existing_nested_fields(spark):
    schema = "key INT, a STRUCT<own: INT, tags: ARRAY<STRING>, b: STRUCT<v: STRING, w: STRING>>"
    existing = {"own": 1, "tags": ["old"], "b": {"v": "old", "w": "old"}}
    parents_df = create_df(
        spark, schema, [(1, existing), (2, None), (3, None), (4, existing)]
    )
    children_df = create_df(
        spark,
        "key INT, id BIGINT, v STRING, w STRING",
        [(1, 1, "x", None), (2, 2, "y", "z")],
    )
    nested_df = nesting.attach_list(
        parents_df, children_df, ["key"], ["id"], "v", "a.tags"
    )
    nested_df = nesting.attach_object(
        nested_df, children_df, ["key"], ["id"], ["v", "w"], "a.b"
    )
    assert [row["a"] for row in collect_dicts(nested_df, "key")] == [
        {"own": 1, "tags": ["old", "x"], "b": {"v": "x", "w": "old"}},
        {"own": None, "tags": ["y"], "b": {"v": "y", "w": "z"}},
        None,
        existing,
    ]


def test_split_treats_null_condition_as_unmatched(spark):
    matched_df, unmatched_df = split(
        create_df(spark, "n INT", [(1,), (2,), (None,)]), "n = 1"
    )
    assert_same_rows(matched_df, [(1,)])
    assert_same_rows(unmatched_df, [(2,), (None,)])


@pytest.mark.parametrize("run_files", [3, 40])
def test_file_set_assignment_matches_sequential_processing(
    harsh_spark, monkeypatch, run_files
):
    monkeypatch.setattr(deliveries, "RUN_FILES", run_files)
    rng = random.Random(3)
    required_by_market = {1: [1, 2], 2: [1, 2, 3, 4, 5], 3: [3], 4: [], 5: [1, 9]}
    files = [
        (
            made_up.START + timedelta(minutes=20 * rng.randrange(rng.choice([3, 200]))),
            file_id,
            market_id,
            rng.choice(["live", "dark"]),
            rng.randint(1, 5),
            required_by_market[market_id],
        )
        for file_id, market_id in enumerate(
            rng.choices(list(required_by_market), k=1500)
        )
    ]
    pending_sets, expected = defaultdict(dict), {}
    for _, file_id, market_id, channel, feed_no, required_feeds in sorted(files):
        pending_files = pending_sets[market_id, channel]
        if feed_no in pending_files:
            expected[pending_files[feed_no]] = ("replaced", None)
        pending_files[feed_no], expected[file_id] = file_id, ("waiting", None)
        if pending_files.keys() >= set(required_feeds):
            expected |= dict.fromkeys(pending_files.values(), ("released", file_id))
            pending_files.clear()
    schema = """landed_at TIMESTAMP_NTZ, file_id BIGINT, market_id BIGINT, channel STRING,
        feed_no INT, required_feeds ARRAY<INT>"""
    expected_rows = [(file_id, *outcome) for file_id, outcome in expected.items()]
    with scratch(harsh_spark) as stage:
        actual_df = deliveries.assign_file_set_deliveries(
            create_df(harsh_spark, schema, files), stage
        )
        assert_same_rows(
            actual_df.select("file_id", "state", "delivery_id"), expected_rows
        )


@pytest.mark.parametrize(
    "slice_links", [10**6, 40], ids=["in one slice", "across slices"]
)
def test_clustering_handles_long_chains_and_hot_keys(spark, slice_links):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    rng = random.Random(4)
    chain = rng.sample(range(-200, 200), 400)
    links = [
        (1, node, f"step {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(1, node, "hotline") for node in range(1000, 1300)]
    for node in rng.choices(range(2000, 2200), k=260):
        links.append((2, node, f"step {rng.randrange(200)}"))
    links += [(node // 4, node, "tiny realm") for node in range(4000, 4200)]
    roots = connected_components((node, (realm, value)) for realm, node, value in links)
    with scratch(session) as stage:
        links_df = create_df(session, "realm BIGINT, node BIGINT, value STRING", links)
        actual_df = find_cluster_roots(links_df, stage, slice_links)
        assert_same_rows(
            actual_df, [(node, root) for node, root in roots.items() if node != root]
        )


def test_approx_distinct_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr("id % 3 AS key", "string(id DIV 6) AS cell")
    estimates = [
        row["approx_distinct"] for row in collect_dicts(profile(df, ["key"], ["cell"]))
    ]
    assert estimates == [pytest.approx(100_000, rel=0.05)] * 3


def test_market_validation_reports_each_error(spark):
    def make_feeds(*patterns, is_optional=None):
        return {
            "feeds": [{"file_pattern": p, "is_optional": is_optional} for p in patterns]
        }

    cases = [
        ({}, None),
        (
            {"live_folder": "b0/de/feeds/upload/"},
            "a lower market takes all its live files",
        ),
        ({"primary_model": "boats"}, "there is no layout for its model"),
        (make_feeds("a", "b"), "its layout has another number of feeds"),
        (make_feeds("a)(b"), "a file pattern is missing or invalid"),
        (make_feeds("a", is_optional=True), "no feed is required"),
        (
            {"dark_folder": "x/de/trial/upload/"},
            "a folder belongs to the other channel",
        ),
        ({"quote_mark": "''"}, "separator or quote mark is not one character"),
        (
            {"lifecycle_owner": "other"},
            "its documents lie outside its scope, so reloads pile up",
        ),
    ]
    markets = [
        made_up.market(n, "jpcar", f"b{n}") | overrides
        for n, (overrides, _) in enumerate(cases)
    ]
    results = collect_dicts(
        with_validation_errors(create_df(spark, "markets", markets), ALL_LAYOUTS),
        "market_id",
    )
    assert [row["faults"] for row in results] == [
        [error] if error else [] for _, error in cases
    ]

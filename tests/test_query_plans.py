"""Tests for physical plan properties that only become critical on a large cluster."""

import os
import re

import pytest

from feedmill.jobs import JOBS, writes_output
from feedmill.layouts import ALL_LAYOUTS
from feedmill.operators import ledger, ordering
from feedmill.operators.lookup import join_lookup
from feedmill.operators.records import read_validated_rows, build_reject_log
from feedmill.plans.inputs import read_market_files
from feedmill.sources.landing import read_landing
from tests.frames import get_executed_plan

PYTHON_READER_JOBS = {"feed_shape_check"}
# Nested loop joins are allowed here: rules are broadcast in bounded chunks and tested on every key.
THETA_JOIN_JOBS = {"route_by_market_rules"}


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not writes_output(job)]
)
def test_plan_avoids_broadcast_nested_loop_and_single_partition(
    harsh_spark, small_tables, name
):
    plan = get_executed_plan(JOBS[name](harsh_spark, small_tables))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|BatchEvalPython", plan)
    assert bool(re.search("Python|InArrow", plan)) == (name in PYTHON_READER_JOBS)


@pytest.mark.parametrize(("dataset", "job"), [("awkward", job) for job in JOBS])
def test_write_plans_avoid_costly_operators_and_shuffle_payloads_at_most_once(
    runs, dataset, job
):
    """Broadcast hash joins are allowed only for the fixed-size `_sieve` prefilters."""
    for plan in runs.write_plans(dataset, job):
        assert not re.findall("Cartesian|SinglePartition|BatchEvalPython", plan.text)
        assert "NestedLoop" not in plan.text or job in THETA_JOIN_JOBS
        assert all(
            "_sieve" in join for join in re.findall("BroadcastHashJoin.*", plan.text)
        )
        assert plan.payload_exchanges in ([], ["file_id"])
        assert job != "stream_dispatch" or not re.search("Python|InArrow", plan.text)


def test_files_are_scanned_decoded_and_parsed_once_despite_downstream_filters(
    spark, small_tables
):
    validated_df = read_validated_rows(
        read_market_files(spark, small_tables), ALL_LAYOUTS
    )
    plan = get_executed_plan(build_reject_log(validated_df.filter("fault IS NULL")))
    assert len(re.findall(r"FileScan parquet \[[^\]]*payload", plan)) == 1
    assert plan.count("ArrowEvalPython") == plan.count("MapInArrow") == 1
    split_steps = (
        "a text into records",
        "the header into cells",
        "a data row into cells",
    )
    assert plan.count("regexp_extract_all") == len(split_steps)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("feed_match_config", "payload"),
        ("feed_set_ready", "payload"),
        ("reconcile_notifications", "payload"),
        ("count_in_scope", "doc_json"),
        ("union_sheets", "odometer_value"),
    ],
)
def test_unused_columns_are_pruned(spark, small_tables, name, unread):
    assert unread not in get_executed_plan(JOBS[name](spark, small_tables))


def test_processed_files_are_not_shuffled_when_older_file_is_pending(
    harsh_spark, tmp_path
):
    upload_dir = tmp_path / "acme/de/feeds/upload"
    upload_dir.mkdir(parents=True)
    for mtime, file_name in enumerate(["waiting", "processed", "new"], start=1):
        (upload_dir / file_name).write_text("header")
        os.utime(upload_dir / file_name, (mtime, mtime))
    files_df = read_landing(harsh_spark, str(tmp_path))
    ledger_df = files_df.filter("file_name <> 'new'").selectExpr(
        "file_id", "file_name AS outcome"
    )
    pending_df = ledger.get_pending_files(files_df.drop("payload"), files_df, ledger_df)
    assert sorted(row.file_name for row in pending_df.collect()) == ["new", "waiting"]
    assert re.search(
        r"REPARTITION_BY_COL.*\n.*\n.*BroadcastHashJoin \[_sieve",
        get_executed_plan(pending_df),
    )


def test_incremental_scan_skips_files_older_than_earliest_pending_file(spark, tmp_path):
    upload_dir = tmp_path / "acme/de/feeds/upload"
    upload_dir.mkdir(parents=True)
    for mtime, file_name in enumerate(["feed_old.csv", "feed_new.csv"], start=1):
        (upload_dir / file_name).write_text("header")
        os.utime(upload_dir / file_name, (mtime, mtime))
    files_df = read_landing(spark, str(tmp_path))
    ledger_df = files_df.filter("file_name = 'feed_old.csv'").selectExpr(
        "file_id", "'processed' AS outcome"
    )
    pending_df = ledger.get_pending_files(files_df.drop("payload"), files_df, ledger_df)
    assert [row.file_name for row in pending_df.collect()] == ["feed_new.csv"]
    assert "GreaterThanOrEqual(modificationTime" in get_executed_plan(pending_df)


def test_json_is_parsed_once_after_pushed_down_filters(spark, small_tables):
    plan = get_executed_plan(JOBS["find_first"](spark, small_tables))
    assert plan.count("from_json") == 1
    assert "EqualTo(collection_name,person)" in plan


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(90_000, numPartitions=8).selectExpr(
        "nullif(IF(id % 3 = 0, 0, id), 1) AS key", "md5(string(id)) AS load"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"]).filter(
        "length(load) = count"
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_number_rows_distributes_large_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    num_rows = 16 * ordering.BLOCK_ROWS
    df = session.range(num_rows).selectExpr("1 AS key", "id")
    numbered_df = ordering.number_rows(df, ["key"], ["id"]).filter("pos = id + 1")
    by_partition = numbered_df.selectExpr("spark_partition_id() AS task").groupBy(
        "task"
    )
    partition_sizes = [row["count"] for row in by_partition.count().collect()]
    assert sum(partition_sizes) == num_rows and max(partition_sizes) <= num_rows / 4

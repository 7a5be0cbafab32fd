from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from feedmill.sinks.folders import new_folder, scratch
from feedmill.sinks.keyed import upsert
from feedmill.sinks.warehouse import TableChange, Warehouse, overwrite_with
from tests.frames import create_df
from tests.runs import assert_same_rows

PARTITIONED_SCHEMA = "part STRING, key STRING"


def overwrite_tables(warehouse, **tables):
    """Overwrite the named tables in a single commit and return the warehouse."""
    warehouse.commit(
        {
            t: c if isinstance(c, TableChange) else overwrite_with(c)
            for t, c in tables.items()
        }
    )
    return warehouse


def test_delete_rewrites_only_affected_partitions(spark, tmp_path):
    root = str(tmp_path / "with space")
    rows_to_delete = [("a b=/", None), (None, "3")]
    initial_df = create_df(
        spark, PARTITIONED_SCHEMA, [("a b=/", "1"), ("007", "2"), *rows_to_delete]
    ).coalesce(1)
    before_df = overwrite_tables(
        Warehouse(spark, root), t=overwrite_with(initial_df, "part")
    ).read("t")
    Warehouse(spark, root).commit(
        {"t": TableChange(remove=create_df(spark, PARTITIONED_SCHEMA, rows_to_delete))}
    )
    after_df = Warehouse(spark, root).read("t")
    assert_same_rows(after_df, [("a b=/", "1"), ("007", "2")])
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "part=007" in unchanged_file
    assert before_df.count() == 4
    Warehouse(spark, root).commit(
        {"t": TableChange(remove=create_df(spark, "key STRING", [("2",)]))}
    )
    assert_same_rows(Warehouse(spark, root).read("t"), [("a b=/", "1")])
    assert not any(
        ".parquet" in path.read_text() for path in Path(root).glob("_commits/*.json")
    )


def test_commit_is_atomic_on_partial_failure(spark, tmp_path):
    warehouse = overwrite_tables(
        Warehouse(spark, str(tmp_path)), a=spark.range(1), b=spark.range(1)
    )
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('made-up failure')) AS id"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        overwrite_tables(warehouse, a=spark.range(5), b=failing_df)
    reopened = Warehouse(spark, str(tmp_path))
    assert (reopened.version, reopened.read("a").count()) == (1, 1)


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    second_writer = Warehouse(spark, str(tmp_path))
    overwrite_tables(first_writer, a=spark.range(1))
    with pytest.raises(FileExistsError):
        overwrite_tables(second_writer, a=spark.range(2))


def test_reopened_warehouse_reads_latest_commit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for batch_id in range(12):
        warehouse.commit({}, batch=("stream", batch_id))
    reopened = Warehouse(spark, str(tmp_path))
    assert reopened.has_batch("stream", 11) and not reopened.has_batch("stream", 12)


def test_empty_table_preserves_columns_and_supports_schema_evolution(spark, tmp_path):
    warehouse = overwrite_tables(
        Warehouse(spark, str(tmp_path)),
        t=overwrite_with(create_df(spark, PARTITIONED_SCHEMA, []), "part"),
    )
    assert (warehouse.read("t").columns, warehouse.read("t").count()) == (
        ["part", "key"],
        0,
    )
    for batch_df in (
        create_df(spark, PARTITIONED_SCHEMA, [("a", "1")]),
        create_df(spark, "part STRING, n INT", [("a", 2)]),
    ):
        warehouse.commit({"t": TableChange(batch_df)})
    assert_same_rows(warehouse.read("t"), [("a", "1", None), ("a", None, 2)])


def test_field_type_change_is_rejected(spark, tmp_path):
    def create_nested_df(age_expr):
        return spark.range(1).selectExpr(
            f"array(named_struct('age', {age_expr})) AS people"
        )

    warehouse = overwrite_tables(
        Warehouse(spark, str(tmp_path)), t=create_nested_df("'7'")
    )
    with pytest.raises(TypeError, match="t.people.age is stored as string"):
        warehouse.commit({"t": TableChange(create_nested_df("7"))})


def test_upsert_ignores_stale_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for rows in (
        [("a", 2, "x"), ("b", 2, "x")],
        [("a", 1, "late"), ("b", 3, None), ("c", 1, "y")],
    ):
        with scratch(spark) as stage:
            batch_df = create_df(spark, "key STRING, turn INT, value STRING", rows)
            warehouse.commit(upsert(warehouse, "t", batch_df, ["key"], ["turn"], stage))
    stored_df = warehouse.read("t").drop("bucket")
    assert_same_rows(stored_df, [("a", 2, "x"), ("b", 3, None), ("c", 1, "y")])


def test_scratch_uses_shared_directory_and_cleans_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch(spark) as stage:
        staged_path = Path(urlparse(stage(spark.range(1)).inputFiles()[0]).path)
        assert staged_path.exists()
        raise ZeroDivisionError
    shared_dir = Path(urlparse(new_folder(spark)).path).parent
    assert (
        staged_path.is_relative_to(shared_dir)
        and shared_dir.exists()
        and not staged_path.exists()
    )

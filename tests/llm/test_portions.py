"""Tests for the sharding that keeps disk usage of large searches proportional to input size."""

from feedmill.llm.portions import ShardPlanner
from feedmill.sinks.folders import FileSystem


def test_scratch_files_are_deleted_before_next_shard_starts(spark, stage):
    df = spark.range(100)
    planner = ShardPlanner(spark, 300)
    scratch_paths = []

    def copy_shard(shard, write_scratch):
        assert not any(FileSystem(spark, path).exists(path) for path in scratch_paths)
        shard_df = write_scratch(df.filter(shard.has("id")))
        scratch_paths.extend(shard_df.inputFiles())
        return shard_df

    shards = planner.shares(df, "8")
    assert sorted(planner.run(copy_shard, shards, stage).collect()) == df.collect()
    assert len(shards) == 3 and scratch_paths

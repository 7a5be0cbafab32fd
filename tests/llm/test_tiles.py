"""Tests for splitting skewed buckets into tiles."""

from feedmill.llm import tiles


def test_tile_row_replication_scales_linearly_with_bucket_size(spark, stage):
    def count_replicated_rows(bucket_size):
        members_df = spark.range(bucket_size).selectExpr(
            "id", "id AS group", "0 AS bucket"
        )
        return sum(
            side_df.count()
            for side_df in tiles._tile_join_sides(members_df, "id", stage, 8)
        )

    assert count_replicated_rows(10_000) <= 11 * count_replicated_rows(1_000)

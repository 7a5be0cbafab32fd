"""Tables that are much larger in memory than on disk must not be broadcast via the driver."""

from feedmill.operators import matching, scopes
from tests import made_up
from tests.frames import create_df, get_executed_plan


def test_market_routes_are_not_broadcast(spark):
    markets_df = create_df(spark, "markets", [made_up.market(1, "jpcar")])
    files_df = create_df(
        spark, "feed_files", [made_up.make_landed_file(1, "feed_a.csv", "", 0)]
    ).drop("payload")
    matched_df = matching.match_files(files_df, markets_df)
    assert [row.market_id for row in matched_df.collect()] == [1]
    assert "Broadcast" not in get_executed_plan(matched_df)


def test_scope_keys_are_not_broadcast(spark):
    loads_df = scopes.with_scope_keys(
        create_df(spark, "markets", [made_up.market(1, "jpcar")])
    )
    groups_df = loads_df.selectExpr(
        "array(brand) AS brands", "owner_name", "country", "lang"
    )
    in_scope_df = scopes.find_groups_in_scope(groups_df, loads_df)
    assert in_scope_df.collect() == groups_df.collect()
    assert "Broadcast" not in get_executed_plan(in_scope_df)

"""Table-driven routing for rule sets that are too large to inline in a query plan."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from feedmill.functions.sql import columns, literal, struct_of_columns
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.operators.matching import regex_or_null, parse_object_key
from feedmill.operators.rowsets import split
from feedmill.sinks.folders import StagingArea

# Approximate size limit, in bytes, for each broadcast batch of rules.
BROADCAST_BYTES = 2**23

_RULE_COLUMNS = ("rule_no", "job", "database_name")
_RULE_BYTES = "64 + octet_length(concat_ws('', pattern, required, job, database_name))"
# Captures a pattern's leading literal or escaped characters, excluding the last if it may be optional.
_LITERAL_PREFIX_REGEX = (
    r"\A\^?((?:[^\\^$.|?*+()\[\]{}]|\\[^A-Za-z0-9]){0,200})(?![*?{]|\\Q)"
)
_ESCAPED_CHAR_REGEX = r"(?s)\\(.)"
_IS_ANCHORED = "startswith(pattern, '^') AND required <> ''"


def route_by_table(
    objects_df: DataFrame,
    rules: DataFrame,
    stage: StagingArea,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Route like `route_objects`, using a `rules` table (`rule_no`, `pattern`, `job`, `database_name`).

    Each rule has a unique `rule_no`, which is included in the output. The highest-numbered rule
    whose pattern matches anywhere in `object_key` applies. Null or invalid patterns never match.

    Patterns that start with `^` and a literal prefix are equi-joined to the keys with that prefix.
    All others are cross joined with the distinct keys, but only evaluated on keys that contain
    their literal prefix. If these rules exceed `broadcast_bytes`, they are broadcast one batch at
    a time.
    """
    escaped_prefix = f"regexp_extract(pattern, {literal(_LITERAL_PREFIX_REGEX)})"
    literal_prefix = f"regexp_replace({escaped_prefix}, {literal(_ESCAPED_CHAR_REGEX)}, {literal('$1')})"
    required_literal = f"IF(contains(pattern, '|'), '', {literal_prefix})"
    pattern_columns = columns(
        required=required_literal, pattern=regex_or_null("pattern")
    )
    parsed_rules_df = _select_highest_rules(rules, "pattern").select(
        *_RULE_COLUMNS, *pattern_columns
    )
    anchored_df, unanchored_df = split(
        stage(parsed_rules_df.filter("pattern IS NOT NULL")), _IS_ANCHORED
    )

    keys_df = stage(objects_df.select("object_key").distinct())
    match_dfs = [
        _match_by_prefix(keys_df, anchored_df),
        *_match_by_cross_join(keys_df, unanchored_df, broadcast_bytes),
    ]
    matched_df = union_all(
        stage(_select_highest_rules(df, "object_key")) for df in match_dfs
    )
    parsed_objects_df = objects_df.select(
        "*", *columns(**parse_object_key("object_key"))
    )
    return join_lookup(
        parsed_objects_df,
        _select_highest_rules(matched_df, "object_key"),
        ["object_key"],
    )


def _select_highest_rules(rules: DataFrame, key: str) -> DataFrame:
    highest_rule = columns(rule=f"max_by({struct_of_columns(_RULE_COLUMNS)}, rule_no)")
    return rules.groupBy(key).agg(*highest_rule).select(key, "rule.*")


def _match_by_prefix(keys_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up each key once per distinct prefix length, which `_LITERAL_PREFIX_REGEX` caps."""
    prefix_lengths = sorted(
        length for (length,) in rules.select(F.length("required")).distinct().collect()
    )
    exploded_df = keys_df.select(
        "*", *columns(cut=f"explode(CAST({literal(prefix_lengths)} AS ARRAY<INT>))")
    )
    prefixes_df = exploded_df.filter("cut <= length(object_key)").select(
        "object_key", *columns(required="left(object_key, cut)")
    )
    return join_lookup(prefixes_df, rules, ["required"], "inner").filter(
        "object_key RLIKE pattern"
    )


def _match_by_cross_join(
    keys_df: DataFrame, rules: DataFrame, broadcast_bytes: int
) -> list[DataFrame]:
    """Cross join the keys with each broadcast batch of `rules` and return the matches per batch."""
    (total_bytes,) = rules.selectExpr(f"coalesce(sum({_RULE_BYTES}), 0)").first()
    num_batches = ceil(total_bytes / broadcast_bytes)
    batches = (
        rules.filter(f"pmod(xxhash64(*), {num_batches}) = {batch_id}")
        for batch_id in range(num_batches)
    )
    # Keys are small but expensive to match, so their data size must not determine parallelism.
    repartitioned_df = keys_df.repartition(
        keys_df.sparkSession.sparkContext.defaultParallelism, "object_key"
    )
    is_match = expr(
        "IF(contains(object_key, required), object_key RLIKE pattern, false)"
    )
    return [
        repartitioned_df.join(broadcast(batch_df), is_match) for batch_df in batches
    ]

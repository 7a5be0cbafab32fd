"""Build a prefix trie of conversation turns using van Emde Boas recursion.

All conversations are split at half the trie height, and the prefix above each cut is assigned a
node ID. This leaves an upper trie and a lower forest under each of those nodes, all of half the
height. These are independent, so the same step splits them all at once, down to single turns.
The totals of each forest are then propagated to the path above its cut.

The data stays at one row per turn, so neither a long conversation nor a common prefix is ever
collected into one task. The number of shuffles does not grow with the recursion depth.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedmill.functions.sql import Sql, columns, literal
from feedmill.llm.batches import flat_map_rows
from feedmill.llm.corpus import TEXT, other_columns
from feedmill.llm.storage import checkpoint_result, workspace
from feedmill.operators.lookup import join_lookup, union_all
from feedmill.operators.ordering import block_key, collect_sorted, with_sequence_id
from feedmill.sinks.folders import StagingArea

WORD_COUNT = f"regexp_count(text, {literal(r'[^\x20\x09-\x0D]+')})"
# Maximum number of consecutive turns of a conversation per task. Must be a power of two.
SECTION_TURNS = 2**16

_ROOT_HASH = "X''"
_CONTENT_EXPRS = {"role": "coalesce(role, '')", "text": TEXT}
_SYMBOL_COLUMNS = [f"symbol_{part}" for part in range(3)]
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """A trie of distinct turn prefixes. A node's members are the conversations with its prefix.

    Attributes:
        nodes: One row per node, with the `node` and `parent` IDs, `depth`, the `turn_hash` and
            `n_tokens` of its last turn, the minimum member ID of the node (`conv_id`) and of its
            parent (`parent_conv_id`), `n_convs` (member count), `n_children`, and two subtree
            totals that include the node itself: `n_leaves` and `saved_tokens` (tokens saved by
            reading each shared turn once).
        ends: `(conv_id, node)`, the terminal node of each conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    token_count: Sql = WORD_COUNT,
) -> PrefixTrie:
    """Build the trie of `turns` (`conv_id`, `turn`, `role`, `text`), with an empty root at depth 0.

    Turns are compared by role and full text; see `number_turns` for ordering and the handling of
    nulls, ties and duplicate rows. A `conv_id` in `conversations` with no turns belongs only to the
    root. `token_count` is a SQL expression over `text`. Other columns are ignored. If there are no
    conversations, the trie has no nodes, not even the root.
    """
    with workspace(turns.sparkSession) as stage:
        turn_exprs = {"turn_hash": _turn_hash(), "n_tokens": f"bigint({token_count})"}
        numbered = stage(number_turns(turns, stage, **turn_exprs))
        (max_depth,) = numbered.selectExpr("coalesce(max(depth), 0)").first()
        height = 2 ** max_depth.bit_length()
        id_sources = [turns] if conversations is None else [turns, conversations]
        conv_ids = union_all(df.select("conv_id") for df in id_sources).distinct()
        roots = conv_ids.select(
            "*", *columns(depth="0L", n_tokens="0L", node=_ROOT_HASH)
        )
        paths = stage(union_all([roots, _assign_node_ids(numbered, height)]))
        ends = paths.groupBy("conv_id").agg(*columns(node="max_by(node, depth)"))
        nodes = _propagate_subtree_totals(
            stage(_aggregate_nodes(paths, stage)), paths, height
        )
        return PrefixTrie(checkpoint_result(nodes), checkpoint_result(ends))


def number_turns(turns: DataFrame, stage: StagingArea, **kept: Sql) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth`, and `kept` expressions over `role` and `text`.

    Turns are ordered by `turn` (nulls first), then role, then text. A null role or text is treated
    as empty. Duplicate rows are separate turns, and rows with a null `conv_id` form one conversation.
    """
    filled = turns.select("conv_id", "turn", *columns(**_CONTENT_EXPRS))
    sequenced = with_sequence_id(filled, filled.columns, stage)
    # Within a partition, a conversation's turns form a run of consecutive sequence IDs.
    projected = sequenced.select(
        "conv_id", "_seq", *columns(_run="shiftright(_seq, 33)", **kept)
    )
    runs = projected.groupBy("conv_id", "_run").agg(
        *columns(first="min(_seq)", n="count(*)")
    )
    shift = columns(
        _shift="sum(n) OVER (PARTITION BY conv_id ORDER BY _run) - n + 1 - first"
    )
    shifted = join_lookup(
        projected, runs.select("conv_id", "_run", *shift), ["conv_id", "_run"], "inner"
    )
    return shifted.select("conv_id", *columns(depth="_seq + _shift"), *kept)


def with_last_turn(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn, looked up in the source `turns`."""
    content = turns.select(*columns(**_CONTENT_EXPRS)).select(
        "*", *columns(turn_hash=_turn_hash())
    )
    base_nodes = nodes.select(*other_columns(nodes, *_CONTENT_EXPRS))
    return join_lookup(base_nodes, content.dropDuplicates(["turn_hash"]), ["turn_hash"])


def with_ends_digest(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the hash of the sorted, comma-joined IDs ending at each.

    Blocks of IDs are sorted and serialized in parallel. A node's blocks are then hashed
    incrementally, so its full ID list is never held in memory. Null IDs are excluded.
    """
    blocks = trie.ends.dropna().groupBy("node", *columns(block=block_key(["conv_id"])))
    serialized = blocks.agg(
        *columns(ids=f"array_join({collect_sorted('conv_id', 'conv_id')}, ',')")
    )

    def compute_digests(rows: Iterable[dict]) -> Iterator[dict]:
        for node, node_blocks in groupby(rows, itemgetter("node")):
            digest = hashlib.sha256(next(node_blocks)["ids"].encode())
            for block in node_blocks:
                digest.update(f",{block['ids']}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    sorted_blocks = (
        serialized.repartition("node")
        .sortWithinPartitions("node", "block")
        .drop("block")
    )
    digests = flat_map_rows(
        sorted_blocks, compute_digests, "node BINARY, ends_sha256 STRING"
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, "node", "left").fillna(empty_digest, "ends_sha256")


def _name(content: Sql) -> Sql:
    """Return SQL for SHA-256 truncated to 128 bits, enough to distinguish any corpus's prefixes."""
    return f"unhex(left(sha2({content}, 256), 32))"


def _turn_hash() -> Sql:
    return _name("concat(length(role), ':', role, text)")


def _assign_node_ids(turns: DataFrame, height: int) -> DataFrame:
    """Add each turn's `node` and `parent` IDs, and the IDs of the `cuts` whose forests contain it.

    Cuts between sections are computed on one row per section, and the rest within each section.
    """
    # The hash includes the depth, so the turns above a cut can be combined in any order.
    symbol_exprs = {
        name: f"xxhash64({seed}, depth, turn_hash)"
        for seed, name in enumerate(_SYMBOL_COLUMNS)
    }
    position_exprs = {
        "section": f"(depth - 1) DIV {SECTION_TURNS}",
        "at": f"(depth - 1) % {SECTION_TURNS}",
    }
    rows = turns.select("*", *columns(**symbol_exprs, **position_exprs))
    initial_cols = columns(
        parent=_ROOT_HASH, node="binary(NULL)", cuts=f"array({_ROOT_HASH})"
    )
    if height <= SECTION_TURNS:
        rows = rows.select("*", *initial_cols)
    else:
        xor_aggs = columns(**{name: f"bit_xor({name})" for name in _SYMBOL_COLUMNS})
        sections = rows.groupBy("conv_id", *columns(at="section")).agg(*xor_aggs)
        upper_trie = _bisect_segments(
            sections.select("*", *initial_cols), "conv_id", height // SECTION_TURNS
        )
        section_nodes = upper_trie.selectExpr(
            "conv_id", "at AS section", "parent", "node", "cuts"
        )
        rows = join_lookup(rows, section_nodes, ["conv_id", "section"], "inner")
    by_section = rows.repartition("conv_id", "section")
    bisected = _bisect_segments(
        by_section, "conv_id, section", min(height, SECTION_TURNS)
    )
    return bisected.select(*turns.columns, "node", "parent", "cuts")


def _bisect_segments(rows: DataFrame, partition_keys: Sql, height: int) -> DataFrame:
    """Recursively split every segment of `height` rows in half.

    `at` is a row's position in the sequence identified by `partition_keys`. `parent` identifies the
    prefix before its segment and `node` the prefix at the segment's end, so they become the row's
    own IDs once the segment is a single row.
    """
    if height == 1:
        return rows
    is_lower = f"at % {height} >= {height // 2}"
    window = f"OVER (PARTITION BY {partition_keys}, at DIV {height})"
    upper_hashes = ", ".join(
        f"bit_xor(IF({is_lower}, 0, {name})) {window}" for name in _SYMBOL_COLUMNS
    )
    with_cut_id = rows.select(
        "*", *columns(cut=_name(f"concat_ws(' ', hex(parent), {upper_hashes})"))
    )
    updates = {
        "parent": f"IF({is_lower}, cut, parent)",
        "node": f"IF({is_lower}, node, cut)",
        "cuts": f"IF({is_lower}, cuts || array(cut), cuts)",
    }
    segments = with_cut_id.select(*rows.drop(*updates).columns, *columns(**updates))
    return _bisect_segments(segments, partition_keys, height // 2)


def _aggregate_nodes(paths: DataFrame, stage: StagingArea) -> DataFrame:
    """Aggregate paths to one row per node. `_TOTAL_COLUMNS` do not yet include descendants."""
    by_node = paths.groupBy("node", "parent", "depth", "turn_hash", "n_tokens", "cuts")
    nodes = stage(by_node.agg(*columns(conv_id="min(conv_id)", n_convs="count(*)")))
    child_counts = nodes.groupBy(*columns(node="parent")).agg(
        *columns(n_children="count(*)")
    )
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    with_counts = nodes.join(child_counts, "node", "left").fillna(0, "n_children")
    node_totals = columns(
        n_leaves="IF(n_children = 0, 1L, 0L)", saved_tokens="(n_convs - 1) * n_tokens"
    )
    return join_lookup(with_counts, parents, ["parent"]).select("*", *node_totals)


def _propagate_subtree_totals(
    nodes: DataFrame, paths: DataFrame, height: int
) -> DataFrame:
    """Add the totals of each lower forest to the nodes of the upper half that ends at its cut.

    Exactly one cut separates a node from a given descendant, so nothing is double-counted. The
    nodes of an upper half come from the path of the cut's member with the minimum `conv_id`.
    """
    sums = columns(**{name: f"sum({name})" for name in _TOTAL_COLUMNS})
    forest_totals = (
        nodes.selectExpr("explode(cuts) AS node", *_TOTAL_COLUMNS)
        .groupBy("node")
        .agg(*sums)
    )
    node_positions = nodes.selectExpr("node", "conv_id", "depth AS cut_depth")
    cut_totals = forest_totals.join(node_positions, "node").drop("node")
    half_sizes = literal([2**level for level in range(height.bit_length())])
    upper_half_sizes = f"filter({half_sizes}, half -> (depth - 1) & half = 0)"
    cut_depths = (
        f"transform({upper_half_sizes}, half -> ((depth - 1) | (half - 1)) + 1)"
    )
    ancestors = paths.select(
        "*", *columns(cut_depth=f"explode(IF(depth = 0, array(0L), {cut_depths}))")
    )
    descendant_totals = join_lookup(
        ancestors, cut_totals, ["conv_id", "cut_depth"], "inner"
    )
    all_totals = union_all(
        df.select("node", *_TOTAL_COLUMNS) for df in (nodes, descendant_totals)
    )
    return nodes.drop("cuts", *_TOTAL_COLUMNS).join(
        all_totals.groupBy("node").agg(*sums), "node"
    )

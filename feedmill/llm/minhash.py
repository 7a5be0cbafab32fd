"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Shingle sets are deduplicated, then added to an inverted index keyed by the hash values in their
bottom-k sketches. Sets that share a posting list are partitioned into cells of bounded size. Tasks
compare one pair of cells (a tile) at a time: first by union sketch, then on the full sets (see
`bottom_k`). Document pairs are therefore never materialized as rows, and each text is shuffled once
per tile rather than once per candidate pair.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from feedmill.functions.sql import columns
from feedmill.llm.batches import with_computed_columns
from feedmill.llm.bottom_k import SKETCH_FIELDS, Sketcher
from feedmill.llm.corpus import DOCUMENT_KEY, TEXT
from feedmill.llm.storage import checkpoint_result, workspace
from feedmill.llm.tiles import merge_groups, pairs_across_groups
from feedmill.operators.lookup import join_lookup, prefilter_by_key, union_all
from feedmill.sinks.folders import StagingArea

# Target number of shingles per cell. Each set adds a fixed overhead of `_SET_SHINGLES`.
CELL_SHINGLES = 2**18
_SET_SHINGLES = 512

_EDGE_SCHEMA = "group BIGINT, other_group BIGINT"


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_jaccard: float = 0.8,
    sketch_size: int = 128,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for each row of `docs` (`doc_id`, `text`).

    Two documents share an edge if their shingle sets (see `shingle_set`) have a Jaccard similarity
    of at least `min_jaccard` (inclusive). `component_id` is the minimum id in the connected
    component, and rows with that id are flagged as `kept`. Every edge is verified on the full sets,
    regardless of text length. The sketches have a false negative rate of one in a million at the
    threshold, and far lower above it. `cell_shingles` bounds task memory without affecting results.

    A text that is null or has no words has no shingles and matches nothing. `component_id` is null
    only if the component has no non-null id. Duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < min_jaccard <= 1 or not 1 <= sketch_size <= 2**13:
        raise ValueError(
            "needs shingle_words >= 1, 0 < min_jaccard <= 1, 1 <= sketch_size <= 8192"
        )
    sketcher = Sketcher(
        shingle_words, Fraction(min_jaccard).limit_denominator(), sketch_size
    )
    texts = docs.select("text", *columns(document=DOCUMENT_KEY))
    with workspace(docs.sparkSession) as stage:
        rows = stage(
            with_computed_columns(texts, TEXT, sketcher.sketches, SKETCH_FIELDS).drop(
                "text"
            )
        )
        sets = stage(_distinct_sets(rows))
        inverted_index = stage(_build_inverted_index(sets, sketcher, stage))
        candidates = stage(_find_candidates(inverted_index, sets, texts, stage))
        groups = _cluster_candidates(
            candidates, inverted_index, sketcher, cell_shingles, stage
        )
        return checkpoint_result(
            _assign_component_ids(rows, sets.join(groups, "node", "left"))
        )


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, adding the `first` document, a `copies` count and a `node` id."""
    aggregations = columns(
        first="min(struct(document.doc_id IS NULL AS is_unnamed, document))",
        copies="count(*)",
        n_shingles="any_value(n_shingles)",
        sketch="any_value(sketch)",
    )
    sets = rows.filter("n_shingles > 0").groupBy("digest").agg(*aggregations)
    return sets.select("*", *columns(node="monotonically_increasing_id()"))


def _build_inverted_index(
    sets: DataFrame, sketcher: Sketcher, stage: StagingArea
) -> DataFrame:
    """Return `(bucket, node, length, leader)` postings for sketch values indexing two or more sets.

    Uses prefix filtering: a pair that passes the sketch estimate shares at least some number n of
    values, so each set's n - 1 most frequent values can be dropped without losing a pair. This
    stops a common phrase or passage from making every document that contains it a candidate.
    """
    postings = sets.selectExpr("node", "explode(sketch) AS bucket")
    bucket_counts = stage(postings.groupBy("bucket").count().filter("count > 1"))
    buckets_by_frequency = columns(
        shared="sort_array(collect_list(struct(count, bucket))).bucket"
    )
    shared_buckets = (
        join_lookup(postings, bucket_counts, ["bucket"], "inner")
        .groupBy("node")
        .agg(*buckets_by_frequency)
    )
    numerator, denominator = sketcher.min_jaccard.as_integer_ratio()
    min_overlap = f"least({sketcher.least_shared}, (n_shingles * {numerator} - 1) DIV {denominator} + 1)"
    prefix_expr = (
        f"slice(shared, 1, int(greatest(size(shared) - {min_overlap} + 1, 0)))"
    )
    entry_cols = columns(
        bucket=f"explode({prefix_expr})", typical="struct(copies, size(shared), node)"
    )
    with_stats = shared_buckets.join(
        sets.select("node", "n_shingles", "copies"), "node"
    )
    entries = stage(with_stats.select("node", *entry_cols))
    bucket_stats = entries.groupBy("bucket").agg(
        *columns(length="count(*)", leader="max(typical).node")
    )
    return join_lookup(
        entries.drop("typical"), bucket_stats.filter("length > 1"), ["bucket"], "inner"
    )


def _find_candidates(
    lists: DataFrame, sets: DataFrame, texts: DataFrame, stage: StagingArea
) -> DataFrame:
    """Return each indexed set with its `text` and `home`, the leader of its longest posting list."""
    leaders = lists.groupBy("node").agg(
        *columns(home="max(struct(length, leader)).leader")
    )
    set_metadata = sets.select("node", "first.document", "n_shingles", "sketch")
    candidates = stage(set_metadata.join(leaders, "node"))
    candidate_texts = prefilter_by_key(
        texts, candidates.select("document")
    ).dropDuplicates(["document"])
    return candidates.join(candidate_texts, "document").drop("document")


def _cluster_candidates(
    candidates: DataFrame,
    lists: DataFrame,
    sketcher: Sketcher,
    cell_shingles: int,
    stage: StagingArea,
) -> DataFrame:
    """Cluster the candidates in two passes and return `(node, group)` for each.

    The first pass compares each cell with itself and its leader (`home`). It runs in linear time
    and resolves a group of any size around the leader. The second pass compares cells that share a
    posting list, skipping those already resolved to the same group.
    """

    def compare_and_merge(groups: DataFrame, tile_assignments: DataFrame) -> DataFrame:
        payload = candidates.drop("home").join(groups, "node")
        tiles = join_lookup(tile_assignments, payload, ["node"], "inner").groupBy(
            "tile"
        )
        edges = tiles.applyInArrow(lambda tile: sketcher.tile_links(tile), _EDGE_SCHEMA)
        return merge_groups(groups, edges, stage)

    nodes = candidates.select("node", "home", "n_shingles")
    cells = _assign_cells(nodes, ["home"], cell_shingles)
    with_leader = cells.selectExpr(
        "cell AS tile", "explode(array(node, home)) AS node"
    ).distinct()
    both_sides = columns(is_left="true", is_right="true")
    groups = compare_and_merge(
        nodes.selectExpr("node", "node AS group"), with_leader.select("*", *both_sides)
    )

    leader_groups = groups.selectExpr("node AS home", "group AS leading")
    with_groups = join_lookup(nodes.join(groups, "node"), leader_groups, ["home"])
    with_resolved_group = with_groups.select(
        "*", *columns(settled="IF(group = leading, group, NULL)")
    )
    cells = stage(
        _assign_cells(with_resolved_group, ["home", "settled"], cell_shingles)
    )
    return compare_and_merge(groups, _seats_of_open_tiles(cells, lists, stage))


def _assign_cells(sets: DataFrame, keys: list[str], cell_shingles: int) -> DataFrame:
    """Add a `cell` column that hash-partitions sets with equal `keys` into bounded-size cells."""
    cell_count_col = columns(
        parts=f"ceil(sum(n_shingles + {_SET_SHINGLES}) / {cell_shingles})"
    )
    cell_col = columns(cell=f"xxhash64({', '.join(keys)}, pmod(xxhash64(node), parts))")
    return join_lookup(sets, sets.groupBy(*keys).agg(*cell_count_col), keys).select(
        *sets.columns, *cell_col
    )


def _seats_of_open_tiles(
    cells: DataFrame, lists: DataFrame, stage: StagingArea
) -> DataFrame:
    """Return `(tile, node, is_left, is_right)` for the cell pairs that may still yield an edge."""
    cell_postings = lists.join(cells, "node").selectExpr(
        "bucket", "cell", "nvl(settled, cell) AS group"
    )
    cross_pairs = pairs_across_groups(cell_postings.distinct(), "cell", "true", stage)
    self_pairs = cells.filter("settled IS NULL").selectExpr(
        "cell", "cell AS other_cell"
    )
    ordered_pair_cols = columns(
        one="least(cell, other_cell)", other="greatest(cell, other_cell)"
    )
    tiles = union_all([cross_pairs, self_pairs]).select(*ordered_pair_cols).distinct()
    tile_cells = tiles.selectExpr(
        "*", "explode(array_distinct(array(one, other))) AS cell"
    )
    tile_cols = columns(
        tile="xxhash64(one, other)", is_left="cell = one", is_right="cell = other"
    )
    return join_lookup(
        tile_cells, cells.select("cell", "node"), ["cell"], "inner"
    ).select("node", *tile_cols)


def _assign_component_ids(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Label each row with the minimum id in its set's `group`. An ungrouped set is a singleton."""
    members = sets.selectExpr("digest", "first", "coalesce(group, node) AS group")
    min_ids = members.groupBy("group").agg(
        *columns(lowest="min(first).document.doc_id")
    )
    components = join_lookup(members, min_ids, ["group"]).select("digest", "lowest")
    component_col = columns(component_id="IF(n_shingles = 0, document.doc_id, lowest)")
    labeled = join_lookup(rows, components, ["digest"]).select(
        "document.doc_id", "n_shingles", *component_col
    )
    return labeled.select("*", *columns(kept="doc_id <=> component_id"))
